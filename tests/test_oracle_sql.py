"""Library queries against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from folio.plans import analysis, analysis_sql, books, books_sql, corpus, corpus_sql
from tests.compare import rows_equal

CASES = {
    "drop_index_column": (analysis.drop_index_column, analysis_sql.EXPORT_WITHOUT_INDEX, 9),
    "metrics_preview": (analysis.metrics_preview, analysis_sql.FIRST_FIVE_BY_FILE_NAME, 9),
    "ocr_distinct": (analysis.ocr_distinct, analysis_sql.DISTINCT_METRIC_ROWS, 9),
    "word_proportions": (analysis.word_proportions, analysis_sql.WORD_PROPORTIONS, 6),
    "accuracy_histogram": (analysis.accuracy_histogram, analysis_sql.ACCURACY_HISTOGRAM, 9),
    "accuracy_density": (analysis.accuracy_density, analysis_sql.ACCURACY_DENSITY, 9),
    "word_count_distribution": (analysis.word_count_distribution, analysis_sql.WORD_COUNT_DISTRIBUTION, 9),
    "word_proportion_distribution": (
        analysis.word_proportion_distribution, analysis_sql.WORD_PROPORTION_DISTRIBUTION, 9),
    "quality_analysis_job": (analysis.quality_analysis_job, analysis_sql.QUALITY_FIGURES, 9),
    "data_file_filter": (corpus.data_file_filter, corpus_sql.PAGE_DATA_FILES, 9),
    "shard_key": (books.shard_key, books_sql.IDENTIFIER_SHARDS, 9),
    "volume_number": (books.volume_number, books_sql.VOLUME_NUMBERS, 9),
    "book_volume_join": (books.book_volume_join, books_sql.BOOK_FILE_PAIRS, 9),
    "volumes_per_book": (books.volumes_per_book, books_sql.VOLUMES_PER_BOOK, 9),
    "ingest_totals": (books.ingest_totals, books_sql.INGEST_TOTALS, 9),
    "orphan_volume_files": (books.orphan_volume_files, books_sql.ORPHAN_FILES, 9),
    "catalogue_validation": (books.catalogue_validation, books_sql.CATALOGUE_PROBLEMS, 9),
    "catalogue_authors": (books.catalogue_authors, books_sql.CATALOGUE_NAMES, 9),
    "catalogue_images": (books.catalogue_images, books_sql.IMAGE_INDEX, 9),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name, scale):
    query, sql, digits = CASES[name]
    rows_equal(query(spark, tables[scale]), tables[scale], sql, digits)
