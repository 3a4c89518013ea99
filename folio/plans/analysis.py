"""Quality-analysis queries over the analyst's metrics export.

Each function takes a session and the folder holding ``metrics_export.parquet``:
one metrics row per page with a leading index column ``_c0``, accuracy as a
double. Repeated rows of the export are kept and counted.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import analysis, ocr
from folio.operators.distributions import approx_histogram, density, histogram
from folio.sources.tables import read_table

METRICS_EXPORT = "metrics_export"


def metrics_export(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, METRICS_EXPORT)


def drop_index_column(spark: SparkSession, tables: str) -> DataFrame:
    """Every export row without its unnamed index column."""
    return analysis.metric_columns(analysis.drop_index_column(metrics_export(spark, tables)))


def metrics_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The first five export rows by file name, then index."""
    return analysis.preview(metrics_export(spark, tables), n=5)


def ocr_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Export rows equal in all ten metric columns, once each."""
    return ocr.distinct_metrics(drop_index_column(spark, tables))


def word_proportions(spark: SparkSession, tables: str) -> DataFrame:
    """Fine and suspicious word percentages of every export row."""
    return analysis.with_word_proportions(metrics_export(spark, tables)).select(
        "_c0", "file_name", "word_count", "suspicious_word_count", "fine_pct", "suspicious_pct"
    )


def accuracy_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Histogram of accuracy with the Freedman-Diaconis bin count."""
    return histogram(analysis.accuracy_values(metrics_export(spark, tables)), ["series"])


def accuracy_histogram_approx(spark: SparkSession, tables: str) -> DataFrame:
    """The accuracy histogram with its bin width from sketch quartiles."""
    return approx_histogram(analysis.accuracy_values(metrics_export(spark, tables)), ["series"])


def accuracy_density(spark: SparkSession, tables: str) -> DataFrame:
    """Gaussian kernel density of accuracy on 100 grid points."""
    return density(analysis.accuracy_values(metrics_export(spark, tables)), ["series"])


def word_count_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Histograms and curves of all and of suspicious words per page."""
    return analysis.word_count_distribution(metrics_export(spark, tables))


def word_proportion_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Histograms and curves of the fine and suspicious word percentages."""
    return analysis.word_proportion_distribution(metrics_export(spark, tables))


def quality_analysis_job(spark: SparkSession, tables: str) -> DataFrame:
    """The whole analysis of the export: all three figures in long form.

    The index column is dropped first. The five rows of ``metrics_preview``
    are shown on standard error, for the analyst to look at.
    """
    print("First rows of the export:", metrics_preview(spark, tables).toPandas().to_string(index=False), sep="\n", file=sys.stderr)
    metrics = drop_index_column(spark, tables)
    return analysis.quality_figures(metrics)
