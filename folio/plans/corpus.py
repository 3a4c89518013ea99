"""Page-corpus queries over a folder of collection tables.

Each function takes a session and the folder holding ``page_files.parquet``
(``file_name``, ``content``, ``modified_at``: one delivered file per row) and
returns a DataFrame. A delivered file is identified by its path and write
time; rows equal in both are copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import newspapers, ocr
from folio.operators.accuracy import estimate_accuracy
from folio.operators.analysis import quality_figures, rounded_accuracy
from folio.operators.distributions import (
    approx_quantiles,
    density,
    exact_quantiles,
    finite_values,
    histogram,
    series_stats,
    stage_counts,
)
from folio.operators.word_variants import word_counts, word_variants
from folio.session import shared_folder
from folio.sources.files import read_metrics_csv, read_xml_corpus
from folio.sources.sinks import write_metrics, write_metrics_csv, write_pages
from folio.sources.tables import read_table

PAGE_FILES = "page_files"


def page_files(spark: SparkSession, tables: str) -> DataFrame:
    """The delivered page files, spread over the cluster for parsing."""
    return read_table(spark, tables, PAGE_FILES)


def ocr_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """One row of OCR quality metrics per ALTO page with readable settings."""
    return ocr.ocr_metrics(page_files(spark, tables))


def ocr_metrics_strict(spark: SparkSession, tables: str) -> DataFrame:
    """The metrics, failing the whole job on the first malformed settings."""
    return ocr.ocr_metrics(page_files(spark, tables), on_error="fail")


def file_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered file with its format and whether it has OCR settings."""
    return ocr.classify_files(page_files(spark, tables))


def ocr_settings_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Raw settings text of every ALTO file whose first OCR step has some."""
    return ocr.ocr_settings(page_files(spark, tables))


def ocr_settings_values(spark: SparkSession, tables: str) -> DataFrame:
    """Per-line settings values by position; null when a line lacks ': '."""
    return ocr.ocr_setting_values(page_files(spark, tables))


def ocr_metrics_cast(spark: SparkSession, tables: str) -> DataFrame:
    """The first nine settings values typed by position, with ``valid``."""
    return ocr.ocr_typed_values(page_files(spark, tables))


def ocr_malformed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """ALTO files with settings that yield no metrics, with the reason."""
    return ocr.malformed_files(page_files(spark, tables))


def corpus_report(spark: SparkSession, tables: str) -> DataFrame:
    """One-row census of the corpus."""
    return ocr.corpus_report(page_files(spark, tables))


def corpus_report_by_title(spark: SparkSession, tables: str) -> DataFrame:
    """The census per newspaper title."""
    return ocr.corpus_report_by_title(page_files(spark, tables))


def data_file_filter(spark: SparkSession, tables: str) -> DataFrame:
    """The page data files: METS companions and non-XML names removed.

    The test reads only ``file_name``, so the scan filters before ``content``
    is touched.
    """
    return ocr.data_files(read_table(spark, tables, PAGE_FILES))


def _title_accuracy(spark: SparkSession, tables: str, with_year: bool) -> DataFrame:
    metrics = ocr_metrics(spark, tables)
    keys = [ocr.title_of(F.col("file_name")).alias("title")]
    if with_year:
        keys.append(ocr.issue_year_of(F.col("file_name")).alias("year"))
    return metrics.select(*keys, rounded_accuracy(F.col("predicted_word_accuracy")).alias("acc"))


def accuracy_by_title_year(spark: SparkSession, tables: str) -> DataFrame:
    """Pages, rated pages, mean and exact median accuracy per title and year."""
    rows = _title_accuracy(spark, tables, with_year=True)
    keys = ["title", "year"]
    # One pass over the metrics: counts per (title, year, accuracy), unrated
    # values included, shared by the summary and the exact median.
    everything = stage_counts(rows.groupBy(*keys, F.col("acc").alias("x")).agg(F.count("*").alias("c")), keys)
    rated = F.col("x").isNotNull() & ~F.isnan("x")
    summary = everything.groupBy(*keys).agg(
        F.sum("c").alias("pages"),
        F.sum(F.when(rated, F.col("c")).otherwise(F.lit(0))).alias("rated_pages"),
        (F.sum(F.when(rated, F.col("c") * F.col("x"))) / F.sum(F.when(rated, F.col("c")))).alias("mean_accuracy"),
    )
    counts = everything.where(rated)
    stats = series_stats(counts, keys)
    medians = exact_quantiles(counts, stats, keys, {"median_accuracy": 0.5})
    return summary.join(medians, keys, "left").select(
        *keys,
        F.col("pages").cast("bigint"),
        F.col("rated_pages").cast("bigint"),
        "mean_accuracy",
        "median_accuracy",
    )


def accuracy_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch quartiles of accuracy per title, with the exact value count."""
    values = finite_values(_title_accuracy(spark, tables, False), ["title"], F.col("acc"))
    return approx_quantiles(values, ["title"], {"q25": 0.25, "q50": 0.5, "q75": 0.75})


def _title_series(spark: SparkSession, tables: str) -> DataFrame:
    rows = _title_accuracy(spark, tables, False).withColumnRenamed("title", "series")
    return finite_values(rows, ["series"], F.col("acc"))


def accuracy_histogram_by_title(spark: SparkSession, tables: str) -> DataFrame:
    """The accuracy histogram of every title, each on its own values."""
    return histogram(_title_series(spark, tables), ["series"])


def accuracy_density_by_title(spark: SparkSession, tables: str) -> DataFrame:
    """The accuracy density curve of every title, each on its own values."""
    return density(_title_series(spark, tables), ["series"])


def corpus_quality_distributions(spark: SparkSession, tables: str) -> DataFrame:
    """The quality analysis run directly on the extracted metrics."""
    return quality_figures(ocr_metrics(spark, tables))



def run_ocr_quality(spark: SparkSession, corpus_root: str, output: str, census: str) -> tuple[DataFrame, DataFrame]:
    """The whole OCR-quality job over an XML file tree.

    Reads ``corpus_root/*/*/*/*.xml`` once, classifies and parses every file,
    and checkpoints the narrow result (no file bodies) in the session's
    shared folder. From that it writes the distinct metrics rows to
    ``output`` as Parquet (replacing it, at most 5000 files) and the census
    row to ``census``. Returns both as read back.
    """
    shared_folder(spark)
    scanned = read_xml_corpus(spark, corpus_root)
    parsed = ocr.parse_pages(scanned).drop("settings", "values").checkpoint()
    write_metrics(ocr.distinct_metrics(ocr.metric_rows(parsed.where("valid"))), output)
    ocr.report_of_parsed(parsed).write.mode("overwrite").parquet(census)
    return spark.read.parquet(output), spark.read.parquet(census)


def metrics_location(spark: SparkSession, name: str) -> str:
    """Where the registered writers keep their output: inside the warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/folio_{name}"


def metrics_parquet_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus metrics as Parquet, replacing earlier output; read back."""
    target = metrics_location(spark, "metrics")
    write_metrics(ocr_metrics(spark, tables), target)
    return spark.read.parquet(target)


def metrics_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the corpus metrics as the analyst's headed CSV; read back."""
    target = metrics_location(spark, "metrics_csv")
    write_metrics_csv(ocr_metrics(spark, tables), target)
    return read_metrics_csv(spark, target)


def ocr_issue_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per newspaper issue: files, ALTO pages, pages with metrics, accuracy."""
    return ocr.issue_coverage(page_files(spark, tables))


def newspaper_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Turn every current ALTO page into plain text and store it, replacing earlier output; read back."""
    target = metrics_location(spark, "newspaper_text")
    write_pages(newspapers.page_texts(page_files(spark, tables)), target)
    return spark.read.parquet(target)


def mets_page_check(spark: SparkSession, tables: str) -> DataFrame:
    """The pages that each issue's METS file lists against those delivered."""
    return newspapers.listed_pages(page_files(spark, tables))


def page_accuracy_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """The accuracy of every ALTO page as estimated without its own evaluation."""
    return estimate_accuracy(page_files(spark, tables))


def ocr_word_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Misread forms of frequent words in the text of all current pages."""
    return word_variants(word_counts(newspapers.page_texts(page_files(spark, tables))))
