"""Continuous OCR metrics and corpus census over arriving page files.

The source is any streaming DataFrame of page files (``file_name``,
``content``, ``modified_at``), for example a file source over a landing
folder. Two queries run from it:

* ``start_metrics_stream`` appends each distinct metrics row once to a Parquet
  sink. Rows already emitted are remembered in the query's state store, keyed
  by the row itself, so a file delivered twice, or on both sides of a restart,
  adds nothing. The file sink and the checkpoint make output exactly-once.
* ``start_census_stream`` keeps running counts of delivered files by format.
  Deliveries are deduplicated on ``(file_name, modified_at)`` in state, and
  the small table of counts is rewritten on every micro-batch.

Late rows are not dropped: neither query uses a watermark, since lateness
does not change what a file yields. The state stores grow with the number of
distinct rows and are kept in RocksDB, on disk, partitioned by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.operators import ocr
from folio.schemas import METRICS, REPORT_COLUMNS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PREALLOCATE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, without reserved disk space, unless the session chose otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    # Each partition of the state has a small store of its own, which would reserve megabytes of disk that it never fills.
    if spark.conf.get(PREALLOCATE, None) is None:
        spark.conf.set(PREALLOCATE, "false")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def metrics_rows(pages: DataFrame) -> DataFrame:
    """Distinct metrics rows of a (streaming) page-file frame."""
    parsed = ocr.parse_pages(pages).where("valid")
    return ocr.metric_rows(parsed).dropDuplicates(METRICS.names)


def start_metrics_stream(
    pages: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending the metrics rows of arriving files to ``sink``."""
    use_rocksdb_state(pages.sparkSession)
    writer = (
        metrics_rows(pages)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def census_groups(pages: DataFrame) -> DataFrame:
    """Running counts of distinct deliveries by format and settings outcome."""
    files = (
        ocr.parse_pages(pages)
        .select("file_name", "modified_at", "format", "has_settings", "reason")
        .dropDuplicates(["file_name", "modified_at"])
    )
    return files.groupBy("format", "has_settings", F.col("reason").isNotNull().alias("malformed")).agg(
        F.count("*").alias("files")
    )


def start_census_stream(
    pages: DataFrame, counts: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the census counts of arriving files at ``counts``.

    Each micro-batch replaces the counts table with the complete current
    counts, so a re-run batch writes the same table again.
    """
    use_rocksdb_state(pages.sparkSession)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(counts)

    writer = (
        census_groups(pages)
        .writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def census_report(spark: SparkSession, counts: str, metrics_sink: str) -> DataFrame:
    """The one-row corpus census from the streams' counts and metrics sink."""
    groups = spark.read.parquet(counts)
    fmt = F.col("format")
    files = F.col("files")
    census = groups.groupBy(F.lit(1).alias("_one")).agg(
        F.coalesce(F.sum(files), F.lit(0)).alias("total_files"),
        F.coalesce(F.sum(F.when(fmt == ocr.ALTO, files)), F.lit(0)).alias("alto_files"),
        F.coalesce(F.sum(F.when(fmt == ocr.METS, files)), F.lit(0)).alias("mets_files"),
        F.coalesce(F.sum(F.when(fmt == ocr.BL_NEWSPAPER, files)), F.lit(0)).alias("bl_newspaper_files"),
        F.coalesce(F.sum(F.when(fmt == ocr.OTHER, files)), F.lit(0)).alias("other_files"),
        F.coalesce(F.sum(F.when((fmt == ocr.ALTO) & ~F.col("has_settings"), files)), F.lit(0)).alias(
            "alto_without_settings"
        ),
        F.coalesce(F.sum(F.when(F.col("malformed"), files)), F.lit(0)).alias("malformed_files"),
    )
    records = (
        spark.read.schema(METRICS)
        .parquet(metrics_sink)
        .groupBy(F.lit(1).alias("_one"))
        .agg(F.count("*").alias("output_records"))
    )
    # Both sides have exactly one row (or none when nothing has arrived yet).
    report = census.join(records, "_one", "full").select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in REPORT_COLUMNS]
    )
    return report
