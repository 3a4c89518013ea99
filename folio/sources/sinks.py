"""Writers: Parquet metrics, the CSV export, and the bucketed book store."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.schemas import METRICS
from folio.session import shared_folder

MAX_FILES = 5000


def write_metrics(metrics: DataFrame, path: str, max_files: int = MAX_FILES) -> None:
    """Replace the Parquet dataset at ``path`` with ``metrics``.

    Each write task produces one file, so coalescing to ``max_files`` tasks
    caps the file count without another shuffle; a frame with fewer
    partitions is written as it is. Readers never see half-written files:
    the committer moves them into place when the job ends, and overwrite mode
    replaces, never appends, on a rerun.
    """
    typed = metrics.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRICS.fields])
    typed.coalesce(max_files).write.mode("overwrite").parquet(path)


def write_pages(pages: DataFrame, path: str, max_files: int = MAX_FILES) -> None:
    """Replace the Parquet dataset of pages or their parts at ``path``, in at most ``max_files`` files."""
    pages.coalesce(max_files).write.mode("overwrite").parquet(path)


def with_row_index(df: DataFrame, name: str = "_c0") -> DataFrame:
    """Adds a distinct index ``0 .. n-1`` to every row, without one big task.

    Each partition numbers its rows locally; a table of one row per partition
    holds the offsets. ``df`` must give the same partitions every time it is
    evaluated: checkpoint it first if it comes from a shuffle.
    """
    local_bits = (1 << 33) - 1
    numbered = df.select(
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(local_bits))).alias("_local"),
        "*",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count("*").alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local")).cast("bigint").alias(name), *df.columns
    )


def write_metrics_csv(metrics: DataFrame, path: str) -> None:
    """Write metrics as a headed CSV with a leading unnamed index column.

    The header's first field is empty; the index runs from 0 to n - 1.
    Nulls are empty fields, NaN is ``NaN``, and fields holding a comma or a
    quote are quoted with inner quotes doubled. Accuracy is written as a
    double rounded to one decimal.
    """
    shared_folder(metrics.sparkSession)
    staged = metrics.select(
        *[
            F.round(F.col(c).cast("double"), 1).alias(c) if c == "predicted_word_accuracy" else F.col(c)
            for c in METRICS.names
        ]
    ).checkpoint()
    indexed = with_row_index(staged, "_c0").withColumnRenamed("_c0", "")
    (
        indexed.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _save_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    # Dealt by bucket first, a bucket is one file, or several if it is too large for one task.
    (
        df.withColumn("_bucket", F.pmod(F.hash(key), F.lit(buckets)))
        .hint("rebalance", "_bucket")
        .drop("_bucket")
        .write.mode("error")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )


def _layout(spark: SparkSession, table: str) -> tuple:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return spark.table(table).schema, [r.data_type for r in described if r.col_name in ("Num Buckets", "Bucket Columns", "Sort Columns")]


def _point_to(spark: SparkSession, table: str, loaded: str, path: str) -> None:
    """Let the name ``table`` stand for the rows that were loaded as ``loaded``."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {loaded} RENAME TO {table}")
    elif _layout(spark, table) == _layout(spark, loaded):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")  # in one step: the table is there at any time
        spark.catalog.refreshTable(table)
        spark.sql(f"DROP TABLE {loaded}")
    else:  # columns or buckets have changed, so the table has to be made anew
        spark.sql(f"DROP TABLE {table}")
        spark.sql(f"ALTER TABLE {loaded} RENAME TO {table}")


def replace_tables(tables: dict[str, DataFrame], store: str, key: str, buckets: int = 64) -> None:
    """Replace stored tables, given by name, with one load each.

    Loads go to a new folder below ``store``. Only when all are complete do
    the tables' names point to them, in the order given, so a broken input
    changes nothing, and readers that began on an earlier load finish on its
    files. Delete those once no reader needs them. If the job stops while
    names change, the remaining tables keep their earlier rows. Only a load
    with other columns or buckets leaves its table missing for a moment.
    """
    spark = next(iter(tables.values())).sparkSession
    load = f"load_{uuid.uuid4().hex}"
    paths = {name: f"{store.rstrip('/')}/{load}/{name.split('.')[-1]}" for name in tables}
    for database in {name.split(".")[0] for name in tables if "." in name}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    try:
        for name, rows in tables.items():
            _save_bucketed(rows, f"{name}_{load}", paths[name], key, buckets)
    except Exception:
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS {name}_{load}")
        raise
    for name in tables:
        _point_to(spark, name, f"{name}_{load}", paths[name])


def replace_table(rows: DataFrame, table: str, store: str, key: str, buckets: int = 64) -> None:
    """Replace one stored table, as ``replace_tables`` does."""
    replace_tables({table: rows}, store, key, buckets)


def write_library(
    books: DataFrame,
    volumes: DataFrame,
    store: str,
    database: str = "library",
    buckets: int = 64,
) -> None:
    """Replace the ``metadata`` and ``volumes`` tables of a book store, volumes first.

    Both tables are bucketed and sorted by ``identifier``, so a lookup reads
    only the buckets of its keys and the two tables join without a shuffle.
    """
    replace_tables({f"{database}.volumes": volumes, f"{database}.metadata": books}, store, "identifier", buckets)


def lookup(spark: SparkSession, table: str, keys: Iterable[str] | DataFrame, column: str = "identifier") -> DataFrame:
    """Rows of a bucketed store table whose ``column`` is one of ``keys``.

    A literal ``isin`` lets the scan prune to the buckets of those keys; the
    session's automatic choice of bucketed scans is turned off so that a
    filter-only query keeps that pruning. Matching is exact and case-sensitive.
    Too many keys for a list may come as a table, whose first column holds
    them: it is joined by bucket, and the store isn't shuffled.
    """
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
        return spark.table(table).join(wanted, column, "left_semi")
    return spark.table(table).where(F.col(column).isin(sorted(set(keys))))
