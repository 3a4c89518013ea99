"""Stored tables that keep the newest version of each key.

Rows lie in parts, by a hash of their key. A merge writes only the parts that
it changes, each to a new folder, and then a new list of the folders that
count. A list is complete with its last file, the one that marks Spark's
writes as done. Readers go by the latest complete list, so a merge takes effect
in one step, and one that stops or fails at any point changes nothing. Folders
that no list names any more are left to readers that began earlier; delete
them once there are none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.session import remove_folder

PARTS = 64


def _latest_list(spark: SparkSession, table: str) -> int:
    """The number of the latest complete list; 0 before the first merge."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/lists/*/_SUCCESS")
    done = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return max((int(s.getPath().getParent().getName()) for s in done or []), default=0)


def _folders(spark: SparkSession, table: str, number: int) -> dict[int, str]:
    """The folder of each part, '' for one that has never had rows."""
    return dict(spark.read.parquet(f"{table}/lists/{number}").collect()) if number else {}


def _read(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    folders = [f for f in folders if f]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_newest(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of a stored table; none before the first merge."""
    return _read(spark, list(_folders(spark, table, _latest_list(spark, table)).values()), schema)


def merge_newest(
    rows: DataFrame,
    table: str,
    schema: StructType,
    *,
    key: str,
    version: str = "modified_at",
    prepare: Callable[[DataFrame], DataFrame] = lambda fresh: fresh,
    parts: int = PARTS,
) -> DataFrame:
    """Merge ``rows`` into the table at ``table`` and return the table.

    The row with the greatest ``version`` of each key counts, in whatever order
    rows come; of equal versions the stored one stays. ``prepare`` turns new
    rows, and only those that are newer than the stored ones, into rows of
    ``schema``, one for each key; if it fails, the table stays as it was.
    Rows without key or version are left out. Merging the same rows again
    changes nothing. ``parts`` holds for the first merge; it should grow with
    the table, as a part is rewritten whole. Merges of one table must not run
    at the same time: the later one then fails and may be tried again.
    """
    spark = rows.sparkSession
    number = _latest_list(spark, table)
    folders = _folders(spark, table, number)
    parts = len(folders) or parts

    newest = Window.partitionBy(key).orderBy(F.col(version).desc())
    given = rows.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    given = given.withColumn("_age", F.row_number().over(newest)).where("_age = 1").drop("_age")
    stored = _read(spark, list(folders.values()), schema).select(key, F.col(version).alias("_stored"))
    fresh = given.join(stored, key, "left").where(F.col("_stored").isNull() | (F.col(version) > F.col("_stored"))).drop("_stored")

    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    incoming = f"{table}/incoming-{uuid.uuid4().hex}"
    try:
        prepare(fresh).select(*schema.names).withColumn("_part", part).write.parquet(incoming)
        added = spark.read.parquet(incoming)
        changed = [r[0] for r in added.select("_part").distinct().collect()]  # at most the number of parts
        if not changed and number:
            return read_newest(spark, table, schema)
        old = _read(spark, [folders.get(p, "") for p in changed], schema).withColumn("_part", part)
        merged = old.join(added.select(key), key, "left_anti").select(*added.columns).unionByName(added)
        target = f"{table}/rows-{uuid.uuid4().hex}"
        merged.repartition(parts, "_part").write.partitionBy("_part").parquet(target)
    finally:
        remove_folder(spark, incoming)
    folders = {p: folders.get(p, "") for p in range(parts)} | {p: f"{target}/_part={p}" for p in changed}
    spark.createDataFrame(list(folders.items()), "part int, folder string").coalesce(1).write.parquet(f"{table}/lists/{number + 1}")
    return read_newest(spark, table, schema)
