"""Readers of the collection's raw files: XML page trees, the JSON book
catalogue, volume text files and the analyst's CSV export.

Every reader takes an explicit schema or a fixed layout; nothing is inferred.
File trees are read with the whole-text reader (one row per file), and paths
come from the scan's ``_metadata.file_path``, so listing happens once, on the
cluster, with no driver-side directory walk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.schemas import CATALOG, METRICS_EXPORT

# Folder or file names that the readers skip, as Hadoop's listing does.
_HIDDEN = r"(^|/)[._]"

# How many of a scan's partitions of small files one task reads.
PARTS_PER_TASK = 16


def _absolute(spark: SparkSession, root: str) -> str:
    # The root's absolute path in its file system, without scheme and host:
    # "file:/x" and "file:///x" are the same folder.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getPath().rstrip("/")


def _decoded(uri: Column) -> Column:
    # Scan paths are URL-encoded; '+' is literal in a path, not a space.
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_name(spark: SparkSession, root: str, uri: Column) -> Column:
    """A scanned file's path relative to ``root``, decoded."""
    prefix = F.lit(_absolute(spark, root) + "/")
    path = _decoded(F.regexp_replace(uri, "^[^/]*:(//[^/]*)?", ""))
    return F.when(path.startswith(prefix), F.substring(path, F.length(prefix) + 1, 1 << 30))


def _reading_tasks(files: DataFrame) -> int:
    """How many tasks are to read a scan of small files.

    A scan counts megabytes for opening a file, so a partition has only a few of them.
    """
    parts = files.rdd.getNumPartitions()
    return max(parts // PARTS_PER_TASK, 4 * files.sparkSession.sparkContext.defaultParallelism)


def read_xml_corpus(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """``(file_name, content)``, one row per XML file below ``root``.

    By default only files three folders deep (``root/*/*/*/*.xml``) are read;
    ``recursive`` reads ``*.xml`` at any depth. Names are case-sensitive;
    hidden and zero-byte files are skipped; ``file_name`` is relative to the
    root and ``content`` is the whole file.
    """
    # The whole tree is listed from its root: every path that a pattern matches would be listed in a task of its own.
    # The binary reader gives the same text as the whole-text reader, which sets up a Hadoop job for each file.
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xml")
    name = relative_name(spark, root, F.col("_metadata.file_path"))
    files = reader.load(root)
    out = files.select(name.alias("file_name"), F.col("content").cast("string").alias("content"))
    if not recursive:
        out = out.where(F.size(F.split("file_name", "/")) == 4)
    whole = out.where(~F.col("file_name").rlike(_HIDDEN) & (F.length("content") > 0))
    return whole.coalesce(_reading_tasks(files))


def read_catalog(spark: SparkSession, path: str, schema=CATALOG) -> DataFrame:
    """The book catalogue: one JSON array of book objects, one row per book.

    The schema is explicit (inference would turn map keys into fields) and
    the read fails on a file that is not an array of objects. The JSON reader
    alone would take a single object, an empty file or text after the array,
    so each file is first checked to hold one array and nothing else.
    """
    whole = F.col("value")
    one_value = F.json_array_length(F.concat(F.lit("["), whole, F.lit(",0]"))) == 2
    valid = F.coalesce(one_value & F.json_array_length(whole).isNotNull(), F.lit(False))
    files = spark.read.text(path, wholetext=True)
    if files.where(valid).count() < len(files.inputFiles()):  # an empty file has no row
        raise ValueError(f"the catalogue is not one JSON array: {path}")
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("allowSingleQuotes", False)
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_volume_files(spark: SparkSession, root: str) -> DataFrame:
    """``(folder, file_name, content)`` of every non-empty file at ``root/*/*``.

    Folder names stay text, so ``0050`` is not read as the number 50.
    """
    files = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    rel = relative_name(spark, root, F.col("_metadata.file_path"))
    whole = files.where(F.size(F.split(rel, "/")) == 2).select(
        F.substring_index(rel, "/", 1).alias("folder"),
        F.substring_index(rel, "/", -1).alias("file_name"),
        F.col("value").alias("content"),
    ).where(~F.concat_ws("/", "folder", "file_name").rlike(_HIDDEN) & (F.length("content") > 0))
    return whole.coalesce(_reading_tasks(files))


def read_metrics_csv(spark: SparkSession, path: str, schema=METRICS_EXPORT, line_breaks: bool = False) -> DataFrame:
    """The analyst's headed CSV export of the metrics.

    The blank-named first header field is the index column ``_c0``. Values
    are typed by ``schema``; empty fields are null and ``NaN`` is NaN. A large
    file is read by many tasks. With ``line_breaks`` quoted fields may hold line
    breaks, and each file is read by one task; without it they fail the job.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )
