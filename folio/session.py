"""Session settings and shared folders for folio jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every folio job relies on. Adaptive execution coalesces small
# shuffle partitions and splits skewed ones at run time; UTC keeps timestamps
# comparable across machines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Many small XML files: charge each file open as 1 MB so that a read
    # partition packs many files instead of one task per file.
    "spark.sql.files.openCostInBytes": str(1 << 20),
}


def build_session(
    master: str | None = None,
    app_name: str = "folio",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with folio's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged data.

    It is the session's ``spark.checkpoint.dir``. When the session names
    none, a session on one machine uses the folder ``_checkpoints`` of its
    warehouse; on a cluster that may be a folder that other machines don't see,
    so the setting is required there.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if not folder:
            if not sc.master.startswith("local"):
                raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
            folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself, in whatever store it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
