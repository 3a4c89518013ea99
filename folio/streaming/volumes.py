"""Continuous ingest of volume files as they land in storage.

Arriving files (``path``, ``content``) are matched to the static catalogue by
the same prefix equi-join as the batch ingest, then decoded and appended to a
Parquet sink of volume records. A stream-static join keeps no state; the file
sink and the checkpoint make the output exactly-once across restarts. A
matched file that is not valid JSON fails the query; unmatched files are
never decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from folio.operators import books


def volume_record_stream(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Volume records of a streaming frame of volume files."""
    matched = books.match_volumes(catalog, books.volume_contents(files))
    return books.stored_volumes(books.volume_records(matched))


def start_volume_stream(
    catalog: DataFrame, files: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending the records of arriving volume files to ``sink``."""
    writer = (
        volume_record_stream(catalog, files)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
