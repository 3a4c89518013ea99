"""Web archives (WARC) compressed with Zstandard and a shared dictionary.

An archive begins with a skippable frame that holds the dictionary. Each
record is then one Zstandard frame of its own, so a reader can start at any
record. Archives are written and read through Spark's own sinks and sources,
so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import remove_folder, shared_folder
from folio.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
PADDING_FRAME = 0x184D2A50
_RECORD_FRAME = 0xFD2FB528

# The text sink ends every row with a line feed. This header makes it the content of a frame that readers skip.
_BEFORE_LINE_FEED = struct.pack("<II", PADDING_FRAME, 1)


def _record(kind: str, page: str, url: str, date: str, size: int, digest: str, payload: bytes, refers: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers}>")
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _dictionary(pages: DataFrame, html: str, sample: int, size: int) -> bytes:
    """A dictionary trained on at most ``sample`` pages of moderate length."""
    fair = pages.where(F.octet_length(html).between(1, 1 << 17)).select(
        F.encode(html, "UTF-8").alias("html"), F.xxhash64(html).alias("draw")
    )
    # The draw is made on hashes alone, so that tasks don't send pages that lose it.
    drawn = [r["draw"] for r in fair.select("draw").distinct().orderBy("draw").limit(sample).collect()]
    samples = sorted({bytes(r["html"]) for r in fair.where(F.col("draw").isin(drawn)).distinct().collect()})
    blank = _record("response", "0", "https://", "2000-01-01T00:00:00Z", 0, "", b"", None)
    if len(samples) < 50:  # too few to train on: their text itself serves
        return (b"".join(samples) + blank)[-size:]
    return zstandard.train_dictionary(size, [blank + s for s in samples]).as_bytes()


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "2000-01-01T00:00:00Z",
    min_revisit: int = 0,
    sample: int = 200,
    dictionary_size: int = 1 << 16,
) -> None:
    """Write a record for every page into new archives in ``folder``.

    Among pages with equal payloads of at least ``min_revisit`` bytes, that
    with the smallest id becomes a response; the others are revisits that
    refer to it and hold no payload. A null page counts as empty, a null id as
    larger than any other. Rows that repeat an id and its payload are written
    alike. Each partition makes one archive; payloads are compressed before
    they are moved.
    """
    digests = pages.select(F.col(page_id).alias("id"), F.coalesce(F.encode(html, "UTF-8"), F.lit(b"")).alias("payload"))
    digests = digests.where(F.octet_length("payload") >= min_revisit).select("id", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"))
    revisits = (
        digests.join(first, "digest")
        .where("first is not null and not id <=> first")
        .select(F.col("id").alias("revisit"), F.col("digest").alias("of"), F.col("first").cast("string").alias("first"))
        .distinct()
    )
    dictionary = _dictionary(pages, html, sample, dictionary_size)

    def compressor() -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True)

    def respond(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = compressor()
        for batch in batches:
            name, target, payloads = (batch.column(k).to_pylist() for k in (1, 2, 3))
            digest = [hashlib.sha1(p) for p in payloads]
            frames = [
                zstd.compress(_record("response", quote(n or ""), u or "", date, len(p), _base32(d), p, None))
                for n, u, p, d in zip(name, target, payloads, digest)
            ]
            columns = [*(batch.column(k) for k in (0, 1, 2)), pa.array([d.hexdigest() for d in digest])]
            columns += [pa.array([len(p) for p in payloads], pa.int64()), pa.array(frames, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "name", "url", "digest", "size", "frame"])

    kind = pages.select(page_id).schema[0].dataType.simpleString()
    responses = pages.select(
        F.col(page_id).alias("id"),
        F.col(page_id).cast("string").alias("name"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.encode(html, "UTF-8"), F.lit(b"")).alias("payload"),
    ).mapInArrow(respond, f"id {kind}, name string, url string, digest string, size long, frame binary")
    records = responses.join(revisits, F.col("id").eqNullSafe(F.col("revisit")) & (F.col("digest") == F.col("of")), "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd, begun = compressor(), False
        for batch in batches:
            rows = [] if begun else [struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary + _BEFORE_LINE_FEED]
            begun = True
            for name, target, digest, size, frame, refers in zip(*(c.to_pylist() for c in batch.columns)):
                if refers is not None:
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    frame = zstd.compress(
                        _record("revisit", quote(name or ""), target or "", date, size, digest, b"", quote(refers))
                    )
                rows.append(frame + _BEFORE_LINE_FEED)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])

    frame = F.when(F.col("first").isNull(), F.col("frame")).alias("frame")
    rows = records.select("name", "url", "digest", "size", frame, "first").mapInArrow(archive, "value binary")
    rows.select(F.col("value").cast("string")).write.mode("error").text(folder)


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def frames(data: memoryview) -> Iterator[tuple[int, int, int]]:
    """The frames of an archive: (magic number, start, end). Truncated ones raise ValueError."""
    at = 0
    while at < len(data):
        if at + 8 > len(data):
            raise ValueError(f"truncated frame at byte {at}")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == PADDING_FRAME:
            end = at + 8 + size
        elif magic == _RECORD_FRAME:
            end = at + zstandard.frame_header_size(data[at : at + 18])
            last = False
            while not last:
                if end + 3 > len(data):
                    raise ValueError(f"truncated frame at byte {at}")
                header = int.from_bytes(data[end : end + 3], "little")
                last, block, size = bool(header & 1), header >> 1 & 3, header >> 3
                end += 3 + (1 if block == 1 else size)  # a block of one repeated byte holds that byte only
            end += 4 * (data[at + 4] >> 2 & 1)  # checksum
        else:
            raise ValueError(f"no frame at byte {at}")
        if end > len(data):
            raise ValueError(f"truncated frame at byte {at}")
        yield magic, at, end
        at = end


def _headers(block: bytes, first: bytes) -> tuple[dict[str, str], bytes]:
    head, found, rest = block.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not found or not lines[0].startswith(first):
        raise ValueError(f"no {first.decode()} header")
    pairs = [line.partition(b":") for line in lines[1:]]
    return {k.decode().strip().lower(): v.decode().strip() for k, _, v in pairs}, rest


def parse_record(record: bytes) -> dict:
    """A record's fields, after its headers, lengths and digest have been checked."""
    head, rest = _headers(record, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - head.keys()
    if missing:
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(head["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record of {len(rest) - 4} bytes, not {length}")
    http, payload = _headers(rest[:length], b"HTTP/")
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    size = int(http.get("content-length", len(payload)))
    revisit = head["warc-type"] == "revisit"
    if not revisit and (size != len(payload) or digest not in ("", _base32(hashlib.sha1(payload)))):
        raise ValueError("payload differs from its length or digest")

    def name(urn: str) -> str | None:
        return unquote(urn.removeprefix("<urn:page:").removesuffix(">")) or None

    return {
        "page_id": name(head["warc-record-id"]),
        "url": head.get("warc-target-uri"),
        "record_type": head["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": name(head["warc-refers-to"]) if revisit else None,
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``.

    Returns page_id and refers_to as text, url, record_type, payload_bytes and
    payload_digest (both of the full payload, also for revisits), and the
    payload if asked for. A damaged archive fails the job with its path.
    """
    fields = [("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64())]
    fields += [("payload_digest", pa.string()), ("refers_to", pa.string())] + [("payload", pa.binary())] * payloads
    schema = pa.schema(fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                data, zstd, rows = memoryview(content.as_buffer()), zstandard.ZstdDecompressor(), []
                try:
                    for magic, start, end in frames(data):
                        if magic == DICTIONARY_FRAME and start == 0:
                            held = bytes(data[8:end])
                            if held[:4] == struct.pack("<I", _RECORD_FRAME):
                                held = zstd.decompressobj().decompress(held)
                            zstd = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
                        elif magic == _RECORD_FRAME:
                            rows.append(parse_record(zstd.decompressobj().decompress(data[start:end])))
                            if len(rows) == 500:
                                yield pa.RecordBatch.from_pylist(rows, schema)
                                rows = []
                except (ValueError, zstandard.ZstdError) as e:
                    raise ValueError(f"{path}: {e}") from e
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, ", ".join(f"{n} {types[t]}" for n, t in fields))


def page_archive_records(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records.

    The archives lie in the session's shared folder and are deleted once the
    list is complete.
    """
    pages = read_table(spark, tables, "pages")
    kind = pages.schema["page_id"].dataType
    folder = f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    records = read_archives(spark, folder, payloads=False).select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "url",
    ).checkpoint()
    remove_folder(spark, folder)
    return records
