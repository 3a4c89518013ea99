"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits: each is the majority vote of that bit over the
hashes of a text's word runs, so texts that share most runs get fingerprints
that share most bits. Fingerprints with at most d different bits agree in
one of any d + 1 blocks of bits. They are bucketed by these blocks, and
buckets that are too large are divided again by the bits not used so far.

A bucket is searched with a hierarchical index: fingerprints are sorted by
Gray rank, where neighbours differ in few bits, and packed into groups of
groups. What all members of a group have in common stands at the group alone.
A search adds up differences on its way down and leaves a whole group out once
there are too many, or once the group is known to hang together with the
fingerprint searched for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.graphs import connected
from folio.session import shared_folder
from folio.sources.tables import read_table

_SEED = 42
_FAN_BITS = 4  # a group has up to 16 members
_PAIRS = 1 << 20  # fingerprints and groups that are compared at a time
_BUCKET = 1 << 17  # fingerprints of a bucket before it is divided


def fingerprint(text: bytes | None, size: int = 5) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 without words.

    Words are divided by ASCII white space, A-Z counts as a-z. Runs of ``size``
    words, joined by spaces, are hashed with XXH64, repeats included; a text of
    fewer words is a single run.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(size, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size] + 1])
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 14):
        spans = zip(starts[at : at + (1 << 14)].tolist(), ends[size - 1 :][at : at + (1 << 14)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(whole[a:b], _SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The places of 64-bit values in the Gray code, where each value differs from the next in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class Level(NamedTuple):
    """Groups of one level, in order. The members of group i are ``first[i]:first[i + 1]`` of the level below."""

    first: np.ndarray
    begin: np.ndarray  # the fingerprints of group i are begin[i]:begin[i + 1]
    pattern: np.ndarray
    shared: np.ndarray  # bits that all members have in common
    own: np.ndarray  # of these, the bits that the group above doesn't share


def build_index(prints: np.ndarray, buckets: np.ndarray) -> list[Level]:
    """Levels of groups, leaves first, up to one group for each bucket.

    ``prints`` are distinct within a bucket and in order of bucket and Gray
    rank; bucket i is ``buckets[i]:buckets[i + 1]``.
    """
    n = len(prints)
    place = np.arange(n) - np.repeat(buckets[:-1], np.diff(buckets))
    begin, every, some = np.arange(n + 1), prints, prints
    levels = [(begin, begin, every, some)]
    while len(begin) > len(buckets):
        place = place >> _FAN_BITS
        new = np.concatenate([[True], place[1:] != place[:-1]])
        new[np.searchsorted(begin, buckets[:-1])] = True
        first = np.flatnonzero(new)
        every, some = np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)
        begin, place, first = np.append(begin[first], n), place[first], np.append(first, len(new))
        levels.append((first, begin, every, some))
    done = []
    above = np.zeros(len(buckets) - 1, np.uint64)
    for first, begin, every, some in reversed(levels):
        shared = ~(every ^ some)
        done.append(Level(first, begin, every & shared, shared, shared & ~above))
        above = np.repeat(shared, np.diff(first))
    return done[::-1]


def _expand(first: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of groups, each with the place of its group in ``group``."""
    sizes = first[group + 1] - first[group]
    of = np.repeat(np.arange(len(group)), sizes)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[group][of]


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after a and b have been linked; a label is the first member's place."""
    while True:
        one, two = label[a], label[b]
        if (one == two).all():
            return label
        root = np.arange(len(label))
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]
        label = root[label]


def link_prints(prints: np.ndarray, buckets: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the place of the first one that it hangs together with.

    Links join fingerprints of one bucket that differ in at most ``distance`` bits.
    """
    levels = build_index(prints, buckets)
    bucket = np.repeat(np.arange(len(buckets) - 1), np.diff(buckets))
    label = np.arange(len(prints))
    low: list[np.ndarray] = []
    high: list[np.ndarray] = []

    def search(k: int, of: np.ndarray, group: np.ndarray, apart: np.ndarray) -> None:
        nonlocal label
        if k == 0:
            label = _merge(label, of, group)
            return
        step = max(1, _PAIRS >> _FAN_BITS)
        below = levels[k - 1]
        for at in range(0, len(of), step):
            piece = slice(at, at + step)
            back, member = _expand(levels[k].first, group[piece])
            who = of[piece][back]
            differ = apart[piece][back] + np.bitwise_count((prints[who] ^ below.pattern[member]) & below.own[member])
            known = (low[k - 1][member] == high[k - 1][member]) & (low[k - 1][member] == label_then[who])
            use = (differ <= distance) & (below.begin[member + 1] - 1 > who) & ~known
            if use.any():
                search(k - 1, who[use], member[use], differ[use])

    at, many = 0, 32
    while at < len(prints) and len(levels) > 1:
        # What hangs together by now isn't compared again, so the first few searches settle a large group of near copies.
        label_then = label
        low, high = [label], [label]
        for level in levels[1:]:
            low.append(np.minimum.reduceat(low[-1], level.first[:-1]))
            high.append(np.maximum.reduceat(high[-1], level.first[:-1]))
        who = np.arange(at, min(at + many, len(prints)))
        search(len(levels) - 1, who, bucket[who], np.zeros(len(who), np.int64))
        at, many = at + many, many * 2
    return label


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches in order of mask and shared bits, cut only between buckets."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        mask, shared = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        edges = np.flatnonzero((mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])) + 1
        if rest and len(batch) and (rest[-1].column(0)[-1].as_py(), rest[-1].column(1)[-1].as_py()) != (mask[0], shared[0]):
            edges = np.append(0, edges)
        if len(edges):
            cut = int(edges[-1])
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = [batch.slice(cut)]
        elif len(batch):
            rest.append(batch)
    if rest:
        yield pa.Table.from_batches(rest)


def _bucket_links(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            mask, shared, prints = (rows.column(i).to_numpy() for i in range(3))
            prints = prints.view(np.uint64)
            new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])]) if len(mask) else np.zeros(0, bool)
            prints = prints[np.lexsort((gray_rank(prints), np.cumsum(new)))]
            label = link_prints(prints, np.append(np.flatnonzero(new), len(new)), distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            columns = [pa.array(prints[p].view(np.int64)) for p in (linked, label[linked])]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b"])

    return run


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _finer(mask: int, parts: int) -> list[int]:
    """The mask with a further part of the free bits each, so that every free bit is in one of them."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[len(free) * i // parts : len(free) * (i + 1) // parts]) for i in range(parts)]


def _buckets(prints: DataFrame, distance: int, most: int) -> DataFrame:
    """Each fingerprint once for every bucket (mask, shared) it lies in.

    Near fingerprints share a bucket. Buckets of over ``most`` fingerprints are
    divided by further bits, which ends at the latest when few bits are free.
    """
    spark = prints.sparkSession
    masks, done = [0], []
    rows = prints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    while True:
        finer = {m: _finer(m, distance + 1) for m in masks}
        masks = sorted({f for fs in finer.values() for f in fs})
        table = spark.createDataFrame([(_signed(m), _signed(f)) for m, fs in finer.items() for f in fs], "mask long, finer long")
        rows = rows.join(F.broadcast(table), "mask").select(
            F.col("finer").alias("mask"), F.col("finer").bitwiseAND(F.col("fingerprint")).alias("shared"), "fingerprint"
        )
        free = 64 - min(m.bit_count() for m in masks)
        large = rows.groupBy("mask", "shared").count().where(F.col("count") > most).select("mask", "shared").checkpoint()
        if 1 << free <= most or large.isEmpty():
            for part in done:
                rows = rows.unionAll(part)
            return rows
        done.append(rows.join(large, ["mask", "shared"], "left_anti"))
        rows = rows.join(large, ["mask", "shared"], "left_semi").select("mask", "fingerprint")


def near_prints(prints: DataFrame, distance: int = 3, most: int = _BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most ``distance`` bits.

    ``prints`` has a column ``fingerprint`` of distinct 64-bit values. Near
    fingerprints needn't be linked directly, but hang together over links.
    """
    shared_folder(prints.sparkSession)
    buckets = _buckets(prints, distance, most).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return buckets.mapInArrow(_bucket_links(distance), "a long, b long")


def simhash_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 5, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most ``distance`` bits, also over others.

    Returns the id, the fingerprint as 16 hexadecimal digits and component_id,
    the smallest id that can be reached. Texts without words, null ones
    included, have the fingerprint zero and are linked like any other.
    Repeated rows give repeated results; null ids are never a component's
    smallest unless it has no other. Other columns of ``docs`` aren't read.
    """
    shared_folder(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    found = (
        docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
        .mapInArrow(read, f"id {kind}, fingerprint long")
        .checkpoint()
    )
    prints = found.groupBy("fingerprint").agg(F.min("id").alias("least"), F.count("*").alias("copies")).checkpoint()
    groups = connected(near_prints(prints.select("fingerprint"), distance))
    linked = prints.join(groups, F.col("fingerprint") == F.col("node")).select("fingerprint", "label", "least")
    smallest = linked.groupBy("label").agg(F.min("least").alias("component"))
    others = prints.where("copies > 1").join(groups, F.col("fingerprint") == F.col("node"), "left_anti")
    components = linked.join(smallest, "label").select("fingerprint", "component").unionAll(others.select("fingerprint", "least"))
    return found.join(components, "fingerprint", "left").select(
        F.col("id").alias(doc_id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "id").alias("component_id"),
    )


def similar_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents whose fingerprints of three-word runs differ in at most three bits."""
    return simhash_groups(read_table(spark, tables, "documents"), size=3, distance=3)
