"""The prefix trie of conversations: what many conversations begin with, once.

A node of depth d is a distinct sequence of d turns that some conversation
begins with. Conversations are sorted by their turns, so that the members of
every node stand together. Neighbours' longest common prefixes (LCPs) then
say where a node ends: the smallest LCP between two conversations is the
length of what they share. A sparse table answers such range minima at once,
and every prefix finds its first and last member by binary search, independent
of all others.

The sorted conversations lie in slices, one for each task. Nodes that go
beyond a slice give one partial row for each slice; sums over these rows are
the whole node's figures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import shared_folder

_SLICE = 1 << 20  # turns in a slice, about
_NO_IDS = hashlib.sha256(b"").hexdigest()
_NODE = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, above long, reused long, ends_sha256 string"
)


def _sequences(turns: DataFrame, conversations: DataFrame | None, order: str) -> DataFrame:
    """One row for each conversation: its turns' digests and their texts' bytes, in order.

    Texts stay behind: a turn is 24 bytes from here on.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct(F.col(order).alias("at"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    rows = rows.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        rows = ids.join(rows, "conv_id", "left")
    return rows.select(
        "conv_id",
        F.coalesce(F.col("turns.digest"), F.array().cast("array<binary>")).alias("digests"),
        F.coalesce(F.col("turns.bytes"), F.array().cast("array<bigint>")).alias("bytes"),
    )


def _common(one: Column, two: Column) -> Column:
    """How many digests two sequences begin with alike."""
    same = F.zip_with(one, two, lambda a, b: a.eqNullSafe(b))
    end = F.array_position(same, F.lit(False))
    return F.when(end > 0, end - 1).otherwise(F.size(same)).cast("long")


def _edges(rows: DataFrame) -> DataFrame:
    """For each slice: the prefix its first conversation shares with the one before, and its last with the next.

    One row for each slice, as ``Beside`` has it, and the slice's first sequence.
    """
    ends = rows.groupBy("slice").agg(F.min("digests").alias("head"), F.max("digests").alias("tail"))
    line = Window.orderBy("slice")
    before = _common(F.lag("tail").over(line), F.col("head"))
    after = _common(F.col("tail"), F.lead("head").over(line))
    return ends.select(
        "slice",
        F.coalesce(before, F.lit(-1)).alias("before"),
        F.coalesce(after, F.lit(-1)).alias("after"),
        F.coalesce(F.lag("tail").over(line) == F.col("head"), F.lit(False)).alias("same_before"),
        F.coalesce(F.lead("head").over(line) == F.col("tail"), F.lit(False)).alias("same_after"),
        "head",
    )


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Minima of all runs of 1, 2, 4, ... values."""
    table = [values]
    while (width := 1 << len(table)) <= len(values):
        half = table[-1]
        table.append(np.minimum(half[: len(values) - width + 1], half[width // 2 :]))
    return table


def range_min(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value from ``first`` to ``last``, both included."""
    width = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), table[0].dtype)
    for k in np.unique(width):
        at = width == k
        out[at] = np.minimum(table[k][first[at]], table[k][last[at] - (1 << int(k)) + 1])
    return out


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last conversation that begin with the first ``depth`` turns of conversation ``at``.

    ``table`` holds the LCPs of neighbours: value i is that of conversations
    i - 1 and i. Both ends are found by binary search over its minima.
    """
    n = len(table[0])
    first, last = at.copy(), at.copy()
    for k in range(len(table) - 1, -1, -1):
        width = 1 << k
        # All LCPs from first - width + 1 to first allow a step to the left.
        able = first - width >= 0
        able[able] = table[k][first[able] - width + 1] >= depth[able]
        first[able] -= width
        able = last + width < n
        able[able] = table[k][last[able] + 1] >= depth[able]
        last[able] += width
    return first, last


def _neighbours(digests: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """LCPs of each conversation and the one before; the first has none."""
    lengths = np.diff(starts)
    both = np.minimum(lengths[1:], lengths[:-1])
    of = np.repeat(np.arange(len(both)), both)
    k = np.arange(len(of)) - np.repeat(np.cumsum(both) - both, both)
    differ = np.flatnonzero((digests[starts[of] + k] != digests[starts[of + 1] + k]).any(axis=1))
    lcp = both.copy()
    pairs, first = np.unique(of[differ], return_index=True)
    lcp[pairs] = k[differ[first]]
    return np.concatenate([[-1], lcp]).astype(np.int64)


def _chain(digests: np.ndarray) -> list[bytes]:
    """A name for every prefix of a sequence, the empty one first."""
    state = hashlib.md5()
    names = [state.digest()]
    for d in digests:
        state.update(d.tobytes())
        names.append(state.digest())
    return names


def _hash_ids(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


class Beside(NamedTuple):
    """What lies next to a slice."""

    before: int  # turns that the first conversation shares with the one before, -1 without one
    after: int  # likewise the last and the next
    same_before: bool  # whether the conversation before equals the first
    same_after: bool


def slice_nodes(ids: np.ndarray, digests: np.ndarray, size: np.ndarray, starts: np.ndarray, beside: Beside) -> pa.Table:
    """The nodes of one slice of sorted conversations, with the figures that this slice adds.

    ``starts`` has the place of every conversation's first turn in ``digests``
    and ``size``. Nodes that go on in other slices have a ``key``, and nodes
    below them name it instead of the parent's smallest member. The hash of
    ending conversations is null where this slice doesn't hold them all.
    """
    n, lengths = len(ids), np.diff(starts)
    lcp = _neighbours(digests, starts)
    table, least = sparse_table(lcp), sparse_table(ids)

    # Candidates: each prefix, at the first conversation that has it.
    fresh = lengths - lcp
    node_of = np.concatenate([[0], np.cumsum(fresh)])
    at = np.repeat(np.arange(n), fresh)
    depth = np.arange(len(at)) - node_of[at] + lcp[at] + 1
    first, last = extents(table, at, depth)

    # The parent is the prefix without its last turn. Earlier conversations may have it too.
    child = depth > 0
    up = np.maximum(depth - 1, 0)
    up_first, up_last = extents(table, at, up)
    parent = node_of[up_first] + up - lcp[up_first] - 1

    shared = lcp.copy()
    shared[0] = beside.before
    begun = depth > shared[first]  # else it began in an earlier slice
    children = np.bincount(parent[child & begun], minlength=len(at))
    leaves = np.concatenate([[0], np.cumsum(np.append(lcp[1:], beside.after) < lengths)])

    # What a conversation has in common with the one before needn't be stored again.
    total = np.concatenate([[0], np.cumsum(size)])
    common = total[starts[:-1] + np.maximum(shared, 0)] - total[starts[:-1]]
    sums = np.concatenate([[0], np.cumsum(common)])
    reused = sums[last + 1] - sums[first] - np.where(begun, common[first], 0)
    above = total[starts[at] + up] - total[starts[at]]

    left = (first == 0) & (depth <= beside.before)
    right = (last == n - 1) & (depth <= beside.after)
    chains = _chain(digests[: lengths[0]]), _chain(digests[starts[n - 1] :])
    keys: list[bytes | None] = [None] * len(at)
    for i in np.flatnonzero(left | right).tolist():
        keys[i] = chains[0 if left[i] else 1][depth[i]]
    parent_keys = [keys[p] if c else None for p, c in zip(parent.tolist(), child.tolist())]
    unknown = np.array([k is not None for k in parent_keys], bool) | ~child

    # Conversations that end at a node are equal, so they stand together.
    ends = [_NO_IDS if k is None else None for k in keys]
    new = np.flatnonzero(lcp < lengths).tolist()
    for a, b in zip(new, [*new[1:], n]):
        if not (a == 0 and beside.same_before or b == n and beside.same_after):
            ends[node_of[a + 1] - 1] = _hash_ids(ids[a:b])
    return pa.table(
        {
            "key": pa.array(keys, pa.binary()),
            "parent_key": pa.array(parent_keys, pa.binary()),
            "conv_id": range_min(least, first, last),
            "depth": depth,
            "parent_conv_id": pa.array(range_min(least, up_first, up_last), mask=unknown),
            "n_convs": last - first + 1,
            "n_children": children,
            "n_leaves": leaves[last + 1] - leaves[first],
            "above": above,
            "reused": reused,
            "ends_sha256": pa.array(ends, pa.string()),
        }
    )


def _read_slice(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    digests, size = (rows[c].combine_chunks() for c in ("digests", "bytes"))
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(size).to_numpy())]).astype(np.int64)
    flat = b"".join(digests.flatten().to_pylist())
    return rows["conv_id"].to_numpy(), np.frombuffer(flat, np.uint64).reshape(-1, 2), size.flatten().to_numpy(), starts


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each key's ids, from rows in order of key and id; no list of ids is kept."""
    key, state = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "hash": [state.hexdigest()]})

    for batch in batches:
        keys = batch.column(0).to_pylist()
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if a == b:
                continue
            if keys[a] != key:
                if key is not None:
                    yield row()
                key, state = keys[a], hashlib.sha256()
            else:
                state.update(b",")
            state.update(",".join(map(str, batch.column(1)[a:b].to_pylist())).encode())
    if key is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, order: str = "turn", slice_turns: int = _SLICE) -> DataFrame:
    """One row for every distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id (an integer), role, text and the column ``order``
    that its turns are in order of (null first, ties by a hash of role and text).
    ``conversations`` may name further ids, those without turns. Null roles
    and texts are empty, rows without an id are left out, and repeated rows
    are turns of their own. An empty table has no nodes. Other columns aren't
    read.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's
    conv_id), n_convs (members), n_children, n_leaves (nodes without children
    in the subtree, itself included), saved_bytes (of texts that the subtree
    stores once instead of once for each member) and ends_sha256 (of the
    comma-joined ascending ids of conversations that end here).

    A slice holds about ``slice_turns`` turns, which bounds a task's memory.
    """
    spark = turns.sparkSession
    shared_folder(spark)
    rows = _sequences(turns, conversations, order).checkpoint()
    size = rows.agg(F.sum(F.size("bytes") + 1)).first()[0] or 0
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // slice_turns))
    ordered = (
        rows.repartitionByRange(slices, "digests", "conv_id")
        .sortWithinPartitions("digests", "conv_id")
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    edges = _edges(ordered).checkpoint()
    beside = {r[0]: Beside(*r[1:]) for r in edges.drop("head").collect()}  # one row for each slice

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if held:
            table = pa.Table.from_batches(held)
            yield from slice_nodes(*_read_slice(table), beside[table["slice"][0].as_py()]).to_batches(1 << 16)

    nodes = ordered.mapInArrow(read, _NODE).checkpoint()

    # Equal conversations in more than one slice: few sequences, perhaps of very many conversations.
    cut = edges.where("same_before").select(F.col("head").alias("digests")).distinct()
    key = F.unhex(F.md5(F.aggregate("digests", F.lit(b""), lambda a, d: F.concat(a, d))))
    members = ordered.join(cut.withColumn("key", key), "digests").select("key", "conv_id")
    hashes = members.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_hash_members, "key binary, hash string")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "reused")]
    same = [F.max(c).alias(c) for c in ("parent_key", "depth", "parent_conv_id", "above", "ends_sha256")]
    merged = nodes.where("key is not null").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums, *same)
    merged = merged.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", "hash", F.lit(_NO_IDS))).drop("hash").checkpoint()

    every = nodes.where("key is null").unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = every.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent")).drop("_parent")
    return every.where("parent_key is null").unionByName(below).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("reused") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_bytes"),
        "ends_sha256",
    )
