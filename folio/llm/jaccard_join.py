"""Joining documents whose sets of word n-grams (shingles) are nearly equal.

Two sets can reach a Jaccard similarity of t only if they share one of their
few first shingles, in any order common to all sets. Putting the frequent
shingles last makes such meetings rare. Sets that meet at a shingle form a
tile, cut into bands by size wherever the next size is out of reach. Inside a
tile hashed bitmaps are compared: each bit that only one set has is a shingle
the other lacks, so bit counts bound the overlap from above. Pairs that pass
are decided by intersecting the sorted shingles. No link is lost, and sets
known to hang together already aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folio.llm.words import NOT_SPACE, mix, split_words, text_runs, windows
from folio.operators.graphs import connected
from folio.session import shared_folder
from folio.sources.tables import read_table

_BITS = 1024  # of a set's bitmap
_BLOCK = 1024  # sets of a tile that are compared with each other in one task
_BLOCK_SHINGLES = 1 << 22  # that these sets hold, about
_FREQUENT = 3_000_000  # shingles that are told apart by frequency
_FILTER_WORDS = 1 << 17  # of 64 bits, to recognise sets that met another


# A shingle's hash has 52 bits, so that its text's place in a run (below RUN_TEXTS) fits before it: one plain sort does.
_PLACE, _CUT, _MASK = np.uint64(52), np.uint64(12), np.uint64((1 << 52) - 1)


class Shingles(NamedTuple):
    """Distinct shingles of a run of texts, in order of text and 52-bit hash."""

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray  # the shingles of text i are first[i]:first[i + 1]
    sets: np.ndarray  # a 64-bit hash of each text's set; 0 for an empty one


def shingle_runs(column: pa.Array, size: int) -> Iterator[tuple[int, Shingles]]:
    """Runs of texts as sets of shingles: (first row, shingles)."""
    for row, data, offsets in text_runs(column):
        words = split_words(data, offsets, NOT_SPACE)
        hashes, at = windows(words, size)
        text = np.searchsorted(words.first, at, "right") - 1
        number = np.diff(words.first)
        for n in range(1, size):  # a shorter text is a single shingle
            if (number == n).any():
                whole, at = windows(words, n)
                of = np.searchsorted(words.first, at, "right") - 1
                short = number[of] == n
                hashes = np.concatenate([hashes, mix(whole[short] + np.uint64(n))])
                text = np.concatenate([text, of[short]])
        keys = np.sort(text.astype(np.uint64) << _PLACE | hashes >> _CUT)
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        hashes, text = keys & _MASK, (keys >> _PLACE).astype(np.int64)
        first = np.searchsorted(text, np.arange(len(number) + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
        sets = mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
        yield row, Shingles(hashes, text, first, np.where(np.diff(first) > 0, sets, np.uint64(0)))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def frequent_shingles(docs: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts, sorted, and a rank that grows with frequency.

    Every batch counts its shingles and reports those that two of its texts
    share. The ranks only order the shingles: they cost or save time, but
    never change a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [s.hashes for _, s in shingle_runs(batch.column(0), size)]
            if parts:
                found = np.sort(np.concatenate(parts))
                edges = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1], [True]]))
                often = np.diff(edges) > 1
                yield pa.RecordBatch.from_arrays(
                    [_signed(found[edges[:-1]][often]), pa.array(np.diff(edges)[often])], ["shingle", "n"]
                )

    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    ranked = counts.select("shingle", F.least(F.floor(F.log2("n") * 3), F.lit(126)).cast("int").alias("rank")).checkpoint()
    # Whole ranks from the top, as far as the bound reaches.
    least, room = 1 << 30, _FREQUENT
    for r in sorted(ranked.groupBy("rank").count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            break
        least = r["rank"]
    rows = ranked.where(F.col("rank") >= least).toArrow()
    shingles = rows.column(0).to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows.column(1).to_numpy()[order].astype(np.int8)


def _first_shingles(docs: DataFrame, text: str, size: int, p: int, q: int) -> DataFrame:
    """For every set its first shingles, its size and the largest partner that each still allows."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, size))  # at most _FREQUENT

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ranks = frequent.value
        for batch in batches:
            for _, s in shingle_runs(batch.column(0), size):
                n = np.diff(s.first)
                rank = np.zeros(len(s.hashes), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, s.hashes), len(common) - 1)
                    rank = np.where(common[at] == s.hashes, ranks[at].astype(np.int64) + 1, 0)
                once = np.zeros(len(n), bool)
                once[np.unique(s.sets, return_index=True)[1]] = True
                # Rank and 45 bits of the hash name a shingle here; should two share a name, their sets merely meet in vain.
                names = np.sort(s.text.astype(np.uint64) << _PLACE | rank.astype(np.uint64) << np.uint64(45) | s.hashes >> np.uint64(7))
                place = np.arange(len(names)) - s.first[s.text]
                own = n[s.text]
                use = (place <= own - (p * own + q - 1) // q) & once[s.text]
                own, place = own[use], place[use]
                columns = [_signed(names[use] & _MASK), _signed(s.sets[s.text[use]]), pa.array(own)]
                columns.append(pa.array((own - place) * (p + q) // p - own))
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "set", "n", "reach"])

    return docs.select(text).mapInArrow(pick, "shingle long, set long, n long, reach long")


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of hashed bits for every set: bit h modulo _BITS for each shingle h."""
    bits = np.zeros((len(sets), _BITS), bool)
    bits[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets) & np.uint64(_BITS - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _able(one: np.ndarray, two: np.ndarray, n: np.ndarray, m: np.ndarray, p: int, q: int) -> np.ndarray:
    """By how much the greatest overlap that the bits of sets of n and m shingles allow exceeds the least needed.

    Bits that only one of two sets has are shingles that the other lacks.
    """
    most = np.minimum(
        n - np.bitwise_count(one & ~two).sum(axis=-1, dtype=np.int64), m - np.bitwise_count(two & ~one).sum(axis=-1, dtype=np.int64)
    )
    return most * (p + q) - p * (n + m)


def _linked(one: np.ndarray, two: np.ndarray, p: int, q: int) -> bool:
    """Whether q times the intersection is at least p times the union."""
    both = len(np.intersect1d(one, two, assume_unique=True))
    return both * (p + q) >= p * (len(one) + len(two))


def link_sets(sets: list[np.ndarray], bits: np.ndarray, p: int, q: int, side: np.ndarray | None = None) -> np.ndarray:
    """For each sorted set the place of the first one that it hangs together with.

    With ``side`` only sets of different sides are compared.
    """
    n = np.array([len(s) for s in sets])
    root = np.arange(len(sets))
    for i in range(len(sets) - 1):
        other = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        if side is not None:
            other = other[side[other] != side[i]]
        spare = _able(bits[i], bits[other], n[i], n[other], p, q)
        able = spare >= 0
        for j in other[able][np.argsort(-spare[able], kind="stable")].tolist():
            if root[j] != root[i] and _linked(sets[i], sets[j], p, q):
                low, high = sorted((root[i], root[j]))
                root[root == high] = low
    return root


class Tiles(NamedTuple):
    """Whole tiles: the rows of tile i are ``edges[i]:edges[i + 1]``."""

    rows: pa.Table
    edges: np.ndarray
    held: list[np.ndarray]
    crossed: np.ndarray  # whether only sets of different blocks are compared

    def side(self, i: int) -> np.ndarray | None:
        return self.rows["block"].to_numpy()[self.edges[i] : self.edges[i + 1]] if self.crossed[i] else None


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tiles]:
    """Tiles from batches whose rows are in order of tile, one and two."""
    keys = ("tile", "one", "two")

    def cut(rows: pa.Table) -> Tiles:
        tile, one, two = (rows[c].to_numpy() for c in keys)
        new = (tile[1:] != tile[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(rows)]])
        held = [np.frombuffer(h.as_buffer(), np.uint64) for h in rows["held"]]
        return Tiles(rows, edges, held, (one != two)[edges[:-1]])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        last = np.all([rows[c].to_numpy() == rows[c][-1].as_py() for c in keys], axis=0)
        whole = len(rows) - int(last.sum())  # the last tile may go on in the next batch
        if whole:
            yield cut(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None:
        yield cut(rest)


def _promising(tiles: Tiles, p: int, q: int) -> pa.Table:
    """The rows whose bitmap (after the set's size) allows a link within their tile."""
    held = np.stack(tiles.held)
    n, bits = held[:, 0].astype(np.int64), held[:, 1:]
    keep = np.zeros(len(n), bool)
    pairs = tiles.edges[:-1][np.diff(tiles.edges) == 2]  # most tiles hold just two sets
    able = pairs[_able(bits[pairs], bits[pairs + 1], n[pairs], n[pairs + 1], p, q) >= 0]
    keep[able] = keep[able + 1] = True
    for k in np.flatnonzero(np.diff(tiles.edges) > 2).tolist():
        a, b = tiles.edges[k], tiles.edges[k + 1]
        side = tiles.side(k)
        for i in range(a, b - 1):
            able = _able(bits[i], bits[i + 1 : b], n[i], n[i + 1 : b], p, q) >= 0
            if side is not None:
                able &= side[i + 1 - a :] != side[i - a]
            keep[i] |= able.any()
            keep[i + 1 : b] |= able
    return tiles.rows.select(["tile", "set", "block", "one", "two"]).filter(pa.array(keep))


def _links(tiles: Tiles, p: int, q: int) -> pa.Table:
    """Links that connect whatever hangs together within each tile."""
    links = []
    for k, (a, b) in enumerate(zip(tiles.edges[:-1].tolist(), tiles.edges[1:].tolist())):
        sets = tiles.held[a:b]
        if b - a == 2:
            links += [(a, a + 1)] * _linked(*sets, p, q)
        elif b - a > 2:
            root = link_sets(sets, bitmaps(sets), p, q, tiles.side(k))
            links += [(a + i, a + r) for i, r in enumerate(root.tolist()) if i != r]
    found, names = np.array(links, np.int64).reshape(-1, 2), tiles.rows["set"].to_numpy()
    return pa.table({"a": names[found[:, 0]], "b": names[found[:, 1]]})


def _contents(docs: DataFrame, text: str, size: int, wanted: DataFrame, full: bool) -> DataFrame:
    """The sets named in ``wanted``: their sorted shingles, or only their sizes and bitmaps.

    A filter of a fixed number of bits keeps most other sets from being moved;
    a join with ``wanted`` drops the rest.
    """
    word = F.pmod("set", F.lit(_FILTER_WORDS)).cast("int")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(set, 58) as int))")
    marks = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    seen = np.zeros(_FILTER_WORDS, np.uint64)
    seen[marks["word"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(seen)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, s in shingle_runs(batch.column(0), size):
                # The filter's words are chosen by the signed value, as above.
                at = s.sets.view(np.int64) % _FILTER_WORDS
                marked = (shared.value[at] >> (s.sets >> np.uint64(58)) & np.uint64(1) > 0) & (s.sets > 0)
                rows = np.flatnonzero(marked)
                rows = rows[np.unique(s.sets[rows], return_index=True)[1]].tolist()
                held = [s.hashes[s.first[k] : s.first[k + 1]] for k in rows]
                if held and not full:
                    held = np.column_stack([np.array([len(h) for h in held], np.uint64), bitmaps(held)])
                yield pa.RecordBatch.from_arrays(
                    [_signed(s.sets[rows]), pa.array([h.tobytes() for h in held], pa.binary())], ["set", "held"]
                )

    return docs.select(text).mapInArrow(read, "set long, held binary").groupBy("set").agg(F.first("held").alias("held"))


def _parts(total: Column, most: int) -> Column:
    return F.ceil(total / most).cast("int")


def _across(tiles: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks (one, two) that hold what is left to compare in large tiles.

    ``groups`` says what hangs together by now. The largest group of a tile
    needn't be compared within itself, only with the other sets of the tile, so a
    tile of near copies costs about a row for each set.
    """
    labelled = tiles.join(groups, F.col("set") == F.col("node"), "left").select("tile", "set", "n", F.coalesce("label", "set").alias("label"))
    sizes = labelled.groupBy("tile", "label").agg(F.count("*").alias("sets"), F.sum("n").alias("n"))
    main = F.max(F.struct("sets", "n", "label"))
    counts = sizes.groupBy("tile").agg(main.alias("main"), F.sum("sets").alias("sets"), F.sum("n").alias("n")).where("sets > main.sets")
    rest_parts = F.greatest(_parts(F.col("sets") - F.col("main.sets"), _BLOCK), _parts(F.col("n") - F.col("main.n"), _BLOCK_SHINGLES))
    main_parts = F.greatest(_parts(F.col("main.sets"), _BLOCK), _parts(F.col("main.n"), _BLOCK_SHINGLES))
    cut = counts.select("tile", F.col("main.label").alias("main"), rest_parts.alias("rest_parts"), main_parts.alias("main_parts"))
    # Blocks of the rest come first. They meet every block, those of the largest group only them.
    apart = F.col("label") != F.col("main")
    place = F.xxhash64("set")
    block = F.when(apart, F.pmod(place, "rest_parts")).otherwise(F.col("rest_parts") + F.pmod(place, "main_parts")).cast("int")
    last = F.when(apart, F.col("rest_parts") + F.col("main_parts")).otherwise(F.col("rest_parts")) - 1
    return (
        labelled.join(cut, "tile")
        .select("tile", "set", block.alias("block"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select("tile", "set", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )


def similar_documents(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``threshold``.

    A document's set holds its distinct runs of ``size`` words (divided by
    ASCII white space, A-Z as a-z), or all its words as one run if there are
    fewer. Returns the id, n_shingles and component_id, the smallest id that
    can be reached over links. Null texts and texts without words are linked
    with nothing, and keep their own id. Repeated rows give repeated results,
    and null ids are never a component's smallest unless it has no other.

    Sets are known by 64-bit hashes: among a billion different ones, two are
    confused with a chance of about three in a hundred.
    """
    share = Fraction(str(threshold))
    p, q = share.numerator, share.denominator
    spark = docs.sparkSession
    shared_folder(spark)
    kind = docs.select(doc_id).schema[0].dataType.simpleString()

    tile = Window.partitionBy("shingle").orderBy("n", "set")
    before = F.max("reach").over(tile.rowsBetween(Window.unboundedPreceding, -1))
    met = (
        _first_shingles(docs, text, size, p, q)
        .withColumn("head", F.when(before.isNull() | (F.col("n") > before), F.struct("set", "n")))
        .withColumn("head", F.last("head", ignorenulls=True).over(tile))
        .where("head.set != set")
        .select(F.col("head.set").alias("tile"), F.col("head.n").alias("least"), "set", "n")
        .distinct()
        .checkpoint()
    )
    met = met.select("tile", "set", "n").unionAll(met.select("tile", F.col("tile").alias("set"), F.col("least").alias("n")).distinct())

    def within(rows: DataFrame, full: bool, judge, schema: str) -> DataFrame:
        held = _contents(docs, text, size, rows, full)
        sorted_ = rows.join(held, "set").repartition("tile", "one", "two").sortWithinPartitions("tile", "one", "two", "set")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tiles in _whole_tiles(batches):
                yield from judge(tiles, p, q).to_batches()

        return sorted_.mapInArrow(run, schema)

    # Bitmaps go to every tile, but whole sets only to those where the bits allow a link.
    def link(blocks: DataFrame) -> DataFrame:
        promising = within(blocks, False, _promising, "tile long, set long, block int, one int, two int").checkpoint()
        return within(promising, True, _links, "a long, b long").checkpoint()

    # A large tile is cut into blocks. Each is compared within itself first.
    parts = F.greatest(_parts(F.count("*"), _BLOCK), _parts(F.sum("n"), _BLOCK_SHINGLES)).alias("parts")
    block = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    blocks = met.join(met.groupBy("tile").agg(parts), "tile").withColumn("block", block).checkpoint()
    groups = connected(link(blocks.select("tile", "set", "block", F.col("block").alias("one"), F.col("block").alias("two"))))
    large = blocks.where("parts > 1").select("tile", "set", "n")
    if not large.isEmpty():
        known = groups.select(F.col("node").alias("a"), F.col("label").alias("b"))
        groups = connected(known.unionAll(link(_across(large, groups))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, s in shingle_runs(batch.column(1), size):
                ids = batch.column(0).slice(row, len(s.sets))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(s.first)), _signed(s.sets)], [doc_id, "n_shingles", "set"])

    found = (
        docs.select(doc_id, text)
        .mapInArrow(describe, f"`{doc_id}` {kind}, n_shingles long, set long")
        .join(groups, F.col("set") == F.col("node"), "left")
        .select(doc_id, "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set")).alias("group"))
        .checkpoint()
    )
    smallest = found.where("group is not null").groupBy("group").agg(F.min(doc_id).alias("component_id"), F.count("*").alias("_n"))
    return (
        found.join(smallest.where("_n > 1").drop("_n"), "group", "left")
        .select(doc_id, "n_shingles", F.coalesce("component_id", doc_id).alias("component_id"))
    )


def near_identical_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word runs."""
    return similar_documents(read_table(spark, tables, "documents"), size=3, threshold=0.9)
