"""Finding benchmark passages in training documents by greedy string tiling.

A document and a benchmark item that share a run of words (a seed) are tiled:
the longest common run that touches no marked word is marked in both, again
and again. The share of the item's words under tiles doesn't depend on their
order, so passages that were reordered or cut apart are caught too.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.words import ALPHANUMERIC, split_words, text_runs, windows
from folio.sources.tables import read_table


class Seeds(NamedTuple):
    """The runs of words of a block of benchmark items, in order of their hashes.

    An item of fewer words than a run has is a single, shorter run.
    """

    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    ids: list
    sizes: np.ndarray
    filter: np.ndarray  # which upper 20 bits occur among the hashes
    runs: list[int]  # how many words the runs have


class Overlap(NamedTuple):
    item: int
    covered: int
    tiles: int
    longest: int
    first: int
    last: int


def tile(places: list[tuple[int, int]], run: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (length, place in text, place in item) from common runs of ``run`` words.

    ``places`` are the pairs of places where the rolling hashes of text and
    item agree. Equally long matches are marked in text order.
    """
    heap, ends = [], {}
    for a, b in sorted(places):  # runs that follow on from each other make one match
        start = ends.pop((a - 1, b - 1), (a, b))
        ends[a, b] = start
    for (a, _), (x, y) in ends.items():
        heap.append((x - a - run, x, y))
    heapq.heapify(heap)
    in_text: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while heap:
        size, a, b = heapq.heappop(heap)
        free = [a + k not in in_text and b + k not in in_item for k in range(-size)]
        if all(free):
            tiles.append((-size, a, b))
            in_text.update(range(a, a - size))
            in_item.update(range(b, b - size))
            continue
        begin = None
        for k, ok in enumerate([*free, False]):  # what is left of it competes again
            if ok and begin is None:
                begin = k
            elif not ok and begin is not None:
                if k - begin >= run:
                    heapq.heappush(heap, (begin - k, a + begin, b + begin))
                begin = None
    return tiles


def _text_key(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def _seed_blocks(benchmark: DataFrame, text: str, run: int, min_chars: int, block_words: int) -> Iterator[Seeds]:
    """Distinct item texts, known by their keys, in blocks of about ``block_words`` words, so that each fits a worker."""
    items = benchmark.where(F.col(text).isNotNull()).select(_text_key(text), text)
    total = items.distinct().agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-total // (6 * block_words)))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(text), F.lit(blocks)) == k).distinct().collect()
        column = pa.array([r[1] for r in rows], pa.string())
        hashes, item, at, sizes = ([np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)])
        telling = np.array([len(r[1].strip()) >= min_chars for r in rows], bool)
        runs = {run}
        for row, data, offsets in text_runs(column):
            words = split_words(data, offsets, ALPHANUMERIC, unspaced=True)
            size = np.diff(words.first)
            sizes.append(size)
            for n in range(1, run + 1):
                found, first = windows(words, n)
                of = np.searchsorted(words.first, first, "right") - 1
                if n < run:
                    whole = (size[of] == n) & telling[row + of]
                    found, first, of = found[whole], first[whole], of[whole]
                if len(found):
                    runs.add(n)
                hashes.append(found)
                item.append(row + of)
                at.append(first - words.first[of])
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        seen = np.zeros(1 << 20, bool)
        seen[joined >> np.uint64(44)] = True
        ids = [r[0] for r in rows]
        yield Seeds(joined[order], np.concatenate(item)[order], np.concatenate(at)[order], ids, np.concatenate(sizes), seen, sorted(runs))


def _overlaps(column: pa.Array, seeds: Seeds, run: int, coverage: float) -> Iterator[tuple[int, Overlap]]:
    """(row, overlap) for every text and item whose tiles cover enough of the item."""
    for row, data, offsets in text_runs(column):
        words = split_words(data, offsets, ALPHANUMERIC, unspaced=True)
        common: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
        for n in seeds.runs:
            found, first = windows(words, n)
            maybe = seeds.filter[found >> np.uint64(44)]
            found, first = found[maybe], first[maybe]
            low, high = (np.searchsorted(seeds.hashes, found, side) for side in ("left", "right"))
            hit = high > low
            of = np.searchsorted(words.first, first[hit], "right") - 1
            for k, a, i, j in zip(of.tolist(), (first[hit] - words.first[of]).tolist(), low[hit].tolist(), high[hit].tolist()):
                for s in range(i, j):
                    common[k, int(seeds.item[s])].append((a, int(seeds.at[s])))
        for (k, item), places in sorted(common.items()):
            own = min(run, int(seeds.sizes[item]))
            # Tiles can't cover more of the item than its seeds do.
            if len({b + x for b in {b for _, b in places} for x in range(own)}) < coverage * seeds.sizes[item]:
                continue
            tiles = tile(places, own)
            covered = sum(t[0] for t in tiles)
            if covered >= coverage * seeds.sizes[item]:
                ends = min(t[1] for t in tiles), max(t[1] + t[0] for t in tiles) - 1
                yield row + k, Overlap(item, covered, len(tiles), max(t[0] for t in tiles), *ends)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    run: int = 5,
    coverage: float = 0.5,
    min_chars: int = 20,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item.

    Words are runs of letters and digits, A-Z as a-z, and single characters in
    scripts without spaces. An item counts when tiles of at least ``run`` words
    cover at least ``coverage`` of its words. An item of fewer words must occur
    whole, and have ``min_chars`` characters, as common phrases prove nothing. The
    benchmark goes through the workers in blocks of about ``block_words``
    words, one scan of the documents each; the documents are never shuffled.

    Returns the document's id, the item's id, coverage, covered_words, tiles,
    longest_tile, and first_word and last_word of the tiled part of the text.
    Null or empty texts match nothing. Repeated documents or items are reported
    each.
    """
    document = docs.select(doc_id).schema[0].dataType.simpleString()
    figures = ["coverage", "covered_words", "tiles", "longest_tile", "first_word", "last_word"]
    schema = (
        f"`{doc_id}` {document}, _key string, coverage double, covered_words long, "
        "tiles long, longest_tile long, first_word long, last_word long"
    )
    names = [doc_id, "_key", *figures]
    result = None
    for seeds in _seed_blocks(benchmark, item_text, run, min_chars, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)  # bounded by block_words

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            seeds = shared.value
            for batch in batches:
                found = list(_overlaps(batch.column(1), seeds, run, coverage))
                columns = [batch.column(0).take(pa.array([row for row, _ in found], pa.int64()))]
                columns.append(pa.array([seeds.ids[o.item] for _, o in found], pa.string()))
                columns.append(pa.array([o.covered / int(seeds.sizes[o.item]) for _, o in found], pa.float64()))
                columns += [pa.array([o[k] for _, o in found], pa.int64()) for k in range(1, 6)]
                if found:
                    yield pa.RecordBatch.from_arrays(columns, names)

        part = docs.select(doc_id, text).mapInArrow(match, schema)
        result = part if result is None else result.unionAll(part)
    # Every item that has the text is reported.
    items = benchmark.where(F.col(item_text).isNotNull()).select(_text_key(item_text).alias("_key"), F.col(item_id).alias("_item"))
    return result.join(items, "_key").select(doc_id, F.col("_item").alias(item_id), *figures)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_text: str = "text",
    run: int = 5,
    coverage: float = 0.5,
    min_chars: int = 20,
    block_words: int = 2_000_000,
) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    The rules are those of ``find_contamination``.
    """
    place = [c.lower() for c in docs.columns].index(text.lower())
    for seeds in _seed_blocks(benchmark, item_text, run, min_chars, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _ in _overlaps(batch.column(place), shared.value, run, coverage)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, and how much of the item."""
    return find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
