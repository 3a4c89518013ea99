"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm.words import EXACT, RUN_BYTES, span_hashes, text_runs, word_spans
from folio.sources.tables import read_table

# White space outside the ASCII set: a token may join it with the spaces after it.
_OTHER_SPACE = re.compile(
    b"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe1\xa0\x8e|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)

_PLAIN = re.compile(r" [^\s\u180e]+")


class HashIndex:
    """Numbers distinct 64-bit hashes in the order they are added, in flat arrays."""

    def __init__(self, most: int):
        self.size = 0
        self._keys = np.zeros(1 << (2 * most - 1).bit_length(), np.uint64)  # at most half full; 0 marks a free slot
        self._numbers = np.zeros(len(self._keys), np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        mask = np.uint64(len(self._keys) - 1)
        found = np.full(len(hashes), -1, np.int64)
        slots, left = hashes & mask, np.arange(len(hashes))
        while len(left):
            keys = self._keys[slots]
            same = keys == hashes[left]
            found[left[same]] = self._numbers[slots[same]]
            on = ~same & (keys != 0)
            slots, left = (slots[on] + np.uint64(1)) & mask, left[on]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number hashes that aren't in the index yet."""
        mask = np.uint64(len(self._keys) - 1)
        slots, left = hashes & mask, np.arange(len(hashes))
        while len(left):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = hashes[left[free]]  # of several for one slot the last stays
            placed = self._keys[slots] == hashes[left]
            self._numbers[slots[placed]] = self.size + left[placed]
            slots, left = (slots[~placed] + np.uint64(1)) & mask, left[~placed]
        self.size += len(hashes)


class WordwiseTokenizer:
    """Encodes texts with a byte-level BPE vocabulary, each distinct word once.

    Tokens of such a vocabulary never run from a word into the white space
    after it, so a text's ids are those of its pieces "white space and word",
    put together. Pieces seen before come from a table of at most ``remember``
    entries; this changes the speed only.
    """

    def __init__(self, path: str, remember: int = 2_000_000):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._after_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._remember = remember
        self._forget()

    def _forget(self, words: int = RUN_BYTES) -> None:
        self._known = HashIndex(self._remember + words)
        self._edges = np.zeros(1, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        # Words after a single space are encoded many at a time: their first tokens show where each begins.
        plain = np.fromiter((_PLAIN.fullmatch(p) is not None for p in pieces), bool, len(pieces))
        words, others = list(compress(pieces, plain)), list(compress(pieces, ~plain))
        texts = ["".join(words[k : k + 500]) for k in range(0, len(words), 500)]
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(texts + others, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, sum(map(len, encoded)))
        of_words = sum(map(len, encoded[: len(texts)]))
        first = np.flatnonzero(self._after_space[ids[:of_words]])
        sizes = np.fromiter(map(len, encoded[len(texts) :]), np.int64, len(others))
        edges = np.concatenate([first, of_words + np.cumsum(sizes) - sizes, [len(ids)]])
        self._known.add(np.concatenate([hashes[plain], hashes[~plain]]))
        self._edges = np.concatenate([self._edges, self._edges[-1] + edges[1:]])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts, and where each text's ids begin and end."""
        cut = np.zeros(len(data) + 1, bool)
        cut[word_spans(data, offsets)[1]] = True
        raw = data.tobytes()
        cut[[m.end() for m in _OTHER_SPACE.finditer(raw)]] = False
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        start, end = cuts[:-1], cuts[1:]
        hashes = span_hashes(data, start, end, EXACT)
        if self._known.size > self._remember or len(cuts) > RUN_BYTES:  # one very long text may hold more words
            self._forget(len(cuts))
        order = np.argsort(hashes)
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[order][1:] != hashes[order][:-1]
        where = order[new]  # a place of each distinct piece
        known = self._known.find(hashes[where])
        missing = where[known < 0]
        if len(missing):
            spans = zip(start[missing].tolist(), end[missing].tolist())
            self._learn(hashes[missing], [raw[a:b].decode("utf-8", "replace") for a, b in spans])
            known[known < 0] = self._known.find(hashes[missing])
        at = np.empty(len(hashes), np.int64)
        at[order] = np.repeat(known, np.diff(np.append(np.flatnonzero(new), len(hashes))))
        first = self._edges[at]
        size = self._edges[at + 1] - first
        stop = np.cumsum(size)
        place = np.repeat((first - (stop - size)).astype(np.int32), size)
        place += np.arange(len(place), dtype=np.int32)
        ids = self._ids[place]
        return ids, np.concatenate([[0], stop])[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordwiseTokenizer:
    """The tokenizer of this worker process; later tasks profit from the words it has seen."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return WordwiseTokenizer(path)


class SumOfSquaresPacker:
    """Online packing that keeps the numbers of windows at each fill level even.

    ``levels[h]`` counts the open windows that hold h tokens. A document goes
    to the level (or to a new window) that makes the sum of the squared counts
    least, so that no level piles up and later documents find a fitting gap.
    """

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)
        self._open: dict[int, list[list]] = {}

    def place(self, piece: tuple, size: int) -> list | None:
        """Put a piece of ``size`` tokens into a window; return the window if that fills it."""
        n, room = self.levels, self.window - size
        after = n[size : self.window + 1].copy()
        after[room] = -1  # full windows are closed and don't count
        change = after - n[: room + 1] + 1
        change[0] = after[0]  # a new window leaves no level
        change[1:][n[1 : room + 1] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        pieces = self._open[level].pop() if level else []
        self.levels[level] -= bool(level)
        pieces.append(piece)
        if level == room:
            return pieces
        self.levels[level + size] += 1
        self._open.setdefault(level + size, []).append(pieces)
        return None

    def rest(self) -> list[list[tuple]]:
        """The windows that are still open, fullest first."""
        return [pieces for level in sorted(self._open, reverse=True) for pieces in self._open[level]]


def _cut(piece: tuple, size: int) -> list[tuple]:
    """The piece's first ``size`` tokens, and a second piece if there are more."""
    row, start, ids, total = piece
    return [(row, start, ids[:size], total)] + [(row, start + size, ids[size:], total)] * (len(ids) > size)


def _close(windows: list[list[tuple]], window: int) -> Iterator[list[tuple]]:
    """Fill the fullest windows up with what the emptiest hold; what is left at last is cut into powers of two."""
    spare: list[tuple] = []
    kept, end = 0, len(windows)
    while kept < end:
        pieces, kept = list(windows[kept]), kept + 1
        room = window - sum(len(p[2]) for p in pieces)
        while room and (spare or kept < end):
            if not spare:
                end -= 1
                spare = list(windows[end])
            first, *more = _cut(spare.pop(), room)
            pieces.append(first)
            spare += more
            room -= len(first[2])
        if room:
            spare = pieces
        else:
            yield pieces
    left = sum(len(p[2]) for p in spare)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out = []
        while room:
            first, *more = _cut(spare.pop(), room)
            out.append(first)
            spare += more
            room -= len(first[2])
        yield out


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, *, doc_id: str = "doc_id", text: str = "text", window: int = 2048
) -> DataFrame:
    """Pack documents, each ended by ``end_id``, into windows of ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file on every worker. Each
    input partition is packed on its own as it streams by, so nothing is
    shuffled and memory holds only the windows still open. Whole windows are
    cut from long documents first; the rest of each goes to the window chosen
    by the sum-of-squares rule. At the end of a partition the emptiest of the open
    windows are cut up to fill the others, and what then remains is cut into
    power-of-two lengths.

    Returns a row per piece: the document's id, start (its ids before the
    piece), length, tokens (the ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id and offset (the piece's place in its
    sequence). Sequence ids are unique, not gapless. A null or empty text is
    the end id alone. Repeated rows are packed each; an empty table gives none.
    """
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    schema = (
        f"`{doc_id}` {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_tokenizer(tokenizer), SumOfSquaresPacker(window)
        sequence = TaskContext.get().partitionId() << 36
        ending = np.array([end_id], np.uint32)
        kept: pa.DataType | None = None

        def table(full: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            ids, start, length, tokens, total, of, offset = ([] for _ in range(7))
            for pieces in full:
                at = 0
                for name, begin, piece, n in pieces:
                    ids.append(name)
                    start.append(begin)
                    length.append(len(piece))
                    tokens.append(piece.astype("<u4").tobytes())
                    total.append(n)
                    of.append(sequence)
                    offset.append(at)
                    at += len(piece)
                sequence += 1
            columns = [pa.array(ids, kept), *(pa.array(x, pa.int64()) for x in (start, length))]
            columns += [pa.array(tokens, pa.binary()), *(pa.array(x, pa.int64()) for x in (total, of, offset))]
            return pa.RecordBatch.from_arrays(columns, [doc_id, *"start length tokens doc_tokens sequence_id offset".split()])

        for batch in batches:
            kept = batch.column(0).type
            for at, data, offsets in text_runs(batch.column(1)):
                ids, edges = encoder.encode(data, offsets)
                names = batch.column(0).slice(at, len(offsets) - 1).to_pylist()
                full = []
                for name, a, b in zip(names, edges[:-1].tolist(), edges[1:].tolist()):
                    own = np.concatenate([ids[a:b], ending])
                    whole = len(own) // window * window
                    full += [[(name, k, own[k : k + window], len(own))] for k in range(0, whole, window)]
                    if whole < len(own):
                        filled = packer.place((name, whole, own[whole:], len(own)), len(own) - whole)
                        if filled:
                            full.append(filled)
                if full:
                    yield table(full)
        last = list(_close(packer.rest(), window))
        if last:
            yield table(last)

    return docs.select(doc_id, text).mapInArrow(pack, schema)


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = pack_documents(
        read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1
    )
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
