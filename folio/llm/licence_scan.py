"""Finding licences in files by matching statistics against known notices.

A generalised suffix automaton holds every run of words of all notices. Words
of a file drive it: at each word it knows the longest run ending there that
any notice contains. Long runs that follow each other in a notice are chained,
and a notice counts as found when a chain covers enough of it, so edited or
re-wrapped copies are recognised too.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.licence_texts import NOTICES, PHRASES
from folio.llm.words import ALPHANUMERIC, split_words, text_runs, windows
from folio.sources.tables import read_table


class Found(NamedTuple):
    label: str
    first: int  # first and last word of the span
    last: int
    share: float  # of the notice
    phrase: bool


class LicenceAutomaton:
    """Suffix automaton over the words of several notices and short phrases."""

    def __init__(self, phrases: Mapping[str, str], notices: Mapping[str, str], min_run: int, gap: int):
        self.min_run, self.gap = min_run, gap
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        texts = [(label, phrase, True) for phrase, label in phrases.items()]
        texts += [(label, notice, False) for label, notice in notices.items()]
        data = np.frombuffer("".join(t for _, t, _ in texts).encode(), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(t.encode()) for _, t, _ in texts])])
        words = split_words(data, offsets, ALPHANUMERIC)
        self.pairs = np.unique(windows(words, 2)[0])
        self.singles = words.hashes[words.first[:-1][np.diff(words.first) == 1]]
        self.texts = [(label, int(n), phrase) for (label, _, phrase), n in zip(texts, np.diff(words.first))]
        ends: list[list[tuple[int, int]]] = [[]]
        for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            state = 0
            for at, word in enumerate(words.hashes[a:b].tolist()):
                state = self._extend(state, word)
                ends += [[] for _ in range(len(self._next) - len(ends))]
                ends[state].append((k, at))
        # A state's run also ends wherever a longer run with the same ending does.
        for state in sorted(range(1, len(self._next)), key=self._length.__getitem__, reverse=True):
            ends[self._link[state]] += ends[state]
        self._ends = ends
        self._phrases: list[list[int]] = [[] for _ in ends]
        for state in sorted(range(1, len(ends)), key=self._length.__getitem__):
            own = [k for k, at in ends[state] if self.texts[k][2] and at + 1 == self.texts[k][1] == self._length[state]]
            self._phrases[state] = [*self._phrases[self._link[state]], *own]

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the state ``last``; the state of the run up to it."""
        if word in self._next[last]:
            old = self._next[last][word]
            return old if self._length[old] == self._length[last] + 1 else self._split(last, word, old)
        new = self._add({}, self._length[last] + 1, 0)
        state = last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new
            state = self._link[state]
        if state >= 0:
            old = self._next[state][word]
            exact = self._length[old] == self._length[state] + 1
            self._link[new] = old if exact else self._split(state, word, old)
        return new

    def _add(self, following: dict[int, int], length: int, link: int) -> int:
        self._next.append(following)
        self._length.append(length)
        self._link.append(link)
        return len(self._next) - 1

    def _split(self, state: int, word: int, old: int) -> int:
        """Give the shorter runs of the state ``old`` a state of their own."""
        part = self._add(dict(self._next[old]), self._length[state] + 1, self._link[old])
        self._link[old] = part
        while state >= 0 and self._next[state].get(word) == old:
            self._next[state][word] = part
            state = self._link[state]
        return part

    def scan(self, words: list[int], first: int) -> tuple[list[Found], list[tuple[int, int, int]]]:
        """Phrases in a stretch of a file, and its longest runs: (first word, length, state)."""
        found, runs = [], []
        state = length = 0
        for at, word in enumerate(words, first):
            before = (at - length, length, state)
            while state and word not in self._next[state]:
                state = self._link[state]
                length = self._length[state]
            state = self._next[state].get(word, 0)
            length = length + 1 if state else 0
            if before[1] >= self.min_run and length <= before[1]:
                runs.append(before)
            for k in self._phrases[state]:
                label, size, _ = self.texts[k]
                if size <= length:
                    found.append(Found(label, at - size + 1, at, 1.0, True))
        if length >= self.min_run:
            runs.append((first + len(words) - length, length, state))
        return found, runs

    def chain(self, runs: list[tuple[int, int, int]], min_share: float) -> list[Found]:
        """Notices of which runs in the notice's own order cover at least ``min_share``."""
        found: list[Found] = []
        open_: dict[int, list[int]] = {}  # notice: first and last word in the file, last word in the notice, words covered

        def close(k: int) -> None:
            first, last, _, covered = open_.pop(k)
            if covered >= min_share * self.texts[k][1]:
                found.append(Found(self.texts[k][0], first, last, covered / self.texts[k][1], False))

        for at, length, state in runs:
            places: dict[int, list[int]] = {}
            for k, end in self._ends[state]:
                if not self.texts[k][2]:
                    places.setdefault(k, []).append(end)
            for k, ends in places.items():
                if k in open_:
                    first, last, reached, covered = open_[k]
                    later = [e for e in ends if e > reached]
                    if later and at - last <= self.gap:
                        end = min(later)
                        new = min(length, end - reached, at + length - 1 - last)
                        open_[k] = [first, at + length - 1, end, covered + new]
                        continue
                    if at + length - 1 <= last:
                        continue
                    close(k)
                open_[k] = [at, at + length - 1, min(ends), length]
        for k in list(open_):
            close(k)
        return found


def scan_licences(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    min_run: int = 4,
    gap: int = 40,
    min_share: float = 0.5,
) -> DataFrame:
    """Licences named or quoted in every whole text.

    Words are runs of letters and digits, A-Z as a-z. Returns the id, n_words
    and spans: label, first_word and last_word (counted from 0), share (of the
    notice that the span covers) and phrase (true for a short name, which
    always counts as a whole). Notices need runs of ``min_run`` words at most
    ``gap`` words apart that cover ``min_share`` of their words. A null or
    empty text has no words and no spans; repeated rows give equal results.
    """
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    span = pa.struct(
        [("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LicenceAutomaton(phrases, notices, min_run, gap)
        for batch in batches:
            numbers: list[np.ndarray] = []
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, data, offsets in text_runs(batch.column(1)):
                words = split_words(data, offsets, ALPHANUMERIC)
                numbers.append(np.diff(words.first))
                # A run that some notice has consists of pairs it has, or is a phrase of one word.
                pairs, at = windows(words, 2)
                on = np.zeros(len(words.hashes) + 1, bool)  # whether a word goes on to the next one
                on[at[np.isin(pairs, automaton.pairs)]] = True
                able = np.flatnonzero(on[:-1] | np.append(False, on[:-2]) | np.isin(words.hashes, automaton.singles))
                breaks = np.flatnonzero(~on[able[:-1]]) + 1
                runs: dict[int, list[tuple[int, int, int]]] = {}
                for part in np.split(able, breaks) if len(able) else []:
                    k = int(np.searchsorted(words.first, part[0], "right")) - 1
                    stretch = words.hashes[part].tolist()
                    found, long = automaton.scan(stretch, int(part[0] - words.first[k]))
                    spans[row + k] += [dict(zip(span.names, f)) for f in found]
                    if long:
                        runs.setdefault(k, []).extend(long)
                for k, long in runs.items():
                    spans[row + k] += [dict(zip(span.names, f)) for f in automaton.chain(long, min_share)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(numbers or [np.zeros(0, np.int64)]), pa.int64()), pa.array(spans, pa.list_(span))],
                [doc_id, "n_words", "spans"],
            )

    return docs.select(doc_id, text).mapInArrow(
        scan,
        f"`{doc_id}` {kind}, n_words long, "
        "spans array<struct<label string, first_word long, last_word long, share double, phrase boolean>>",
    )


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences of every document: where they are named, and all labels found."""
    named = F.filter("spans", lambda s: s["phrase"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return scan_licences(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda s: s["first_word"])).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: F.least(s["share"], F.lit(1.0)))), F.lit(0.0)).alias("score"),
    )
