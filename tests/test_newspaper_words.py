"""Word variants, reprinted passages and missing issues against plain Python."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
import regex

from folio.operators.newspapers import issue_calendar, page_texts
from folio.operators.word_variants import word_variants
from folio.plans import corpus


def _words(text: str) -> list[str]:
    return [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)]


def _edits(word: str, letters: set[str]) -> set[str]:
    """All words one edit apart."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (found | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def _variants(counts: dict[str, int]) -> dict[str, tuple]:
    letters, found = set("".join(counts)), {}
    for v, n in counts.items():
        near = [w for w in _edits(v, letters) if counts.get(w, 0) >= 20 * n and len(w) >= 5 and not regex.search(r"\p{Nd}", w)]
        if near and len(v) >= 5:
            best = min(near, key=lambda w: (-counts[w], w.encode()))
            found[v] = (n, best, counts[best])
    return found


def test_ocr_word_variants(spark, tables):
    counts = Counter()
    for r in page_texts(spark.read.parquet(f"{tables['sf0.01']}/page_files.parquet")).collect():
        counts.update(_words(r.text))
    rows = corpus.ocr_word_variants(spark, tables["sf0.01"]).collect()
    want = _variants(counts)
    assert len(rows) == len(want) > 100
    assert {r[0]: tuple(r[1:]) for r in rows} == want


def test_variants_of_made_up_words(spark):
    draw = random.Random(6)
    counts = {"".join(draw.choice("ab1") for _ in range(draw.randrange(4, 8))): draw.choice([1, 1, 2, 20, 40, 900]) for _ in range(500)}
    counts |= {"𝒂bcde": 1, "𝒂bcd": 70, "xbcde": 20, "ybcde": 20}
    rows = word_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == _variants(counts)


def _passages(pages: list[tuple], run: int, gap: int, least: int) -> set:
    texts = {i: _words(t) for i, t, s in pages if t is not None and s is not None}
    title = {i: s for i, _, s in pages}
    where = defaultdict(set)
    for i, words in texts.items():
        for k in range(len(words) - run + 1):
            where[tuple(words[k : k + run])].add(i)
    shared = defaultdict(set)
    for i, words in texts.items():
        for k in range(len(words) - run + 1):
            for j in where[tuple(words[k : k + run])]:
                if title[i] != title[j]:
                    shared[i, j].update(range(k + 1, k + run + 1))
    found = set()
    for (i, j), places in shared.items():
        part = []
        for p in [*sorted(places), 1 << 40]:
            if part and p - part[-1] - 1 > gap:
                if len(part) >= least:
                    found.add((i, j, title[i], title[j], part[0], part[-1], len(part)))
                part = []
            part.append(p)
    return found


def _calendar(pages: list[tuple]) -> dict:
    counts = Counter(p for p in pages if None not in p)
    found = dict(counts)
    for title, day in counts:
        same = [d for t, d in counts if t == title and d.weekday() == day.weekday()]
        year = [d for d in same if d.year == day.year]
        later = [d for d in same if d > day]
        if later and 2 * sum((title, d + timedelta(7)) in counts for d in year) > len(year):
            found |= {(title, day + timedelta(7 * k)): 0 for k in range(1, (min(later) - day).days // 7)}
    return found


def test_missing_issues_of_made_up_runs(spark):
    draw = random.Random(2)
    pages = [(f"t{t}", date(1850, 12, 1) + timedelta(k)) for t in range(4) for k in range(200) if draw.random() < 0.2 + 0.2 * t for _ in range(draw.randrange(1, 3))]
    pages += [("t0", date(1990, 1, 1)), (None, date(1850, 1, 1)), ("t1", None)]
    rows = issue_calendar(spark.createDataFrame(pages, "title string, issue_date date")).collect()
    want = _calendar(pages)
    assert len(rows) == len(want) > len(set(pages))
    assert {(r[0], r[1]): r[2] for r in rows} == want
    assert issue_calendar(spark.createDataFrame([], "title string, issue_date date")).count() == 0
