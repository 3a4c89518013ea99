"""Accuracy figures by title, typed settings and volume checks against plain Python."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from folio.plans import analysis, books, corpus
from tests.brute_ocr import METRICS, parse


@pytest.fixture(scope="module")
def parsed(tables) -> dict:
    files = pq.read_table(f"{tables['sf0.01']}/page_files.parquet").to_pylist()
    return {(r["file_name"], r["modified_at"].replace(tzinfo=None)): parse(r["file_name"], r["content"]) for r in files if r["content"]}


@pytest.fixture(scope="module")
def ratings(parsed) -> dict[str, dict[str, list[float]]]:
    """Accuracies of distinct metrics rows, by title and year; NaN included."""
    rows = {(name, *["nan" if p[m] != p[m] else p[m] for m in METRICS]): p for (name, _), p in parsed.items() if p["valid"]}
    found = defaultdict(lambda: defaultdict(list))
    for (name, *_), p in rows.items():
        title, year = name.split("/")[:2]
        found[title][year].append(round(p["predicted_word_accuracy"], 1))
    return found


def _rated(values) -> list[float]:
    return sorted(v for v in values if v == v)


def _same(a, b) -> bool:
    return a == b or (a is not None and b is not None and (a != a and b != b or a == pytest.approx(b)))


def test_ocr_metrics_cast(spark, tables, parsed):
    want = {k: (*[p[m] for m in METRICS], p["valid"]) for k, p in parsed.items() if p["values"] is not None}
    rows = corpus.ocr_metrics_cast(spark, tables["sf0.01"]).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert all(map(_same, r[2:], want[r.file_name, r.modified_at])), r


def test_accuracy_by_title_year(spark, tables, ratings):
    rows = {(r[0], r[1]): tuple(r[2:]) for r in corpus.accuracy_by_title_year(spark, tables["sf0.01"]).collect()}
    assert set(rows) == {(t, y) for t, years in ratings.items() for y in years}
    for (title, year), got in rows.items():
        rated = _rated(ratings[title][year])
        want = (len(ratings[title][year]), len(rated), np.mean(rated) if rated else None, np.median(rated) if rated else None)
        assert all(map(_same, got, want)), (title, year, got, want)


def test_accuracy_quantiles_approx(spark, tables, ratings):
    rows = corpus.accuracy_quantiles_approx(spark, tables["sf0.01"]).collect()
    series = {t: _rated(v for y in years.values() for v in y) for t, years in ratings.items()}
    assert {r.title: r.n for r in rows} == {t: len(v) for t, v in series.items() if v}
    for r in rows:
        for q, value in zip((0.25, 0.5, 0.75), r[2:]):
            below, upto = sum(v < value for v in series[r.title]), sum(v <= value for v in series[r.title])
            assert below - 1 <= q * r.n <= upto + 1


def _histogram(values: list[float]) -> tuple[list[int], float, float]:
    n, (q1, q3) = len(values), np.quantile(values, [0.25, 0.75])
    low, high, width = values[0], values[-1], 2 * (q3 - q1) / len(values) ** (1 / 3)
    bins = 1 if n < 2 else min(50, math.ceil((high - low) / width)) if width > 0 else min(50, math.isqrt(n))
    low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
    counts = [0] * max(bins, 1)
    for v in values:
        counts[min(int((v - low) * len(counts) / (high - low)), len(counts) - 1)] += 1
    return counts, low, high


def _density(values: list[float], x: float) -> float:
    h = np.std(values, ddof=1) * len(values) ** -0.2
    return float(np.exp(-(((x - np.array(values)) / h) ** 2) / 2).sum() / (len(values) * h * math.sqrt(2 * math.pi)))


def _check_histogram(rows, series) -> None:
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.bin):
        found[r.series].append(r)
    assert set(found) == {t for t, v in series.items() if v}
    for title, bins in found.items():
        counts, low, high = _histogram(series[title])
        assert [b["count"] for b in bins] == counts
        assert (bins[0].lo, bins[-1].hi) == (pytest.approx(low), pytest.approx(high))
        assert sum(b.density * (b.hi - b.lo) for b in bins) == pytest.approx(1)


def test_figures_by_title(spark, tables, ratings):
    series = {t: _rated(v for y in years.values() for v in y) for t, years in ratings.items()}
    _check_histogram(corpus.accuracy_histogram_by_title(spark, tables["sf0.01"]).collect(), series)
    rows = corpus.accuracy_density_by_title(spark, tables["sf0.01"]).collect()
    curved = {t for t, v in series.items() if len(v) > 1 and v[0] != v[-1]}
    assert {r.series for r in rows} == curved and len(rows) == 100 * len(curved)
    assert all(r.density == pytest.approx(_density(series[r.series], r.x), abs=1e-9) for r in rows)


def test_figures_of_the_whole_corpus(spark, tables, ratings):
    every = _rated(v for years in ratings.values() for y in years.values() for v in y)
    rows = corpus.corpus_quality_distributions(spark, tables["sf0.01"])
    name = next(c for c in rows.columns if rows.schema[c].dataType.simpleString() == "string" and "accuracy" in str(rows.select(c).distinct().collect()))
    curve = rows.where("kind = 'curve'").where(f"`{name}` like '%accuracy%'").collect()
    assert len(curve) == 100
    assert all(r.density == pytest.approx(_density(every, r.x), abs=1e-9) for r in curve)


def test_accuracy_histogram_approx(spark, tables):
    exact = analysis.accuracy_histogram(spark, tables["sf0.01"]).collect()
    approx = analysis.accuracy_histogram_approx(spark, tables["sf0.01"]).collect()
    assert sum(r["count"] for r in approx) == sum(r["count"] for r in exact)
    assert abs(len(approx) - len(exact)) <= 1
    assert (min(r.lo for r in approx), max(r.hi for r in approx)) == (min(r.lo for r in exact), max(r.hi for r in exact))


def _number(name: str) -> int:
    parts = name.split("_")
    return int(parts[1]) if len(parts) == 3 and parts[1].lstrip("+-").isdigit() else 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_volume_checks(spark, tables, scale):
    files = pq.read_table(f"{tables[scale]}/volume_files.parquet").to_pylist()
    catalogue = {r["identifier"]: r for r in pq.read_table(f"{tables[scale]}/book_catalogue.parquet").to_pylist()}
    own = {i: [(f["path"][5:], f["content"]) for f in files if f["content"] and f["path"].startswith(f"{i[:4]}/{i}")] for i in catalogue}

    rows = {r[0]: tuple(r[1:]) for r in books.pdf_volume_check(spark, tables[scale]).collect()}
    want = {}
    for i, book in catalogue.items():
        listed = sorted({int(k) for k, _ in book["pdf"] or [] if k.isdigit()})
        found = sorted({_number(name) for name, _ in own[i]})
        want[i] = (listed, found, listed == found)
    assert rows == want

    shown = {(i, int(v), int(p)) for i, book in catalogue.items() for v, pages in book["imgs"] or [] for p, ids in pages if ids}
    want = {}
    for i, volume, page in shown:
        texts = [json.loads(content) for name, content in own[i] if _number(name) == volume]
        want[i, volume, page] = (bool(texts), any(p == page and t.strip() for lines in texts for p, t in lines))
    assert {tuple(r[:3]): tuple(r[3:]) for r in books.illustrated_page_check(spark, tables[scale]).collect()} == want

    pages = {(r.identifier, r.file_name, r.position): (r.number, r.page, r.text) for r in books.volume_pages(spark, tables[scale]).collect()}
    assert pages == {(i, name, k): (_number(name), p, t) for i in own for name, content in own[i] for k, (p, t) in enumerate(json.loads(content), 1)}
