"""Word history and word search of the books against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from folio.operators.book_words import page_words, word_trends
from folio.plans import books


def _words(text: str) -> list[str]:
    return [w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text)]


def _pages(folder: str):
    """Every page of every volume that a book claims: (identifier, date, file name, position, page, text)."""
    books_ = {r["identifier"]: r["date"] for r in pq.read_table(f"{folder}/book_catalogue.parquet").to_pylist()}
    for r in pq.read_table(f"{folder}/volume_files.parquet").to_pylist():
        shard, _, name = r["path"].partition("/")
        for n in range(1, len(name) + 1):
            if r["content"] and name[:n] in books_ and name[:n][:4] == shard:
                for i, (page, text) in enumerate(json.loads(r["content"]), 1):
                    yield name[:n], books_[name[:n]], name, i, page, text


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_book_word_trends(spark, tables, scale):
    counts, holders, totals = Counter(), defaultdict(set), Counter()
    for identifier, date, *_, text in _pages(tables[scale]):
        if regex.fullmatch("[0-9]{4}", date or ""):
            decade = int(date) // 10 * 10
            for w in _words(text):
                counts[decade, w] += 1
                holders[decade, w].add(identifier)
                totals[decade] += 1
    rows = books.book_word_trends(spark, tables[scale]).collect()
    assert len(rows) == len(counts) > 0
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == {k: (n, len(holders[k])) for k, n in counts.items()}
    assert all(r[4] == pytest.approx(counts[r[0], r[1]] * 1e6 / totals[r[0]]) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_volume_text_search(spark, tables, scale):
    want = {}
    for identifier, _, name, position, page, text in _pages(tables[scale]):
        for w, n in Counter(_words(text)).items():
            if w in ("lan", "ost", "ith"):
                want[identifier, name, position, w] = (page, n)
    found = books.volume_text_search(spark, tables[scale], ("Lan", "OST", "ith", "lan"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    read = int(regex.search(r"SelectedBucketsCount: (\d+) out of 64", plan)[1])
    assert read <= 3
    rows = found.collect()
    assert len(rows) == len(want) > 0
    assert {(r.identifier, r.file_name, r.position, r.word): (r.page, r.occurrences) for r in rows} == want


def test_words_of_odd_pages(spark):
    # Made-up pages.
    texts = ["L'Été été ÉTÉ", "x_y x-y ٣x ²", "", None, " \n"]
    pages = spark.createDataFrame([("b", "f", 0, i, i, t) for i, t in enumerate(texts)], "identifier string, file_name string, number int, position int, page int, text string")
    got = {(r.position, r.word): r.occurrences for r in page_words(pages).collect()}
    assert got == {(0, "l"): 1, (0, "été"): 2, (0, "été"): 1, (1, "x"): 2, (1, "y"): 2, (1, "٣x"): 1}
    decades = spark.createDataFrame([("b", 1850), ("c", 1850)], "identifier string, decade int")
    assert sum(r.per_million for r in word_trends(pages, decades).collect()) == pytest.approx(1e6)
    assert word_trends(pages.limit(0), decades).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_illustration_text_job(spark, tables, scale):
    volumes = defaultdict(list)
    for identifier, _, name, position, page, text in _pages(tables[scale]):
        volumes[identifier, name].append((page, text))
    want = {}
    for book in pq.read_table(f"{tables[scale]}/book_catalogue.parquet").to_pylist():
        identifier = book["identifier"]
        for volume, pages in book["imgs"] or []:
            for page, ids in pages:
                found = (None,) * 4
                for (owner, name), lines in sorted(volumes.items(), key=lambda v: v[0][1].encode()):
                    parts = name.split("_")
                    number = int(parts[1]) if len(parts) == 3 and regex.fullmatch("[+-]?[0-9]+", parts[1]) else 0
                    at = [i for i, (p, _) in enumerate(lines) if p == int(page)]
                    if owner == identifier and number == int(volume) and at and found[0] is None:
                        texts = [None, *(t for _, t in lines), None]
                        found = (name, *texts[at[0] : at[0] + 3])
                for position, image in enumerate(ids, 1):
                    want[identifier, volume, page, position] = (image, book["title"], book["date"], *found)
    rows = books.illustration_text_job(spark, tables[scale]).collect()
    assert len(rows) == len(want) > 0
    assert {tuple(r[:4]): tuple(r[4:]) for r in rows} == want
    assert any(v[3] for v in want.values())


def test_words_are_counted_page_by_page(spark):
    pages = [("1", "a", 1, 0, 1, "The the END, the"), ("1", "a", 1, 1, 2, "end"), ("1", "a", 1, 1, 2, "end"), ("1", "a", 1, 2, 3, " - "), ("1", "a", 1, 3, 4, None)]
    found = page_words(spark.createDataFrame(pages, "identifier string, file_name string, number int, position int, page int, text string"))
    assert sorted((r["position"], r["word"], r["occurrences"]) for r in found.collect()) == [(0, "end", 1), (0, "the", 3), (1, "end", 1), (1, "end", 1)]
    assert "Aggregate" not in found._jdf.queryExecution().sparkPlan().toString()  # a task doesn't keep the words of its pages
