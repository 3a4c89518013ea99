"""Newspaper texts, page lists and accuracy estimates against plain Python."""

from __future__ import annotations

import statistics
from datetime import date, datetime
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from folio.operators.accuracy import estimate_accuracy
from folio.operators.newspapers import listed_pages, page_texts
from folio.plans import corpus
from tests.brute_ocr import parse


def _newest(folder: str) -> dict[str, str]:
    found = {}
    for r in pq.read_table(f"{folder}/page_files.parquet").to_pylist():
        if r["file_name"] not in found or r["modified_at"] > found[r["file_name"]]["modified_at"]:
            found[r["file_name"]] = r
    return {name: r["content"] for name, r in found.items()}


class _Reader(HTMLParser):
    """Words and links of a file, read as a browser would."""

    def __init__(self, content: str):
        super().__init__(convert_charrefs=True)
        self.text, self.words, self.gap, self.links = "", 0, " ", []
        self.feed(content)

    def handle_starttag(self, tag, attrs):
        found = dict(attrs)
        if tag == "textline":
            self.gap = "\n"
        elif tag == "string" and found.get("content"):
            self.text += (self.gap if self.words else "") + found["content"]
            self.words, self.gap = self.words + 1, " "
        elif tag.split(":")[-1] == "flocat":
            self.links += [v for k, v in attrs if k.split(":")[-1] == "href"]

    handle_startendtag = handle_starttag


def _date(name: str) -> date | None:
    parts = name.split("/")
    try:
        return date(int(parts[1]), int(parts[2][:2]), int(parts[2][2:])) if len(parts) > 3 and len(parts[2]) == 4 else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_newspaper_text_job(spark, tables, scale):
    want = {}
    for name, content in _newest(tables[scale]).items():
        if content and parse(name, content)["format"] == "alto":
            page = _Reader(content)
            want[name] = (name.split("/")[0], _date(name), page.words, page.text)
    for _ in range(2):  # a second run replaces the first
        rows = corpus.newspaper_text_job(spark, tables[scale]).collect()
        assert len(rows) == len(want)
        assert {r[0]: tuple(r[1:]) for r in rows} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mets_page_check(spark, tables, scale):
    delivered, lists = {}, {}
    for name, content in _newest(tables[scale]).items():
        if content:
            folder, _, page = name.rpartition("/")
            form = parse(name, content)["format"]
            delivered[folder, page] = form
            if form == "mets":
                lists.setdefault(folder, set()).update(v.rsplit("/", 1)[-1] for v in _Reader(content).links)
    keys = {*delivered, *((f, p) for f, pages in lists.items() for p in pages)}
    want = {k: (k[1] in lists[k[0]] if k[0] in lists else None, delivered.get(k)) for k in keys if ".xml" in k[1] and "_mets.xml" not in k[1]}
    rows = corpus.mets_page_check(spark, tables[scale]).collect()
    assert len(rows) == len(want)
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows} == want


STEP = "<ocrProcessingStep/>"


def _files(spark, files: list[tuple]):
    # Made-up page files.
    schema = "file_name string, content string, modified_at timestamp"
    return spark.createDataFrame([(n, c, datetime(2018, 1, day)) for n, c, day in files], schema)


def test_page_texts_of_odd_markup(spark):
    page = (
        STEP + "<TEXTLINE><string\n content='a &amp; b'/><String ID=\"1>2\" CONTENT=\"c\"><HYP/></String></TextLine>"
        '<TextLine/><!-- <String CONTENT="hidden"/> --><String SUBS_CONTENT="whole" CONTENT="&#65;&unknown;"/>'
        '<String CONTENT=""/><String HPOS="1"/><TextLines/><Strings CONTENT="no"/><String CONTENT="last"/><String CONTENT="cut" HPOS='
    )
    files = [
        ("t/1900/0229/a.xml", page, 2), ("t/1900/0229/a.xml", STEP + '<String CONTENT="old"/>', 1), ("t/1904/0229/b.xml", STEP, 1),
        ("t/1904/0229/b.xml", STEP, 1), ("c.xml", STEP, 1), ("t/1904/0229/gone.xml", STEP, 1), ("t/1904/0229/gone.xml", "", 3), ("t/0229/d.xml", "<x/>", 1),
    ]
    got = {r[0]: tuple(r[1:]) for r in page_texts(_files(spark, files)).collect()}
    assert got == {
        "t/1900/0229/a.xml": ("t", None, 4, "a & b c\nA&unknown; last"),
        "t/1904/0229/b.xml": ("t", date(1904, 2, 29), 0, ""),
        "c.xml": ("c.xml", None, 0, ""),
    }
    assert page_texts(_files(spark, [])).count() == 0


def test_listed_pages_of_odd_folders(spark):
    mets = '<m:FLocat x:href="file://a/1.xml"/><FLOCAT href=\'2&amp;.xml\' /><FLocat href="1.xml"/><!--<FLocat href="3.xml"/>--><FLocat href="n.txt"/>'
    files = [
        ("a/i_mets.xml", mets, 1), ("a/1.xml", "<x/>", 1), ("a/3.xml", STEP, 1), ("a/4.xml", "", 1),
        ("b/1.xml", STEP, 1), ("b/i_mets.xml", "", 2), ("b/i_mets.xml", mets, 1), ("top.xml", STEP, 1),
    ]
    got = {(r[0], r[1]): (r[2], r[3]) for r in listed_pages(_files(spark, files)).collect()}
    assert got == {
        ("a", "1.xml"): (True, "other"), ("a", "2&.xml"): (True, None), ("a", "3.xml"): (False, "alto"),
        ("b", "1.xml"): (None, "alto"), ("", "top.xml"): (None, "alto"),
    }


def test_accuracy_estimates_beat_the_median(spark, tables):
    rows = corpus.page_accuracy_estimate(spark, tables["sf0.1"]).collect()
    files = pq.read_table(f"{tables['sf0.1']}/page_files.parquet").to_pylist()
    parsed = {(r["file_name"], r["modified_at"].replace(tzinfo=None)): parse(r["file_name"], r["content"]) for r in files if r["content"]}
    pages = {k: p for k, p in parsed.items() if p["format"] == "alto"}
    assert len(rows) == len(pages)
    rated = [r for r in rows if r.predicted_word_accuracy is not None]
    valid = [p for p in pages.values() if p["valid"] and 0 <= p["predicted_word_accuracy"] <= 100]
    assert len(rated) == len(valid) >= 1000
    assert all(0 <= r.estimated_accuracy <= 100 for r in rows)
    middle = statistics.median(r.predicted_word_accuracy for r in rated)
    error = sum(abs(r.estimated_accuracy - r.predicted_word_accuracy) for r in rated)
    assert error <= 0.9 * sum(abs(middle - r.predicted_word_accuracy) for r in rated)


def _rated(accuracy: str) -> str:
    # Made-up settings, all nine in order.
    values = ["10", f"{accuracy}%", "1", "5", "1", "100", "100", "300", "300"]
    lines = "\n".join(f"label: {v}" for v in values)
    return f'<ocrProcessingStep><processingStepSettings>{lines}</processingStepSettings></ocrProcessingStep><String CONTENT="word" WC="0.7"/>'


def test_estimates_never_use_the_page_itself(spark):
    files = [(f"t{i % 3}/1900/0101/{i}.xml", _rated(str(40 + i)), 1) for i in range(30)]
    before = {r[0]: r[3] for r in estimate_accuracy(_files(spark, files)).collect()}
    for i in (0, 7):
        changed = list(files)
        changed[i] = (files[i][0], _rated("99"), 1)
        after = {r[0]: r[3] for r in estimate_accuracy(_files(spark, changed)).collect()}
        assert after[files[i][0]] == pytest.approx(before[files[i][0]])
        assert after != before


def test_estimates_from_few_ratings(spark):
    unrated = [("t/1900/0101/a.xml", STEP, 1), ("u/1900/0101/b.xml", STEP + '<String CONTENT="word" WC="x"/>', 1)]
    assert {r[3] for r in estimate_accuracy(_files(spark, unrated)).collect()} == {None}
    one = estimate_accuracy(_files(spark, [*unrated, ("u/1900/0101/c.xml", _rated("80"), 1)])).collect()
    assert len(one) == 3 and all(0 <= r[3] <= 100 for r in one)
    assert {r[0]: r[3] for r in one}["u/1900/0101/c.xml"] == pytest.approx(70)
    assert estimate_accuracy(_files(spark, [])).count() == 0
