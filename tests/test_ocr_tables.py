"""The OCR job over the page-file tables, checked against the plain-Python oracle."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest

from folio.plans import corpus
from tests.brute_ocr import METRICS, parse


def _files(path):
    t = pq.read_table(f"{path}/page_files.parquet").to_pylist()
    seen = {}
    for r in t:
        if r["content"]:
            seen[(r["file_name"], r["modified_at"])] = r
    return list(seen.values())


def _key(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _metric_row(file_name, row):
    return (file_name, *[_key(row[m]) for m in METRICS])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, tables):
    path = tables[request.param]
    files = _files(path)
    parsed = [(f, parse(f["file_name"], f["content"])) for f in files]
    return path, parsed


def test_classify(spark, case):
    path, parsed = case
    got = {(r.file_name, r.modified_at.replace(tzinfo=None)): (r.format, r.has_settings)
           for r in corpus.file_classify(spark, path).collect()}
    want = {(f["file_name"], f["modified_at"].replace(tzinfo=None)): (p["format"], p["has_settings"]) for f, p in parsed}
    assert got == want


def test_settings_text(spark, case):
    path, parsed = case
    norm = lambda s: s.replace("\r\n", "\n").replace("\r", "\n")
    got = {r.file_name + str(r.modified_at.replace(tzinfo=None)): norm(r.settings)
           for r in corpus.ocr_settings_extract(spark, path).collect()}
    want = {f["file_name"] + str(f["modified_at"].replace(tzinfo=None)): norm(p["settings"])
            for f, p in parsed if p["has_settings"]}
    assert got == want


def test_values(spark, case):
    path, parsed = case
    got = {r.file_name + str(r.modified_at.replace(tzinfo=None)): r["values"]
           for r in corpus.ocr_settings_values(spark, path).collect()}
    want = {f["file_name"] + str(f["modified_at"].replace(tzinfo=None)): p["values"]
            for f, p in parsed if p["has_settings"]}
    assert got == want


def test_metrics(spark, case):
    path, parsed = case
    got = sorted(map(str, {_metric_row(r.file_name, r.asDict()) for r in corpus.ocr_metrics(spark, path).collect()}))
    want = sorted(map(str, {_metric_row(f["file_name"], p) for f, p in parsed if p["valid"]}))
    assert got == want
    assert len(corpus.ocr_metrics(spark, path).collect()) == len(want)


def test_quarantine(spark, case):
    path, parsed = case
    got = {(r.file_name, r.reason) for r in corpus.ocr_malformed_quarantine(spark, path).collect()}
    want = {(f["file_name"], p["reason"]) for f, p in parsed if p["reason"]}
    assert got == want


def test_report(spark, case):
    path, parsed = case
    r = corpus.corpus_report(spark, path).collect()[0].asDict()
    fmts = [p["format"] for _, p in parsed]
    assert r["total_files"] == len(parsed)
    for fmt in ("alto", "mets", "bl_newspaper", "other"):
        assert r[f"{fmt}_files"] == fmts.count(fmt)
    assert r["alto_without_settings"] == sum(1 for _, p in parsed if p["format"] == "alto" and not p["has_settings"])
    assert r["malformed_files"] == sum(1 for _, p in parsed if p["reason"])
    assert r["output_records"] == len({str(_metric_row(f["file_name"], p)) for f, p in parsed if p["valid"]})


def test_report_by_title_sums_to_report(spark, case):
    path, _ = case
    total = corpus.corpus_report(spark, path).collect()[0].asDict()
    rows = [r.asDict() for r in corpus.corpus_report_by_title(spark, path).collect()]
    for col, value in total.items():
        assert sum(r[col] for r in rows) == value
    for r in rows:
        assert r["total_files"] == r["alto_files"] + r["mets_files"] + r["bl_newspaper_files"] + r["other_files"]


def test_issue_coverage(spark, case):
    path, parsed = case
    want = {}
    for f, p in parsed:
        issue = "/".join(f["file_name"].split("/")[:-1][:3])
        w = want.setdefault(issue, {"files": 0, "alto": 0, "valid": 0, "acc": []})
        w["files"] += 1
        w["alto"] += p["format"] == "alto"
        w["valid"] += bool(p["valid"])
        if p["valid"] and p["predicted_word_accuracy"] == p["predicted_word_accuracy"]:
            w["acc"].append(round(p["predicted_word_accuracy"], 1))
    got = {r.issue: r for r in corpus.ocr_issue_coverage(spark, path).collect()}
    assert set(got) == set(want)
    for issue, w in want.items():
        r = got[issue]
        assert (r.files, r.alto_pages, r.metrics_pages) == (w["files"], w["alto"], w["valid"])
        assert r.title == issue.split("/")[0]
        if w["acc"]:
            assert abs(r.mean_accuracy - sum(w["acc"]) / len(w["acc"])) < 1e-9
        else:
            assert r.mean_accuracy is None
