"""Edge cases on small invented inputs, each checked against a plain-Python version."""

from __future__ import annotations

import math
import os
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folio.functions.markup import decode_references
from folio.functions.settings import parse_accuracy, setting_values
from folio.operators import analysis, books, distributions, ocr
from folio.plans import analysis as analysis_plans
from folio.plans import corpus as corpus_plans
from folio.schemas import CATALOG, PAGE_FILES, VOLUME_FILES
from folio.sources.files import read_catalog
from folio.streaming.pages import PREALLOCATE, use_rocksdb_state
from folio.streaming.volumes import start_volume_stream
from tests.brute_ocr import METRICS, parse

T0 = datetime(2017, 1, 1)

TEN = (
    "Character Count: 1200\nPredicted Word Accuracy: 82.5%\nSuspicious Character Count: 90\n"
    "Word Count: 240\nSuspicious Word Count: 36\nwidth: 4000\nheight: 6000\nxdpi: 300\n"
    "ydpi: 400\nsource-image: scans/page_0001.tif"
)


def alto(settings_block: str, step_attrs: str = "") -> str:
    return f"<alto><Description><ocrProcessingStep{step_attrs}>{settings_block}</ocrProcessingStep></Description></alto>"


# Invented page files, each a case of the markup and settings rules.
FILES = {
    "t/1/a/plain.xml": alto(f"<processingStepSettings>{TEN}</processingStepSettings>"),
    "t/1/a/upper.xml": f"<ALTO><OCRPROCESSINGSTEP ID='x'><PROCESSINGSTEPSETTINGS a=\"1\">{TEN}</PROCESSINGSTEPSETTINGS></OCRPROCESSINGSTEP></ALTO>",
    "t/1/a/truncated.xml": f"<alto><ocrProcessingStep><processingStepSettings>{TEN}",
    "t/1/a/crlf.xml": alto("<processingStepSettings>" + TEN.replace("\n", "\r\n") + "\r\n</processingStepSettings>"),
    "t/1/a/indented.xml": alto("<processingStepSettings>" + "\n".join("   " + l + "\t" for l in TEN.split("\n")) + "</processingStepSettings>"),
    "t/1/a/nine.xml": alto("<processingStepSettings>" + "\n".join(TEN.split("\n")[:9]) + "</processingStepSettings>"),
    "t/1/a/eight.xml": alto("<processingStepSettings>" + "\n".join(TEN.split("\n")[:8]) + "</processingStepSettings>"),
    "t/1/a/blank_line.xml": alto("<processingStepSettings>\n" + TEN + "</processingStepSettings>"),
    "t/1/a/na.xml": alto("<processingStepSettings>" + TEN.replace("1200", "n/a") + "</processingStepSettings>"),
    "t/1/a/comma.xml": alto("<processingStepSettings>" + TEN.replace("1200", "1,000") + "</processingStepSettings>"),
    "t/1/a/nan.xml": alto("<processingStepSettings>" + TEN.replace("82.5", "nan") + "</processingStepSettings>"),
    "t/1/a/entity.xml": alto("<processingStepSettings>" + TEN.replace("scans/", "a&amp;b&lt;&#65;&#x42;&eacute;&nosuch;/") + "</processingStepSettings>"),
    "t/1/a/empty_settings.xml": alto("<processingStepSettings></processingStepSettings>"),
    "t/1/a/self_closed.xml": alto("<processingStepSettings/>"),
    "t/1/a/no_settings.xml": alto("<processingDateTime>2016</processingDateTime>"),
    "t/1/a/second_step.xml": "<alto><ocrProcessingStep></ocrProcessingStep><ocrProcessingStep>"
    f"<processingStepSettings>{TEN}</processingStepSettings></ocrProcessingStep></alto>",
    "t/1/a/comment.xml": alto(f"<!-- <processingStepSettings>{TEN}</processingStepSettings> -->"),
    "t/1/a/commented_step.xml": f"<alto><!-- <ocrProcessingStep> --><BL_newspaper/></alto>",
    "t/1/a/bl.xml": "<bl_NEWSPAPER><page/></bl_NEWSPAPER>",
    "t/1/a/bl_with_step.xml": f"<BL_newspaper>{alto('<processingStepSettings>' + TEN + '</processingStepSettings>')}</BL_newspaper>",
    "t/1/a/longer_tag.xml": "<ocrProcessingStepX>no</ocrProcessingStepX>",
    "t/1/a/valid_x_mets.xml": alto(f"<processingStepSettings>{TEN}</processingStepSettings>"),
    "t/1/a/other.xml": "<document>text</document>",
    "t/1/a/page.txt": alto(f"<processingStepSettings>{TEN}</processingStepSettings>"),
    "t/1/a/space and+plus.xml.bak": alto(f"<processingStepSettings>{TEN}</processingStepSettings>"),
    "t/1/a/more_suspicious.xml": alto("<processingStepSettings>" + TEN.replace("Suspicious Word Count: 36", "Suspicious Word Count: 500") + "</processingStepSettings>"),
}


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(n, c, T0) for n, c in FILES.items()]
    rows.append(("t/1/a/zero.xml", "", T0))
    rows.append(("t/1/a/plain.xml", FILES["t/1/a/plain.xml"], T0))  # listed twice
    return spark.createDataFrame(rows, PAGE_FILES)


def test_parse_agrees_with_python_parser(spark, corpus):
    got = {r.file_name: r for r in ocr.parse_pages(corpus).collect()}
    assert "t/1/a/zero.xml" not in got
    for name, content in FILES.items():
        want = parse(name, content)
        row = got[name]
        assert row.format == want["format"], name
        assert row.has_settings == want["has_settings"], name
        assert row.valid == want["valid"], name
        assert row.reason == want["reason"], name
        if want["settings"] is not None:
            norm = lambda s: s.replace("\r\n", "\n").replace("\r", "\n")
            assert norm(row.settings) == norm(want["settings"]), name
        if want["valid"]:
            for m in METRICS:
                a, b = row[m], want[m]
                assert (a == b) or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (name, m)


def test_named_cases(spark, corpus):
    got = {r.file_name: r for r in ocr.parse_pages(corpus).collect()}
    assert got["t/1/a/valid_x_mets.xml"].format == "mets"
    assert got["t/1/a/bl_with_step.xml"].format == "alto"
    assert got["t/1/a/bl.xml"].format == "bl_newspaper"
    assert got["t/1/a/commented_step.xml"].format == "bl_newspaper"
    assert got["t/1/a/longer_tag.xml"].format == "other"
    assert got["t/1/a/page.txt"].format == "other"
    assert got["t/1/a/second_step.xml"].has_settings is False
    assert got["t/1/a/comment.xml"].has_settings is False
    assert got["t/1/a/self_closed.xml"].settings == ""
    assert got["t/1/a/entity.xml"]["values"][9] == "a&b<AB\u00e9&nosuch;/page_0001.tif"
    for case in ("upper", "truncated", "crlf", "indented", "nine", "nan", "plain", "more_suspicious"):
        assert got[f"t/1/a/{case}.xml"].valid, case
    assert got["t/1/a/blank_line.xml"].reason == "missing_separator"
    assert got["t/1/a/eight.xml"].reason == "too_few_lines"
    assert got["t/1/a/na.xml"].reason == "bad_value"
    assert got["t/1/a/comma.xml"].reason == "bad_value"
    assert got["t/1/a/empty_settings.xml"].reason == "too_few_lines"


def test_distinct_and_report_identities(spark, corpus):
    metrics = ocr.ocr_metrics(corpus).collect()
    assert len([r for r in metrics if r.file_name == "t/1/a/plain.xml"]) == 1
    r = ocr.corpus_report(corpus).collect()[0]
    assert r.total_files == r.alto_files + r.mets_files + r.bl_newspaper_files + r.other_files
    assert r.alto_files == r.output_records + r.alto_without_settings + r.malformed_files
    assert r.output_records == len(metrics)


def test_strict_mode_fails_and_names_file(spark, corpus):
    with pytest.raises(Exception, match="t/1/a/"):
        ocr.ocr_metrics(corpus, on_error="fail").collect()
    clean = corpus.where(F.col("file_name").isin("t/1/a/plain.xml", "t/1/a/nine.xml", "t/1/a/other.xml"))
    assert len(ocr.ocr_metrics(clean, on_error="fail").collect()) == 2


def test_empty_corpus_gives_one_row_of_zeros(spark):
    empty = spark.createDataFrame([], PAGE_FILES)
    assert tuple(ocr.corpus_report(empty).collect()[0]) == (0,) * 8


def test_newest_version_wins(spark, scratch):
    valid = FILES["t/1/a/plain.xml"]
    broken = FILES["t/1/a/na.xml"]
    first = spark.createDataFrame([("p.xml", valid, datetime(2017, 1, 1)), ("q.xml", valid, datetime(2017, 1, 1))], PAGE_FILES)
    second = spark.createDataFrame([("p.xml", broken, datetime(2018, 1, 1)), ("q.xml", broken, datetime(2016, 1, 1))], PAGE_FILES)
    late = spark.createDataFrame([("p.xml", valid, datetime(2017, 6, 1))], PAGE_FILES)
    table = f"{scratch}/newest"
    for batch in (first, second, late, late):
        merged = ocr.merge_latest(batch, table)
    rows = ocr.current_metrics(merged).collect()
    assert [r.file_name for r in rows] == ["q.xml"]
    assert rows[0].modified_at == datetime(2017, 1, 1)


def _catalog(spark, ids):
    fields = {f.name: None for f in CATALOG.fields}
    return spark.createDataFrame([{**fields, "identifier": i} for i in ids], CATALOG)


def _files(spark, items):
    return spark.createDataFrame([(p, c, T0) for p, c in items], VOLUME_FILES)


def test_prefix_matching_rules(spark):
    cat = _catalog(spark, ["00500", "005001", "005001", "0099"])
    raw = _files(
        spark,
        [
            ("0050/005001_01_text.json", '[[1, "a"]]'),
            ("0050/007777_01_text.json", '[[1, "b"]]'),
            ("0051/005001_02_text.json", '[[1, "c"]]'),
            ("0099/0099_text.json", '[[1, "d"]]'),
            ("0050/005001_03_text.json", ""),
        ],
    )
    names = books.volume_file_names(raw)
    pairs = sorted((r.identifier, r.file_name) for r in books.match_volumes(cat, names).collect())
    assert pairs == [
        ("00500", "005001_01_text.json"),
        ("005001", "005001_01_text.json"),
        ("005001", "005001_01_text.json"),
        ("0099", "0099_text.json"),
    ]
    counts = {r.identifier: r.number_of_volumes for r in books.volume_counts(cat, names).collect()}
    assert counts == {"00500": 1, "005001": 1, "0099": 1}
    orphans = {r.file_name: r.reason for r in books.orphan_files(cat, names).collect()}
    assert orphans == {"007777_01_text.json": "no_book", "005001_02_text.json": "wrong_folder"}


def test_invalid_json_fails_only_when_matched(spark):
    cat = _catalog(spark, ["005001"])
    ok = _files(spark, [("0050/005001_01_text.json", '[[1, ""], [2, "x\\ty"]]'), ("0060/006000_01_text.json", "[[1, ")])
    recs = books.volume_records(books.match_volumes(cat, books.volume_contents(ok))).collect()
    assert [(r.number, [tuple(p) for p in r.text_lines]) for r in recs] == [(1, [(1, ""), (2, "x\ty")])]
    bad = _files(spark, [("0050/005001_01_text.json", "[[1, ")])
    with pytest.raises(Exception):
        books.volume_records(books.match_volumes(cat, books.volume_contents(bad))).collect()


def test_volume_numbers(spark):
    from folio.functions.text import volume_number

    df = spark.createDataFrame([(n,) for n in ["i_02_text.json", "i_text.json", "i_1_2_text.json", "i_xx_text.json", "i_003_text.json"]], "n string")
    assert [r[0] for r in df.select(volume_number(F.col("n"))).collect()] == [2, 0, 0, 0, 3]


def test_word_proportions(spark):
    df = spark.createDataFrame([(200, 50), (0, 0), (0, 3), (None, 1), (10, 15)], "word_count bigint, suspicious_word_count bigint")
    got = [(r.fine_pct, r.suspicious_pct) for r in analysis.with_word_proportions(df).collect()]
    assert got == [(75.0, 25.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (-50.0, 150.0)]


def test_full_text_and_page_stats(spark):
    # Made-up page texts with tabs, no-break spaces and blank pages.
    vols = spark.createDataFrame(
        [("1", "f", 1, [(1, ""), (2, " a\tb  "), (3, "\u001cc\n")])],
        "identifier string, file_name string, number int, text_lines array<struct<page:int,text:string>>",
    )
    assert vols.select(books.full_text(F.col("text_lines"))).collect()[0][0] == "a b c"
    s = books.page_stats(vols).collect()[0]
    assert (s.pages, s.nonblank_pages, s.characters, s.longest_page) == (3, 2, 9, 6)


def _np_histogram(xs):
    # The binning rule written with NumPy for comparison.
    xs = np.asarray(xs, dtype=float)
    n = len(xs)
    q1, q3 = np.percentile(xs, [25, 75])
    w = 2 * (q3 - q1) / n ** (1 / 3)
    lo_x, hi_x = xs.min(), xs.max()
    if n < 2:
        k = 1
    elif w > 0:
        k = min(50, math.ceil((hi_x - lo_x) / w))
    else:
        k = min(50, math.floor(math.sqrt(n)))
    k = max(k, 1)
    a, b = (lo_x - 0.5, hi_x + 0.5) if lo_x == hi_x else (lo_x, hi_x)
    counts = [0] * k
    for x in xs:
        counts[min(math.floor((x - a) * k / (b - a)), k - 1)] += 1
    return k, counts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50).map(lambda v: v / 2), min_size=1, max_size=60))
def test_histogram_properties(spark, xs):
    df = spark.createDataFrame([("s", float(x)) for x in xs], "series string, x double")
    rows = sorted(distributions.histogram(df, ["series"]).collect(), key=lambda r: r.bin)
    k, counts = _np_histogram(xs)
    assert [r["count"] for r in rows] == counts
    assert len(rows) == k
    assert sum(r["count"] for r in rows) == len(xs)
    assert abs(sum(r.density * (r.hi - r.lo) for r in rows) - 1) < 1e-9


def test_distributions_on_degenerate_input(spark):
    schema = "series string, x double"
    empty = spark.createDataFrame([], schema)
    assert distributions.histogram(empty, ["series"]).count() == 0
    one = spark.createDataFrame([("s", 3.0)], schema)
    assert [tuple(r)[1:5] for r in distributions.histogram(one, ["series"]).collect()] == [(0, 2.5, 3.5, 1)]
    assert distributions.density(one, ["series"]).count() == 0
    const = spark.createDataFrame([("s", 2.0)] * 9, schema)
    assert distributions.density(const, ["series"]).count() == 0
    assert sum(r["count"] for r in distributions.histogram(const, ["series"]).collect()) == 9
    nan = spark.createDataFrame([("s", float("nan")), ("s", 1.0), ("s", None)], schema)
    vals = distributions.finite_values(nan, ["series"], F.col("x"))
    assert vals.count() == 1


def test_density_matches_numpy(spark):
    xs = [1.0, 2.0, 2.0, 3.5, 7.0, 7.25]
    df = spark.createDataFrame([("s", x) for x in xs], "series string, x double")
    rows = sorted(distributions.density(df, ["series"]).collect(), key=lambda r: r.point)
    arr = np.asarray(xs)
    h = arr.std(ddof=1) * len(arr) ** (-0.2)
    grid = np.linspace(arr.min() - 3 * h, arr.max() + 3 * h, 100)
    want = np.exp(-(((grid[:, None] - arr[None, :]) / h) ** 2) / 2).sum(1) / (len(arr) * h * math.sqrt(2 * math.pi))
    assert len(rows) == 100
    assert np.allclose([r.density for r in rows], want, rtol=1e-9)
    assert np.allclose([r.x for r in rows], grid, rtol=1e-12)


def test_exact_quantiles_spread_over_slices(spark):
    xs = list(range(1, 1001))
    df = spark.createDataFrame([("s", float(x)) for x in xs], "series string, x double")
    vals = distributions.finite_values(df, ["series"], F.col("x"))
    counts = distributions.value_counts(vals, ["series"])
    q = distributions.exact_quantiles(
        counts, distributions.series_stats(counts, ["series"]), ["series"],
        {"q1": 0.25, "med": 0.5, "q3": 0.75},
    ).collect()[0]
    assert (q.q1, q.med, q.q3) == tuple(np.percentile(xs, [25, 50, 75]))


def test_plans_stay_in_the_jvm_and_avoid_products(spark, corpus):
    plan = ocr.ocr_metrics(corpus)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    cat = _catalog(spark, ["005001"])
    names = books.volume_file_names(_files(spark, [("0050/005001_01_text.json", "[]")]))
    join_plan = books.match_volumes(cat, names)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in join_plan and "NestedLoop" not in join_plan


def test_name_filter_is_pushed_to_the_scan(spark, tables):
    from folio.plans import corpus as plans

    plan = plans.data_file_filter(spark, tables["sf0.001"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "StringContains(file_name,.xml)" in plan


def test_numeric_references_of_any_length(spark):
    rows = [("&#00000065;&#x0000000041;",), ("&#99999999999999999999;",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(decode_references(F.col("t"))).collect()]
    assert got == ["AA", "&#99999999999999999999;"]


def test_a_lone_line_break_is_a_line_without_a_value(spark):
    rows = [("\n",), ("",), ("a: 1\n",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(setting_values(F.col("s"))).collect()]
    assert got == [None, [], ["1"]]


def test_infinity_is_spelt_inf(spark):
    rows = [("inf",), ("infinity",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_accuracy(F.col("s"))).collect()]
    assert got == [float("inf"), None]


@pytest.mark.parametrize(
    "content",
    ['[["1","a"]]', "[[1,5]]", "[[1,'a']]", '[[1,"a"]] trailing', '[[1,"a"]]] [', '[[3000000000,"a"]]', '[[1.0,"a"]]',
     '[[1,null]]', '[[1,"a",2]]', '[[1]]', "[1]", "[null]", "{}", "null", "1", '[[1,"a"]'],
)  # made up: volume files that are not lists of [integer, string] pairs
def test_volume_json_is_read_strictly(spark, content):
    files = spark.createDataFrame([(content, "p")], "content string, path string")
    assert files.select(books.volume_pages(F.col("content"), strict=False)).first()[0] is None
    with pytest.raises(Exception, match="not a JSON list"):
        files.select(books.volume_pages(F.col("content"), strict=True)).collect()


def test_valid_volume_json_keeps_text_and_order(spark):
    content = r' [[2, ""], [-1, "a\n\u00e9 \"q\" é"] , [2, "1"]] ' + "\n"
    files = spark.createDataFrame([(content,), ("[]",)], "content string")
    pages = [r[0] for r in files.select(books.volume_pages(F.col("content"), strict=False)).collect()]
    assert [[tuple(p) for p in v] for v in pages] == [[(2, ""), (-1, 'a\né "q" é'), (2, "1")], []]


@pytest.mark.parametrize("content", ['{"identifier": "1"}', "", '[{"identifier": "1"}] junk', '[{"identifier": "1"}', "[1]"])
def test_a_catalogue_that_is_not_an_array_of_objects_fails(spark, scratch, content):
    path = f"{scratch}/catalogue.json"
    with open(path, "w") as file:
        file.write(content)
    with pytest.raises(Exception):
        read_catalog(spark, path).collect()


def test_stream_state_reserves_no_disk_space(spark):
    session = spark.newSession()
    use_rocksdb_state(session)
    assert session.conf.get(PREALLOCATE) == "false"
    session.conf.set(PREALLOCATE, "true")
    use_rocksdb_state(session)
    assert session.conf.get(PREALLOCATE) == "true"


def test_volume_stream_keeps_no_state(spark, scratch):
    spark.createDataFrame([("0050/005000001_01.json", '[[1,"a"]]', None)], VOLUME_FILES).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(VOLUME_FILES).parquet(f"{scratch}/in")
    query = start_volume_stream(_catalog(spark, ["005000001"]), stream, f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert [r.identifier for r in spark.read.parquet(f"{scratch}/out").collect()] == ["005000001"]


def test_the_page_job_delivers_metrics_and_census(spark, scratch):
    folder = f"{scratch}/pages/1/2/3"
    os.makedirs(folder)
    for name, content in (("a.xml", FILES["t/1/a/plain.xml"]), ("b.xml", "<other/>")):
        with open(f"{folder}/{name}", "w") as file:
            file.write(content)
    for _ in range(2):
        metrics, census = corpus_plans.run_ocr_quality(spark, f"{scratch}/pages", f"{scratch}/metrics", f"{scratch}/census")
        assert [r.file_name for r in metrics.collect()] == ["1/2/3/a.xml"]
        assert [(r.total_files, r.output_records) for r in census.collect()] == [(2, 1)]


def test_the_analysis_job_shows_the_first_rows(spark, tables, capsys):
    analysis_plans.quality_analysis_job(spark, tables["sf0.001"])
    first = analysis_plans.metrics_preview(spark, tables["sf0.001"]).first()
    assert first.file_name in capsys.readouterr().err


def test_exact_quartiles_do_not_depend_on_reused_exchanges(spark):
    from folio.operators.distributions import exact_quantiles, series_stats, staged_counts

    n = 400_000
    values = spark.range(n).select(F.lit("s").alias("series"), (F.sqrt(F.col("id") * 1.0)).alias("x"))
    found = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        counts = staged_counts(values, ["series"])
        found.append(tuple(exact_quantiles(counts, series_stats(counts, ["series"]), ["series"], {"q1": 0.25, "q3": 0.75}).first()))
    spark.conf.unset("spark.sql.exchange.reuse")
    at = [0.25 * (n - 1), 0.75 * (n - 1)]
    want = [int(p) ** 0.5 + ((int(p) + 1) ** 0.5 - int(p) ** 0.5) * (p % 1) for p in at]
    assert found[0] == found[1]
    assert list(found[0][1:]) == pytest.approx(want, abs=1e-9)


def test_a_median_beside_minus_infinity(spark):
    from folio.operators.distributions import exact_quantiles, series_stats, staged_counts

    rows = spark.createDataFrame([("a", float("-inf")), ("a", 5.0), ("b", 5.0), ("b", float("inf"))], "series string, x double")
    counts = staged_counts(rows, ["series"])
    got = {r[0]: r[1] for r in exact_quantiles(counts, series_stats(counts, ["series"]), ["series"], {"q": 0.5}).collect()}
    assert got == {"a": float("-inf"), "b": float("inf")}
