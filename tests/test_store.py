"""The book store, the metrics sinks and the CSV export, on small invented inputs."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from folio.plans import books as plans
from folio.schemas import CATALOG, METRICS, VOLUME_FILES
from folio.sources.files import read_metrics_csv
from folio.sources.sinks import lookup, write_library, write_metrics, write_metrics_csv

T0 = datetime(2017, 1, 1)


def _inputs(spark, bad=False):
    fields = {f.name: None for f in CATALOG.fields}
    cat = spark.createDataFrame(
        [{**fields, "identifier": i, "title": [f"Book {i}"]} for i in ["005000001", "005000002", "005000002", "006000007"]],
        CATALOG,
    )
    content = "[[1, " if bad else '[[1, ""], [2, "Some text"]]'
    files = spark.createDataFrame(
        [
            ("0050/005000001_01_text.json", content, T0),
            ("0050/005000001_02_text.json", '[[1, "x"]]', T0),
            ("0060/006000007_text.json", '[[1, "y"]]', T0),
            ("0070/007000000_01_text.json", "not json at all", T0),
        ],
        VOLUME_FILES,
    )
    return cat, files


def test_ingest_replaces_and_validates(spark, scratch):
    cat, files = _inputs(spark)
    store = f"{scratch}/store"
    first = plans.ingest(spark, cat, files, store, database="store_test", buckets=4)
    assert first.count() == 4
    assert spark.table("store_test.volumes").count() == 3
    again = plans.ingest(spark, cat, files, store, database="store_test", buckets=4)
    assert again.count() == 4
    assert spark.table("store_test.volumes").count() == 3
    counts = {r.identifier: r.number_of_volumes for r in again.collect()}
    assert counts == {"005000001": 2, "005000002": 0, "006000007": 1}

    bad_cat, bad_files = _inputs(spark, bad=True)
    with pytest.raises(Exception):
        plans.ingest(spark, bad_cat, bad_files, store, database="store_test", buckets=4)
    assert spark.table("store_test.metadata").count() == 4
    assert spark.table("store_test.volumes").count() == 3

    wanted = ["006000007", "00600000", "missing"]
    for keys in (wanted, spark.createDataFrame([(k,) for k in wanted * 2], "key string")):
        found = plans.lookup_books(spark, keys, database="store_test")
        assert [(r.identifier, r.number_of_volumes, r.volume_rows) for r in found.collect()] == [("006000007", 1, 1)]
    plan = lookup(spark, "store_test.metadata", ["006000007"])._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 4" in plan


def _metrics(spark):
    rows = [
        ("a/1/x.xml", 10, 82.5, 1, 5, 1, 4000, 6000, 300, 400),
        ('b/2/"quoted", name.xml', None, float("nan"), None, 0, 3, 1, 2, 3, 4),
    ]
    return spark.createDataFrame(rows, METRICS)


def test_parquet_sink_overwrites(spark, scratch):
    target = f"{scratch}/metrics"
    write_metrics(_metrics(spark), target)
    write_metrics(_metrics(spark), target)
    back = spark.read.parquet(target)
    assert back.count() == 2
    assert back.schema == METRICS
    assert len(glob.glob(os.path.join(target, "*.parquet"))) <= 5000


def test_csv_export_round_trip(spark, scratch):
    target = f"{scratch}/csv"
    write_metrics_csv(_metrics(spark), target)
    header = open(sorted(glob.glob(os.path.join(target, "part-*.csv")))[0]).readline().rstrip("\n")
    assert header.startswith(",file_name,character_count")
    back = read_metrics_csv(spark, target).collect()
    assert sorted(r._c0 for r in back) == [0, 1]
    names = {r.file_name: r for r in back}
    assert set(names) == {"a/1/x.xml", 'b/2/"quoted", name.xml'}
    odd = names['b/2/"quoted", name.xml']
    assert odd.character_count is None and odd.predicted_word_accuracy != odd.predicted_word_accuracy


def test_a_reload_leaves_begun_readers_their_files_and_a_failed_one_changes_nothing(spark, scratch):
    def load(value, broken=False):
        books = spark.createDataFrame([("000000001", value)], "identifier string, title string")
        volumes = books.select("identifier", F.raise_error(F.lit("broken")).cast("string").alias("v") if broken else F.lit("v").alias("v"))
        write_library(books, volumes, scratch, "reloaded", buckets=2)

    load("old")
    begun = lookup(spark, "reloaded.metadata", ["000000001"])
    load("new")
    assert begun.first()["title"] == "old"
    with pytest.raises(Exception, match="broken"):
        load("bad", broken=True)
    assert lookup(spark, "reloaded.metadata", ["000000001"]).first()["title"] == "new"


def test_a_reload_that_stops_while_names_change_leaves_readable_tables(spark, scratch, monkeypatch):
    def load(value):
        books = spark.createDataFrame([("000000001", value)], "identifier string, title string")
        write_library(books, books.withColumnRenamed("title", "v"), scratch, "stopped", buckets=2)

    load("old")
    sql = type(spark).sql
    changes = []

    def stop_after(allowed):
        def run(self, query, *args, **options):
            if query.startswith(("ALTER", "DROP")):
                changes.append(query)
                if len(changes) > allowed:
                    raise InterruptedError(query)
            return sql(self, query, *args, **options)

        return run

    for allowed in range(4):
        changes.clear()
        monkeypatch.setattr(type(spark), "sql", stop_after(allowed))
        with pytest.raises(InterruptedError):
            load(f"new{allowed}")
        monkeypatch.setattr(type(spark), "sql", sql)
        for table in ("metadata", "volumes"):
            assert spark.table(f"stopped.{table}").count() == 1
    load("last")
    assert spark.table("stopped.metadata").first()["title"] == spark.table("stopped.volumes").first()["v"] == "last"
