"""Tables of newest versions: merges in any order, repeats, failures and stops."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.operators.books import CURRENT_VOLUME, current_volumes, merge_volumes
from folio.sources import newest
from folio.sources.newest import merge_newest, read_newest

SCHEMA = StructType().add("name", "string").add("modified_at", "timestamp").add("value", "integer")


def _day(n: int) -> datetime:
    return datetime(2018, 1, n)


def _rows(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_merges_in_any_order(spark, scratch):
    draw = random.Random(1)
    log = [(f"k{draw.randrange(30)}", _day(draw.randrange(1, 28))) for _ in range(120)]
    log = [(k, d, hash((k, d.day)) % 1000) for k, d in log]  # copies are equal
    want = {k: (k, d, v) for k, d, v in sorted(log, key=lambda r: r[1])}
    for order in range(2):
        draw.shuffle(log)
        table = f"{scratch}/t{order}"
        for at in range(0, 120, 40):
            merged = merge_newest(spark.createDataFrame([*log[at : at + 40], (None, _day(1), 0), ("x", None, 0)], SCHEMA), table, SCHEMA, key="name", parts=4)
        assert _rows(merged) == set(want.values())


def test_only_changed_parts_are_written(spark, scratch):
    table = f"{scratch}/t"
    merge_newest(spark.createDataFrame([(f"k{i}", _day(2), i) for i in range(40)], SCHEMA), table, SCHEMA, key="name", parts=8)
    first = newest._folders(spark, table, 1)
    merge_newest(spark.createDataFrame([("k3", _day(3), 0), ("k4", _day(1), 0)], SCHEMA), table, SCHEMA, key="name")
    second = newest._folders(spark, table, 2)
    assert sum(first[p] != second[p] for p in first) == 1
    merge_newest(spark.createDataFrame([("k3", _day(3), 5)], SCHEMA), table, SCHEMA, key="name")  # nothing new
    assert newest._latest_list(spark, table) == 2


def test_a_merge_that_stops_changes_nothing(spark, scratch, monkeypatch):
    table = f"{scratch}/t"
    merge_newest(spark.createDataFrame([("a", _day(1), 1)], SCHEMA), table, SCHEMA, key="name")
    more = spark.createDataFrame([("a", _day(2), 2), ("b", _day(2), 2)], SCHEMA)

    class Stopped(Exception):
        pass

    writer = type(more.write)
    parquet = writer.parquet
    for step in range(3):  # before the new rows, the new parts and the new list are written
        calls = []

        def stop(self, *args, **options):
            calls.append(args)
            if len(calls) > step:
                raise Stopped
            return parquet(self, *args, **options)

        monkeypatch.setattr(writer, "parquet", stop)
        with pytest.raises(Stopped):
            merge_newest(more, table, SCHEMA, key="name")
        monkeypatch.setattr(writer, "parquet", parquet)
        assert _rows(read_newest(spark, table, SCHEMA)) == {("a", _day(1), 1)}
    assert _rows(merge_newest(more, table, SCHEMA, key="name")) == {("a", _day(2), 2), ("b", _day(2), 2)}


FILES = "path string, content string, modified_at timestamp"


def test_merge_volumes(spark, scratch):
    # Made-up deliveries; 0000 holds two books, one's identifier being the start of the other's.
    catalog = spark.createDataFrame([("00001",), ("000012",), ("000012",)], "identifier string")
    table = f"{scratch}/volumes"

    def merge(*files):
        return {(r[0], r[1]): (r[2], [tuple(p) for p in r[3]], r[4].day) for r in merge_volumes(catalog, spark.createDataFrame(files, FILES), table).collect()}

    both = "0000/000012_03_text.json"
    first = merge((both, '[[1,"new"]]', _day(5)), (both, "[[1,", _day(4)), ("0000/x.json", "broken", _day(1)), ("0000/00001_text.json", '[[1,"a"]]', _day(1)))
    assert first == {
        (both, "00001"): (3, [(1, "new")], 5),
        (both, "000012"): (3, [(1, "new")], 5),
        ("0000/00001_text.json", "00001"): (0, [(1, "a")], 1),
    }
    assert merge((both, "[[1,", _day(3)), (both, '[[1,"new"]]', _day(5))) == first
    with pytest.raises(Exception, match="not a JSON list"):
        merge((both, "[[1,", _day(6)))
    assert current_volumes(read_newest(spark, table, CURRENT_VOLUME)).count() == 3
    emptied = merge((both, "", _day(7)))
    assert set(emptied) == {("0000/00001_text.json", "00001")}
    assert merge((both, '[[1,"late"]]', _day(6))) == emptied


def test_read_newest_before_any_merge(spark, scratch):
    assert read_newest(spark, f"{scratch}/none", SCHEMA).count() == 0
    empty = merge_newest(spark.createDataFrame([], SCHEMA), f"{scratch}/none", SCHEMA, key="name")
    assert empty.select(F.count("*")).first()[0] == 0
