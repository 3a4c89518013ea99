"""Archives written and read back."""

from __future__ import annotations

import glob

import pytest

from folio.llm.warc import frames, read_archives, write_archives


@pytest.fixture()
def pages(spark):
    """Made-up pages: copies, an empty and a null one, and a repeated row."""
    html = ["<p>one</p>", "<p>one</p>", "", None, "é" * 50_000, "<p>two</p>\n"]
    rows = [(i, f"https://example.org/{i} x", h) for i, h in enumerate(html)]
    return spark.createDataFrame([*rows, rows[-1], (None, None, "<p>one</p>")], "page_id long, url string, html string")


def test_round_trip(spark, pages, scratch):
    write_archives(pages.repartition(3), f"{scratch}/a")
    rows = read_archives(spark, f"{scratch}/a").collect()
    assert sorted((r["page_id"] or "", r["record_type"], r["refers_to"]) for r in rows) == [
        ("", "revisit", "0"), ("0", "response", None), ("1", "revisit", "0"), ("2", "response", None), ("3", "revisit", "2"),
        ("4", "response", None), ("5", "response", None), ("5", "response", None),
    ]
    payloads = {r["page_id"]: r["payload"] for r in rows if r["record_type"] == "response"}
    assert payloads["4"].decode() == "é" * 50_000 and payloads["5"] == b"<p>two</p>\n"
    assert {r["payload_bytes"] for r in rows if r["page_id"] in ("0", "1")} == {10}


def test_damaged_and_empty_archives(spark, pages, scratch):
    write_archives(pages.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0
    write_archives(pages.coalesce(1), f"{scratch}/a")
    data = open(glob.glob(f"{scratch}/a/part-*")[0], "rb").read()
    assert next(frames(memoryview(data)))[0] == 0x184D2A5D
    (tmp := open(f"{scratch}/cut.warc.zst", "wb")).write(data[:-30])
    tmp.close()
    with pytest.raises(Exception, match="truncated frame"):
        read_archives(spark, f"{scratch}/cut.warc.zst").count()
