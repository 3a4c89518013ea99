"""Reading file trees."""

from __future__ import annotations

from pathlib import Path

from folio.sources.files import read_volume_files, read_xml_corpus


def test_a_page_tree_is_listed_by_folder(spark, scratch):
    for i in range(40):
        for folder in ("a/b/c", "a/b", "a/b/c/d"):
            Path(scratch, folder).mkdir(parents=True, exist_ok=True)
            Path(scratch, folder, f"{i}.xml").write_text("<x/>")
    spark.sparkContext.setJobGroup("listing", "reads a page tree")
    pages = read_xml_corpus(spark, scratch)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
    tasks = [spark.sparkContext.statusTracker().getStageInfo(s).numTasks for j in jobs for s in spark.sparkContext.statusTracker().getJobInfo(j).stageIds]
    assert sum(tasks) < 120  # one for each file before any is read
    assert {r[0] for r in pages.collect()} == {f"a/b/c/{i}.xml" for i in range(40)}


def _listing_tasks(spark, read, scratch: str) -> int:
    group, tracker = f"{read.__name__} {scratch}", spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup(group, "lists a file tree")
    read(spark, scratch)
    stages = [s for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return sum(tracker.getStageInfo(s).numTasks for s in stages)


def test_issue_folders_are_not_listed_in_tasks_of_their_own(spark, scratch):
    for i in range(80):
        Path(scratch, f"title{i % 8}/{1800 + i // 8}/0101").mkdir(parents=True)
        Path(scratch, f"title{i % 8}/{1800 + i // 8}/0101/page.xml").write_text("<x/>")
    assert _listing_tasks(spark, read_xml_corpus, scratch) < 80


def test_volume_files_are_not_listed_in_tasks_of_their_own(spark, scratch):
    for i in range(80):
        Path(scratch, f"00{i % 8}/deeper").mkdir(parents=True, exist_ok=True)
        Path(scratch, f"00{i % 8}/{i}_text.json").write_text("[]")
        Path(scratch, f"00{i % 8}/deeper/{i}_text.json").write_text("[]")
    assert _listing_tasks(spark, read_volume_files, scratch) < 80
    assert {tuple(r) for r in read_volume_files(spark, scratch).collect()} == {(f"00{i % 8}", f"{i}_text.json", "[]") for i in range(80)}


def test_small_files_share_tasks(spark, scratch):
    Path(scratch, "a/b/c").mkdir(parents=True)
    for i in range(200):
        Path(scratch, f"a/b/c/{i}.xml").write_text(f"<x>{i}</x>")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")  # one file in each partition of the scan
    try:
        pages = read_xml_corpus(spark, scratch)
        assert pages.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
        assert {tuple(r) for r in pages.collect()} == {(f"a/b/c/{i}.xml", f"<x>{i}</x>") for i in range(200)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_file_contents_are_kept_byte_for_byte(spark, scratch):
    # Made up for the test: a byte order mark, both kinds of line breaks and a byte that is no UTF-8.
    body = b"\xef\xbb\xbf<x>\r\n caf\xc3\xa9 \n\xff</x>\n"
    Path(scratch, "a/b/c").mkdir(parents=True)
    Path(scratch, "a/b/c/1.xml").write_bytes(body)
    pages = read_xml_corpus(spark, scratch).selectExpr("cast(content as binary) AS content")
    assert [bytes(r.content) for r in pages.collect()] == [body]
