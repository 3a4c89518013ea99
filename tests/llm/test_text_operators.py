"""Operators on document texts against plain Python, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from folio.llm import decontamination, jaccard_join, words
from folio.llm.decontamination import drop_contaminated, find_contamination, tile
from folio.llm.jaccard_join import similar_documents
from folio.llm.language_id import fit_languages, identify_languages
from folio.llm.licence_scan import scan_licences
from folio.llm.licence_texts import NOTICES
from folio.llm.packing import SumOfSquaresPacker, _close, pack_documents
from folio.llm.personal_data import find_personal_data, learn_contexts, mask_personal_data
from folio.llm.quality_classifier import fit_quality, score_quality
from folio.llm.quality_rules import clean_lines
from folio.llm.sharding import balanced_shards

DOCS = "doc_id long, text string, lang string, kept string"  # "kept" clashes with a result column
WORDS = "river stone market window letter garden winter paper morning silver bridge captain island harvest".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, nulls, empty, very long and repeated rows."""
    base = prose(1, 120)
    texts = [base, base, base.replace("river", "River", 1), base + " one more", None, "", " \n\t", "single", "single", "two words"]
    texts += [prose(2, 30_000), prose(3, 80), prose(3, 79), "é " * 70]
    rows = [(i, t, "en" if i % 2 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(9, 60), None, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None, size: int) -> frozenset:
    found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    runs = [tuple(found[i : i + size]) for i in range(len(found) - size + 1)]
    return frozenset(runs or ([tuple(found)] if found else []))


@pytest.mark.parametrize(("size", "threshold", "block"), [(3, 0.9, 1024), (5, 0.8, 1024), (5, 0.8, 3)])
def test_similar_documents_find_every_link(spark, monkeypatch, size, threshold, block):
    monkeypatch.setattr(jaccard_join, "_BLOCK", block)
    draw = random.Random(size)
    texts = []
    for family in range(12):  # families of edited copies, chained so that far members differ
        text = prose(family, draw.choice([6, 30, 90])).split()
        for _ in range(draw.randrange(1, 9) if family else 40):
            text = [w if draw.random() > 0.02 else "edited" for w in text]
            texts.append(" ".join(text))
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= threshold * len(a | b) - 1e-9:
                root = [root[j] if r == root[i] else r for r in root]
    smallest = {r: root.index(r) for r in root}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in similar_documents(rows, size=size, threshold=threshold).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == {i: smallest[r] for i, r in enumerate(root)}
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


def test_similar_documents_odd_rows(docs, empty):
    got = [(r[0], r[2]) for r in similar_documents(docs, size=3, threshold=0.9).collect()]
    found = dict(got)
    assert len(got) == docs.count()
    assert found[0] == found[1] == found[2] == found[3] == 0
    assert [found[i] for i in (4, 5, 6, 7, 8, 9, None)] == [4, 5, 6, 7, 7, 9, None]
    assert similar_documents(empty).count() == 0


def test_clean_lines_counts_and_judges(spark, docs, empty):
    noisy = "\n".join(["good words stand here, " + prose(k, 12) + "." for k in range(8)] + ["a | b | c | d"])
    junk = "SALE!! NOW!! " * 40
    texts = [noisy, junk, "same line\nsame line\n\n" * 30, "a b c a b c a b", None]
    for r in clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = r["text"] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(found, found[1:], found[2:]))
        covered = {k + d for k, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["kept"] == (r["doc_id"] == 0)
        if r["doc_id"] == 0:
            assert r["clean_text"] == text.rpartition("\n")[0] and r["failed_lines"] == 1
    assert clean_lines(docs).columns.count("kept") == 1 and clean_lines(docs).count() == docs.count()
    assert clean_lines(empty).count() == 0


def test_packing_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = pack_documents(docs.where("doc_id is not null").distinct(), path, 1, window=64).collect()
    plain, built = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(built.setdefault(r["doc_id"], []))
        built[r["doc_id"]] += np.frombuffer(r["tokens"], "<u4").tolist()
    for r in docs.where("doc_id is not null").distinct().collect():
        assert built[r["doc_id"]] == [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 1]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert all(n <= 64 and n & (n - 1) == 0 for n in filled.values())
    assert pack_documents(empty, path, 1).count() == 0


def test_packer_keeps_levels_even():
    packer = SumOfSquaresPacker(10)
    for size in (6, 6, 3):
        assert packer.place(("d",), size) is None
    # A second window at level 6 costs most, so the 3 joined one of them.
    assert packer.levels[6] == 1 and packer.levels[9] == 1
    assert len(packer.place(("d",), 4)) == 2


def test_only_the_emptiest_windows_are_cut_up():
    draw, packer, full = random.Random(3), SumOfSquaresPacker(100), []
    for row in range(500):
        size = draw.randrange(1, 90)
        full += filter(None, [packer.place((row, 0, np.arange(size), size), size)])
    still_open = packer.rest()
    closed = list(_close(still_open, 100))
    filled = [sum(len(p[2]) for p in pieces) for pieces in closed]
    assert all(n == 100 or n & (n - 1) == 0 for n in filled)
    assert sum(filled) == sum(len(p[2]) for pieces in still_open for p in pieces)
    names = [[p[0] for p in pieces] for pieces in closed]
    for pieces, after in zip(still_open[: len(still_open) // 2], names):
        assert after[: len(pieces)] == [p[0] for p in pieces]
    for row in {r for n in names for r in n}:
        ids = np.concatenate(sorted((p[2] for pieces in closed for p in pieces if p[0] == row), key=lambda x: x[0]))
        assert ids.tolist() == list(range(len(ids)))


def test_personal_data_by_form_and_context(spark, docs, empty):
    # Made-up identifiers; none belongs to anybody.
    text = "Write to a.b@example.org, 10.0.0.256 or 10.0.0.25, +1 (555) 010-0199, card 4111 1111 1111 1111; password=hunter2."
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["spans"]] for r in find_personal_data(rows, ["password="]).collect()}
    assert got == {
        1: [
            ("email", "a.b@example.org"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 010-0199"),
            ("card", "4111 1111 1111 1111"), ("secret", "hunter2"),
        ],
        2: [],
    }
    keys = [(i, f"login code: {zlib.crc32(str(i).encode()):010x}ab12cd34 note: {WORDS[i % 9]}") for i in range(30)]
    assert learn_contexts(spark.createDataFrame(keys, "doc_id long, text string")) == ["code:"]
    assert mask_personal_data(rows, []).where("doc_id = 1").first()["text"].startswith("Write to <email>, 10.0.0.256 or <ip>, <phone>")
    assert mask_personal_data(docs, []).columns == docs.columns
    assert learn_contexts(empty) == [] and find_personal_data(empty, []).count() == 0


def test_labelled_values_are_masked_whole(spark):
    # Made-up secrets: parts known by their form, a long one, and values inside a value.
    secrets = ["abcdefghijklmnop1.abcdefghijklmnop2.sig_na-ture", "ab/" * 300 + "end", "x-a.b@example.org", "one=1;", "a1b2/x?token=c3d4"]
    texts = [f"token={s} after" for s in secrets] + ["token=" * 100_000 + "last after"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r["text"] for r in mask_personal_data(rows, ["token="]).orderBy("doc_id").collect()]
    want = ["<secret> after"] * 2 + ["<email> after", "<secret>; after"] + ["<secret> after"] * 2
    assert masked == [f"token={w}" for w in want]
    spans = find_personal_data(rows, ["token="]).where("doc_id = 0").first()["spans"]
    assert [(s["start"], s["end"]) for s in spans] == [(6, 23), (6, 6 + len(secrets[0])), (24, 41)]
    assert learn_contexts(rows) == []


def test_every_good_label_is_learned(spark):
    # Made-up keys: 1100 labels with five values each.
    texts = [" ".join(f"k{k}={zlib.crc32(f'{k} {i}'.encode()):010x}ab12cd34" for k in range(1100)) for i in range(5)]
    found = learn_contexts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sorted(found) == sorted(f"k{k}=" for k in range(1100))


def test_licences_named_and_quoted(spark, docs, empty):
    edited = NOTICES["bsd"].replace("source and binary", "any")
    texts = ["under the MIT  License, or the mit\nlicense.", "x " + edited, "the license of the software", None]
    got = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s["label"], s["first_word"], s["phrase"]) for s in r["spans"]] for r in got] == [
        [("mit", 2, True), ("mit", 6, True)], [("bsd", 1, False)], [], [],
    ]
    assert scan_licences(docs).count() == docs.count() and scan_licences(empty).count() == 0


def test_contamination_survives_reordering(spark, docs, empty):
    item = prose(50, 40).split()
    texts = [" ".join(["lead", *item[20:], "and", *item[:20]]), " ".join(item[:12]), prose(51, 60), None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short one")], "item_id int, text string")
    found = find_contamination(rows, items).collect()
    assert [(r["doc_id"], r["item_id"], r["tiles"], r["coverage"]) for r in found] == [(0, 7, 2, 1.0)]
    assert sorted(r["doc_id"] for r in drop_contaminated(rows, items).collect()) == [1, 2, 3]
    assert find_contamination(rows, items, block_words=10).count() == 1
    assert find_contamination(docs, items).count() == 0 and drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert find_contamination(empty, items).count() == 0


def test_contamination_by_short_items_and_scripts_without_spaces(spark):
    chinese = "春天的河水慢慢流过古老的石桥"
    texts = ["He asked: Photosynthesis requires chlorophyll? Yes.", f"他说{chinese}然后走了", "requires chlorophyll", "a short one", "春天的花"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(
        [(1, "photosynthesis requires chlorophyll"), (2, chinese), (3, "short one")], "item_id int, text string"
    )
    found = find_contamination(rows, items).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["item_id"], r["covered_words"], r["first_word"], r["last_word"]) for r in found] == [
        (0, 1, 3, 2, 4), (1, 2, 14, 2, 15),
    ]
    assert sorted(r["doc_id"] for r in drop_contaminated(rows, items).collect()) == [2, 3, 4]


def test_repeated_benchmark_texts_are_seeded_once(spark):
    item = prose(50, 40)
    items = spark.createDataFrame([*((i, item) for i in range(50)), (None, item), (50, prose(52, 40))], "item_id int, text string")
    blocks = list(decontamination._seed_blocks(items, "text", 5, 20, 2_000_000))
    assert [len(b.ids) for b in blocks] == [2]
    rows = spark.createDataFrame([(1, "lead " + item)], "doc_id long, text string")
    found = find_contamination(rows, items).collect()
    assert Counter(r["item_id"] for r in found) == Counter([*range(50), None])


def test_tiles_never_overlap():
    places = [(0, 0), (1, 1), (2, 2), (2, 0), (7, 2)]  # a run of 5, and shorter ones that touch it
    assert tile(places, 3) == [(5, 0, 0)]


def test_languages_and_quality_of_held_out_texts(spark, tables, empty):
    docs = spark.read.parquet(f"{tables['sf0.01']}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held))
    got = identify_languages(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id").where("lang is not null")
    assert got.where("lang = lang_pred").count() >= 0.95 * got.count()
    odd = identify_languages(spark.createDataFrame([(1, None), (2, "123 !"), (3, "x")], "doc_id long, text string"), model)
    assert [r["lang_pred"] == "und" for r in odd.orderBy("doc_id").collect()] == [True, True, False]
    assert identify_languages(docs, fit_languages(empty)).where("lang_pred != 'und'").count() == 0

    labels = spark.read.parquet(f"{tables['sf0.01']}/labels.parquet")
    scores = score_quality(docs.where(held), fit_quality(docs, labels.where(~held))).join(labels, "doc_id")
    assert scores.where((F.col("score") >= 0.5) == (F.col("quality") == 1)).count() >= 0.95 * scores.count()
    nothing = fit_quality(docs, labels.limit(0))
    assert [r["score"] for r in score_quality(docs.limit(3), nothing).collect()] == [0.5] * 3


def test_shards_are_even_and_keep_groups_together(spark):
    # One group holds a third of all rows, more than ten shards can take.
    rows = [(i, "hot" if i % 3 == 0 else f"g{i // 6}" if i % 3 == 1 else None) for i in range(1200)]
    dealt = balanced_shards(spark.createDataFrame(rows, "doc_id long, link string"), "link", 7, ties=["doc_id"]).collect()
    by_shard = {s: sorted(r["slot"] for r in dealt if r["shard"] == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert {len(s) for s in by_shard.values()} == {171, 172} and len(dealt) == 1200
    places: dict = {}
    for r in dealt:
        if r["link"]:
            places.setdefault(r["link"], set()).add(r["shard"])
    assert len(places.pop("hot")) <= 5
    assert sum(len(s) > 1 for s in places.values()) <= 5
    assert balanced_shards(spark.createDataFrame([], "doc_id long, link string"), "link", 7, ties=["doc_id"]).count() == 0


def test_shards_follow_links_between_groups(spark):
    # Circles of ten rows, each linked with three others of its circle; every row is a group of its own.
    draw = random.Random(5)
    names = [f"{zlib.crc32(str(i).encode()):08x}" for i in range(1000)]
    pairs = [(names[i], names[i - i % 10 + (i + k) % 10]) for i in range(1000) for k in draw.sample(range(1, 10), 3)]
    rows = spark.createDataFrame(list(enumerate(names)), "doc_id long, link string")
    links = spark.createDataFrame([*pairs, (names[1], names[1]), (names[2], "nowhere"), (None, names[3])], "a string, b string")

    def cut(**options) -> float:
        dealt = balanced_shards(rows, "link", 5, ties=["doc_id"], links=links, **options).collect()
        shard = {r["link"]: r["shard"] for r in dealt}
        assert Counter(shard.values()) == dict.fromkeys(range(5), 200) and len(dealt) == 1000
        return sum(shard[a] != shard[b] for a, b in pairs) / len(pairs)

    assert cut(spread=0, rounds=0) > 0.7  # by chance it is 0.8
    assert cut() < 0.3


def test_word_hashes_agree_wherever_a_word_stands():
    data = np.frombuffer("Ab cd\tabab cd é".encode(), np.uint8)
    found = words.split_words(data, np.array([0, 8, len(data)]))
    assert found.first.tolist() == [0, 3, 6]
    assert found.hashes[2] == found.hashes[0] == found.hashes[3] and found.hashes[1] == found.hashes[4]


def test_quality_is_learned_from_every_label(spark):
    # Made-up texts. The only bad ones come last in the order of their ids' hashes.
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("A calm day by the river "), F.col("id")).alias("text"))
    bad = [r[0] for r in docs.orderBy(F.xxhash64("doc_id").desc()).limit(3).collect()]
    docs = docs.withColumn("text", F.when(F.col("doc_id").isin(bad), F.lit("### $$$ ||| $$$ ###")).otherwise(F.col("text")))
    labels = docs.select("doc_id", (~F.col("doc_id").isin(bad)).cast("int").alias("quality"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert max(scores[i] for i in bad) < min(s for i, s in scores.items() if i not in bad)
