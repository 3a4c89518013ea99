"""The whole corpus pipeline on made-up documents with odd columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from folio.llm.licence_scan import scan_licences
from folio.llm.personal_data import find_personal_data, learn_contexts
from tests.llm.test_text_operators import prose

CLASHING = ["clean_text", "kept", "n_words", "_place", "place", "row", "set", "component_id", "input_text"]


@pytest.fixture()
def folder(spark, scratch):
    base = prose(1, 90)
    texts = [base, base, base + " more", prose(2, 90), prose(3, 90) + " password=hunter2 a.b@example.org", "short", None, ""]
    rows = [(i, t, -1, *[f"{c} {i}" for c in CLASHING]) for i, t in enumerate(texts)]
    names = ["doc_id long", "text string", "n_chars long", *[f"`{c}` string" for c in CLASHING]]
    spark.createDataFrame(rows, ", ".join(names)).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", prose(2, 90)[:300])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_phrases_of_one_word_are_found_among_others(spark):
    texts = ["released under agpl today", "AGPL", "agpl agpl, mit license agpl", "agplv3 only"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = scan_licences(rows, phrases={"agpl": "agpl", "mit license": "mit"}).orderBy("doc_id").collect()
    assert [[(s["label"], s["first_word"]) for s in r["spans"]] for r in found] == [
        [("agpl", 2)], [("agpl", 0)], [("agpl", 0), ("agpl", 1), ("mit", 2), ("agpl", 4)], [],
    ]


def test_long_labels_and_values_stay_apart(spark):
    # Made-up keys: two long labels with a common ending, of which one has identifiers as values.
    good, bad = "first_" + "x" * 90, "second_" + "x" * 90
    texts = [f"{good}=ab12cd34ef56gh78{i} {bad}=word/{i}" for i in range(8)]
    labels = learn_contexts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(labels) == 1
    text = f"{good}=secret-one {bad}=open-word"
    spans = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), labels).first()["spans"]
    assert [text[s["start"] : s["end"]] for s in spans] == ["secret-one"]
    # Long values that differ only in the middle count as several.
    values = [f"key={'a/' * 300}{i}{'b/' * 300}" for i in range(3)]
    from folio.llm.personal_data import _lessons

    assert len({v for t in values for _, v, _ in _lessons(t)}) == 3


def test_language_model_ignores_how_the_table_is_split(spark, tables):
    from folio.llm.language_id import fit_languages

    docs = spark.read.parquet(f"{tables['sf0.001']}/documents.parquet")
    one, two = (fit_languages(d.where(F.col("lang").isNotNull()), sample=60) for d in (docs, docs.union(docs).repartition(7)))
    assert one.languages == two.languages and abs(one.weights - two.weights).max() < 1e-3
