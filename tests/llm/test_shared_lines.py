"""Lines that many documents share, on made-up pages with a common footer."""

from __future__ import annotations

import pytest

from folio.llm.quality_rules import clean_lines, document_quality_rules, shared_lines
from tests.llm.test_text_operators import prose

FOOTER = "Internationalisation-and-accessibility notwithstanding-the-aforementioned telecommunications-infrastructure"


@pytest.fixture(scope="module")
def pages(spark):
    own = [f"{prose(i, 60)}\n{prose(1000 + i, 20)}\n{FOOTER}\n}}" for i in range(60)]
    # One text in many near copies, each with another last line, and in many exact ones.
    copied = [prose(5000 + i, 30) for i in range(4)]
    near = ["\n".join([*copied, f"copy {i} of this text"]) for i in range(70)]
    mostly = f"{prose(9000, 80)}\n" + f"{FOOTER}\n" * 15
    texts = [*own, *near, *near[:1] * 70, mostly, FOOTER, "", None]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_only_lines_of_different_documents_are_shared(spark, pages):
    found = shared_lines(pages, min_share=0.2)
    names = spark.createDataFrame([(FOOTER,), ("}",)], "line string")
    assert found == sorted(r[0] for r in names.selectExpr("xxhash64(line)").collect())
    assert shared_lines(pages, min_share=0.4) == []  # on fewer documents than asked for
    assert shared_lines(pages, min_docs=70) == []
    assert shared_lines(pages.limit(0)) == []


def test_shared_lines_go_and_their_documents_stay(pages):
    plain = {r.doc_id: r for r in clean_lines(pages).collect()}
    rows = {r.doc_id: r for r in clean_lines(pages, shared=shared_lines(pages)).collect()}
    for i, row in rows.items():
        if i < 60:
            assert row.kept and row.clean_text == plain[i].clean_text.replace(f"{FOOTER}\n", "")
        elif i < 200:
            assert row == plain[i] and row.kept
    assert plain[200].kept and not rows[200].kept and rows[200].failed_lines == 15  # hardly anything else is left
    assert rows[201].clean_text == "" and rows[201].lost_share == 1 and not rows[201].kept


def test_the_query_learns_from_the_whole_table(spark, pages, scratch):
    pages.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_quality_rules(spark, scratch).collect()}
    assert rows[0].failed_lines == 1 and rows[60].failed_lines == 0 and not rows[200].kept
