"""Line-first cleaning: drop bad lines, then documents that lose too much.

Every rule is a Spark SQL expression over one row, so a corpus of any size is
cleaned in the scan itself, without a shuffle and without Python workers. Only
learning which lines many documents share needs counts over the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Words that end in doubled symbols or marks, as in "sale$$$ NOW!!".
NOISY_WORD = r"(?:[#*$%&~^=<>]{2}|[!?]{2})(?=[\x20\x09-\x0D]|$)"
# Stand-alone separators, as between the entries of a menu.
SEPARATOR = r"[|>»›•·/](?<![^\x20\x09-\x0D][|>»›•·/])(?![^\x20\x09-\x0D])"
# Page furniture; a line of at most BOILERPLATE_WORDS words that holds one fails.
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|we use cookies|accept cookies"
    r"|enable javascript|javascript is disabled|skip to (?:main )?content|back to top|click here|read more"
    r"|subscribe to our newsletter|share this (?:post|page|article)|lorem ipsum"
)
BOILERPLATE_WORDS = 25
# Lines of fewer words, such as a closing bracket, are common in good texts too.
SHARED_WORDS = 3
# Lines are first counted in this many buckets, so a task sends at most one count for each.
LINE_BUCKETS = 1 << 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def _runs(hashes: Column, run: int = 3) -> Column:
    """A hash of every ``run`` words in a row, in order."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (run - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, run))),
    )


def _repeated_words(hashes: Column, run: int = 3) -> Column:
    """Words that lie in runs of ``run`` words found at least twice in the text."""
    return let(
        _runs(hashes, run),
        lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(_covered(r, run)),
    )


def _covered(runs: Column, run: int) -> Column:
    """Words covered by those of the runs, one per place, that occur twice or more."""
    twice = let(
        F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at")))),
        lambda s: F.filter(
            s, lambda x, i: x["run"].eqNullSafe(F.get(s, i - 1)["run"]) | x["run"].eqNullSafe(F.get(s, i + 1)["run"])
        ),
    )
    # Each repeated run covers the words from its start to the next such start, at most its own length.
    return let(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        lambda at: F.aggregate(
            F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(run)), F.lit(run))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )


def shared_lines(docs: DataFrame, text: str = "text", *, min_share: float = 0.01, min_docs: int = 50) -> list[int]:
    """Hashes of the lines that many otherwise different documents hold, in order.

    A line counts when at least ``min_share`` of all documents and at least
    ``min_docs`` hold it. Copies of a text count once, and so do most near
    copies: documents are told apart by the smallest and the largest hash of
    their three-word runs, which near copies mostly have in common. A line needs
    as many of those as the number above, and one for every two different texts.
    A group of copies, however large, thus never makes its own lines look like
    page furniture.

    All documents are counted. Whole lines are only compared in buckets that
    are full enough to hold a shared line. As each result stands in
    ``min_share`` of the documents, there are at most average lines a document
    / ``min_share`` of them. Null texts and an empty table have none.
    """
    least = max(min_docs, math.ceil(docs.count() * min_share))
    hashes = F.array_distinct(F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line)))
    bucket = F.pmod("line", F.lit(LINE_BUCKETS))
    full = (
        docs.select(F.explode(hashes).alias("line"))
        .groupBy(bucket.alias("bucket"))
        .count()
        .where(F.col("count") >= least)
        .select("bucket")
    )
    words = F.transform(F.split(text, f"{SPACE}+"), lambda w: F.xxhash64(w))
    extremes = let(let(words, lambda w: _runs(w)), lambda runs: F.xxhash64(F.array_min(runs), F.array_max(runs)))
    found = (
        docs.where(F.col(text).isNotNull())
        .select(F.xxhash64(text).alias("text"), extremes.alias("kin"), hashes.alias("lines"))
        .select("text", "kin", F.explode("lines").alias("line"))
        .join(F.broadcast(full), bucket == F.col("bucket"), "left_semi")  # at most LINE_BUCKETS rows
        .groupBy("line")
        .agg(F.countDistinct("kin").alias("kins"), F.countDistinct("text").alias("texts"))
        .where((F.col("kins") >= least) & (F.col("kins") * 2 >= F.col("texts")))
    )
    return sorted(row["line"] for row in found.select("line").collect())


def _failed_rule(line: Column, n: Column, noisy: float, separators: float, shared: Sequence[int]) -> Column:
    """The first rule that a line of n words breaks, or null."""
    return (
        F.when(n == 0, None)
        .when(F.regexp_count(line, F.lit(NOISY_WORD)) > n * noisy, "punctuation")
        .when(F.regexp_count(line, F.lit(SEPARATOR)) > n * separators, "navigation")
        .when((n <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE), "boilerplate")
        .when(n.between(SHARED_WORDS, BOILERPLATE_WORDS) & F.xxhash64(line).isin(list(shared)), "shared")
    )


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    *,
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_lost: float = 0.3,
    max_removed: float = 0.5,
    noisy: float = 0.3,
    separators: float = 0.2,
    shared: Sequence[int] = (),
) -> DataFrame:
    """Clean every text line by line and judge the document by what is left.

    A line fails when over ``noisy`` of its words end in doubled symbols or
    exclamation marks, when over ``separators`` of its words are menu
    separators, or when it is short and either holds a stock phrase of web pages
    or is one of the ``shared`` lines that ``shared_lines`` has found. A
    document is kept unless it has fewer than ``min_words`` words, over
    ``max_repeated`` of them lie in repeated three-word runs, or failed lines
    held over ``max_lost`` of its characters. Shared lines say nothing against
    the rest of a page, so that share is taken without them; but all removed
    lines together may hold at most ``max_removed`` of the characters.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, failed_lines (long), lost_share (double), kept and clean_text
    (the lines that passed). Added columns replace input columns of the same
    name; the others pass through. A null text counts as empty: no words, and
    not kept. Repeated rows are judged alike, and an empty table gives one.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.transform(
        F.split(value, "\n"),
        lambda line: F.struct(
            line.alias("line"), F.filter(F.split(line, f"{SPACE}+"), lambda w: w != "").alias("words")
        ),
    )
    found = let(
        F.transform(
            lines,
            lambda x: F.struct(
                x["line"].alias("line"),
                F.transform(x["words"], lambda w: F.xxhash64(w)).alias("words"),
                F.aggregate(x["words"], F.lit(0), lambda n, w: n + F.char_length(w)).alias("chars"),
                _failed_rule(x["line"], F.size(x["words"]), noisy, separators, shared).alias("rule"),
            ),
        ),
        lambda x: F.struct(
            let(
                F.flatten(F.transform(x, lambda p: p["words"])),
                lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")),
            ).alias("words"),
            F.aggregate(x, F.lit(0).cast("long"), lambda n, p: n + p["chars"]).alias("word_chars"),
            (F.char_length(value) - F.char_length(F.translate(value, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(
                F.transform(F.filter(x, lambda p: F.size(p["words"]) > 0), lambda p: F.xxhash64(p["line"])),
                lambda filled: (F.size(filled) - F.size(F.array_distinct(filled))).cast("long"),
            ).alias("n_dup_lines"),
            F.size(F.filter(x, lambda p: p["rule"].isNotNull())).cast("long").alias("failed_lines"),
            F.aggregate(
                F.filter(x, lambda p: p["rule"] == "shared"), F.lit(0), lambda n, p: n + F.char_length(p["line"]) + 1
            ).alias("shared_chars"),
            F.array_join(
                F.transform(F.filter(x, lambda p: p["rule"].isNull()), lambda p: p["line"]), "\n"
            ).alias("clean_text"),
        ),
    )
    judged = let(
        found,
        lambda x: let(
            F.struct(
                ((x["words"]["n"] < min_words) | (x["words"]["repeated"] > x["words"]["n"] * max_repeated)).alias("failed"),
                F.when(x["failed_lines"] == 0, 0.0)
                .otherwise(1 - F.char_length(x["clean_text"]) / F.char_length(value))
                .alias("lost"),
                F.when(x["failed_lines"] == 0, 0.0)
                .otherwise(1 - F.char_length(x["clean_text"]) / F.greatest(F.char_length(value) - x["shared_chars"], F.lit(1)))
                .alias("own_lost"),
            ),
            lambda y: F.struct(
                x["words"]["n"].alias("n_words"),
                *(x[c].alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines")),
                x["words"]["repeated"].alias("n_repeat_words"),
                y["failed"].alias("base_failed"),
                x["failed_lines"].alias("failed_lines"),
                y["lost"].alias("lost_share"),
                (~y["failed"] & (y["own_lost"] <= max_lost) & (y["lost"] <= max_removed)).alias("kept"),
                x["clean_text"].alias("clean_text"),
            ),
        ),
    )
    added = {
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "failed_lines", "lost_share", "kept", "clean_text",
    }
    # The generator keeps the optimizer from copying the rules into later filters.
    return docs.select(*(c for c in docs.columns if c.lower() not in added), F.inline(F.array(judged)))


def document_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition figures of every document, and whether it is kept."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    judged = clean_lines(docs, shared=shared_lines(docs))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failed_lines", "lost_share",
    )
