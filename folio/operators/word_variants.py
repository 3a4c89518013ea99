"""Misread forms of frequent words, found without comparing all words.

Two words are one edit apart when they are equal but for one place, or when
one of them is the other without one code point. Each word therefore stands
under a few keys: itself with each place blanked out, itself without each code
point, and itself. Words one edit apart meet under a key, and under each key
only the most frequent words matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.text import words

_BLANK = "\x00"  # no word holds it


def word_counts(text: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``: word, n."""
    return text.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def _without(word: Column, filler: str) -> Column:
    """The word with each code point replaced by ``filler``, once each."""

    def cut(i: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), i - 1), F.lit(filler), F.substring(word, i + 1, F.length(word)))

    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(word)), cut))


def _under(keys: Column, role: str) -> Column:
    return F.transform(keys, lambda k: F.struct(k.alias("key"), F.lit(role).alias("role")))


def word_variants(counts: DataFrame, min_length: int = 5, times: int = 20) -> DataFrame:
    """Words that probably are misread forms of others.

    A word is a variant of one that is one edit apart, has no digit and occurs
    at least ``times`` as often; both have at least ``min_length`` code points.
    ``counts`` has word and n. Returns variant, occurrences, word (the most
    frequent one it is a variant of, among equals the first by code point) and
    word_occurrences. That word may be a variant itself.
    """
    long = counts.where(F.length("word") >= min_length)
    word = F.col("word")
    keys = F.concat(_under(_without(word, _BLANK), "equal"), _under(_without(word, ""), "longer"), _under(F.array(word), "itself"))
    placed = long.select("word", "n", F.inline(keys))

    # The least of (-n, word) is the most frequent word, the first by code point among equals.
    source = F.when(~word.rlike(r"\p{Nd}"), F.struct((-F.col("n")).alias("n"), "word"))
    same_key = Window.partitionBy("key")
    best = {r: F.min(F.when(F.col("role") == r, source)).over(same_key) for r in ("equal", "longer", "itself")}
    # A word meets shorter ones under a key of its own and longer ones under itself.
    of = F.when(F.col("role") == "equal", best["equal"]).when(F.col("role") == "longer", best["itself"]).otherwise(best["longer"])
    found = placed.select("word", "n", of.alias("of")).where(-F.col("of.n") >= F.col("n") * times)
    return (
        found.groupBy(F.col("word").alias("variant"), F.col("n").alias("occurrences"))
        .agg(F.min("of").alias("of"))
        .select("variant", "occurrences", F.col("of.word").alias("word"), (-F.col("of.n")).alias("word_occurrences"))
    )
