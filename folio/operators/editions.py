"""Catalogue records of one work: its editions, reprints and volumes listed apart.

Records are linked by a common creator and similar titles. Titles of one
creator with the same words are compared once, and two sets of words only if
they share one of their few rarest: sets that are similar enough always do.
"""

from __future__ import annotations

import unicodedata
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from folio.operators.graphs import connected


@F.pandas_udf(StringType())
def _without_marks(text: pd.Series) -> pd.Series:
    """Text without accents and other marks. Spark has no function that decomposes letters."""
    return text.map(lambda t: None if t is None else "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c)[0] != "M"))


def _plain_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(_without_marks(text)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _named(catalog: DataFrame, values: Column) -> DataFrame:
    """The words of each text in ``values``, one row each; texts without words are left out."""
    rows = catalog.select("identifier", F.explode(values).alias("text"))
    return rows.select("identifier", _plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)


def _similar(titles: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of titles of one creator with a Jaccard similarity of at least ``threshold``.

    ``titles`` has creator, words (a set) and first (its name in the result).
    """
    share = Fraction(str(threshold))
    p, q = share.numerator, share.denominator
    tokens = titles.select("creator", "words", "first", F.explode("words").alias("token"))
    rarity = tokens.groupBy("token").agg(F.count("*").alias("n"))
    ranked = tokens.join(rarity, "token").groupBy("creator", "first", "words").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("ranked"))
    size = F.size("words")
    rarest = F.slice("ranked", 1, (size - F.ceil(size * p / q - 1e-9) + 1).cast("int"))
    keyed = ranked.select("creator", "first", "words", F.explode(rarest["token"]).alias("token"))
    other = keyed.select("creator", "token", F.col("first").alias("b"), F.col("words").alias("others"))
    both = F.size(F.array_intersect("words", "others"))
    near = both * q >= (F.size("words") + F.size("others") - both) * p
    return keyed.join(other, ["creator", "token"]).where((F.col("first") < F.col("b")) & near).select(F.col("first").alias("a"), "b").distinct()


def edition_groups(catalog: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The work that each catalogue record belongs to.

    Two records are linked if they share a creator, or neither has one, and
    two of their titles have at least ``threshold`` of their distinct words in
    common. Case, accents and the order of title words don't matter. Returns
    identifier, work (the least identifier that can be reached over links) and
    records (how many the work has). Repeated rows count once.
    """
    books = catalog.where("identifier is not null").dropDuplicates(["identifier"])
    names = F.coalesce(F.try_element_at("authors", F.lit("creator")), F.array().cast("array<string>"))
    creators = _named(books, names).select("identifier", F.array_join("words", " ").alias("creator"))
    titles = _named(books, F.col("title")).select("identifier", F.array_sort(F.array_distinct("words")).alias("words"))
    described = titles.join(creators, "identifier", "left").select("identifier", "words", F.coalesce("creator", F.lit("")).alias("creator")).distinct()

    # Records with the same creator and title words are linked to the first of them.
    first = described.groupBy("creator", "words").agg(F.min("identifier").alias("first"))
    equal = described.join(first, ["creator", "words"]).where("identifier != first").select(F.col("identifier").alias("a"), F.col("first").alias("b"))
    groups = connected(equal.unionByName(_similar(first, threshold)))
    works = books.select("identifier").join(groups, F.col("identifier") == F.col("node"), "left")
    works = works.select("identifier", F.coalesce("label", "identifier").alias("work"))
    return works.join(works.groupBy("work").agg(F.count("*").alias("records")), "work").select("identifier", "work", "records")
