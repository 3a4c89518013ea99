"""Words of the stored volumes: their history by decade, and a search by word.

A word is a run of letters, marks and digits in lower case. Words broken
across lines or pages aren't rejoined. All work starts from page rows
``(identifier, file_name, number, position, page, text)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import words
from folio.operators.stages import once
from folio.sources.sinks import lookup, replace_table

PLACE = ["identifier", "file_name", "number", "position", "page"]


def dated_books(catalog: DataFrame) -> DataFrame:
    """``(identifier, decade)`` of every book whose date is exactly four digits; repeated rows count once."""
    dated = catalog.where(F.col("date").rlike(r"^[0-9]{4}\z")).dropDuplicates(["identifier"])
    year = F.col("date").cast("int")
    return dated.select("identifier", (year - year % 10).alias("decade"))


def word_trends(pages: DataFrame, decades: DataFrame) -> DataFrame:
    """How often each word occurs per decade of publication.

    ``decades`` has the ``decade`` of each ``identifier``; pages of other books
    are left out. Returns decade, word, occurrences, books (distinct
    identifiers) and per_million (of all words of the decade). Words are counted
    within each book first, so a word that every book has costs one row a book,
    and books are counted without being listed.
    """
    found = pages.select("identifier", F.explode(words(F.col("text"))).alias("word"))
    by_book = found.groupBy("identifier", "word").agg(F.count("*").alias("n"))
    by_decade = by_book.join(decades, "identifier").groupBy("decade", "word").agg(F.sum("n").alias("occurrences"), F.count("*").alias("books"))
    totals = by_book.groupBy("identifier").agg(F.sum("n").alias("n")).join(decades, "identifier").groupBy("decade").agg(F.sum("n").alias("_all"))
    return by_decade.join(totals, "decade").select(
        "decade", "word", "occurrences", "books", (F.col("occurrences") * F.lit(1e6) / F.col("_all")).alias("per_million")
    )


def page_words(pages: DataFrame) -> DataFrame:
    """One row for each page and distinct word on it, with its occurrences."""
    # Equal words stand together once they are sorted, so no task keeps the words of all the pages it reads.
    found = once(pages, PLACE, _words=F.array_sort(words(F.col("text")))).where(F.size("_words") > 0)
    n = F.size("_words")
    begins = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get("_words", i) != F.get("_words", i - 1)))
    begun = once(found, [*PLACE, "_words"], _begins=begins)
    counted = F.transform("_begins", lambda i, k: F.struct(F.get("_words", i).alias("word"), (F.coalesce(F.get("_begins", k + 1), F.size("_words")) - i).cast("bigint").alias("occurrences")))
    return begun.select(*PLACE, F.inline(counted))


def store_word_index(pages: DataFrame, table: str, store: str, buckets: int = 64) -> None:
    """Replace the word index ``table``, bucketed and sorted by word, with that of ``pages``."""
    replace_table(page_words(pages), table, store, "word", buckets)


def search_words(spark: SparkSession, table: str, wanted: Iterable[str]) -> DataFrame:
    """Every page on which one of the ``wanted`` words occurs, by book, volume and page.

    Wanted words are lower-cased and match whole words only. The scan reads
    the buckets of these words alone, never the pages.
    """
    lower = spark.createDataFrame([(w,) for w in wanted], "word string").select(F.lower("word")).distinct()
    return lookup(spark, table, [r[0] for r in lower.collect()], "word").select(*PLACE, "word", "occurrences")
