"""Book-ingest queries over a folder of collection tables.

Each function takes a session and the folder holding ``book_catalogue.parquet``
(one nested record per catalogued book) and ``volume_files.parquet`` (``path``
= ``folder/file name``, ``content`` = the JSON page list, ``modified_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.text import shard_key as shard_of
from folio.functions.text import volume_number as volume_number_of
from folio.operators import book_words, books, editions
from folio.schemas import CATALOG
from folio.sources.sinks import lookup, write_library, write_pages
from folio.sources.tables import read_table

CATALOGUE = "book_catalogue"
VOLUME_FILES = "volume_files"


def catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue with its columns in the catalogue schema's order."""
    return read_table(spark, tables, CATALOGUE).select(*CATALOG.names)


def volume_files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, VOLUME_FILES)


def file_names(spark: SparkSession, tables: str) -> DataFrame:
    """Non-empty volume files as ``(path, folder, file_name)``."""
    return books.volume_file_names(read_table(spark, tables, VOLUME_FILES))


def shard_key(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct identifier with its storage folder."""
    ids = books.book_identifiers(catalogue(spark, tables))
    return ids.select("identifier", shard_of(F.col("identifier")).alias("shard"))


def volume_number(spark: SparkSession, tables: str) -> DataFrame:
    """The volume number encoded in each volume file name, 0 for none."""
    names = read_table(spark, tables, VOLUME_FILES).select(
        "path", books.split_path(F.col("path"))[1].alias("file_name")
    )
    return names.select("path", "file_name", volume_number_of(F.col("file_name")).alias("number"))


def book_volume_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every catalogue row paired with each volume file it claims."""
    return books.match_volumes(catalogue(spark, tables), file_names(spark, tables)).select(
        "identifier", "folder", "file_name"
    )


def _records(spark: SparkSession, tables: str, catalog: DataFrame) -> DataFrame:
    contents = books.volume_contents(volume_files(spark, tables))
    return books.volume_records(books.match_volumes(catalog, contents))


def volume_records(spark: SparkSession, tables: str) -> DataFrame:
    """One stored volume record per matched file; invalid matched JSON fails."""
    return books.stored_volumes(_records(spark, tables, catalogue(spark, tables)))


def volumes_per_book(spark: SparkSession, tables: str) -> DataFrame:
    """Matched volume files of every distinct catalogue identifier."""
    return books.volume_counts(catalogue(spark, tables), file_names(spark, tables))


def ingest_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Books (catalogue rows) and volumes (volume records) of one ingest."""
    counted = books.with_volume_counts(catalogue(spark, tables), file_names(spark, tables))
    return counted.agg(
        F.count("*").alias("books"),
        F.coalesce(F.sum("number_of_volumes"), F.lit(0)).cast("bigint").alias("volumes"),
    )


def _volumes(spark: SparkSession, tables: str) -> DataFrame:
    # Repeated catalogue rows go before the match, when a row is still a short identifier.
    return _records(spark, tables, books.book_identifiers(catalogue(spark, tables)))


def volume_full_text(spark: SparkSession, tables: str) -> DataFrame:
    """One whitespace-normalised full text per stored volume."""
    return _volumes(spark, tables).select(
        "identifier", "file_name", "number", books.full_text(F.col("text_lines")).alias("text_full")
    )


def volume_pages(spark: SparkSession, tables: str) -> DataFrame:
    """One row per page of every stored volume."""
    return books.page_rows(_volumes(spark, tables))


def volume_page_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Pages, non-blank pages, characters and longest page per volume."""
    return books.page_stats(_volumes(spark, tables))


def orphan_volume_files(spark: SparkSession, tables: str) -> DataFrame:
    """Volume files no catalogue book claims, with the likely reason."""
    return books.orphan_files(catalogue(spark, tables), file_names(spark, tables))


def catalogue_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Identifiers that are malformed or listed more than once."""
    return books.catalogue_problems(catalogue(spark, tables))


def catalogue_authors(spark: SparkSession, tables: str) -> DataFrame:
    """Every creator and corporate body of each book, one row per name."""
    return books.catalogue_names(catalogue(spark, tables))


def catalogue_images(spark: SparkSession, tables: str) -> DataFrame:
    """Illustration image ids of each book by volume and page."""
    return books.illustrated_pages(catalogue(spark, tables))


def pdf_volume_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each book's PDF volume numbers against its matched files'."""
    return books.volume_check(catalogue(spark, tables), file_names(spark, tables))


def illustrated_page_check(spark: SparkSession, tables: str) -> DataFrame:
    """Whether every illustrated page has text in the matching volume."""
    return books.illustrated_page_check(catalogue(spark, tables), volume_files(spark, tables))


def ingest(spark: SparkSession, catalog: DataFrame, files: DataFrame, store: str,
           database: str = "library", buckets: int = 64) -> DataFrame:
    """The book ingest: count volumes, store both tables, return the books.

    ``catalog`` holds the catalogue rows, ``files`` the raw volume files
    ``(path, content)``. Returns the stored metadata table.
    """
    metadata = books.with_volume_counts(catalog, books.volume_file_names(files))
    matched = books.match_volumes(catalog, books.volume_contents(files))
    records = books.stored_volumes(books.volume_records(matched))
    write_library(metadata, records, store, database, buckets)
    return spark.table(f"{database}.metadata")


def library_location(spark: SparkSession) -> str:
    """Where the registered ingest keeps its store: inside the warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/folio_library"


def book_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the catalogue and volume files into the store; return metadata."""
    return ingest(
        spark, catalogue(spark, tables), volume_files(spark, tables), library_location(spark)
    ).select(*CATALOG.names, "number_of_volumes")


def library_replace_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the store's tables with one validated load; read metadata back."""
    book_ingest_job(spark, tables)
    return spark.table("library.metadata").select(*CATALOG.names, "number_of_volumes")


def lookup_books(spark: SparkSession, identifiers, database: str = "library") -> DataFrame:
    """Stored books with the given identifiers and their stored volume rows.

    Both lookups prune to the buckets of the requested keys, which may also be
    a table of identifiers; the stored tables share their bucketing, so the
    count per book joins without a shuffle.
    """
    keys = identifiers if isinstance(identifiers, DataFrame) else list(identifiers)
    meta = lookup(spark, f"{database}.metadata", keys).select("identifier", "title", "number_of_volumes")
    vols = lookup(spark, f"{database}.volumes", keys).groupBy("identifier").agg(F.count("*").alias("volume_rows"))
    return meta.join(vols, "identifier", "left").select(
        "identifier", "title", "number_of_volumes",
        F.coalesce(F.col("volume_rows"), F.lit(0)).cast("bigint").alias("volume_rows"),
    )


def book_word_trends(spark: SparkSession, tables: str) -> DataFrame:
    """How often each word occurs in the books of each decade."""
    decades = book_words.dated_books(catalogue(spark, tables))
    return book_words.word_trends(books.page_rows(_records(spark, tables, decades)), decades)


def volume_text_search(spark: SparkSession, tables: str, wanted: tuple[str, ...] = ("Lan", "OST", "ith")) -> DataFrame:
    """Store a word index of all volumes and search it for the ``wanted`` words."""
    store = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/folio_word_index"
    book_words.store_word_index(volume_pages(spark, tables), "library.words", store)
    return book_words.search_words(spark, "library.words", wanted)


def illustration_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Store every illustration with its book and the text around it, replacing earlier output; read back."""
    target = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/folio_illustrations"
    write_pages(books.illustration_texts(catalogue(spark, tables), volume_files(spark, tables)), target)
    return spark.read.parquet(target)


def edition_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The catalogue's records by the work they describe."""
    return editions.edition_groups(catalogue(spark, tables))
