"""Books and their volume files: matching, volume records and checks.

A catalogue row is a book keyed by ``identifier``; its files live in the
folder named by the identifier's first four characters, and a file belongs to
a book when its name starts with the identifier. That test is a prefix match,
which Spark would plan as a cartesian product. Instead each file name is cut
to the lengths that identifiers of its folder have (usually one), and the
match becomes an equi-join on ``(folder, prefix) = (shard, identifier)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType, TimestampType

from folio.functions.text import collapse_ws, digits_to_int, has_visible_text, shard_key, volume_number
from folio.operators.stages import once
from folio.schemas import TEXT_LINES
from folio.sources.newest import PARTS, merge_newest

# A whole file as one element, then an empty list: see volume_pages.
_PAIRS = "array<array<array<variant>>>"
_STRICT = {"allowSingleQuotes": "false"}


def split_path(path: Column) -> tuple[Column, Column]:
    """``(folder, file_name)`` of a ``folder/file name`` path."""
    return (
        F.regexp_extract(path, r"^([^/]*)/", 1),
        F.regexp_extract(path, r"^[^/]*/(.*)$", 1),
    )


def volume_contents(volume_files: DataFrame) -> DataFrame:
    """Non-empty volume files as ``(path, folder, file_name, content)``."""
    folder, name = split_path(F.col("path"))
    return volume_files.where(F.length("content") > 0).select(
        "path", folder.alias("folder"), name.alias("file_name"), "content"
    )


def volume_file_names(volume_files: DataFrame) -> DataFrame:
    """Non-empty volume files as ``(path, folder, file_name)``; content stays behind."""
    return volume_contents(volume_files).drop("content")


def match_volumes(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """One row per catalogue row and matching file: ``identifier`` and the
    columns of ``files``. A repeated catalogue row repeats its pairs; a file
    can match two books when one identifier is a prefix of the other.

    ``files`` may be a stream: only the catalogue is grouped, so it needs no state.
    """
    books = catalog.select("identifier", shard_key(F.col("identifier")).alias("_shard"))
    lengths = books.select(F.col("_shard").alias("_folder"), F.length("identifier").alias("_length")).distinct()
    cands = files.join(lengths, files["folder"] == lengths["_folder"]).withColumn(
        "_prefix", F.substring(F.col("file_name"), F.lit(1), F.col("_length"))
    )
    joined = cands.join(
        books,
        (books["_shard"] == cands["folder"]) & (books["identifier"] == cands["_prefix"]),
    )
    return joined.select("identifier", *files.columns)


def book_identifiers(catalog: DataFrame) -> DataFrame:
    """The distinct identifiers of the catalogue."""
    return catalog.select("identifier").distinct()


def volume_counts(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """``(identifier, number_of_volumes)`` for every distinct identifier, 0 for
    books without files; repeated catalogue rows do not double the count."""
    ids = book_identifiers(catalog)
    counts = match_volumes(ids, files).groupBy("identifier").agg(F.count("*").alias("_n"))
    return ids.join(counts, "identifier", "left").select(
        "identifier", F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("number_of_volumes")
    )


def with_volume_counts(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Every catalogue row, repeats kept, with ``number_of_volumes`` added."""
    return catalog.join(volume_counts(catalog, files), "identifier", "left").select(
        *catalog.columns, "number_of_volumes"
    )


def _is_page(pair: Column) -> Column:
    number = F.try_variant_get(pair[0], "$", "bigint")
    return F.coalesce(
        (F.size(pair) == 2)
        & (F.schema_of_variant(pair[0]) == "BIGINT")
        & number.between(-(1 << 31), (1 << 31) - 1)
        & (F.schema_of_variant(pair[1]) == "STRING"),
        F.lit(False),
    )


def volume_pages(content: Column, strict: bool, label: Column | None = None) -> Column:
    """A volume file's JSON ``[[page, text], ...]`` as ``array<struct<page,text>>``.

    With ``strict`` a file that is not valid JSON, or not a list of
    ``[integer, string]`` pairs, fails the job (the error names ``label``,
    by default the ``path`` column); otherwise such a file gives null. Page
    numbers have 32 bits.
    """
    # The parser ignores what follows a complete value. As the first of two
    # elements, a file with anything after its list is no longer valid.
    parsed = F.from_json(F.concat(F.lit("["), content, F.lit(",[]]")), _PAIRS, _STRICT)
    pairs = parsed[0]
    ok = F.coalesce((F.size(parsed) == 2) & pairs.isNotNull() & F.forall(pairs, _is_page), F.lit(False))
    pages = F.transform(
        pairs,
        lambda p: F.struct(
            F.try_variant_get(p[0], "$", "int").alias("page"), F.try_variant_get(p[1], "$", "string").alias("text")
        ),
    ).cast(TEXT_LINES)
    if strict:
        bad = F.raise_error(F.concat(F.lit("volume file is not a JSON list of [page, text] pairs: "),
                                    F.coalesce(label if label is not None else F.col("path"), F.lit("?"))))
        return F.when(ok, pages).otherwise(bad.cast(TEXT_LINES))
    return F.when(ok, pages)


def volume_records(matched: DataFrame) -> DataFrame:
    """One stored record per matched file: ``number, text_lines, identifier``.

    ``matched`` pairs books with files and their ``content``. Only matched
    files are decoded, so a broken orphan can never fail the job. A matched
    file that is not valid fails it.
    """
    number, pages = volume_number(F.col("file_name")), volume_pages(F.col("content"), strict=True)
    return once(matched, ["identifier", "file_name"], number=number, text_lines=pages)


def stored_volumes(records: DataFrame) -> DataFrame:
    """The stored-volume columns of volume records."""
    return records.select("number", "text_lines", "identifier")


def full_text(text_lines: Column) -> Column:
    """Page texts joined by spaces, white space runs collapsed, ends trimmed."""
    return collapse_ws(F.array_join(text_lines["text"], " "))


def page_rows(volumes: DataFrame) -> DataFrame:
    """One row per page of each volume, with its 1-based ``position``."""
    return volumes.select(
        "identifier", "file_name", "number",
        F.posexplode("text_lines").alias("_pos", "_page"),
    ).select(
        "identifier",
        "file_name",
        "number",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_page.page").alias("page"),
        F.col("_page.text").alias("text"),
    )


def page_stats(volumes: DataFrame) -> DataFrame:
    """Pages, non-blank pages, characters and longest page of each volume.

    Computed with array functions on each row: a volume's pages never leave
    its row.
    """
    texts = F.col("text_lines")["text"]
    lengths = F.transform(texts, lambda t: F.length(t))
    return volumes.select(
        "identifier",
        "file_name",
        F.size("text_lines").cast("int").alias("pages"),
        F.size(F.filter(texts, has_visible_text)).cast("int").alias("nonblank_pages"),
        F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, n: acc + n).alias("characters"),
        F.coalesce(F.array_max(lengths), F.lit(0)).cast("int").alias("longest_page"),
    )


def orphan_files(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Files no book claims: ``path, folder, file_name, reason``.

    ``wrong_folder`` when some identifier is a prefix of the name (the file is
    misfiled), else ``no_book``. Both tests are equi-joins on name prefixes.
    """
    ids = book_identifiers(catalog)
    matched = match_volumes(ids, files).select("path").distinct()
    unmatched = files.join(matched, "path", "left_anti")
    name = F.col("file_name")
    expanded = unmatched.select(
        "path",
        F.explode(F.transform(F.sequence(F.lit(0), F.length(name)),
                              lambda n: F.substring(name, 1, n))).alias("_prefix"),
    )
    claimed = (
        expanded.join(ids, expanded["_prefix"] == ids["identifier"], "left_semi")
        .select("path").distinct().withColumn("_claimed", F.lit(True))
    )
    reason = F.when(F.col("_claimed"), F.lit("wrong_folder")).otherwise(F.lit("no_book"))
    return unmatched.join(claimed, "path", "left").select("path", "folder", "file_name", reason.alias("reason"))


def volume_check(catalog: DataFrame, files: DataFrame) -> DataFrame:
    """Per distinct identifier: PDF volume numbers against the matched files'.

    ``pdf_volumes`` are the sorted distinct integer keys of the ``pdf`` map,
    ``file_volumes`` the sorted distinct volume numbers of the matched files;
    ``consistent`` when both are equal.
    """
    books = catalog.dropDuplicates(["identifier"]).select("identifier", "pdf")
    keys = F.filter(F.map_keys(F.coalesce(F.col("pdf"), F.create_map().cast("map<string,string>"))),
                    lambda k: k.rlike(r"^[0-9]+\z"))
    pdf = books.select(
        "identifier",
        F.array_sort(F.array_distinct(F.transform(keys, lambda k: k.try_cast("int")))).alias("pdf_volumes"),
    )
    numbers = (
        match_volumes(book_identifiers(catalog), files)
        .groupBy("identifier")
        .agg(F.array_sort(F.collect_set(volume_number(F.col("file_name")))).alias("file_volumes"))
    )
    file_volumes = F.coalesce(F.col("file_volumes"), F.array().cast("array<int>"))
    return pdf.join(numbers, "identifier", "left").select(
        "identifier",
        F.filter(F.col("pdf_volumes"), lambda v: v.isNotNull()).alias("pdf_volumes"),
        file_volumes.alias("file_volumes"),
    ).withColumn("consistent", F.col("pdf_volumes") == F.col("file_volumes"))


def illustrated_pages(catalog: DataFrame) -> DataFrame:
    """One row per image id listed under ``imgs``: volume, page and position."""
    books = catalog.dropDuplicates(["identifier"]).select("identifier", "imgs")
    vols = books.select("identifier", F.explode("imgs").alias("volume", "_pages"))
    pages = vols.select("identifier", "volume", F.explode("_pages").alias("page", "_ids"))
    return pages.select(
        "identifier",
        "volume",
        "page",
        digits_to_int(F.col("volume")).alias("volume_number"),
        digits_to_int(F.col("page")).alias("page_number"),
        F.posexplode("_ids").alias("_pos", "image_id"),
    ).select(
        "identifier", "volume", "page", "volume_number", "page_number",
        (F.col("_pos") + 1).cast("int").alias("position"), "image_id",
    )


def illustration_texts(catalog: DataFrame, volume_files: DataFrame) -> DataFrame:
    """Every illustration with its book's title and date and the text printed around it.

    Returns a row for each of ``illustrated_pages``: identifier, volume, page,
    position, image_id, title, date, file_name, and the texts of the
    illustrated page and of the pages before and after it in the same file.
    Where several pages bear its numbers, the first file by name and then the
    first page in it counts; where none does, file_name and the texts are null.
    Only volumes with illustrations are decoded, and only the pages that are
    needed leave their volume.
    """
    images = illustrated_pages(catalog)
    wanted = images.groupBy("identifier", F.col("volume_number").alias("number")).agg(F.collect_set("page_number").alias("_wanted"))
    matched = match_volumes(book_identifiers(catalog), volume_contents(volume_files))
    matched = matched.withColumn("number", volume_number(F.col("file_name"))).join(wanted, ["identifier", "number"])
    volumes = once(matched, ["identifier", "number", "file_name", "_wanted"], _pages=volume_pages(F.col("content"), strict=True))

    pages = F.col("_pages")
    around = F.transform(
        pages,
        lambda p, i: F.struct(
            p["page"].alias("page_number"),
            i.alias("at"),
            F.when(i > 0, F.get(pages, i - 1)["text"]).alias("text_before"),
            p["text"].alias("text"),
            F.get(pages, i + 1)["text"].alias("text_after"),
        ),
    )
    shown = F.filter(around, lambda p: F.array_contains("_wanted", p["page_number"]))
    found = volumes.select("identifier", F.col("number").alias("volume_number"), "file_name", F.inline(shown))
    keys = ["identifier", "volume_number", "page_number"]
    texts = ["text_before", "text", "text_after"]
    first = found.groupBy(*keys).agg(F.min(F.struct("file_name", "at", *texts)).alias("_first"))
    books = catalog.dropDuplicates(["identifier"]).select("identifier", "title", "date")
    return images.join(first, keys, "left").join(books, "identifier").select(
        "identifier", "volume", "page", "position", "image_id", "title", "date", "_first.file_name", *[F.col(f"_first.{t}") for t in texts]
    )


def illustrated_page_check(catalog: DataFrame, volume_files: DataFrame) -> DataFrame:
    """Whether each illustrated page has a matched volume and text on that page.

    Illustrated pages are looked up by equi-join in the matched volume
    numbers, which need only file names, and in the numbers of non-blank
    pages, for which only volumes with illustrated pages are decoded.
    """
    keys = ["identifier", "volume_number", "page_number"]
    wanted = illustrated_pages(catalog).select(*keys).distinct()
    matched = match_volumes(book_identifiers(catalog), volume_contents(volume_files)).withColumn(
        "volume_number", volume_number(F.col("file_name"))
    )
    found = matched.select("identifier", "volume_number").distinct().withColumn("_found", F.lit(True))
    vols = matched.join(wanted, ["identifier", "volume_number"], "left_semi").select(
        "identifier", "volume_number", volume_pages(F.col("content"), strict=False).alias("text_lines")
    )
    texts = (
        vols.select(
            "identifier",
            "volume_number",
            F.explode(F.filter("text_lines", lambda p: has_visible_text(p["text"]))).alias("_p"),
        )
        .select("identifier", "volume_number", F.col("_p.page").alias("page_number"))
        .distinct()
        .withColumn("_text", F.lit(True))
    )
    return (
        wanted.join(found, ["identifier", "volume_number"], "left")
        .join(texts, keys, "left")
        .select(
            *keys,
            F.coalesce(F.col("_found"), F.lit(False)).alias("volume_found"),
            F.coalesce(F.col("_text"), F.lit(False)).alias("page_text"),
        )
    )


def catalogue_problems(catalog: DataFrame) -> DataFrame:
    """Identifiers that are not nine ASCII digits or occur on several rows."""
    counts = catalog.groupBy("identifier").agg(F.count("*").alias("catalogue_rows"))
    bad = ~F.coalesce(F.col("identifier").rlike(r"^[0-9]{9}\z"), F.lit(False))
    return counts.select(
        "identifier",
        "catalogue_rows",
        bad.alias("bad_identifier"),
        (F.col("catalogue_rows") > 1).alias("repeated"),
    ).where(F.col("bad_identifier") | F.col("repeated"))


def catalogue_names(catalog: DataFrame) -> DataFrame:
    """Every creator and corporate body of each book, one row per name."""
    books = catalog.dropDuplicates(["identifier"])
    parts = []
    for source in ("authors", "corporate"):
        roles = books.select("identifier", F.explode(source).alias("role", "_names"))
        parts.append(
            roles.select(
                "identifier", F.lit(source).alias("source"), "role",
                F.posexplode("_names").alias("_pos", "name"),
            ).select(
                "identifier", "source", "role", (F.col("_pos") + 1).cast("int").alias("position"), "name"
            )
        )
    return parts[0].unionByName(parts[1])


# A stored volume of the newest version: '' and unmatched files keep a row without books, so that an older version
# that comes late doesn't return.
CURRENT_VOLUME = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("identifiers", ArrayType(StringType())),
        StructField("number", IntegerType()),
        StructField("text_lines", TEXT_LINES),
    ]
)


def merge_volumes(catalog: DataFrame, files: DataFrame, table: str, parts: int = PARTS) -> DataFrame:
    """Merge delivered volume files into the stored volumes at ``table``, newest version first.

    ``files`` are deliveries ``(path, content, modified_at)`` in any order. Only
    versions that are newer than the stored ones are matched to the catalogue
    and decoded; one that a book claims and that isn't a list of pages fails
    the job, and the table stays as it was. Returns ``current_volumes``.
    """
    ids = book_identifiers(catalog)

    def decode(fresh: DataFrame) -> DataFrame:
        matched = match_volumes(ids, volume_file_names(fresh)).groupBy("path").agg(F.collect_set("identifier").alias("identifiers"))
        pages = F.when(F.col("identifiers").isNotNull(), volume_pages(F.col("content"), strict=True))
        number = volume_number(split_path(F.col("path"))[1])
        return fresh.join(matched, "path", "left").select(
            "path", "modified_at", "identifiers", number.alias("number"), pages.alias("text_lines")
        )

    wanted = files.select("path", "content", "modified_at")
    return current_volumes(merge_newest(wanted, table, CURRENT_VOLUME, key="path", prepare=decode, parts=parts))


def current_volumes(stored: DataFrame) -> DataFrame:
    """One row for each stored volume and book that claims it."""
    return stored.select("path", F.explode("identifiers").alias("identifier"), "number", "text_lines", "modified_at")
