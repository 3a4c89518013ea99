"""Newspaper pages as text, and what an issue's files say about each other.

All operators take delivered files ``(file_name, content, modified_at)`` and
go by the newest version of each path. Versions are compared after parsing,
so that only texts or short rows are shuffled, never markup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.markup import attribute_values, decode_references, split_at, strip_comments
from folio.operators.ocr import ALTO, BL_NEWSPAPER, METS, file_format, read_markup, title_of
from folio.operators.stages import once


def newest_versions(files: DataFrame) -> DataFrame:
    """The row with the greatest ``modified_at`` of every ``file_name``; copies count once."""
    latest = Window.partitionBy("file_name").orderBy(F.col("modified_at").desc_nulls_last())
    return files.withColumn("_age", F.row_number().over(latest)).where("_age = 1").drop("_age")


def issue_date(file_name: Column) -> Column:
    """The date of the folders ``title/yyyy/mmdd``; null if they name none."""
    folders = F.regexp_extract(file_name, r"^[^/]*/([0-9]{4}/[0-9]{4})/", 1)
    return F.regexp_replace(folders, r"^(....)/(..)(..)$", "$1-$2-$3").try_cast("date")


def line_words(markup: Column) -> Column:
    """The words of an ALTO page as they are written in the file, one array for each line that has some."""
    lines = F.transform(split_at(markup, "TextLine"), lambda line: attribute_values(line, "String", "CONTENT"))
    return F.filter(F.transform(lines, lambda line: F.filter(line, lambda w: w != "")), lambda line: F.size(line) > 0)


def page_texts(files: DataFrame) -> DataFrame:
    """Every current ALTO page as plain text in reading order.

    Words stand in file order, divided by spaces, and lines by line breaks.
    Returns file_name, title, issue_date, words (their number) and text, which
    is '' for a page without words. Paths whose newest version is empty or of
    another format are left out.
    """
    keep = ["file_name", "modified_at"]
    pages = once(read_markup(files.select(*keep, "content"), keep_empty=True), keep, format=file_format(), _page=F.col("_markup"))
    lines = once(pages, [*keep, "format"], _lines=F.when(F.col("format") == ALTO, line_words(F.col("_page"))))
    joined = F.array_join(F.transform("_lines", lambda line: F.array_join(line, " ")), "\n")
    count = F.aggregate("_lines", F.lit(0).cast("long"), lambda n, line: n + F.size(line))
    texts = once(lines, [*keep, "format"], words=count, _text=joined)
    name = F.col("file_name")
    return (
        newest_versions(texts)
        .where(F.col("format") == ALTO)
        .select("file_name", title_of(name).alias("title"), issue_date(name).alias("issue_date"), "words", decode_references(F.col("_text")).alias("text"))
    )


def _split_name(file_name: Column) -> tuple[Column, Column]:
    # (folder, rest) at the last '/'.
    return F.regexp_extract(file_name, r"^(.*)/", 1), F.substring_index(file_name, "/", -1)


def listed_pages(files: DataFrame) -> DataFrame:
    """The page list of each issue against the files delivered.

    An issue's METS file lists its pages by FLocat elements, whose references
    end in a file name. Returns one row for every page file that is listed or
    delivered in a folder: folder, page_file, listed (null if the folder has
    no METS file, which isn't the same as one that leaves the page out) and
    format (null if the page wasn't delivered). Empty files count as not
    delivered. Only names containing '.xml' and not '_mets.xml' are pages.
    """
    keep = ["file_name", "modified_at"]
    lists = files.select(*keep, "content", F.when(F.col("file_name").contains("_mets.xml"), F.col("content")).alias("_list"))
    found = once(read_markup(lists, keep_empty=True), keep, format=file_format(), _list=strip_comments(F.col("_list")))
    links = attribute_values(F.col("_list"), "FLocat", "href", prefixed=True)
    names = F.transform(links, lambda v: F.substring_index(decode_references(v), "/", -1))
    folder, rest = _split_name(F.col("file_name"))
    current = newest_versions(found.select(*keep, "format", names.alias("_names"))).where("format is not null")
    is_list = F.col("format") == METS
    itself = F.struct(rest.alias("page_file"), "format", F.lit(False).alias("listed"), is_list.alias("is_list"))
    none = F.lit(None).cast("string")
    entries = F.transform(
        F.when(is_list, F.col("_names")).otherwise(F.array().cast("array<string>")),
        lambda n: F.struct(n.alias("page_file"), none.alias("format"), F.lit(True).alias("listed"), F.lit(False).alias("is_list")),
    )
    pages = current.select(folder.alias("folder"), F.inline(F.concat(F.array(itself), entries)))
    pages = pages.groupBy("folder", "page_file").agg(F.max("format").alias("format"), F.max("listed").alias("_listed"), F.max("is_list").alias("_list"))
    has_list = F.max("_list").over(Window.partitionBy("folder"))
    name = F.col("page_file")
    return (
        pages.withColumn("listed", F.when(has_list, F.col("_listed")))
        .where(name.contains(".xml") & ~name.contains("_mets.xml"))
        .select("folder", "page_file", "listed", "format")
    )


def page_dates(files: DataFrame) -> DataFrame:
    """The title and issue date of every current newspaper page; those without a date are left out."""
    keep = ["file_name", "modified_at"]
    found = once(read_markup(files.select(*keep, "content"), keep_empty=True), keep, format=file_format())
    name = F.col("file_name")
    pages = newest_versions(found).where(F.col("format").isin(ALTO, BL_NEWSPAPER))
    return pages.select(title_of(name).alias("title"), issue_date(name).alias("issue_date")).where("issue_date is not null")


def issue_calendar(pages: DataFrame) -> DataFrame:
    """Every issue of each newspaper's run, and those missing from it.

    ``pages`` has the title and issue_date of each page. A weekday is regular
    for a title in a year if more than half of its issues on it are followed by
    one seven days later. After an issue on a regular weekday, the following
    weeks without one are missing, up to the next issue on that weekday; there
    are none after the last. Returns title, issue_date and pages, 0 for a
    missing issue. Rows without a title or date are left out.
    """
    issues = pages.where("title is not null and issue_date is not null").groupBy("title", "issue_date").agg(F.count("*").alias("pages"))
    day, weekday, year = F.col("issue_date"), F.dayofweek("issue_date"), F.year("issue_date")
    following = issues.withColumn("_next", F.lead(day).over(Window.partitionBy("title", weekday).orderBy(day)))
    weekly = F.coalesce(F.datediff("_next", day) == 7, F.lit(False)).cast("int")
    regular = F.avg(weekly).over(Window.partitionBy("title", weekday, year)) > 0.5
    gap = F.when(regular & (F.datediff("_next", day) > 7), F.sequence(F.date_add(day, 7), F.date_sub("_next", 7), F.expr("interval 7 days")))
    itself = F.array(F.struct("issue_date", "pages"))
    missing = F.transform(F.coalesce(gap, F.array().cast("array<date>")), lambda d: F.struct(d.alias("issue_date"), F.lit(0).cast("long").alias("pages")))
    return following.select("title", F.concat(itself, missing).alias("_issues")).select("title", F.inline("_issues"))
