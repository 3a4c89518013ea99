"""OCR quality of a page corpus: classification, settings and metrics.

A corpus is any DataFrame with ``file_name`` and ``content`` columns (and
optionally ``modified_at``, which then identifies a delivered version of a
path). All work is one narrow JVM projection per file: the large ``content``
column is dropped before anything is shuffled, so deduplication and counting
move only a few short columns per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from folio.functions.markup import (
    element_text,
    first_element_body,
    has_element,
    strip_comments,
)
from folio.functions.settings import setting_values, typed_metrics
from folio.operators.stages import once
from folio.schemas import METRIC_COLUMNS, METRICS, REPORT_COLUMNS
from folio.sources.newest import PARTS, merge_newest

ALTO = "alto"
METS = "mets"
BL_NEWSPAPER = "bl_newspaper"
OTHER = "other"

# Why an ALTO file with settings yields no metrics row.
MISSING_SEPARATOR = "missing_separator"
TOO_FEW_LINES = "too_few_lines"
BAD_VALUE = "bad_value"

STEP_TAG = "ocrProcessingStep"
SETTINGS_TAG = "processingStepSettings"
BL_TAG = "BL_newspaper"


def is_data_file(file_name: Column) -> Column:
    """Page data files: the path contains '.xml' but not '_mets.xml'.

    Both are case-sensitive substring tests on the whole path, not suffixes.
    """
    return file_name.contains(".xml") & ~file_name.contains("_mets.xml")


def data_files(corpus: DataFrame) -> DataFrame:
    """Keep the page data files; rows, repeats and columns are unchanged."""
    return corpus.where(is_data_file(F.col("file_name")))


def _identity(corpus: DataFrame) -> list[str]:
    # A delivered file is a path, or a path and its write time when listed.
    return ["file_name", "modified_at"] if "modified_at" in corpus.columns else ["file_name"]


def read_markup(corpus: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Files with what their format is told from, in place of ``content``.

    ``_markup`` is the body of a page data file without comments.
    ``file_format`` reads these columns.
    """
    keep = [c for c in corpus.columns if c != "content"]
    name = F.col("file_name")
    # The body is evaluated once even when it is itself an expression (a
    # rendered or decoded file): the filter and the lookups below refer to it
    # several times.
    bodies = once(corpus, keep, _body=F.col("content"))
    content = F.col("_body")
    nonempty = F.length(content) > 0
    by_name = (
        F.when(~nonempty, F.lit(None).cast("string"))
        .when(~name.contains(".xml"), F.lit(OTHER))
        .when(name.contains("_mets.xml"), F.lit(METS))
    )
    return (bodies if keep_empty else bodies.where(nonempty)).select(
        *keep,
        by_name.alias("_by_name"),
        nonempty.alias("_nonempty"),
        F.when(is_data_file(name), strip_comments(content)).alias("_markup"),
    )


def _is_alto() -> Column:
    return F.col("_by_name").isNull() & F.col("_nonempty") & has_element(F.col("_markup"), STEP_TAG)


def file_format() -> Column:
    """The format of a file from ``read_markup``; null for an empty one."""
    found = F.when(_is_alto(), F.lit(ALTO)).when(has_element(F.col("_markup"), BL_TAG), F.lit(BL_NEWSPAPER)).otherwise(F.lit(OTHER))
    return F.when(F.col("_nonempty"), F.coalesce(F.col("_by_name"), found))


def parse_pages(corpus: DataFrame, keep_empty: bool = False, also: dict[str, Column] | None = None) -> DataFrame:
    """Every non-empty file with its format, settings, values and metrics.

    Columns added: ``format``, ``has_settings``, ``settings`` (the text of the
    first settings element of the first OCR step), ``values``, the nine typed
    metrics, ``valid`` and ``reason`` (why a file with settings has no metrics
    row). ``content`` is dropped after the first stage, so nothing after it
    carries the file body. Files with empty content are skipped unless
    ``keep_empty``; kept, they have a null format and are never valid.
    ``also`` names further columns to read from the body, ``_markup``.
    """
    keep = [c for c in corpus.columns if c != "content"]
    # Stage 1: everything that reads the file body. Comments are removed once;
    # only the body of the first OCR step travels on.
    step_body = F.when(_is_alto(), first_element_body(F.col("_markup"), STEP_TAG))
    stage1 = once(read_markup(corpus, keep_empty), keep, format=file_format(), _step=step_body, **(also or {}))
    keep += [*(also or {})]

    # Stage 2: the settings element of the first step, as text.
    step = F.col("_step")
    has_settings = (F.col("format") == ALTO) & F.coalesce(
        has_element(step, SETTINGS_TAG), F.lit(False)
    )
    stage2 = once(
        stage1,
        keep + ["format"],
        has_settings=has_settings,
        _settings_markup=F.when(has_settings, first_element_body(step, SETTINGS_TAG)),
    )
    stage3 = once(
        stage2,
        keep + ["format", "has_settings"],
        settings=element_text(F.col("_settings_markup")),
    )

    # Stage 3: values by position, then typed metrics.
    stage4 = once(
        stage3,
        keep + ["format", "has_settings", "settings"],
        values=F.when(F.col("has_settings"), setting_values(F.col("settings"))),
    )
    values = F.col("values")
    stage5 = once(
        stage4,
        keep + ["format", "has_settings", "settings", "values"],
        **{n: c for n, c in zip(METRIC_COLUMNS, typed_metrics(values))},
    )
    all_present = F.lit(True)
    for m in METRIC_COLUMNS:
        all_present = all_present & F.col(m).isNotNull()
    valid = F.col("has_settings") & values.isNotNull() & all_present
    reason = (
        F.when(~F.col("has_settings") | valid, F.lit(None).cast("string"))
        .when(values.isNull(), F.lit(MISSING_SEPARATOR))
        .when(F.size(values) < 9, F.lit(TOO_FEW_LINES))
        .otherwise(F.lit(BAD_VALUE))
    )
    return once(
        stage5,
        keep + ["format", "has_settings", "settings", "values", *METRIC_COLUMNS],
        valid=F.coalesce(valid, F.lit(False)),
        reason=reason,
    )


def classify_files(corpus: DataFrame) -> DataFrame:
    """One row per delivered file with its ``format`` and ``has_settings``."""
    ident = _identity(corpus)
    return (
        parse_pages(corpus)
        .select(*ident, "format", "has_settings")
        .dropDuplicates(ident)
    )


def ocr_settings(corpus: DataFrame) -> DataFrame:
    """Raw settings text of each ALTO file whose first OCR step has settings."""
    ident = _identity(corpus)
    return (
        parse_pages(corpus)
        .where("has_settings")
        .select(*ident, "settings")
        .dropDuplicates(ident)
    )


def ocr_setting_values(corpus: DataFrame) -> DataFrame:
    """Per-line settings values of each such file; null when a line lacks ': '."""
    ident = _identity(corpus)
    return (
        parse_pages(corpus)
        .where("has_settings")
        .select(*ident, "values")
        .dropDuplicates(ident)
    )


def ocr_typed_values(corpus: DataFrame) -> DataFrame:
    """The first nine values typed by position, with ``valid`` when all parse."""
    ident = _identity(corpus)
    all_present = F.lit(True)
    for m in METRIC_COLUMNS:
        all_present = all_present & F.col(m).isNotNull()
    return (
        parse_pages(corpus)
        .where(F.col("has_settings") & F.col("values").isNotNull())
        .select(*ident, *METRIC_COLUMNS, all_present.alias("valid"))
        .dropDuplicates(ident)
    )


def malformed_files(corpus: DataFrame) -> DataFrame:
    """ALTO files whose settings cannot be read, with the ``reason``."""
    ident = _identity(corpus)
    return (
        parse_pages(corpus)
        .where(F.col("reason").isNotNull())
        .select(*ident, "reason")
        .dropDuplicates(ident)
    )


def metric_rows(pages: DataFrame) -> DataFrame:
    """The metrics rows of parsed pages, typed as the metrics schema."""
    return pages.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRICS.fields]
    )


def distinct_metrics(metrics: DataFrame) -> DataFrame:
    """Rows equal in all columns appear once; NaN equals NaN, null equals null."""
    return metrics.distinct()


def ocr_metrics(corpus: DataFrame, on_error: str = "skip") -> DataFrame:
    """One row of OCR metrics per ALTO page file with readable settings.

    ``on_error="skip"`` drops malformed files (see ``malformed_files``);
    ``on_error="fail"`` makes the job fail on the first malformed file, naming
    it, so nothing is returned or written.
    """
    pages = parse_pages(corpus)
    if on_error == "fail":
        keep = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("malformed OCR settings ("),
                    F.col("reason"),
                    F.lit(") in "),
                    F.col("file_name"),
                )
            ),
        ).otherwise(F.col("valid"))
        pages = pages.where(keep.cast("boolean"))
    elif on_error == "skip":
        pages = pages.where("valid")
    else:
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    return distinct_metrics(metric_rows(pages))


def _report_aggregates() -> list[Column]:
    fmt = F.col("format")
    metrics_row = F.when(F.col("valid"), F.struct(*[F.col(c) for c in METRICS.names]))
    return [
        F.count("*").alias("total_files"),
        F.count_if(fmt == ALTO).alias("alto_files"),
        F.count_if(fmt == METS).alias("mets_files"),
        F.count_if(fmt == BL_NEWSPAPER).alias("bl_newspaper_files"),
        F.count_if(fmt == OTHER).alias("other_files"),
        F.count_if((fmt == ALTO) & ~F.col("has_settings")).alias("alto_without_settings"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed_files"),
        F.count_distinct(metrics_row).alias("output_records"),
    ]


def _report_input(corpus: DataFrame, extra: list[Column]) -> DataFrame:
    ident = _identity(corpus)
    pages = parse_pages(corpus)
    return pages.select(
        *ident, *extra, "format", "has_settings", "valid", "reason", *METRIC_COLUMNS
    ).dropDuplicates(ident)


def report_of_parsed(pages: DataFrame) -> DataFrame:
    """The census of already parsed files (the output of ``parse_pages``)."""
    ident = _identity(pages)
    files = pages.select(*ident, "format", "has_settings", "valid", "reason", *METRIC_COLUMNS)
    files = files.dropDuplicates(ident)
    return files.agg(*_report_aggregates()).select(*[F.col(c).cast("bigint") for c in REPORT_COLUMNS])


def corpus_report(corpus: DataFrame) -> DataFrame:
    """One-row census of the corpus: files by format and how many yield metrics.

    ``total_files = alto + mets + bl_newspaper + other`` and
    ``alto = output_records + alto_without_settings + malformed`` (unless two
    files give equal metric rows). An empty corpus gives one row of zeros.
    """
    files = _report_input(corpus, [])
    return files.agg(*_report_aggregates()).select(
        *[F.col(c).cast("bigint") for c in REPORT_COLUMNS]
    )


def title_of(file_name: Column) -> Column:
    """A newspaper title code: the path up to its first '/'."""
    return F.substring_index(file_name, "/", 1)


def issue_year_of(file_name: Column) -> Column:
    """The issue year: the path text between its first and second '/'."""
    return F.substring_index(F.substring_index(file_name, "/", 2), "/", -1)


def corpus_report_by_title(corpus: DataFrame) -> DataFrame:
    """The census per newspaper title; the columns sum to ``corpus_report``."""
    files = _report_input(corpus, [title_of(F.col("file_name")).alias("title")])
    return files.groupBy("title").agg(*_report_aggregates()).select(
        "title", *[F.col(c).cast("bigint") for c in REPORT_COLUMNS]
    )


# A path's newest version, also if it yields no metrics.
NEWEST_METRICS = StructType([METRICS["file_name"], StructField("modified_at", TimestampType()), StructField("valid", BooleanType())])
for _metric in METRIC_COLUMNS:
    NEWEST_METRICS.add(METRICS[_metric])


def merge_latest(corpus: DataFrame, table: str, parts: int = PARTS) -> DataFrame:
    """Merge delivered files into the keyed table of newest versions at ``table``.

    The table holds, per ``file_name``, the newest delivery seen so far, with
    ``valid`` false when that delivery yields no metrics (so an older version
    arriving late cannot bring the path back). Files are parsed first, so that
    only short rows are compared and merged. Returns the merged table.
    """
    pages = parse_pages(corpus, keep_empty=True)
    rows = pages.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in NEWEST_METRICS])
    return merge_newest(rows, table, NEWEST_METRICS, key="file_name", parts=parts)


def current_metrics(table: DataFrame) -> DataFrame:
    """The metrics rows of a newest-versions table: one per path, if valid."""
    return table.where("valid").select(
        "file_name",
        "modified_at",
        *[F.col(c).cast(METRICS[c].dataType).alias(c) for c in METRIC_COLUMNS],
    )


def issue_of(file_name: Column) -> Column:
    """The issue folder of a page path: its first three folders, without the file's name."""
    return F.substring_index(F.regexp_replace(file_name, r"/?[^/]*\z", ""), "/", 3)


def issue_coverage(corpus: DataFrame) -> DataFrame:
    """Per issue folder: delivered files, ALTO pages, pages with metrics and
    their mean accuracy, to find issues that were scanned but not recognised.

    Deliveries are counted once each, as in the census; ``coverage`` is the
    share of ALTO pages that yield a metrics row, null without ALTO pages.
    Accuracy is taken as a double rounded to one decimal, NaN left out.
    """
    ident = _identity(corpus)
    files = parse_pages(corpus).select(
        *ident, issue_of(F.col("file_name")).alias("issue"), "format", "valid", "predicted_word_accuracy"
    ).dropDuplicates(ident)
    acc = F.round(F.col("predicted_word_accuracy").cast("double"), 1)
    rated = F.col("valid") & acc.isNotNull() & ~F.isnan(acc)
    alto = F.count_if(F.col("format") == ALTO)
    with_metrics = F.count_if(F.col("valid"))
    return files.groupBy("issue").agg(
        F.count("*").alias("files"),
        alto.alias("alto_pages"),
        with_metrics.alias("metrics_pages"),
        F.avg(F.when(rated, acc)).alias("mean_accuracy"),
    ).select(
        title_of(F.col("issue")).alias("title"),
        "issue",
        F.col("files").cast("bigint"),
        F.col("alto_pages").cast("bigint"),
        F.col("metrics_pages").cast("bigint"),
        F.when(F.col("alto_pages") > 0, F.col("metrics_pages") / F.col("alto_pages")).alias("coverage"),
        "mean_accuracy",
    )
