"""The quality analysis of per-page OCR metrics.

Distributions of predicted word accuracy, of word counts and of the share of
suspicious words, each as a histogram and a density curve. The inputs are
metrics rows, either straight from the page corpus or from an analyst's CSV
export of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators.distributions import distribution, finite_values
from folio.schemas import METRICS

ACCURACY = "predicted_word_accuracy"

# Index columns that CSV writers and readers give a blank-named first column.
INDEX_COLUMNS = ("_c0", "Unnamed: 0", "")


def drop_index_column(df: DataFrame) -> DataFrame:
    """Remove the unnamed index column of a CSV export, keeping the rest."""
    return df.drop(*[c for c in df.columns if c in INDEX_COLUMNS])


def metric_columns(df: DataFrame) -> DataFrame:
    """The ten metric columns, in schema order."""
    return df.select(*METRICS.names)


def preview(df: DataFrame, n: int = 5, order_by: tuple[str, ...] = ("file_name", "_c0")) -> DataFrame:
    """The first ``n`` rows in a stable order; ``_c0`` is dropped afterwards.

    Ordering is by code point for strings (Spark compares UTF-8 bytes, which
    sorts like code points). ``orderBy().limit()`` plans as a top-k: each task
    keeps ``n`` rows and one task merges them.
    """
    keys = [c for c in order_by if c in df.columns]
    return drop_index_column(df.orderBy(*keys).limit(n))


def rounded_accuracy(c: Column) -> Column:
    """Accuracy as a double rounded to one decimal, so 68.9f compares as 68.9."""
    return F.round(c.cast("double"), 1)


def word_proportions(words: Column, suspicious: Column) -> tuple[Column, Column]:
    """``(fine_pct, suspicious_pct)``: shares of fine and suspicious words, in %.

    Not clamped: more suspicious words than words gives a negative fine share.
    Both are 0 when the word count is null or 0, or the suspicious count null.
    """
    defined = words.isNotNull() & (words != 0) & suspicious.isNotNull()
    w = words.cast("double")
    s = suspicious.cast("double")
    fine = F.when(defined, (w - s) / w * 100).otherwise(F.lit(0.0))
    susp = F.when(defined, s / w * 100).otherwise(F.lit(0.0))
    return fine, susp


def with_word_proportions(metrics: DataFrame) -> DataFrame:
    """Adds ``fine_pct`` and ``suspicious_pct`` to every metrics row."""
    fine, susp = word_proportions(F.col("word_count"), F.col("suspicious_word_count"))
    return metrics.withColumn("fine_pct", fine).withColumn("suspicious_pct", susp)


def _stack(metrics: DataFrame, named: list[tuple[str, str, Column]]) -> DataFrame:
    # Unpivot to (figure, series, x) rows, null and NaN dropped: every series
    # comes from the same single pass over the metrics.
    stacked = metrics.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(fig).alias("figure"), F.lit(n).alias("series"), c.cast("double").alias("v")
                    )
                    for fig, n, c in named
                ]
            )
        ).alias("_s")
    )
    return finite_values(stacked.select("_s.figure", "_s.series", "_s.v"), ["figure", "series"], F.col("v"))


def _figure_series(metrics: DataFrame) -> list[tuple[str, str, Column]]:
    fine, susp = word_proportions(F.col("word_count"), F.col("suspicious_word_count"))
    return [
        ("accuracy", ACCURACY, rounded_accuracy(F.col(ACCURACY))),
        ("word_count", "All", F.col("word_count")),
        ("word_count", "Suspicious", F.col("suspicious_word_count")),
        ("word_proportion", "Fine", fine),
        ("word_proportion", "Suspicious", susp),
    ]


def _figure(metrics: DataFrame, figure: str) -> DataFrame:
    named = [s for s in _figure_series(metrics) if s[0] == figure]
    return _stack(metrics, named).drop("figure")


def accuracy_values(metrics: DataFrame) -> DataFrame:
    """``(series, x)`` rows of the accuracy series."""
    return _figure(metrics, "accuracy")


def word_count_distribution(metrics: DataFrame) -> DataFrame:
    """Histograms and curves of words ('All') and suspicious words per page."""
    return distribution(_figure(metrics, "word_count"), ["series"])


def word_proportion_distribution(metrics: DataFrame) -> DataFrame:
    """Histograms and curves of the fine and suspicious word percentages."""
    return distribution(_figure(metrics, "word_proportion"), ["series"])


def quality_figures(metrics: DataFrame) -> DataFrame:
    """All three figures of the quality analysis in one long table.

    ``(figure, series, kind, position, x, density)`` with figures
    ``accuracy``, ``word_count`` and ``word_proportion``. The five series are
    unpivoted in one pass and binned and smoothed together, each on its own
    values.
    """
    return distribution(_stack(metrics, _figure_series(metrics)), ["figure", "series"])
