"""The word accuracy of pages that were never evaluated, learned from those that were.

The estimate is a mean of the page's title plus a linear correction from what
the recognised text itself tells: the confidence of its words, their number
and length. Pages are dealt to folds by their path, and each fold is judged by
a model of the other folds, so no page is judged by its own rating and rated
pages show how good the estimates are. Models come from sums that Spark adds up
in one pass; only one small matrix for each fold reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.markup import attribute_values
from folio.operators.ocr import ALTO, parse_pages, title_of
from folio.session import shared_folder

FOLDS = 5
TITLE_WEIGHT = 5.0  # ratings that the overall mean counts for in a title's mean
RIDGE = 1.0
_UNKNOWN = 50.0  # the estimate where nothing at all is known


def _mean(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    return F.when(F.size(values) > 0, total / F.size(values))


def _features() -> dict[str, Column]:
    """Figures of a page's words, null where it has none."""
    confidence = F.transform(attribute_values(F.col("_markup"), "String", "WC"), lambda v: F.coalesce(v.try_cast("double"), F.lit(0.0)))
    lengths = F.transform(attribute_values(F.col("_markup"), "String", "CONTENT"), lambda v: F.length(v).cast("double"))
    return {"_confidence": _mean(confidence), "_length": _mean(lengths), "_words": F.size(lengths).cast("double")}


def _solve(row: list[float], size: int) -> list[float]:
    squares, products = np.array(row[: size * size]).reshape(size, size), np.array(row[size * size :])
    return np.linalg.solve(squares + RIDGE * np.eye(size), products).tolist()


def estimate_accuracy(files: DataFrame, folds: int = FOLDS) -> DataFrame:
    """An estimated word accuracy, in percent, of every delivered ALTO page.

    ``files`` are delivered files ``(file_name, content, modified_at)``.
    Returns file_name, modified_at, predicted_word_accuracy (the page's own
    rating, if it has a valid one from 0 to 100) and estimated_accuracy, which
    is null only if no page at all is rated. OCR settings are never read for an
    estimate. A page whose title has no ratings gets the overall mean as its
    title's.
    """
    shared_folder(files.sparkSession)
    own = F.col("predicted_word_accuracy")
    known = F.coalesce(F.col("_words") > 0, F.lit(False))
    x = [F.lit(1.0), F.when(known, F.coalesce("_confidence", F.lit(0.5))).otherwise(0.5), F.when(known, F.col("_length")).otherwise(5.0)]
    x += [F.log1p(F.coalesce("_words", F.lit(0.0))), F.when(known, 0.0).otherwise(1.0)]
    pages = (
        parse_pages(files.select("file_name", "modified_at", "content"), also=_features())
        .where(F.col("format") == ALTO)
        .dropDuplicates(["file_name", "modified_at"])
        .select(
            "file_name",
            "modified_at",
            F.when(F.col("valid") & own.between(0, 100), own).alias("predicted_word_accuracy"),
            title_of(F.col("file_name")).alias("title"),
            F.pmod(F.xxhash64("file_name"), F.lit(folds)).cast("int").alias("fold"),
            F.array(*x).alias("x"),
            F.col("_confidence").alias("confidence"),
        )
        .checkpoint()
    )

    rating = own.cast("double")
    sums = pages.groupBy("title", "fold").agg(F.coalesce(F.sum(rating), F.lit(0.0)).alias("sum"), F.count(rating).alias("n")).checkpoint()
    by_fold = {r[0]: (r[1], r[2]) for r in sums.groupBy("fold").agg(F.sum("sum"), F.sum("n")).collect()}
    total, n = (sum(v[i] for v in by_fold.values()) for i in (0, 1))
    if not n:
        return pages.select("file_name", "modified_at", "predicted_word_accuracy", F.lit(None).cast("double").alias("estimated_accuracy"))

    # For every title and fold: the title's mean over the other folds, drawn towards the overall one.
    others = [(total - by_fold.get(f, (0, 0))[0], n - by_fold.get(f, (0, 0))[1]) for f in range(folds)]
    overall = F.array(*[F.lit(s / m if m else None).cast("double") for s, m in others])
    title = Window.partitionBy("title")
    cells = sums.select("title", F.explode(F.array(*map(F.lit, range(folds)))).alias("fold")).distinct().join(sums, ["title", "fold"], "left")
    rest = [F.sum(c).over(title) - F.coalesce(c, F.lit(0)) for c in ("sum", "n")]
    level = (rest[0] + TITLE_WEIGHT * F.get(overall, F.col("fold"))) / (rest[1] + TITLE_WEIGHT)
    levels = cells.select("title", F.col("fold").alias("model"), level.alias("level")).checkpoint()

    size = len(x)
    xs = [F.col("x")[i] for i in range(size)]
    models = F.filter(F.array(*map(F.lit, range(folds))), lambda f: f != F.col("fold"))
    lessons = pages.where(own.isNotNull()).select("title", "x", rating.alias("y"), F.explode(models).alias("model")).join(levels, ["title", "model"])
    products = [F.sum(a * b) for a in xs for b in xs] + [F.sum(a * (F.col("y") - F.col("level"))) for a in xs]
    learnt = {r[0]: _solve(list(r[1:]), size) for r in lessons.groupBy("model").agg(*products).collect()}  # one row for each fold
    weights = F.array(*[F.array(*map(F.lit, learnt.get(f, [0.0] * size))) for f in range(folds)])
    correction = sum((F.get(weights, F.col("fold"))[i] * xs[i] for i in range(size)), F.lit(0.0))
    # Where all ratings lie in the page's own fold, its words' confidence is all there is.
    estimate = F.coalesce(F.col("level") + correction, 100 * F.col("confidence"), F.lit(_UNKNOWN))
    return pages.join(levels.withColumnRenamed("model", "fold"), ["title", "fold"], "left").select(
        "file_name", "modified_at", "predicted_word_accuracy", F.greatest(F.lit(0.0), F.least(F.lit(100.0), estimate)).alias("estimated_accuracy")
    )
