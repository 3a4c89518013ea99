"""Text quality learned from preferences between pairs of documents.

In the Bradley-Terry model a document has a worth, and the better of two wins
with the logistic chance of the difference of their worths. Pairs of a good
and a bad document teach the weights of simple text statistics. The scale is
then fixed by a quantile: as many documents fall below 0.5 as were marked bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.language_id import fold
from folio.llm.words import split_words, text_runs
from folio.session import shared_folder
from folio.sources.sinks import with_row_index
from folio.sources.tables import read_table

# Groups of bytes whose shares of a text are statistics.
BYTE_GROUPS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"#*$%&^~=",
    b"|<>{}[]\\/_",
    b"!?",
    b".,;:",
    b"\n",
]
FEATURES = len(BYTE_GROUPS) + 5


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for every text; empty and null texts get zeros."""
    groups = np.zeros((256, len(BYTE_GROUPS)), np.float64)
    for k, group in enumerate(BYTE_GROUPS):
        groups[list(group), k] = 1
    out = [np.zeros((0, FEATURES))]
    for _, data, offsets in text_runs(column):
        n = len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)
        shares = np.empty((n, len(BYTE_GROUPS)))
        for k in range(0, n, 4096):
            part = offsets[k : k + 4097]
            of = np.repeat(np.arange(len(part) - 1) * 256, np.diff(part))
            counts = np.bincount(of + data[part[0] : part[-1]], minlength=(len(part) - 1) * 256).reshape(-1, 256)
            shares[k : k + len(part) - 1] = counts @ groups
        words = split_words(data, offsets)
        number = np.diff(words.first)
        text = np.repeat(np.arange(n), number)
        order = np.lexsort((words.hashes, text))
        again = (np.diff(words.hashes[order]) == 0) & (np.diff(text[order]) == 0)
        repeated = np.bincount(text[order][1:][again], minlength=n)
        echoes = np.bincount(text[1:][(np.diff(words.hashes) == 0) & (np.diff(text) == 0)], minlength=n)
        some = np.maximum(number, 1)
        # Longer texts repeat more words by nature, so their distinct words are set against a power of the length.
        out.append(
            np.column_stack(
                [
                    shares / size[:, None],
                    np.log1p(number),
                    (number - repeated) / some**0.8,
                    repeated / some,
                    echoes / some,
                    np.minimum(np.diff(offsets) / some, 30),
                ]
            )
        )
    return np.concatenate(out)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, FEATURES)


def _total(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``of`` over all rows of statistics; each task sends one row of ``width`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            total += of(_matrix(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["total"])

    return np.sum([r["total"] for r in rows.select("x").mapInArrow(add, "total array<double>").collect()] or [np.zeros(width)], axis=0)


def _preferences(staged: DataFrame, good: int, bad: int, each: int) -> DataFrame:
    """What a good document has more than a bad one, ``x``, for pairs in which every document takes part.

    Documents of the more frequent kind come in ``each`` pairs, the others in turn.
    """
    many, few = (staged.where("label > 0"), staged.where("label <= 0")) if good >= bad else (staged.where("label <= 0"), staged.where("label > 0"))
    turns = F.explode(F.array([F.lit(k * 7919) for k in range(each)]))
    many = with_row_index(many.select("x"), "i").select("i", F.col("x").alias("a"), turns.alias("turn"))
    few = with_row_index(few.select("x"), "j").select("j", F.col("x").alias("b"))
    more = F.zip_with("a", "b", lambda a, b: a - b if good >= bad else b - a)
    return many.join(few, (F.col("i") + F.col("turn")) % min(good, bad) == F.col("j")).select(more.alias("x"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    pairs: int = 4,
) -> QualityModel:
    """Learn a worth for documents from all labelled ones.

    Every labelled document takes part in preferences, those of the more
    frequent kind in ``pairs`` each. Null labels and documents whose labels
    disagree are left out. Without documents of both kinds all scores are 0.5.
    """
    shared_folder(docs.sparkSession)  # checkpoints go where all workers can read them
    known = (
        labels.where(F.col(label).isNotNull())
        .groupBy(F.col(doc_id).alias("key"))
        .agg(F.min(label).cast("double").alias("label"), F.max(label).cast("double").alias("most"))
        .where("label = most and key is not null")
        .select("key", "label")
    )
    keyed = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text"))

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], ["key", "x"])

    # Texts are read where they lie; only their statistics meet the labels.
    kind = keyed.schema["key"].dataType.simpleString()
    staged = keyed.mapInArrow(statistics, f"key {kind}, x array<double>").join(known, "key").select("label", "x").checkpoint()
    good, bad = staged.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    if not good or not bad:
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    mean = _total(staged, lambda x: x.sum(axis=0), FEATURES) / (good + bad)
    scale = np.sqrt(_total(staged, lambda x: ((x - mean) ** 2).sum(axis=0), FEATURES) / (good + bad)) + 1e-6
    gaps = _preferences(staged, good, bad, pairs).checkpoint()
    number = pairs * max(good, bad)
    weights = np.zeros(FEATURES)
    for _ in range(30):  # Newton steps on the mean logistic loss with a small ridge

        def slopes(x: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            gap = x / scale
            lost = 1 / (1 + np.exp(np.clip(gap @ weights, -50, 50)))
            return np.concatenate([gap.T @ lost, ((gap * (lost * (1 - lost))[:, None]).T @ gap).ravel()])

        sums = _total(gaps, slopes, FEATURES + FEATURES**2) / number
        curve = sums[FEATURES:].reshape(FEATURES, FEATURES) + 1e-3 * np.eye(FEATURES)
        step = np.linalg.solve(curve, sums[:FEATURES] - 1e-3 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break

    def worths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((_matrix(batch.column(0)) - mean) / scale @ weights)], ["worth"])

    # The threshold lies between the two worths that part as many documents as were marked bad.
    share = bad / (good + bad)
    ranks = [share - 0.5 / (good + bad), share + 0.5 / (good + bad)]
    below, above = staged.select("x").mapInArrow(worths, "worth double").agg(F.percentile_approx("worth", ranks, 1_000_000)).first()[0]
    return QualityModel(mean, scale, weights, share * below + (1 - share) * above)


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1: the id and score.

    A score of 0.5 lies at the learned quantile. Null texts count as empty and
    are scored too. Repeated rows get equal scores; an empty table gives none.
    """
    kind = docs.select(doc_id).schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worth = (text_statistics(batch.column(1)) - model.mean) / model.scale @ model.weights - model.threshold
            chance = 1 / (1 + np.exp(-np.clip(worth, -50, 50)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance, pa.float64())], [doc_id, "score"])

    return docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {kind}, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels")
    model = fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
