"""Language identification with string kernels.

Two texts are alike when they hold the same short character sequences. The
kernel counts the distinct sequences of one to three bytes that both hold (a
blended spectrum), and divides by the geometric mean of their own counts. A
few hundred landmark texts span the space (Nyström), and one ridge regression
for each language against the rest is fitted in it. Both are linear in a
text's sequences, so they fold into one small matrix and a batch of texts is
scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.words import text_runs
from folio.sources.tables import read_table

BUCKETS = 1 << 14
UNKNOWN = "und"
_ROWS = 256  # texts in one matrix product


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages


def _presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which hashed sequences of one to three bytes each text holds, as 0 or 1."""
    out = np.zeros((len(offsets) - 1) * BUCKETS, np.float32)
    base = np.repeat(np.arange(len(offsets) - 1) * BUCKETS, np.diff(offsets))
    code = data.astype(np.uint32)
    for n in (1, 2, 3):
        if n > 1:
            code = code[:-1] * np.uint32(257) + data[n - 1 :]
        whole = base[: len(code)] == base[n - 1 :]
        bucket = ((code + np.uint32(n)) * np.uint32(2654435769)) >> np.uint32(18)
        out[(base[: len(code)] + bucket)[whole]] = 1
    return out.reshape(-1, BUCKETS)


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_runs(column):
        for k in range(0, len(offsets) - 1, _ROWS):
            part = offsets[k : k + _ROWS + 1]
            yield _presence(data[part[0] : part[-1]], part - part[0])


def fit_languages(
    docs: DataFrame, text: str = "text", lang: str = "lang", *, sample: int = 1200, landmarks: int = 300, ridge: float = 0.1
) -> LanguageModel:
    """Learn to tell the values of ``lang`` apart from about ``sample`` rows.

    The sample is drawn evenly over the languages by a hash of the text, so it
    doesn't depend on how the table is read; rows without a language or a
    letter are left out. Only its hashed sequences are moved: two kilobytes a
    row.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.lower(text).alias("text"), F.col(lang).cast("string").alias("lang"), F.xxhash64(text).alias("hash")
    )
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()  # one row for each language
    shares = [F.when(F.col("lang") == r["lang"], float(sample) / len(sizes) / r["n"]) for r in sizes]
    draw = F.pmod("hash", F.lit(1 << 40)) / float(1 << 40)
    drawn = known.where(draw < F.coalesce(*shares, F.lit(0.0)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for b in _blocks(batch.column(0)) for row in np.packbits(b > 0, axis=1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(packed, pa.binary())], ["lang", "hash", "bits"])

    # Copies of a text are one lesson, however many there are.
    lessons = drawn.mapInArrow(features, "lang string, hash long, bits binary").distinct()
    rows = sorted(lessons.orderBy("hash", "lang").limit(2 * sample).select("lang", "bits").collect())
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    held = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    held = held.astype(np.float32)
    held /= np.sqrt(held.sum(axis=1, keepdims=True))
    chosen = held[np.random.default_rng(0).permutation(len(rows))[:landmarks]]
    values, vectors = np.linalg.eigh((chosen @ chosen.T).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    root = vectors[:, useful] / np.sqrt(values[useful])
    space = (held @ chosen.T) @ root
    target = np.array([[1.0 if r["lang"] == x else -1.0 for x in languages] for r in rows])
    weights = np.linalg.solve(space.T @ space + ridge * np.eye(space.shape[1]), space.T @ target)
    return LanguageModel(languages, (chosen.T @ (root @ weights)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text: the id, lang_pred and score (0 to 1).

    ``und`` with score 0 stands for texts that are null or have no letter, and
    for all texts if the model has learned no language. Equal scores go to the
    first language in order of name. Repeated rows give repeated results, an
    empty table an empty one.
    """
    kind = docs.select(doc_id).schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [np.array([UNKNOWN] * 0, object)], [np.zeros(0)]
            for held in _blocks(batch.column(1)):
                margin = held @ model.weights / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))
                best = margin.argmax(axis=1)
                names.append(np.array(model.languages, object)[best])
                scores.append(np.clip((margin[np.arange(len(best)), best] + 1) / 2, 0, 1))
            lettered = batch.column(2).to_numpy(zero_copy_only=False)
            found = np.where(lettered, np.concatenate(names), UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(found, pa.string()),
                    pa.array(np.where(lettered, np.concatenate(scores), 0.0), pa.float64()),
                ],
                [doc_id, "lang_pred", "score"],
            )

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select(doc_id, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select(doc_id, F.lower(text).alias("text"), lettered.alias("lettered")).mapInArrow(
        score, f"`{doc_id}` {kind}, lang_pred string, score double"
    )


def fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of each document, from the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables, "documents")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return identify_languages(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score"
    )
