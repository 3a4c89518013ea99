"""Finding personal data by its form, and more of it by the context it stands in.

E-mail and IP addresses, payment cards and phone numbers are known by their
form, and so are long keys of mixed letters and digits. These seeds teach
contexts: labels such as ``password=`` or ``phone:`` whose values are mostly
seeds. Contexts and values form a graph that is scored in a few rounds, and
the good contexts then find values whose form alone gives nothing away.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Collection, Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import shared_folder
from folio.sources.tables import read_table

FORMS = ("email", "ip", "card", "phone")
KINDS = (*FORMS, "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The first digits of an address follow no digit; this also keeps long numbers from being tried at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"\b[A-Za-z0-9]{16,}\b")
_SIGN = re.compile(r"[=:]")
_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-"
_OPEN = re.compile(r"\x20?[\"']?")
_VALUE = re.compile(r"[^\s\"',;<>]*")
_LONG = 400  # characters of a value (or a fifth of them, of a label) that is known by its hash while labels are learned


def _digits(value: str) -> list[int]:
    return [ord(c) - 48 for c in value if "0" <= c <= "9"]


def _is_card(value: str) -> bool:
    digits = _digits(value[:40])[::-1]
    if not 12 <= len(digits) <= 19 or len(value) > 40:
        return False
    return sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(digits)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _is_key(value: str) -> bool:
    return any(c.isdigit() for c in value) and not value.isdigit()


def _short(value: str, most: int) -> str:
    """The value itself, or if it is long its beginning and a hash of all of it."""
    return value if len(value) <= most else f"{value[: most // 2]}#{blake2b(value.encode(), digest_size=12).hexdigest()}"


def _label(text: str, end: int) -> str:
    """The name that ends before a sign, in lower case; '' if there is none."""
    end -= text[end - 1 : end] == " "
    width = 32
    while True:
        before = text[max(0, end - width) : end]
        name = before[len(before.rstrip(_NAME)) :]
        if len(name) < width:
            break
        width *= 2
    name = name.lstrip("0123456789_-")
    return _short(name.lower(), _LONG // 5) if len(name) > 1 else ""


def _labelled(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Values after a label and a sign: (label and sign, start, end, start of the value it lies in)."""
    outer = stop = end = 0  # of the last value read, with and without closing marks
    for sign in _SIGN.finditer(text):
        label = _label(text, sign.start())
        if not label:
            continue
        start = _OPEN.match(text, sign.end()).end()
        if start >= stop:  # a value inside another ends with it, and isn't read again
            value = _VALUE.match(text, start)
            outer, stop, end = start, value.end(), start + len(value[0].rstrip(".)]}!?"))
        if stop - start >= 4 and start < end:
            yield label + sign[0], start, end, outer


def _lessons(text: str) -> Iterator[tuple[str, str, bool]]:
    """Labelled values to learn from: (label, value, whether its form alone tells that it is an identifier)."""
    read, forms, name = -1, set(), ""
    for label, a, b, outer in _labelled(text):
        if outer != read:
            read, whole = outer, text[outer:b]
            forms, name = {(outer + x, outer + y) for x, _, y in spans_by_form(whole)}, _short(whole, _LONG)
        yield label, text[a:b] if b - a <= _LONG else f"{name}:{a - outer}", (a, b) in forms


def spans_by_form(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all data known by its form, in order; kinds are places in KINDS."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _is_card(m[0])]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [(m.start(), 4, m.end()) for m in _KEY.finditer(text) if _is_key(m[0])]
    return sorted(found)


def all_spans(text: str, contexts: Collection[str]) -> list[tuple[int, int, int]]:
    """Data known by its form, and whole labelled values unless one such span holds all of the value."""
    found = spans_by_form(text)
    if contexts:
        starts = [a for a, _, _ in found]
        reach = [0, *accumulate((b for _, _, b in found), max)]  # the furthest end among the first spans
        found += [
            (a, 4, b) for label, a, b, _ in _labelled(text) if label in contexts and reach[bisect_right(starts, a)] < b
        ]
    return sorted(set(found))


def learn_contexts(
    docs: DataFrame,
    text: str = "text",
    *,
    rounds: int = 3,
    min_values: int = 5,
    min_score: float = 0.7,
) -> list[str]:
    """Labels whose values are identifiers, learned from all texts.

    In every round a label's score is the mean score of its distinct values
    (with one unscored value added), and a value that is no seed takes the mean
    score of its labels. All labels with at least ``min_values`` values and a
    score of ``min_score`` are returned, the best first.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for value in batch.column(0).to_pylist():
                pairs.update(_lessons(value or ""))
            if pairs:
                columns = [pa.array(c) for c in zip(*sorted(pairs))]
                yield pa.RecordBatch.from_arrays(columns, ["label", "value", "seed"])

    shared_folder(docs.sparkSession)  # checkpoints go where all workers can read them
    graph = (
        docs.select(text)
        .where(F.col(text).rlike("[=:]"))
        .mapInArrow(labelled, "label string, value string, seed boolean")
        .distinct()
        .withColumn("score", F.col("seed").cast("double"))
        .checkpoint()
    )
    scores = None
    for _ in range(rounds):
        if scores is not None:
            values = (
                graph.join(scores.select("label", F.col("score").alias("of_label")), "label")
                .groupBy("value")
                .agg(F.avg("of_label").alias("learned"))
            )
            scored = graph.drop("score").join(values, "value").withColumn(
                "score", F.when(F.col("seed"), 1.0).otherwise(F.col("learned"))
            )
        else:
            scored = graph
        scores = (
            scored.groupBy("label")
            .agg((F.sum("score") / (F.count("*") + 1)).alias("score"), F.count("*").alias("values"))
            .checkpoint()
        )
    if scores is None:
        return []
    best = scores.where((F.col("values") >= min_values) & (F.col("score") >= min_score))
    return best.orderBy(F.desc("score"), "label").select("label").toArrow()["label"].to_pylist()


def find_personal_data(
    docs: DataFrame, contexts: Collection[str], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Personal data in every whole text: the id and spans (kind, start, end).

    Places count code points from 0, the end excluded. Spans are ordered by
    start, then kind: email, ip, card, phone, secret. Spans may overlap: a value
    found by ``contexts`` is given whole, also where parts of it are known by
    their form. Null and empty texts have none, and repeated rows give equal
    results.
    """
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    known = docs.sparkSession.sparkContext.broadcast(frozenset(contexts))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [all_spans(value, known.value) if value else [] for value in batch.column(1).to_pylist()]
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], [doc_id, "spans"])

    return docs.select(doc_id, text).mapInArrow(
        find, f"`{doc_id}` {kind}, spans array<struct<kind string, start long, end long>>"
    )


def mask_personal_data(docs: DataFrame, contexts: Collection[str], text: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind, as in ``<email>``.

    All columns stay, and null texts stay null. Overlapping spans are replaced
    together by the kind of the first.
    """
    place = [c.lower() for c in docs.columns].index(text.lower())
    known = docs.sparkSession.sparkContext.broadcast(frozenset(contexts))

    def masked(value: str | None) -> str | None:
        out, done = [], 0
        for start, kind, end in all_spans(value or "", known.value):
            if start >= done:
                out += [value[done:start], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join([*out, value[done:]]) if out else value

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            new = pa.array([masked(value) for value in column.to_pylist()], column.type)
            yield batch.set_column(place, batch.schema.field(place), new)

    return docs.mapInArrow(mask, docs.schema)


def joined_spans(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    docs = read_table(spark, tables, "documents")
    known = F.filter("spans", lambda s: s["kind"].isin(*FORMS))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return find_personal_data(docs, learn_contexts(docs)).select(
        "doc_id",
        *(number(k).alias(f"n_{k}") for k in FORMS),
        F.sha2(joined_spans(known), 256).alias("base_sha256"),
        joined_spans("spans").alias("spans"),
        number("secret").alias("n_secret"),
    )
