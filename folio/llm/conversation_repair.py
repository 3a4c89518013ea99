"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A sound conversation is a system turn, if any, and then pairs of a user's and
an assistant's turn. Four edits lead there, each at a cost: keep a turn, give
it another role, delete it, or insert an empty one. The cheapest edits are
found by iterative-deepening A*: a depth-first search tries edits in their
letters' order and turns back where the cost so far and the least cost of the
rest exceed a bound. When all fails, the bound grows to the least cost that was
turned down. A table keeps what failed searches have shown about the rest, so
no state is searched twice in vain. The first accepted path is the answer: of
all cheapest edits those whose letters come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3  # of a cut-off turn that isn't deleted

_SPACE = " \t\n\v\f\r"
_NAMES = {"u": "user", "a": "assistant"}
# The role that may be given or inserted after each role; "" is the beginning.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_ENDS = ("", "a")
_LEGAL = ("su", "ua", "au")
_NOWHERE = 1 << 60


def _least_costs(turns: str) -> list[int]:
    """What the turns from each place on cost at least."""
    least = [0, 0]
    for i in range(len(turns) - 1, -1, -1):
        turn, pair = turns[i], turns[i : i + 2]
        alone = 0 if turn in "sua" else 3 if turn in "xSUA" else 4
        cost = alone + least[0]
        if len(pair) == 2 and "-" not in pair and pair.lower() not in _LEGAL:
            cost = max(cost, 3 + least[1])  # one of the two is edited, or a turn put between them
        least = [cost, *least]
    return least[:-1]


def _moves(turns: str, at: int, last: str) -> Iterator[tuple[str, int, tuple[int, str]]]:
    """Edits in the order of their letters: (edit, cost, where it leads)."""
    following = _NEXT[last]
    turn = turns[at : at + 1]
    if turn:
        yield DELETE, COST[DELETE], (at + 1, last)
    yield INSERT, COST[INSERT], (at, following)
    if turn and turn != "-":
        more = TRUNCATED_COST if turn.isupper() else 0
        role = turn.lower()
        if role == following or (role == "s" and last == ""):
            yield KEEP, COST[KEEP] + more, (at + 1, role)
        yield REROLE, COST[REROLE] + more, (at + 1, following)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str) -> str:
    """The cheapest edits of a conversation, by their letters; of equal ones the first in ASCII order.

    ``turns`` has a letter for every turn: the initial of its role (x for one
    that can't be kept), upper-case if the turn is cut off, or - for a turn
    that has to go.
    """
    least = _least_costs(turns)
    learnt: dict[tuple[int, str], int] = {}  # least costs that failed searches have shown
    start = (0, "")
    while True:
        path: list[str] = []
        # Where the search stands: (place, last role), what may be spent, cost of the edit that led here, edits left, least cost turned down.
        stack = [[start, learnt.get(start, least[0]), 0, _moves(turns, *start), _NOWHERE]]
        while stack:
            top = stack[-1]
            here, budget, spent, rest, _ = top
            if here[0] == len(turns) and here[1] in _ENDS:
                return "".join(path)
            for edit, cost, there in rest:
                needed = cost + learnt.get(there, least[there[0]])
                if needed <= budget:
                    path.append(edit)
                    stack.append([there, budget - cost, cost, _moves(turns, *there), _NOWHERE])
                    break
                top[4] = min(top[4], needed)
            else:
                learnt[here] = max(top[4], learnt.get(here, 0))
                stack.pop()
                if stack:
                    path.pop()
                    stack[-1][4] = min(stack[-1][4], spent + learnt[here])


class Step(NamedTuple):
    """An edit, with the turn as it is after it (or was, if deleted)."""

    edit: str
    fault: str | None  # blank, duplicate or truncated
    turn: int | None
    role: str
    text: str


def repair(turns: list[tuple[int | None, str, str]]) -> list[Step]:
    """The cheapest repair of one conversation, given as (turn, role, text) in order."""
    seen, faults, letters = set(), [], []
    for _, role, text in turns:
        visible = text.rstrip(_SPACE)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        faults.append(fault)
        letters.append({None: letter, "truncated": letter.upper()}.get(fault, "-"))
    steps, last, rows = [], "", zip(turns, faults)
    for edit in cheapest_edits("".join(letters)):
        if edit == INSERT:
            steps.append(Step(edit, None, None, _NAMES[_NEXT[last]], ""))
        else:
            (turn, role, text), fault = next(rows)
            steps.append(Step(edit, fault, turn, _NAMES[_NEXT[last]] if edit == REROLE else role, text))
        if edit != DELETE:
            last = steps[-1].role[:1]
    return steps


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int | None, str, str]]]]:
    """Whole conversations from rows in order of conversation and turn."""
    now, turns = None, []
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if turns and conv_id != now:
                yield now, turns
                turns = []
            now = conv_id
            turns.append(tuple(turn))
    if turns:
        yield now, turns


def _in_order(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def _write(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches that hold about a megabyte of text."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, str))
        if size > 1 << 20:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation after its cheapest repair, one row for each edit.

    ``turns`` has conv_id, turn (null first; ties in order of role and text),
    role and text; other columns aren't read. Null roles and texts are empty,
    and rows with a null conv_id form a conversation. Blank turns and repeats
    of an earlier role and text are deleted. An empty table stays empty.

    Returns conv_id, step (from 0), edit, fault, turn, role and text. Leave out
    the rows of edit D to read the repaired conversation. One conversation at a
    time is held in memory.
    """
    schema = StructType().add("conv_id", turns.schema["conv_id"].dataType).add("step", "long")
    for name in Step._fields:
        schema.add(name, "long" if name == "turn" else "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((c, i, *step) for c, given in _conversations(batches) for i, step in enumerate(repair(given)))
        yield from _write(rows, to_arrow_schema(schema))

    return _in_order(turns).mapInArrow(run, schema)


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audit(given: list[tuple[int | None, str, str]]) -> tuple:
    steps = repair(given)
    found = [s.fault for s in steps]
    places = {t for t, _, _ in given if t is not None}
    gaps = max(places) - min(places) + 1 - len(places) if places else 0
    roles = [role[:1] for _, role, _ in given]
    illegal = sum(a + b not in _LEGAL for a, b in zip(roles, roles[1:]))
    cost = sum(COST[s.edit] + TRUNCATED_COST * (s.fault == "truncated" and s.edit != DELETE) for s in steps)
    state = hashlib.sha256()
    for i, s in enumerate(s for s in steps if s.edit != DELETE):
        state.update(f"{chr(10) * (i > 0)}{s.role}:{s.text}".encode())
    return gaps, *map(found.count, _COUNTS[1:4]), illegal, cost, "".join(s.edit for s in steps), state.hexdigest()


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair in short.

    Reads ``turns`` as ``repair_conversations`` does. ``conversations`` may
    name further ids, those that have no turns left. Returns conv_id, gaps
    (turn numbers missing between the first and the last), blank, duplicate
    and truncated turns, illegal (neighbours whose roles can't follow each
    other), cost, audit (the letters of the edits) and repaired_sha256 (of the
    repaired turns as role:text, joined by line breaks).
    """
    schema = StructType().add("conv_id", turns.schema["conv_id"].dataType)
    for name in _COUNTS:
        schema.add(name, "long")
    schema.add("audit", "string").add("repaired_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _write(((c, *_audit(given)) for c, given in _conversations(batches)), to_arrow_schema(schema))

    found = _in_order(turns).mapInArrow(run, schema)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    nothing = {**dict.fromkeys(_COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(v).cast(found.schema[c].dataType)).alias(c) for c, v in nothing.items()]
    )
