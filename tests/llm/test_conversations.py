"""Conversation repair and the prefix trie against plain Python, on made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest

from folio.llm.conversation_repair import COST, audit_conversations, cheapest_edits, repair_conversations
from folio.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, step string"  # "step" clashes with a result column
NOTHING = hashlib.sha256(b"").hexdigest()


def all_costs(turns: str) -> str:
    """The cheapest edits by trying all in order of cost, then letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return edits
        if (at, last) in done:
            continue
        done.add((at, last))
        then = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + COST["I"], edits + "I", at, then))
        if at < len(turns):
            heapq.heappush(heap, (cost + COST["D"], edits + "D", at + 1, last))
            if turns[at] != "-":
                more, role = 3 * turns[at].isupper(), turns[at].lower()
                heapq.heappush(heap, (cost + COST["R"] + more, edits + "R", at + 1, then))
                if role == then or role == "s" and not last:
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, role))


def test_cheapest_edits_of_all_short_conversations():
    for n in range(5):
        for turns in itertools.product("suax-SUAX", repeat=n):
            assert cheapest_edits("".join(turns)) == all_costs(turns), turns


def test_cheapest_edits_of_long_conversations():
    draw = random.Random(5)
    for _ in range(20):
        turns = "".join(draw.choice("uauauauaus-xUA") for _ in range(150))
        assert cheapest_edits(turns) == all_costs(turns)
    assert cheapest_edits("u" * 5000) == all_costs("u" * 5000)


def test_repair_of_a_made_up_chat(spark):
    # Made-up turns: a gap, a repeat, a blank turn, a cut-off one, and a wrong role.
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello!", "x"), (1, 1, "user", "Hello!", "x"), (1, 3, "assistant", " \n", "x"),
        (1, 4, "user", "It is", "x"), (1, 5, "user", "Why?", None), (1, 6, "assistant", "So.", None), (None, None, None, None, None), (2, 7, None, "One.", ""),
    ]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    steps = sorted(map(tuple, repair_conversations(turns).where("conv_id = 1").collect()), key=lambda r: r[1])
    assert [r[2] for r in steps] == list("KKDDRKK")
    assert [r[3] for r in steps] == [None, None, "duplicate", "blank", "truncated", None, None]
    assert [(r[5], r[6]) for r in steps if r[2] != "D"][2] == ("assistant", "It is")
    more = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in audit_conversations(turns, more).collect()}
    text = "system:Be kind.\nuser:Hello!\nassistant:It is\nuser:Why?\nassistant:So."
    assert found[1] == (1, 1, 1, 1, 2, 14, "KKDDRKK", hashlib.sha256(text.encode()).hexdigest())
    assert found[2] == (0, 0, 0, 0, 0, 4, "D", NOTHING)
    assert found[3] == (0, 0, 0, 0, 0, 0, "", NOTHING)
    assert found[None] == (0, 1, 0, 0, 0, 4, "D", NOTHING)
    empty = spark.createDataFrame([], TURNS)
    assert repair_conversations(empty).count() == audit_conversations(empty).count() == 0


def trie(conversations: dict[int, list]) -> list[tuple]:
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = []
    for node, own in members.items():
        d = len(node)
        below = [n for n in members if n[:d] == node]
        leaves = sum(not any(len(m) > len(n) and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == d)
        up = min(members[node[:-1]]) if node else None
        children = sum(len(n) == d + 1 for n in below)
        found.append((min(own), d, up, len(own), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("slice_turns", [7, 1 << 20])
def test_prefix_trie(spark, slice_turns):
    draw = random.Random(3)
    chats = {c: [(draw.choice(["user", ""]), draw.choice(["é", "two", ""])) for _ in range(draw.randrange(6))] for c in range(60)}
    chats |= {c: [("system", "Be kind."), ("user", "Hello!")] for c in range(100, 140)}  # many equal ones, over several slices
    chats |= {c: [("system", "Be kind."), ("user", "Hello!"), ("assistant", str(c))] for c in range(140, 150)}
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", None))
    ids = spark.createDataFrame([(c,) for c in chats] * 2, "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), ids, slice_turns=slice_turns)
    assert sorted(map(tuple, got.collect()), key=str) == trie(chats)


def test_prefix_trie_of_few_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).count() == 0
    alone = prefix_trie(empty, spark.createDataFrame([(8,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(8, 0, None, 2, 0, 1, 0, hashlib.sha256(b"8,9").hexdigest())]
