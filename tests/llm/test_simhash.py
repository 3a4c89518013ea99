"""SimHash groups against plain Python, on made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from folio.llm.simhash import fingerprint, gray_rank, link_prints, near_prints, simhash_groups
from folio.operators.graphs import connected


def plain_fingerprint(text: str, size: int) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    runs = [" ".join(found[i : i + size]) for i in range(len(found) - size + 1)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components(values: list[int], distance: int) -> list[int]:
    """For each value the place of the first one it hangs together with."""
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def near_values(seed: int, families: int, members: int) -> list[int]:
    """Families whose members differ from an earlier one in one to five bits."""
    draw, found = random.Random(seed), []
    for _ in range(families):
        own = [draw.getrandbits(64)]
        for _ in range(members):
            own.append(draw.choice(own) ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(1, 6))))
        found += own
    return sorted(set(found), key=lambda _: draw.random())


def test_fingerprint():
    draw = random.Random(1)
    words = ["Ärger", "ÉTÉ", "River", "x", " ", "\x1c", "日本"]
    for n in (0, 1, 2, 3, 4, 9, 200, 20_000):
        text = " \n".join(draw.choice(words) for _ in range(n))
        for size in (3, 5):
            assert fingerprint(text.encode(), size) == plain_fingerprint(text, size)
    assert fingerprint(None) == fingerprint(b" \t") == 0


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(1 << 10, dtype=np.uint64)
    codes = codes ^ (codes >> np.uint64(1))
    assert (gray_rank(codes) == np.arange(1 << 10)).all()


def test_index_finds_what_hangs_together():
    values = near_values(4, 12, 60)
    prints = np.array(values, np.uint64)
    prints = prints[np.argsort(gray_rank(prints))]
    got = link_prints(prints, np.array([0, len(prints)]), 3)
    assert got.tolist() == components([int(p) for p in prints], 3)


def test_near_prints_with_divided_buckets(spark):
    values = near_values(7, 10, 50)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long").repartition(4)
    want = components(values, 3)
    for most in (8, 1 << 17):
        label = {r[0]: r[1] for r in connected(near_prints(prints, 3, most)).collect()}
        groups = {}
        for v, w in zip(signed, want):
            groups.setdefault(w, set()).add(label.get(v, v))
        assert all(len(g) == 1 for g in groups.values())
        assert len({min(g) for g in groups.values()}) == len(groups)


def test_simhash_groups(spark):
    draw = random.Random(2)
    base = [draw.choice("river stone market window letter garden".split()) + str(draw.randrange(99)) for _ in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join([*base, "more"]), None, "", "one", "one", "two words", " ".join(base * 40)]
    schema = "doc_id long, text string, fingerprint string, least int"  # names that clash with columns of the result
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "no id", None, None)], schema)
    got = sorted(simhash_groups(docs).collect(), key=str)
    values = [plain_fingerprint(t or "", 5) for t in texts]
    want = [(i, f"{v:016x}", c) for i, (v, c) in enumerate(zip(values, components(values, 3)))]
    none = (None, f"{plain_fingerprint('no id', 5):016x}", None)
    assert sorted(map(tuple, got), key=str) == sorted([*want, want[5], none], key=str)
    assert simhash_groups(docs.limit(0)).count() == 0
