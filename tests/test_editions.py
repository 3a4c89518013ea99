"""Edition groups against plain Python."""

from __future__ import annotations

import random
import unicodedata

import pyarrow.parquet as pq
import pytest
import regex

from folio.operators.editions import edition_groups
from folio.plans import books


def _words(text: str) -> list[str]:
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")
    return regex.findall(r"[\p{L}\p{Nd}]+", plain.lower())


def _works(catalogue: dict[str, tuple]) -> dict[str, tuple]:
    """``catalogue`` has the titles and creators of each identifier."""
    titles = {i: [w for t in ts or [] if (w := set(_words(t or "")))] for i, (ts, _) in catalogue.items()}
    creators = {i: {tuple(w) for n in ns or [] if (w := _words(n or ""))} for i, (_, ns) in catalogue.items()}
    work = {i: i for i in catalogue}
    for a in catalogue:
        for b in catalogue:
            if a < b and work[a] != work[b] and (creators[a] & creators[b] or not creators[a] | creators[b]):
                if any(10 * len(s & t) >= 7 * len(s | t) for s in titles[a] for t in titles[b]):
                    low, high = sorted((work[a], work[b]))
                    work = {i: low if w == high else w for i, w in work.items()}
    found = list(work.values())
    return {i: (w, found.count(w)) for i, w in work.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_edition_groups(spark, tables, scale):
    rows = pq.read_table(f"{tables[scale]}/book_catalogue.parquet").to_pylist()
    want = _works({r["identifier"]: (r["title"], dict(r["authors"] or []).get("creator")) for r in rows})
    got = books.edition_groups(spark, tables[scale]).collect()
    assert len(got) == len(want)
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_editions_of_made_up_books(spark):
    draw = random.Random(4)
    base = ["a", "history", "of", "the", "town", "é", "in", "1850", "with", "maps"]
    catalogue = {}
    for i in range(70):
        title = [w for w in base if draw.random() > 0.15] + draw.choice([[], ["1851"], ["new"]])
        draw.shuffle(title)
        text = " ".join(title)
        names = draw.choice([None, [], ["Smith, J."], ["SMITH  J", "Doe"], ["J Smith"], ["--"]])
        catalogue[f"{i:03}"] = ([unicodedata.normalize("NFD", text) if i % 2 else text.upper(), None][: 1 + i % 2], names)
    catalogue |= {"900": (None, None), "901": (["..."], None), "902": ([], ["Doe"])}
    rows = [(i, t, {"creator": n} if n is not None else None) for i, (t, n) in catalogue.items()]
    schema = "identifier string, title array<string>, authors map<string,array<string>>"
    got = edition_groups(spark.createDataFrame([*rows, rows[0]], schema)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == _works(catalogue)
    assert len(got) == len(catalogue)
    assert edition_groups(spark.createDataFrame([], schema)).count() == 0
