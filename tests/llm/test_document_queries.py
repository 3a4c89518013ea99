"""Queries over a whole documents table against plain Python, on rows with nulls and repeated keys."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

from folio.llm.licence_scan import document_licences
from folio.llm.personal_data import document_personal_data
from folio.llm.quality_rules import document_quality_rules
from folio.llm.sharding import document_shards
from folio.sources.tables import read_table

# Made-up rows: invented addresses, card and phone numbers, licence names and repeated lines.
MADE_UP = [
    "Write to a.b@example.org or 10.0.0.256, 10.0.0.25 and 4111 1111 1111 1111; call +44 (0)20 7946 0958.",
    "1.2.3.4.5 x@y 4111-1111-1111-1112 +1 2 a@b.c.d é@example.com",
    "Under the MIT License, CC-BY and the GNU General\nPublic License; the Apache License isn't named. mit license",
    "one two three one two three\n\none two three\none two three\n" * 9,
    "# * <b> \x1c odd\x0bspace " + "word " * 60,
]


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    docs = read_table(spark, tables["odd"], "documents")
    more = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(MADE_UP)], "doc_id long, text string")
    docs.unionByName(more, allowMissingColumns=True).write.parquet(f"{path}/documents.parquet")
    return path


def expected(spark, folder: str, describe) -> Counter:
    return Counter((r["doc_id"], *describe(r["text"])) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect())


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(d := re.sub("[^0-9]", "", t)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(re.sub("[^0-9]", "", t)) <= 15),
}


def test_personal_data(spark, folder):
    def describe(text):
        found = [
            (m.start(), k, kind, m.end())
            for k, (kind, (form, holds)) in enumerate(KINDS.items())
            for m in re.finditer(form, text or "")
            if holds(m.group())
        ]
        spans = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))
        counts = Counter(kind for _, _, kind, _ in found)
        return *(counts[k] for k in KINDS), hashlib.sha256(spans.encode()).hexdigest()

    got = document_personal_data(spark, folder).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert Counter(map(tuple, got.collect())) == expected(spark, folder, describe)


def test_licences(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

    def describe(text):
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in found]
        return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))

    got = document_licences(spark, folder).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert Counter(map(tuple, got.collect())) == expected(spark, folder, describe)


def test_quality_rules(spark, folder):
    def describe(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = Counter(line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed

    rows = document_quality_rules(spark, folder)
    got = rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, got.collect())) == expected(spark, folder, describe)
    assert rows.where("base_failed and kept").isEmpty()


def test_shards(spark, folder):
    def describe(text):
        data = (text or "").encode()
        return len(data) + 16, zlib.crc32(data)

    rows = document_shards(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == expected(spark, folder, describe)
    counts = Counter(r["shard"] for r in rows)
    assert set(counts) <= set(range(40)) and max(counts.values()) - min(counts[s] for s in range(40)) <= 1
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, k) for s, n in counts.items() for k in range(n)}
