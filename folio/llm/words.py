"""Words of Arrow string columns as 64-bit hashes, computed batch-wise in NumPy.

A batch is read straight from its UTF-8 buffers, so a text is never decoded
and its length is not limited. Two word classes are offered: runs of anything
but ASCII white space, and runs of letters and digits (every byte outside
ASCII counts as a letter). A-Z and a-z hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Texts are hashed in runs of about this many bytes, which bounds memory; a
# longer text forms a run of its own.
RUN_BYTES = 1 << 20
RUN_TEXTS = 1 << 12
"""The most texts in a run."""

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_SPACE = ~_SPACE
"""Bytes of words that end at ASCII white space."""

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789", *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True
"""Bytes of words made of letters and digits."""

_BASE = np.uint64(0x9E3779B97F4A7C1B)  # odd, and 3 modulo 8, so that its powers differ in high bits
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Characters of scripts written without spaces, by the upper bits of their code point (without the lower six):
# Thai and Lao, Burmese, Khmer, Chinese and Japanese, and their compatibility and full-width forms.
_UNSPACED = np.zeros(1024, bool)
for _first, _last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3000, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFFEF)):
    _UNSPACED[_first >> 6 : (_last >> 6) + 1] = True

EXACT = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
"""Byte codes that tell A-Z from a-z."""

FOLDED = EXACT.copy()
FOLDED[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]
"""Byte codes that don't."""


class Words(NamedTuple):
    """Words of a run of texts: the words of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    start: np.ndarray  # byte positions in data
    end: np.ndarray
    first: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), kept between calls."""
    if len(_powers.get(name, ())) < n:
        steps = np.full(max(n, RUN_BYTES + 1), base)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def text_runs(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs: (first row, bytes, text offsets in them).

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    buffers = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(buffers[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + RUN_BYTES, "right")) - 1)
        to = min(to, at + RUN_TEXTS)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = FOLDED) -> np.ndarray:
    """64-bit hashes of spans of bytes; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power("up", _BASE, len(data)), out=sums[1:])
    hashes = (sums[end] - sums[start]) * _power("down", _INVERSE, len(data) + 1)[start]
    return mix(hashes + (end - start).astype(np.uint64))


def _unspaced_edges(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin and end in UTF-8 bytes."""
    at = np.flatnonzero(data[:-1] >= 0xE0)
    lead, second = data[at].astype(np.int64), data[at + 1].astype(np.int64)
    rare = (lead == 0xF0) & (second >= 0xA0)  # Chinese characters of four bytes
    alone = np.where(lead < 0xF0, _UNSPACED[(lead & 15) << 6 | second & 63], rare)
    return np.concatenate([at[alone], at[alone] + np.where(lead[alone] < 0xF0, 3, 4)])


def word_spans(
    data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = NOT_SPACE, unspaced: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the words of a run of texts, and the bytes after them.

    With ``unspaced`` every character of a script without spaces is a word.
    """
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = np.concatenate([offsets[1:-1], _unspaced_edges(data)]) if unspaced else offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = NOT_SPACE, unspaced: bool = False) -> Words:
    """Words of a run of texts, with a 64-bit hash each; words never span texts."""
    start, end = word_spans(data, offsets, kind, unspaced)
    return Words(span_hashes(data, start, end), start, end, np.searchsorted(start, offsets), data)


def hash_word(word: str) -> np.uint64:
    """The hash of a single word, as ``split_words`` gives it."""
    data = np.frombuffer(word.encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), np.ones(256, bool)).hashes[0]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their first words."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD1342543DE82EF95) + words.hashes[k : k + n]
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[whole]), whole
