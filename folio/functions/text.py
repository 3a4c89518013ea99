"""Column functions for text: white space, keys and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.isspace set: Unicode White_Space plus the four information
# separators U+001C to U+001F. Spark's trim removes only spaces.
WS = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends, like Python's ``str.strip()``."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Replace every run of Unicode white space by one space and trim the ends."""
    return strip_ws(F.regexp_replace(c, rf"{WS}+", " "))


def has_visible_text(c: Column) -> Column:
    """True when the text holds a character other than Unicode white space."""
    return c.rlike(rf"[^\p{{IsWhite_Space}}\x1c-\x1f]")


def shard_key(identifier: Column) -> Column:
    """A book's storage folder: the first four characters of its identifier."""
    return F.substring(identifier, 1, 4)


def volume_number(file_name: Column) -> Column:
    """Volume number in ``{id}_{NN}_text.json``; 0 when the name has none.

    The name must split on ``_`` into exactly three parts whose middle is an
    optional sign and decimal digits; anything else means unnumbered.
    """
    parts = F.split(file_name, "_", -1)
    middle = F.get(parts, 1)
    return F.coalesce(
        F.when(
            (F.size(parts) == 3) & middle.rlike(r"^[+-]?[0-9]+\z"),
            middle.try_cast("int"),
        ),
        F.lit(0),
    ).cast("int")


def digits_to_int(c: Column) -> Column:
    """An all-digit string as an integer, leading zeros dropped; else null."""
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


# A word: letters, marks (such as combining accents) and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def words(c: Column) -> Column:
    """The words of a text in lower case, in order, accents kept."""
    return F.transform(F.regexp_extract_all(c, F.lit(WORD), F.lit(0)), F.lower)
