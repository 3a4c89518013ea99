"""Lenient markup lookups as native column expressions.

Page files are scanned the way a forgiving HTML parser reads them: tag names in
any case, attributes allowed, comments ignored, missing end tags tolerated and
character references decoded. Everything is a Java regular expression or a
higher-order function, so it runs inside the JVM, per row, with no Python.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment runs to its end marker, or to the end of a truncated file.
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"


def strip_comments(content: Column) -> Column:
    """Remove XML comments; files without ``<!--`` pass through untouched."""
    return F.when(
        content.contains("<!--"), F.regexp_replace(content, _COMMENT, "")
    ).otherwise(content)


def has_element(content: Column, name: str) -> Column:
    """True when an element ``name`` opens, in any case.

    The name must be followed by white space, ``>`` or ``/>``, so a longer
    tag name that merely starts with ``name`` does not count.
    """
    return content.rlike(rf"(?i)<{name}(?:\s|/?>)")


def _element_pattern(name: str) -> str:
    # Group 1 is the body of the first element: up to its end tag, or to the
    # end of the text when the end tag is missing. A self-closed element has
    # no group 1.
    return (
        rf"(?is)<{name}(?:\s[^>]*)?(?:/>|(?<!/)>(.*?)(?:</{name}\s*>|\z))"
    )


def first_element_body(content: Column, name: str) -> Column:
    """Raw inner markup of the first ``name`` element, '' if self-closed."""
    return F.regexp_extract(content, _element_pattern(name), 1)


# Named references decoded in element text: the HTML 4 entity names of
# Python's standard library, plus XML's ``apos``.
NAMED_ENTITIES = {name: chr(cp) for name, cp in html.entities.name2codepoint.items()}
NAMED_ENTITIES["apos"] = "'"


def _entity_map() -> Column:
    pairs = []
    for name, char in sorted(NAMED_ENTITIES.items()):
        pairs += [F.lit(name), F.lit(char)]
    return F.create_map(*pairs)


def _code_point_char(cp: Column) -> Column:
    # One Unicode code point as a string, via its UTF-32 encoding.
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "utf-32")


_REFERENCE = r"^(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"


def _split_reference(piece: Column) -> Column:
    # ``piece`` is the text after one '&'. A reference ends at the first ';'.
    return F.struct(
        F.regexp_extract(piece, _REFERENCE, 1).alias("ref"), piece.alias("piece")
    )


def _decode_piece(split: Column) -> Column:
    ref = split["ref"]
    piece = split["piece"]
    rest = F.substring(piece, F.length(ref) + 2, 1 << 30)
    named = F.try_element_at(_entity_map(), ref)
    # Leading zeros don't count; what is longer than any code point then is none.
    digits = F.regexp_replace(ref, "^#[xX]?0*", "")
    is_hex = ref.startswith("#x") | ref.startswith("#X")
    number = F.when(F.length(digits) > 7, None).otherwise(
        F.when(is_hex, F.conv(digits, 16, 10).try_cast("bigint")).otherwise(digits.try_cast("bigint"))
    )
    valid_cp = (number > 0) & (number <= 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    char = F.when(ref.startswith("#"), F.when(valid_cp, _code_point_char(number))).otherwise(
        named
    )
    return F.when((ref != "") & char.isNotNull(), F.concat(char, rest)).otherwise(
        F.concat(F.lit("&"), piece)
    )


def decode_references(text: Column) -> Column:
    """Decode character and entity references in one left-to-right pass.

    ``&amp;amp;`` becomes ``&amp;``, never ``&``: each '&' starts at most one
    reference, and decoded text is not scanned again. Unknown names and
    out-of-range code points are kept as written.
    """
    parts = F.split(text, "&", -1)
    tail = F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1)))
    decoded = F.concat(
        F.get(parts, 0),
        F.array_join(F.transform(F.transform(tail, _split_reference), _decode_piece), ""),
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def element_text(markup: Column) -> Column:
    """Text content of markup: nested tags removed, references decoded."""
    no_tags = F.when(
        markup.contains("<"), F.regexp_replace(markup, r"<[^>]*>", "")
    ).otherwise(markup)
    return decode_references(no_tags)


_QUOTED = r"""(?:"[^"]*"|'[^']*')"""


def attribute_values(markup: Column, element: str, attribute: str, prefixed: bool = False) -> Column:
    """The values of an attribute of all elements ``element``, in file order and as written.

    Names match in any case; with ``prefixed`` also behind any namespace
    prefix. Elements without the attribute, or whose tag is cut off by the end
    of the text, add nothing.
    """
    prefix = r"(?:[\w.-]+:)?" if prefixed else ""
    before = rf"""(?:[^"'>]*{_QUOTED})*?[^"'>]*?\s"""
    after = rf"""(?:[^"'>]*+{_QUOTED})*+[^"'>]*+>"""
    tag = rf"(?i)<{prefix}{element}(?=\s){before}{prefix}{attribute}\s*=\s*({_QUOTED}){after}"
    quoted = F.regexp_extract_all(markup, F.lit(tag), F.lit(1))
    return F.transform(quoted, lambda v: F.substring(v, F.lit(2), F.length(v) - 2))


def split_at(markup: Column, element: str) -> Column:
    """The markup cut before each start of an element ``element``."""
    return F.split(markup, rf"(?i)<(?={element}[\s/>])", -1)
