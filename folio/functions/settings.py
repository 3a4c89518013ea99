"""Reading OCR processing settings: lines, values by position, typed metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folio.functions.text import strip_ws
from folio.schemas import METRIC_COLUMNS

_LINE_BREAK = r"\r\n|\r|\n"


def setting_lines(settings: Column) -> Column:
    """Split settings text into lines at LF, CR or CRLF.

    One final line break adds no line, and '' has no lines.
    """
    body = F.regexp_replace(settings, rf"(?:{_LINE_BREAK})\z", "")
    return F.when(settings == "", F.array().cast("array<string>")).otherwise(
        F.split(body, _LINE_BREAK, -1)
    )


def _line_value(line: Column) -> Column:
    # Strip, delete every '%', then keep the text between the first ': ' and
    # the next ': ' (or the end). Null when the line has no ': '.
    cleaned = F.replace(strip_ws(line), F.lit("%"), F.lit(""))
    return F.get(F.split(cleaned, ": ", -1), 1)


def setting_values(settings: Column) -> Column:
    """The per-line values of settings text, read by position.

    Labels are never compared. The result is null when any line, a blank one
    included, lacks the ``': '`` separator.
    """
    values = F.transform(setting_lines(settings), _line_value)
    return F.when(~F.exists(values, lambda v: v.isNull()), values)


_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_SPECIAL = r"(?i)^([+-]?)(nan|inf)\z"


def parse_count(value: Column) -> Column:
    """An optional sign and decimal digits as a 64-bit integer, else null."""
    return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))


def parse_accuracy(value: Column) -> Column:
    """A decimal number (exponent allowed), 'nan' or 'inf' as a float, else null.

    Other spellings that Java would accept, such as ``1.5f`` or hexadecimal
    floats, are rejected.
    """
    special = F.lower(F.regexp_extract(value, _SPECIAL, 2))
    negative = F.regexp_extract(value, _SPECIAL, 1) == "-"
    infinity = F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(value.rlike(_DECIMAL), value.try_cast("float"))
        .when(special == "nan", F.lit(float("nan")).cast("float"))
        .when(special != "", infinity.cast("float"))
    )


def typed_metrics(values: Column) -> list[Column]:
    """The first nine values typed by position, as named metric columns."""
    out = []
    for i, name in enumerate(METRIC_COLUMNS):
        v = F.get(values, i)
        parsed = parse_accuracy(v) if name == "predicted_word_accuracy" else parse_count(v)
        out.append(parsed.alias(name))
    return out
