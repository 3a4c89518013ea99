"""Keeping the stages of a row's work apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """The columns ``keep`` and ``exprs``, each of which is evaluated exactly once per row, here.

    A one-element generator stops the optimizer from inlining expressions into
    every later reference. Otherwise a pushed-down filter would copy them into
    its condition, once per use, and evaluate them before earlier joins and
    filters have dropped rows.
    """
    fields = [e.alias(n) for n, e in exprs.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
