"""Column expressions shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space (null: no words)."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[^ \\t-\\r]+"), F.lit(0))


def count_characters(text: Column, members: str) -> Column:
    """How many characters of ``text`` belong to the regular expression class ``[members]``."""
    return F.length(F.regexp_replace(text, f"[^{members}]+", "")).cast("long")


def neighbours(values: Column, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine(values[i], values[i + distance])`` for every i for which both exist."""
    return F.when(
        F.size(values) > distance,
        F.transform(
            F.slice(values, F.lit(1), F.size(values) - distance),
            lambda x, i: combine(x, F.get(values, i + distance)),
        ),
    ).otherwise(F.slice(values, 1, 0))
