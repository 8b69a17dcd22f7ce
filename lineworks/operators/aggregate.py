"""Grouped aggregates. All are decomposable, so Spark combines map-side before the shuffle and a
key holding a large share of the rows costs one partial row per task, not a hot reducer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineworks.operators.parse import tokenize


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``word`` and ``n`` (bigint): occurrences of each word over all rows."""
    return tokenize(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Merges partial sums (for example per-file counts) into totals per key, as bigint."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(alias or value))


def int_avg_by_key(df: DataFrame, keys: Sequence[str], value: str, alias: str = "average") -> DataFrame:
    """Sum divided by count, truncated toward zero (-7/2 gives -3), summed in 64 bits."""
    return df.groupBy(*keys).agg(F.expr(f"sum(cast(`{value}` as bigint)) div count(`{value}`)").alias(alias))


def merge_avg_partials(df: DataFrame, keys: Sequence[str], total: str, count: str, alias: str = "average") -> DataFrame:
    """Per-key average from partial (total, count) rows: sum of totals over sum of counts.

    Averaging partial averages would weight splits instead of rows; this stays exact however
    the partials were grouped.
    """
    return df.groupBy(*keys).agg(F.expr(f"sum(`{total}`) div sum(`{count}`)").alias(alias))


def distinct_values(df: DataFrame, col: str = "line") -> DataFrame:
    """Each distinct value once, compared byte for byte."""
    return df.select(col).distinct()
