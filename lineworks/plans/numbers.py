"""Integer jobs over the number files: validated loads, ranking, quantiles, shards and export.

A valid line is an optional sign and ASCII digits only, with a value in the signed 32-bit
range; invalid lines are set aside with their place instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.parse import int_rejects, parse_ints
from lineworks.operators.ranking import (
    equal_count_shards as equal_count_split,
    expand,
    global_row_number,
    nearest_rank_quantiles,
    range_shards as range_split,
    sort_numbers,
)
from lineworks.functions.text import int_or_null
from lineworks.session import scratch_path
from lineworks.sources.sinks import tsv_sink, write_table
from lineworks.sources.text import read_text_positions
from lineworks.sources.tables import raw_lines, unique_lines
from lineworks.plans import sql_views as views

NUMBERS = "number_lines"
SHARDS = 8
EXACT_QUANTILES = (0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0)
APPROX_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def load_numbers(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``value`` for every valid line."""
    return unique_lines(parse_ints(raw_lines(spark, base, NUMBERS), "line", ["file_id", "offset"]))


def number_rejects(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``line`` for every line that is not a valid integer."""
    return unique_lines(int_rejects(raw_lines(spark, base, NUMBERS), "line"))


def run_load_numbers(spark: SparkSession, base: str, table: str, quarantine: str) -> None:
    """Writes the typed table and the quarantined lines."""
    write_table(load_numbers(spark, base), table)
    write_table(number_rejects(spark, base), quarantine)


def _values(spark: SparkSession, base: str) -> DataFrame:
    return load_numbers(spark, base).select("value")


def ranked_sort(spark: SparkSession, base: str) -> DataFrame:
    """``rank`` (1..N, bigint), ``value``: valid values in ascending order, ties consecutive."""
    return global_row_number(_values(spark, base), ["value"]).select("rank", "value")


def run_ranked_sort(spark: SparkSession, base: str, out: str, quarantine: str) -> DataFrame:
    """Writes 'rank TAB value' lines in rank order and the rejected lines to ``quarantine``."""
    result = ranked_sort(spark, base)
    write_table(number_rejects(spark, base), quarantine)
    tsv_sink(sort_numbers(result, "rank"), out, ["rank", "value"])
    return result


def number_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """``value``, ``n``: valid lines per distinct value."""
    return _values(spark, base).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def number_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: ``valid``, ``invalid``, ``distinct_values``, ``minimum``, ``maximum``, ``total`` (exact)."""
    v = int_or_null("line")
    df = unique_lines(raw_lines(spark, base, NUMBERS).select("file_id", "offset", v.alias("value")))
    return df.agg(
        F.count("value").alias("valid"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("invalid"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.sum(F.col("value").cast("long")).alias("total"),
    )


def range_shards(spark: SparkSession, base: str) -> DataFrame:
    """``value``, ``shard``: eight equal-width ranges between the smallest and largest value."""
    return range_split(_values(spark, base), "value", SHARDS)


def equal_count_shards(spark: SparkSession, base: str) -> DataFrame:
    """``value``, ``shard`` = floor((rank - 1) * 8 / N): eight shards of equal count by rank."""
    return equal_count_split(_values(spark, base), "value", SHARDS)


def number_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """``p``, ``value``: exact nearest-rank quantiles (rank max(1, ceil(p * N)))."""
    return nearest_rank_quantiles(_values(spark, base), "value", EXACT_QUANTILES)


def approx_number_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """``p``, ``value`` from one Greenwald-Khanna summary per task, merged: rank error <= N / accuracy.

    Copies of a place shift ranks by far less than the tolerance, but the load keeps one row per
    place anyway so the estimate describes the same multiset as the exact job.
    """
    ps = list(APPROX_QUANTILES)
    q = _values(spark, base).agg(F.percentile_approx("value", ps, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"), F.col("value").cast("int")
    )


def shard_order(values: DataFrame, col: str = "value", shards: int = SHARDS) -> DataFrame:
    """Every value with its ``shard`` and ``copy``, which numbers equal values 1, 2, ...

    The three columns together are unique and follow from the values alone, so a task that runs
    again after a lost executor deals its rows out exactly as before.
    """
    counts = range_split(values, col, shards).groupBy("shard", col).agg(F.count(F.lit(1)).alias("_n"))
    return expand(counts.withColumn("_start", F.lit(0).cast("long")), "_start", "_n", "copy")


def write_sharded_sorted(values: DataFrame, out: str, col: str = "value", shards: int = SHARDS) -> None:
    """Writes values as text in one folder per range shard (``shard=k``), ascending within it.

    Rows are range-partitioned on (shard, value, copy) and sorted within partitions;
    every partition writes one part file per shard it touches, and part files are numbered in
    range order, so the files of a shard read in that order are sorted, and shards 0..k-1 in
    order give all values ascending. The copy number spreads a hot value over many tasks.
    """
    order = ["shard", col, "copy"]
    laid = shard_order(values, col, shards).repartitionByRange(*order).sortWithinPartitions(*order)
    laid.select("shard", F.col(col).cast("string").alias("value")).write.mode("errorifexists").partitionBy("shard").text(out)


def read_sharded_sorted(spark: SparkSession, out: str) -> DataFrame:
    """Reads a sharded export back: ``shard``, ``position`` (1.. in file order), ``value``."""
    shard = F.regexp_extract(F.col("path"), r"/shard=(-?[0-9]+)/", 1).cast("int")
    placed = read_text_positions(spark, out, shard)
    return placed.select(F.col("group").alias("shard"), "position", F.col("line").cast("int").alias("value"))


def sharded_sorted_export(spark: SparkSession, base: str) -> DataFrame:
    """Exports the valid integers into eight sorted range-shard folders and reads them back."""
    out = scratch_path(spark, "sharded-export")
    write_sharded_sorted(_values(spark, base), out)
    return read_sharded_sorted(spark, out)


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

LOAD_NUMBERS_SQL = f"SELECT file_id, \"offset\", value FROM ({views.NUMBERS}) WHERE value IS NOT NULL"

NUMBER_REJECTS_SQL = f"SELECT file_id, \"offset\", line FROM ({views.NUMBERS}) WHERE value IS NULL"

RANKED_SORT_SQL = f"SELECT row_number() OVER (ORDER BY value)::BIGINT AS rank, value FROM ({LOAD_NUMBERS_SQL})"

NUMBER_VALUE_COUNTS_SQL = f"SELECT value, count(*)::BIGINT AS n FROM ({LOAD_NUMBERS_SQL}) GROUP BY value"

NUMBER_SUMMARY_SQL = (
    f"SELECT count(value)::BIGINT AS valid, count(*) FILTER (WHERE value IS NULL)::BIGINT AS invalid, "
    f"count(DISTINCT value)::BIGINT AS distinct_values, min(value) AS minimum, max(value) AS maximum, "
    f"sum(value)::BIGINT AS total FROM ({views.NUMBERS})"
)

RANGE_SHARDS_SQL = (
    f"SELECT value, ((value::BIGINT - lo) // ((hi - lo) // 8 + 1))::INTEGER AS shard FROM ({LOAD_NUMBERS_SQL}), "
    f"(SELECT min(value)::BIGINT AS lo, max(value)::BIGINT AS hi FROM ({LOAD_NUMBERS_SQL}))"
)

EQUAL_COUNT_SHARDS_SQL = (
    f"SELECT value, ((rank - 1) * 8 // n)::INTEGER AS shard FROM "
    f"(SELECT value, row_number() OVER (ORDER BY value) AS rank, count(*) OVER () AS n FROM ({LOAD_NUMBERS_SQL}))"
)

NUMBER_QUANTILES_SQL = (
    f"SELECT p, value FROM (SELECT value, row_number() OVER (ORDER BY value) AS rank, count(*) OVER () AS n FROM ({LOAD_NUMBERS_SQL})), "
    "(SELECT unnest([0.0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0])::DOUBLE AS p) "
    "WHERE rank = greatest(1, ceil(p::DECIMAL(10,4) * n))"
)
