"""Line deduplication jobs over the record files. Lines compare byte for byte: no trimming,
case folding or Unicode normalization, and the empty line is a value like any other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.aggregate import distinct_values
from lineworks.operators.ranking import rank_distinct
from lineworks.sources.sinks import tsv_sink
from lineworks.sources.tables import file_order, lines, raw_lines
from lineworks.plans import sql_views as views

RECORDS = "record_lines"


def distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct line value once. Copies of a place are copies of a value, so no
    place deduplication is needed first."""
    return distinct_values(raw_lines(spark, base, RECORDS), "line")


def run_distinct_lines(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Writes the distinct lines as text ordered by UTF-8 bytes; fails if ``out`` exists."""
    result = distinct_lines(spark, base)
    tsv_sink(result.orderBy("line"), out, ["line"])
    return result


def distinct_lines_per_file(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``lines`` (distinct places), ``distinct_lines`` (distinct values) per record file."""
    return lines(spark, base, RECORDS).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_lines")
    )


def ranked_distinct_lines(spark: SparkSession, base: str) -> DataFrame:
    """``rank`` 1..D over the distinct line values in unsigned UTF-8 byte order, and ``line``."""
    return rank_distinct(distinct_lines(spark, base), ["line"]).select("rank", "line")


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """``line``, ``occurrences`` for values found at two or more places."""
    counts = lines(spark, base, RECORDS).groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") >= 2)


def cross_file_lines(spark: SparkSession, base: str) -> DataFrame:
    """``line``, ``files`` for values present in two or more distinct files."""
    counts = raw_lines(spark, base, RECORDS).groupBy("line").agg(F.count_distinct("file_id").alias("files"))
    return counts.filter(F.col("files") >= 2)


def first_occurrence(spark: SparkSession, base: str) -> DataFrame:
    """``line``, ``file_id``, ``offset`` of each value's first place in arrival order.

    Files arrive in order of their earliest listing time, then file_id; lines within a file by
    offset. Files are ranked by arrival (one row per file), each (line, file) keeps its smallest
    offset, and each line keeps the file of smallest rank. Both steps are hash aggregates on
    fixed-width values, combined map-side, so a value repeated in every file stays cheap.
    """
    order = file_order(spark, base, "records")
    ranked = rank_distinct(order, ["first_listed", "file_id"], "file_rank").select("file_id", "file_rank")
    per_file = raw_lines(spark, base, RECORDS).groupBy("line", "file_id").agg(F.min("offset").alias("offset"))
    placed = per_file.join(ranked, "file_id", "left")
    return placed.groupBy("line").agg(
        F.min_by("file_id", "file_rank").alias("file_id"), F.min_by("offset", "file_rank").alias("offset")
    )


def approx_distinct_lines(spark: SparkSession, base: str, lg_k: int = 16) -> DataFrame:
    """``distinct_lines``: HyperLogLog estimate (2^lg_k registers, standard error 1.04 / 2^(lg_k/2), 0.4% by default) of the number of distinct line values."""
    return raw_lines(spark, base, RECORDS).agg(F.hll_sketch_estimate(F.hll_sketch_agg("line", lg_k)).cast("double").alias("distinct_lines"))


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

DISTINCT_LINES_SQL = "SELECT DISTINCT line FROM record_lines"

DISTINCT_LINES_PER_FILE_SQL = f"SELECT file_id, count(*)::BIGINT AS lines, count(DISTINCT line)::BIGINT AS distinct_lines FROM ({views.RECORDS}) GROUP BY file_id"

RANKED_DISTINCT_LINES_SQL = f"SELECT row_number() OVER (ORDER BY line)::BIGINT AS rank, line FROM ({DISTINCT_LINES_SQL})"

REPEATED_LINES_SQL = f"SELECT line, count(*)::BIGINT AS occurrences FROM ({views.RECORDS}) GROUP BY line HAVING count(*) >= 2"

CROSS_FILE_LINES_SQL = "SELECT line, count(DISTINCT file_id)::BIGINT AS files FROM record_lines GROUP BY line HAVING count(DISTINCT file_id) >= 2"

FIRST_OCCURRENCE_SQL = (
    "SELECT line, arg_min(file_id, (first_listed, file_id, \"offset\")) AS file_id, "
    "arg_min(\"offset\", (first_listed, file_id, \"offset\")) AS \"offset\" FROM "
    "(SELECT r.*, o.first_listed FROM record_lines r LEFT JOIN "
    "(SELECT file_id, min(listed_at) AS first_listed FROM landed_files WHERE dataset = 'records' GROUP BY file_id) o USING (file_id)) "
    "GROUP BY line"
)
