"""Readers for the landed tables.

Each lines table holds one row per line of a landed text file: ``file_id``, the byte
``offset`` of the line in its file, and the ``line`` itself. The loader that filled the tables
is at-least-once, so a line can occur twice as identical rows; ``(file_id, offset)`` names a
line. ``landed_files`` lists each file, sometimes twice as identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_TABLES = {
    "prose": "prose_lines",
    "records": "record_lines",
    "numbers": "number_lines",
    "scores": "score_lines",
    "edges": "edge_lines",
    "factories": "factory_lines",
    "addresses": "address_lines",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(base, name))


def raw_lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows of a lines table as landed, copies included. Use where copies cannot matter."""
    return read_table(spark, base, name).select("file_id", "offset", "line")


def unique_lines(df: DataFrame) -> DataFrame:
    """One row per line place: drops the loader's repeated (file_id, offset) rows.

    ``df`` must keep ``file_id`` and ``offset``. Copies agree in every column, so any projection
    or filter of a copy equals that of the original, and a plain ``distinct`` over the projected
    row is exact. Jobs therefore parse, filter and narrow rows first and deduplicate afterwards,
    so the long line text does not cross the network when the job only needs a few derived
    values. ``distinct`` is a hash aggregate with a map-side partial step (keeping one copy by
    key with ``first`` would force a sort-based aggregate on string data).
    """
    return df.distinct()


def lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Rows of a lines table, each line once."""
    return unique_lines(raw_lines(spark, base, name))


def listing(spark: SparkSession, base: str) -> DataFrame:
    """The file listing with one row per file (repeated listing rows are identical copies, so a
    hash ``distinct`` keeps exactly one)."""
    return read_table(spark, base, "landed_files").distinct()


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet table, or None when nothing was written at ``path`` yet. With ``schema``, Spark opens no file to find it out."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def file_order(spark: SparkSession, base: str, dataset: str | None = None) -> DataFrame:
    """Per file: the earliest time it was listed, which fixes arrival order (then file_id)."""
    df = read_table(spark, base, "landed_files")
    if dataset is not None:
        df = df.filter(F.col("dataset") == dataset)
    return df.groupBy("file_id").agg(F.min("listed_at").alias("first_listed"))
