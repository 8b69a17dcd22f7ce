"""Text and table sinks. Every writer refuses to overwrite an existing output folder.

Text output is one line per row: the columns joined by one tab, no header, quoting or
escaping, UTF-8, LF after every line. Nulls are written as empty fields so that columns never
shift. A frame sorted with ``orderBy`` is written in range order, so the part files, read in
name order, give the rows in sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tsv_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The single ``line`` column a text sink writes: fields joined by tabs, nulls as ''."""
    cols = list(columns or df.columns)
    return df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("line"))


def tsv_sink(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write rows as tab-separated text lines; fails if ``path`` exists."""
    tsv_lines(df, columns).write.mode("errorifexists").text(path)


def tsv_sink_header(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Like ``tsv_sink`` with one header line of column names, written exactly once, first.

    The header is a one-row frame placed before the data by ``union``: it forms the first
    partition, so it is the whole of the first part file whatever the data's layout.
    """
    cols = list(columns or df.columns)
    spark = df.sparkSession
    header = spark.createDataFrame([("\t".join(cols),)], "line string").coalesce(1)
    header.union(tsv_lines(df, cols)).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table; fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append to a Parquet table. A failed job commits nothing, so reruns stay exact."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
