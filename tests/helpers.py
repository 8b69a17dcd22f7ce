"""Builders of small made-up tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from lineworks.sources.tables import LINES_TABLES

LINES_SCHEMA = "file_id long, offset long, line string"
LISTING_SCHEMA = "file_id long, path string, dataset string, size_bytes long, modified_at timestamp_ntz, listed_at timestamp_ntz"


def file_rows(file_id: int, text: str) -> list[tuple[int, int, str]]:
    """Rows of one file's text: each LF-terminated line with its byte offset."""
    rows, offset = [], 0
    parts = text.split("\n")
    if text.endswith("\n"):
        parts = parts[:-1]
    for line in parts:
        rows.append((file_id, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return rows


def write_lines_table(spark: SparkSession, base: str, table: str, files: list[str], first_id: int = 1, repeat: bool = True) -> None:
    """Writes a lines table holding the given file texts; with ``repeat`` the first row of every
    file is stored twice, as the at-least-once loader does."""
    rows = []
    for i, text in enumerate(files):
        fr = file_rows(first_id + i, text)
        rows.extend(fr)
        if repeat and fr:
            rows.append(fr[0])
    spark.createDataFrame(rows, LINES_SCHEMA).repartition(3).write.mode("overwrite").parquet(f"{base}/{table}.parquet")


def write_empty_tables(spark: SparkSession, base: str) -> None:
    for table in [*LINES_TABLES.values(), "archive_edge_lines"]:
        spark.createDataFrame([], LINES_SCHEMA).write.mode("overwrite").parquet(f"{base}/{table}.parquet")
    spark.createDataFrame([], LISTING_SCHEMA).write.mode("overwrite").parquet(f"{base}/landed_files.parquet")


def write_listing(spark: SparkSession, base: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, LISTING_SCHEMA).write.mode("overwrite").parquet(f"{base}/landed_files.parquet")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
