"""Incremental batch loads: landing-folder ingestion, word-count upserts and distinct-line appends.

Each run applies only input it has not applied before. Its results become visible through one
final Spark write (the ingestion manifest, the snapshot's applied-file list, or the append
itself), which commits whole or not at all; a rerun after a stop therefore neither loses nor
duplicates anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.aggregate import word_count
from lineworks.sources.sinks import append_table, write_table
from lineworks.sources.tables import read_if_exists
from lineworks.sources.text import literal_path, list_files, plain_root, read_text_lines, relative_path

# The dataset of a landed file is the folder right below the landing area: /landing/<dataset>/...
DATASET_FROM_PATH = r"^/[^/]+/([^/]+)/"


def _manifest(table: str) -> str:
    return f"{table.rstrip('/')}/manifest"


def _lines(table: str) -> str:
    return f"{table.rstrip('/')}/lines"


def unseen_files(spark: SparkSession, landing: str, table: str) -> list[str]:
    """Absolute paths of files under ``landing`` not yet published in ``table``'s manifest.

    The set difference is computed by Spark against the manifest (one row per loaded file, never
    the lines); only the names of new files reach the driver, where the reader needs them as its
    input list.
    """
    files = list_files(spark, landing).withColumn("rel", relative_path(F.col("path"), landing))
    loaded = read_if_exists(spark, _manifest(table))
    if loaded is not None:
        files = files.join(loaded.select(F.col("path").alias("rel")), "rel", "left_anti")
    return sorted(r["path"] for r in files.select("path").collect())


def ingest_new_files(spark: SparkSession, landing: str, table: str, dataset_pattern: str | None = DATASET_FROM_PATH) -> int:
    """Loads lines of files not loaded before into ``table``; returns the number of files loaded.

    Write, then publish: the run's lines go to a new ``lines/run=<id>`` folder (one job, committed
    whole or not at all), and only then are the run's files appended to ``manifest``. Readers see
    published runs only. A stop before publishing leaves an ignored folder whose files the next
    run loads again, so no file is lost or counted twice. Files are picked by name, not by time,
    so a file listed late with an old modification time is still loaded.
    """
    new = unseen_files(spark, landing, table)
    if not new:
        return 0
    run = uuid.uuid4().hex
    rows = read_text_lines(spark, [literal_path(p) for p in new], root=landing).withColumn("run", F.lit(run))
    if dataset_pattern:
        rows = rows.withColumn("dataset", F.regexp_extract("path", dataset_pattern, 1))
        append_table(rows.select("path", "offset", "line", "run", "dataset"), _lines(table), ["run", "dataset"])
    else:
        append_table(rows.select("path", "offset", "line", "run"), _lines(table), ["run"])
    published = spark.createDataFrame([(run, relative) for relative in _relative(new, landing)], "run string, path string")
    # One part file, so the run's files are published together or not at all.
    append_table(published.coalesce(1), _manifest(table))
    return len(new)


def _relative(paths: list[str], landing: str) -> list[str]:
    root = plain_root(landing)
    return [p[len(root):] if p.startswith(root + "/") else p for p in paths]


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Lines of published runs only (the run filter prunes partitions of unpublished runs)."""
    lines = spark.read.parquet(_lines(table))
    # One identifier per ingestion run; as a literal list they let Spark skip the other runs' folders.
    runs = [r["run"] for r in spark.read.parquet(_manifest(table)).select("run").distinct().collect()]
    return lines.filter(F.col("run").isin(runs)).drop("run")


def merge_word_counts(totals: DataFrame, applied: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upserts a batch of lines (``file_id``, ``line``, each line place once) into word totals.

    Files already in ``applied`` (one ``file_id`` column) are skipped; the rest are counted and
    merged with one full outer join: existing words gain the batch count, new words are
    inserted. Returns the new totals and the new applied-file list.
    """
    fresh_files = batch.select("file_id").distinct().join(applied, "file_id", "left_anti")
    fresh = batch.join(fresh_files, "file_id", "left_semi")
    delta = word_count(fresh).withColumnRenamed("n", "dn")
    merged = totals.join(delta, "word", "full").select(
        "word", (F.coalesce("n", F.lit(0)) + F.coalesce("dn", F.lit(0))).cast("long").alias("n")
    )
    return merged, applied.unionByName(fresh_files)


def _published_snapshot(spark: SparkSession, path: str) -> str | None:
    """The folder of the finished snapshot at ``path``, if there is one."""
    published = read_if_exists(spark, f"{path}/published")
    run = None if published is None else published.agg(F.min("run")).first()[0]
    return None if run is None else f"{path}/run={run}"


def write_snapshot(totals: DataFrame, applied: DataFrame, path: str) -> None:
    """Writes a snapshot of ``totals`` and the files ``applied`` to them; fails if ``path`` has one.

    Both tables go to a folder of their own, which one row in ``published`` then names. What a
    stopped attempt left behind is never read, so the snapshot can simply be written again.
    """
    spark = totals.sparkSession
    if _published_snapshot(spark, path):
        raise FileExistsError(f"{path} already holds a snapshot")
    run = uuid.uuid4().hex
    write_table(totals, f"{path}/run={run}/totals")
    write_table(applied, f"{path}/run={run}/applied")
    append_table(spark.createDataFrame([(run,)], "run string").coalesce(1), f"{path}/published")


def read_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    folder = _published_snapshot(spark, path)
    if folder is None:
        raise FileNotFoundError(f"{path} holds no finished snapshot")
    return spark.read.parquet(f"{folder}/totals"), spark.read.parquet(f"{folder}/applied")


def upsert_word_counts(spark: SparkSession, current: str, batch: DataFrame, out: str) -> DataFrame:
    """Reads the snapshot at ``current``, merges ``batch`` into it and writes the result to ``out``.

    After a stop the call can be repeated with the same arguments: a finished snapshot at ``out``
    is returned as it is, an unfinished one is written anew.
    """
    if not _published_snapshot(spark, out):
        write_snapshot(*merge_word_counts(*read_snapshot(spark, current), batch), out)
    return read_snapshot(spark, out)[0]


def append_distinct_lines(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Appends to ``table`` the batch's line values (byte-exact) not already in it.

    One anti-join and one append job: a second run with the same batch finds every value
    present and appends nothing.
    """
    existing = spark.read.parquet(table).select("line")
    new = batch.select("line").distinct().join(existing, "line", "left_anti")
    append_table(new, table)
