"""Raw text folders: line scans, file listings and a reader that keeps byte offsets.

Spark's text source ends lines at LF, CR or CRLF and keeps empty lines. It does not report
where a line starts, so ``read_text_lines`` rebuilds byte offsets from the scan itself:
every split of a file is read in order, so the offset of a line is the byte length of all
lines of earlier splits of the same file plus the lines before it in its own split. Files of up
to ``ONE_PASS`` bytes are read once and their lines summed up file by file. Larger files are read
twice, for the length of each split and for the lines, which are summed up one split at a time,
so no task has to hold a large file or a folder.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or of every file under a folder: column ``line``."""
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")


def text_scan_multi(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines of several files or folders read as one bag (UNION ALL)."""
    return spark.read.option("recursiveFileLookup", "true").text(list(paths)).withColumnRenamed("value", "line")


# The scheme and authority of a URI ('file:', 's3a://bucket', 'hdfs://host:port').
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def decoded_path(uri: Column) -> Column:
    """A file URI as reported by ``_metadata`` turned back into a plain path.

    Percent escapes are decoded ('%20' -> ' '); '+' is protected first because the form
    decoder would read it as a space. The scheme and authority are removed.
    """
    plain = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(plain, _SCHEME, "")


def plain_root(root: str) -> str:
    """A folder name without scheme and authority ('s3a://bucket/x/' -> '/x'), as file paths are decoded."""
    return "/" + re.sub(_SCHEME, "", root).strip("/")


def literal_path(path: str) -> str:
    """A file name written so that Spark's readers do not take it for a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def relative_path(path: Column, root: str) -> Column:
    """The part of a plain path below ``root``, starting with '/'."""
    base = plain_root(root)
    return F.when(path.startswith(base + "/"), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Readers built inside list their folders with one task for each core.

    By default Spark starts a task for every folder or file name, up to 10,000 at a time, which takes
    far longer than the listing itself when each folder holds few files.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively): ``path`` (plain, absolute), ``size`` and ``modified``.

    Uses the binary-file source with its ``content`` column pruned, so no file is read. Like all of
    Spark's readers it skips files whose names start with ``_`` or ``.``.
    """
    return read_whole_files(spark, root).select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as Spark's binary-file source reads it, with a plain ``path``.

    ``length`` comes from the listing, so a filter on it leaves files out before any task starts.
    """
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # Unlike ``_metadata.file_path``, this column holds the name as it is, not URL-encoded.
    return files.withColumns({"path": F.regexp_replace("path", _SCHEME, ""), "length": F.col("_metadata.file_size")})


# Lines of files up to so many bytes are placed in one pass, each file in one task.
ONE_PASS = 16 << 20


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], root: str | None = None) -> DataFrame:
    """Lines of text files with their source path and the byte offset of each line.

    Returns ``path`` (relative to ``root`` when given), ``offset`` (bigint, 0 for a file's
    first line) and ``line`` (without its LF; a CR before it stays part of the line). An empty file gives no rows and a final LF adds no empty line.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], "path string, offset bigint, line string")
    with few_listing_tasks(spark):
        text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(paths)
    size = F.col("_metadata.file_size")
    # The filters work on the listing: neither part opens a file of the other.
    small, large = _scan(text.filter(size <= ONE_PASS)), text.filter(size > ONE_PASS)
    out = small.select("uri", _width_before(["uri"], ["split", "seq"]).alias("offset"), "line")
    if not large.isEmpty():
        out = out.unionByName(_placed_by_split(_scan(large)))
    path = decoded_path(F.col("uri"))
    return out.select((path if root is None else relative_path(path, root)).alias("path"), "offset", "line")


def _scan(text: DataFrame) -> DataFrame:
    """Lines with their file, split, reading order and width in bytes."""
    return (
        text.select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
        )
        # Taken right at the scan, so it follows the reading order inside each split.
        .withColumn("seq", F.monotonically_increasing_id())
        .withColumn("width", F.octet_length("line").cast("long") + 1)
    )


def _width_before(group: list[str], order: list[str]) -> Column:
    """The bytes of all earlier lines of a line's group."""
    earlier = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("width").over(earlier), F.lit(0))


def _placed_by_split(scan: DataFrame) -> DataFrame:
    """``uri``, ``offset`` and ``line`` of files too large for one task."""
    # One row per split: its byte total, then the running total of earlier splits in the file.
    splits = scan.groupBy("uri", "split").agg(F.sum("width").alias("width"))
    splits = splits.select("uri", "split", _width_before(["uri"], ["split"]).alias("split_base"))
    placed = scan.withColumn("before", _width_before(["uri", "split"], ["seq"]))
    return placed.join(splits, ["uri", "split"]).select("uri", (F.col("split_base") + F.col("before")).alias("offset"), "line")


def read_text_positions(spark: SparkSession, path: str, group: Column | None = None) -> DataFrame:
    """Lines of every file under ``path`` numbered in reading order: ``path``, ``group``,
    ``position`` (1.. within the group, files of a group taken in name order) and ``line``.

    ``group`` is computed from the plain ``path`` column (for example a partition folder); by
    default each file is its own group. ``monotonically_increasing_id`` counts consecutively
    within a task, so a line's number inside its split is its id minus the split's smallest id;
    only one row per split is aggregated and windowed, never the lines themselves.
    """
    scan = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            decoded_path(F.col("_metadata.file_path")).alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
        )
        .withColumn("seq", F.monotonically_increasing_id())
    )
    scan = scan.withColumn("group", group if group is not None else F.col("path"))
    splits = scan.groupBy("group", "path", "split").agg(F.count(F.lit(1)).alias("k"), F.min("seq").alias("first_seq"))
    before = Window.partitionBy("group").orderBy("path", "split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("base", F.coalesce(F.sum("k").over(before), F.lit(0))).drop("k")
    return scan.join(splits, ["group", "path", "split"]).select(
        "path", "group", (F.col("base") + F.col("seq") - F.col("first_seq") + 1).alias("position"), "line"
    )
