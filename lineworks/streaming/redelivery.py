"""Loads a landing folder that is delivered again, replacing the lines of changed files only.

Files are told apart by content: their size and a hash of all their bytes. The lines of
new and changed files go to a folder of their own. One small file of the manifest then publishes the
delivery. Readers take each file's lines from the load that the manifest names last, so a file
never shows old and new lines together. What a stopped load leaves behind is never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.session import scratch_path
from lineworks.sources.sinks import append_table, write_table
from lineworks.sources.tables import read_if_exists
from lineworks.sources.text import literal_path, read_text_lines, read_whole_files, relative_path

MANIFEST = "path string, size long, digest string, run string, delivery int"
# Files up to so many bytes are hashed whole.
WHOLE = 16 << 20


def fingerprints(spark: SparkSession, landing: str, whole: int = WHOLE) -> DataFrame:
    """``path``, ``size`` and ``digest`` of every file with content; equal only for equal bytes.

    A file of more than ``whole`` bytes is hashed by many tasks: its digest is made of sums over its lines and their places.
    """
    files = read_whole_files(spark, landing).select(relative_path(F.col("path"), landing).alias("path"), F.col("length").alias("size"), "content")
    small = files.filter(F.col("size").between(1, whole)).select("path", "size", F.sha2("content", 256).alias("digest"))
    sizes = files.filter(F.col("size") > whole).select("path", "size")
    large = [literal_path(landing.rstrip("/") + r["path"]) for r in sizes.select("path").collect()]
    if not large:
        return small
    low, high = F.bit_xor(F.xxhash64("offset", "line")), F.sum(F.xxhash64("line", "offset").cast("decimal(38,0)"))
    hashes = read_text_lines(spark, large, root=landing).groupBy("path").agg(F.concat_ws(" ", low.cast("string"), high.cast("string")).alias("digest"))
    return small.unionByName(sizes.join(hashes, "path"))


def read_manifest(spark: SparkSession, table: str) -> DataFrame:
    """All published rows; empty before the first delivery."""
    manifest = read_if_exists(spark, f"{table.rstrip('/')}/manifest", MANIFEST)
    return spark.createDataFrame([], MANIFEST) if manifest is None else manifest


def _loaded(spark: SparkSession, table: str) -> DataFrame:
    """The last published row of every file that has lines."""
    last = read_manifest(spark, table).groupBy("path").agg(F.max_by(F.struct("size", "digest", "run", "delivery"), "delivery").alias("last"))
    return last.select("path", "last.*").filter("run is not null")


def changes(delivered: DataFrame, loaded: DataFrame) -> DataFrame:
    """``path``, ``size``, ``digest`` and ``gone`` of the files that are new, changed or no longer ``delivered``.

    One join finds all of them, so each file is hashed once and the manifest is read once.
    """
    new, old = (files.select("path", F.struct("size", "digest").alias(name)) for files, name in ((delivered, "new"), (loaded, "old")))
    differing = new.join(old, "path", "full").filter(~F.col("new").eqNullSafe(F.col("old")))
    return differing.select("path", F.coalesce("new", "old").alias("content"), F.col("new").isNull().alias("gone")).select("path", "content.*", "gone")


def load_delivery(spark: SparkSession, landing: str, table: str) -> int:
    """Brings ``table`` in line with the folder ``landing``; returns the number of files that were new, changed or gone.

    The folder is taken as a whole: files that are gone or empty now lose their lines. Loading the same
    delivery again changes nothing. After a stop, call it again.
    """
    run = uuid.uuid4().hex
    path = scratch_path(spark, "changed-files")
    found = changes(fingerprints(spark, landing), _loaded(spark, table))
    write_table(found.select("path", "size", "digest", F.when(~F.col("gone"), F.lit(run)).alias("run")), path)
    published = spark.read.schema("path string, size long, digest string, run string").parquet(path)
    # Only names reach the driver, where the reader needs them as its input list.
    rows = published.select("path", F.col("run").isNull().alias("gone")).collect()
    if not rows:
        return 0
    names = [literal_path(landing.rstrip("/") + r["path"]) for r in rows if not r["gone"]]
    lines = read_text_lines(spark, names, root=landing)
    append_table(lines.withColumn("run", F.lit(run)), f"{table.rstrip('/')}/lines", ["run"])
    # Gone files keep the number of the delivery that took them away.
    number = (read_manifest(spark, table).agg(F.max("delivery")).first()[0] or 0) + 1
    # One part file, so the delivery is published as a whole or not at all.
    append_table(published.withColumn("delivery", F.lit(number)).coalesce(1), f"{table.rstrip('/')}/manifest")
    return len(rows)


def read_delivered(spark: SparkSession, table: str) -> DataFrame:
    """``path``, ``offset``, ``line`` and ``delivery``, the number of the delivery that brought the file's present content."""
    loaded = _loaded(spark, table).select("path", "run", "delivery")
    lines = spark.read.schema("path string, offset long, line string, run string").parquet(f"{table.rstrip('/')}/lines")
    return lines.join(loaded, ["path", "run"]).select("path", "offset", "line", "delivery")
