"""A log of running totals that is replaced by its compacted form from time to time.

Every batch adds one row for each word it holds, with the word's total so far. The log consists of
folders, and the newest row of ``versions`` names those that count. Batches and compactions
write a folder first and then publish it with one such row. A stop at any point leaves the log as
it was before or as it should be after.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.sources.sinks import append_table, write_table
from lineworks.sources.tables import read_if_exists

ROW = "word string, day date, n long"


class TotalsLog:
    """The log in the folder ``path``. One writer at a time; readers may read all the while."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: set[str] = set()

    def _version(self) -> tuple[int, list[str]]:
        versions = read_if_exists(self.spark, f"{self.path}/versions")
        newest = None if versions is None else versions.agg(F.max(F.struct("version", "folders"))).first()[0]
        return (0, []) if newest is None else (newest["version"], newest["folders"])

    def _publish(self, rows: DataFrame, kept: list[str], version: int, kind: str) -> None:
        folder = f"{kind}-{uuid.uuid4().hex}"
        write_table(rows.select("word", "day", "n"), f"{self.path}/{folder}")
        self._written.add(folder)
        append_table(self.spark.createDataFrame([(version + 1, [*kept, folder])], "version long, folders array<string>").coalesce(1), f"{self.path}/versions")

    def rows(self) -> DataFrame:
        """All rows of the log: ``word``, ``day``, ``n``."""
        folders = self._version()[1]
        return self.spark.read.schema(ROW).parquet(*[f"{self.path}/{f}" for f in folders]) if folders else self.spark.createDataFrame([], ROW)

    def totals(self) -> DataFrame:
        """The newest row of every word."""
        return self.rows().groupBy("word").agg(F.max("day").alias("day"), F.max_by("n", "day").alias("n"))

    def append(self, rows: DataFrame) -> None:
        """Adds rows that hold running totals already."""
        version, folders = self._version()
        self._publish(rows, folders, version, "batch")

    def add(self, counts: DataFrame, day: dt.date) -> None:
        """Adds a batch's own counts (``word``, ``n``) to the totals so far, as rows of ``day``, which no row of the log may reach yet."""
        before = self.totals().select("word", F.col("n").alias("before"))
        total = (F.col("n") + F.coalesce("before", F.lit(0))).alias("n")
        self.append(counts.join(before, "word", "left").select("word", F.lit(day).alias("day"), total))

    def compact(self) -> None:
        """Replaces the log by one that holds each word's newest row only.

        Folders that this object wrote and that no longer count are deleted. Those of earlier runs are
        left for whoever keeps the storage; nothing reads them.
        """
        version, folders = self._version()
        if len(folders) == 1 and folders[0].startswith("compacted-") or not folders:
            return
        self._publish(self.totals(), [], version, "compacted")
        for folder in self._written.intersection(folders):
            target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._written.remove(folder)
