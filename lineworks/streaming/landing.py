"""Streaming jobs: running word counts, first-seen distinct lines and running score averages.

Each job reads the landing folder with the file stream source and is meant to be started with
``trigger(availableNow=True)`` (or a processing-time trigger) whenever files land; stopping and
restarting it with the same checkpoint folder resumes exactly after the last committed batch.

* File order: the source takes new files in modification-time order. ``maxFileAge`` is set far
  beyond any landing delay, so a file listed days after it was written is still taken.
* Running totals are kept by Spark's state store as sums and counts (never averages). Each
  micro-batch's changed keys are appended to a changelog table under ``batch=<id>``; a replayed
  batch can only repeat identical rows of the same batch, so the table is exact after any
  restart. The current value of a key is its row from the highest batch. ``compact`` sums up the
  older batches, so that readers need not go through all of them.
* Distinct lines use the stateful ``dropDuplicates`` and the file sink, which commits each
  batch's files in its own log, so every value is appended once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lineworks.functions.text import words
from lineworks.operators.parse import parse_scores, score_rejects
from lineworks.sources.sinks import append_table, write_table
from lineworks.sources.tables import read_if_exists
from lineworks.sources.text import LISTING_TASKS, decoded_path

# Far beyond any landing delay: older files must still count.
MAX_FILE_AGE = "36500d"
# Keeps state on the executors' disks, so a large vocabulary does not have to fit in memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of every file landing under ``folder``: ``path`` and ``line``."""
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("latestFirst", "false")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(folder).select(decoded_path(F.col("_metadata.file_path")).alias("path"), F.col("value").alias("line"))


def _changelog_writer(table: str):
    """Appends a micro-batch's changed rows under ``batch=<id>``. A batch replayed after a
    failure recomputes exactly the same rows from the same input and prior state, so a second
    copy only repeats identical values for that batch and nothing is ever deleted."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{table.rstrip('/')}/batch={batch_id}")

    return write


def state_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """The session a streaming query is built in.

    It is a child session that copies the caller's settings, keeps state in RocksDB and lists the
    landing folder with one task for each core, leaving the caller's session unchanged. A stateful query fixes its number of state partitions at its
    first start (later restarts read it from the checkpoint); ``state_partitions`` sets it.
    """
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and child.conf.isModifiable(key) and child.conf.get(key, None) != value:
            child.conf.set(key, value)
    child.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    child.conf.set(LISTING_TASKS, str(min(int(child.conf.get(LISTING_TASKS)), spark.sparkContext.defaultParallelism)))
    if state_partitions is not None:
        child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def _start(frame: DataFrame, checkpoint: str, available_now: bool, **sink) -> StreamingQuery:
    writer = frame.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if "foreach_batch" in sink:
        return writer.outputMode("update").foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").option("path", sink["path"]).start()


def start_word_count(
    spark: SparkSession, landing: str, totals: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Keeps running word totals; each batch writes its changed words to the ``totals`` changelog."""
    counts = landing_stream(state_session(spark, state_partitions), landing).select(F.explode(words("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _start(counts, checkpoint, available_now, foreach_batch=_changelog_writer(totals))


def latest(spark: SparkSession, changelog: str, key: str, values: list[str]) -> DataFrame:
    """The current row of every key of a changelog table: its values from the highest batch."""
    # Rows of one key and batch are identical, so each value can be taken on its own.
    return _open_log(spark, changelog).groupBy(key).agg(*[F.max_by(c, "batch").alias(c) for c in values])


def _open_log(spark: SparkSession, changelog: str) -> DataFrame:
    """The last compaction of a changelog and the batches after it."""
    log, root = spark.read.parquet(changelog), changelog.rstrip("/")
    done = read_if_exists(spark, f"{root}/_compactions")
    last = None if done is None else done.agg(F.max(F.struct("upto", "run"))).first()[0]
    if last is None:
        return log
    return log.filter(F.col("batch") > last["upto"]).unionByName(spark.read.parquet(f"{root}/_compacted/{last['run']}"))


def compact(spark: SparkSession, changelog: str) -> None:
    """Sums up a changelog: one row per key (its first column) for all batches but the newest.

    The newest batch may still be written or replayed, so it stays apart, and the job can run
    beside the stream. One row in ``_compactions`` publishes the result; a stopped run leaves only
    a folder that nobody reads. Older batches stay in place and are no longer read.
    """
    log, root = _open_log(spark, changelog), changelog.rstrip("/")
    newest = spark.read.parquet(changelog).agg(F.max("batch")).first()[0]
    old = log.filter(F.col("batch") < newest)
    if newest is None or old.isEmpty():
        return
    key, *values = [c for c in log.columns if c != "batch"]
    run = uuid.uuid4().hex
    rows = old.groupBy(key).agg(*[F.max_by(c, "batch").alias(c) for c in values], F.max("batch").alias("batch"))
    write_table(rows, f"{root}/_compacted/{run}")
    append_table(spark.createDataFrame([(newest - 1, run)], "upto long, run string").coalesce(1), f"{root}/_compactions")


def word_totals(spark: SparkSession, totals: str) -> DataFrame:
    """``word``, ``n``: the running totals after the last committed batch."""
    return latest(spark, totals, "word", ["n"])


def start_distinct_lines(
    spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Appends each line value to ``out`` in the batch where it is first seen, once."""
    firsts = landing_stream(state_session(spark, state_partitions), landing).select("line").dropDuplicates(["line"])
    return _start(firsts, checkpoint, available_now, path=out)


def start_score_totals(
    spark: SparkSession, landing: str, totals: str, checkpoint: str, available_now: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Keeps per-name sums and counts of valid scores; changed names go to the ``totals`` changelog."""
    valid = parse_scores(landing_stream(state_session(spark, state_partitions), landing), "line")
    sums = valid.groupBy("name").agg(F.sum(F.col("score").cast("long")).alias("total"), F.count(F.lit(1)).alias("scores"))
    return _start(sums, checkpoint, available_now, foreach_batch=_changelog_writer(totals))


def start_score_rejects(spark: SparkSession, landing: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Sets aside non-empty lines that are not valid scores, with their file path."""
    bad = score_rejects(landing_stream(state_session(spark), landing), "line").select("path", "line")
    return _start(bad, checkpoint, available_now, path=out)


def score_averages(spark: SparkSession, totals: str) -> DataFrame:
    """``name``, ``average``: current total div count of every name."""
    cur = latest(spark, totals, "name", ["total", "scores"])
    return cur.select("name", F.expr("total div scores").alias("average"))
