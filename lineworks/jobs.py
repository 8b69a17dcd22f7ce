"""File-to-file jobs: read folders of text files, write tab-separated text.

These are the classic batch jobs in their command-line form, each reading plain text lines
(``spark.read.text``) rather than a lines table:

* ``word_count IN OUT``: every word with its count, ordered by the word's UTF-8 bytes.
* ``dedup IN OUT``: every distinct line once, in byte order.
* ``ranked_sort IN OUT [REJECTS]``: valid integers numbered 1..N ascending; other lines are set
  aside in REJECTS (default OUT_rejects) instead of failing the job.
* ``sharded_sort IN OUT``: valid integers in eight equal-width range shards (``OUT/shard=k``),
  each sorted; shards read in order give all values ascending.
* ``average IN OUT [REJECTS]``: each name's integer average score, ordered by name.
* ``grandparents IN OUT``: grandchild-grandparent pairs after one header line.
* ``factory_addresses IN1 IN2 OUT``: factory and address pairs joined on the address id.
* ``ingest LANDING TABLE``: loads files under LANDING not loaded before into TABLE.
* ``stream_word_count LANDING TOTALS CHECKPOINT``, ``stream_distinct_lines LANDING OUT CHECKPOINT``,
  ``stream_score_average LANDING TOTALS CHECKPOINT``: process the files landed since the last
  run and stop; with ``--continuous`` they keep running on a one-minute trigger, and
  ``--state-partitions N`` fixes the number of state partitions at the first start.

Every job refuses to overwrite an existing output folder. Text that is not valid UTF-8 is read
with U+FFFD replacing each bad sequence, except by ``dedup``, which compares raw bytes.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.operators.aggregate import distinct_values, int_avg_by_key, word_count
from lineworks.operators.joins import lookup_join, two_hop_join
from lineworks.operators.parse import int_rejects, parse_ints, parse_scores, score_rejects
from lineworks.operators.ranking import global_row_number, sort_by_key
from lineworks.plans.genealogy import parse_edges
from lineworks.plans.numbers import write_sharded_sorted
from lineworks.plans.registry import route_lines
from lineworks.sources.sinks import tsv_sink, tsv_sink_header
from lineworks.sources.text import text_scan, text_scan_multi
from lineworks.streaming import incremental
from lineworks.streaming import landing as streams


def decoded_scan(spark: SparkSession, src: str | list[str]) -> DataFrame:
    """Lines of text files with invalid UTF-8 sequences replaced by U+FFFD."""
    lines = text_scan_multi(spark, src) if isinstance(src, list) else text_scan(spark, src)
    return lines.select(F.make_valid_utf8("line").alias("line"))


def word_count_job(spark: SparkSession, src: str, out: str) -> DataFrame:
    counts = word_count(decoded_scan(spark, src))
    tsv_sink(sort_by_key(counts, "word"), out, ["word", "n"])
    return counts


def dedup_job(spark: SparkSession, src: str, out: str) -> DataFrame:
    distinct = distinct_values(text_scan(spark, src), "line")
    tsv_sink(sort_by_key(distinct, "line"), out, ["line"])
    return distinct


def ranked_sort_job(spark: SparkSession, src: str, out: str, rejects: str | None = None) -> DataFrame:
    lines = decoded_scan(spark, src)
    tsv_sink(int_rejects(lines, "line"), rejects or out.rstrip("/") + "_rejects", ["line"])
    ranked = global_row_number(parse_ints(lines, "line"), ["value"])
    tsv_sink(ranked.orderBy("rank"), out, ["rank", "value"])
    return ranked


def sharded_sort_job(spark: SparkSession, src: str, out: str) -> None:
    write_sharded_sorted(parse_ints(decoded_scan(spark, src), "line"), out)


def average_job(spark: SparkSession, src: str, out: str, rejects: str | None = None) -> DataFrame:
    lines = decoded_scan(spark, src)
    tsv_sink(score_rejects(lines, "line"), rejects or out.rstrip("/") + "_rejects", ["line"])
    averages = int_avg_by_key(parse_scores(lines, "line"), ["name"], "score")
    tsv_sink(sort_by_key(averages, "name"), out, ["name", "average"])
    return averages


def grandparents_job(spark: SparkSession, src: str, out: str) -> DataFrame:
    pairs = two_hop_join(parse_edges(decoded_scan(spark, src)))
    tsv_sink_header(pairs, out, ["grandchild", "grandparent"])
    return pairs


def factory_addresses_job(spark: SparkSession, left: str, right: str, out: str) -> DataFrame:
    # Both inputs form one bag: content, not the input, decides a line's side.
    routed = route_lines(decoded_scan(spark, [left, right]))
    factories = routed.filter(F.col("side") == "left").select(F.col("name").alias("factory"), "address_id")
    addresses = routed.filter(F.col("side") == "right").select("address_id", F.col("name").alias("address"))
    pairs = lookup_join(factories, addresses, "address_id").select("factory", "address")
    tsv_sink(pairs, out, ["factory", "address"])
    return pairs


def ingest_job(spark: SparkSession, landing: str, table: str) -> int:
    return incremental.ingest_new_files(spark, landing, table)


def _stream(start, spark: SparkSession, landing: str, out: str, checkpoint: str, continuous: bool, partitions: int | None) -> None:
    start(spark, landing, out, checkpoint, available_now=not continuous, state_partitions=partitions).awaitTermination()


def stream_word_count_job(
    spark: SparkSession, landing: str, totals: str, checkpoint: str, continuous: bool = False, partitions: int | None = None
) -> None:
    _stream(streams.start_word_count, spark, landing, totals, checkpoint, continuous, partitions)


def stream_distinct_lines_job(
    spark: SparkSession, landing: str, out: str, checkpoint: str, continuous: bool = False, partitions: int | None = None
) -> None:
    _stream(streams.start_distinct_lines, spark, landing, out, checkpoint, continuous, partitions)


def stream_score_average_job(
    spark: SparkSession, landing: str, totals: str, checkpoint: str, rejects: str | None = None, continuous: bool = False, partitions: int | None = None
) -> None:
    """Invalid lines go to ``rejects``, by default a folder named like ``totals`` with ``-rejects`` added."""
    aside = rejects or f"{totals.rstrip('/')}-rejects"
    running = [
        streams.start_score_totals(spark, landing, totals, checkpoint, available_now=not continuous, state_partitions=partitions),
        streams.start_score_rejects(spark, landing, aside, f"{checkpoint.rstrip('/')}-rejects", available_now=not continuous),
    ]
    for query in running:
        query.awaitTermination()


def compact_totals_job(spark: SparkSession, totals: str) -> None:
    streams.compact(spark, totals)


JOBS = {
    "word_count": word_count_job,
    "dedup": dedup_job,
    "ranked_sort": ranked_sort_job,
    "sharded_sort": sharded_sort_job,
    "average": average_job,
    "grandparents": grandparents_job,
    "factory_addresses": factory_addresses_job,
    "ingest": ingest_job,
    "stream_word_count": stream_word_count_job,
    "stream_distinct_lines": stream_distinct_lines_job,
    "stream_score_average": stream_score_average_job,
    "compact_totals": compact_totals_job,
}
STREAMING = {"stream_word_count", "stream_distinct_lines", "stream_score_average"}


def main(argv: Sequence[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if not args or args[0] not in JOBS:
        print(__doc__)
        print("usage: python -m lineworks JOB PATH...", file=sys.stderr)
        return 2
    continuous = "--continuous" in args
    args = [a for a in args if a != "--continuous"]
    partitions = None
    if "--state-partitions" in args:
        i = args.index("--state-partitions")
        partitions = int(args[i + 1])
        args = args[:i] + args[i + 2 :]
    spark = SparkSession.builder.appName(f"lineworks-{args[0]}").getOrCreate()
    if args[0] in STREAMING:
        JOBS[args[0]](spark, *args[1:], continuous=continuous, partitions=partitions)
    else:
        JOBS[args[0]](spark, *args[1:])
    return 0
