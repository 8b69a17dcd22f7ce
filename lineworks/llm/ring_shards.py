"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring. A row sits where its text hashes to and belongs to the
next point clockwise. A shard takes no more than its share of the rows; what overflows a full
shard continues clockwise to the next point whose shard has room. Counts therefore differ by one
at most, equal texts lie next to each other and mostly share a shard, and adding a shard leaves
most rows where they are.

Rows and ring points are sorted together once, without their texts. The driver only sees the ring
points' positions in that order, a number fixed by the parameters, and cuts the order into runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.session import scratch_path

VIRTUAL_NODES = 64
# Runs are looked up by equal-width blocks of the sorted order, this many in all.
LOOKUP_BLOCKS = 4096


def fill_shards(points: Sequence[tuple[int, int]], rows: int, shards: int) -> list[tuple[int, int, int, int]]:
    """Runs ``(begin, end, shard, first slot)`` of positions in the sorted order.

    ``points`` are the ring points as (position, shard) in ring order; the other positions are rows.
    """
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    slot = [0] * shards
    runs: list[tuple[int, int, int, int]] = []

    def place(begin: int, end: int, shard: int) -> int:
        taken = min(end - begin, room[shard])
        if taken > 0:
            runs.append((begin, begin + taken, shard, slot[shard]))
            room[shard] -= taken
            slot[shard] += taken
        return begin + max(0, taken)

    last = points[-1][0] + 1
    arcs = [(last, rows + len(points), 0)]  # behind the last point, the ring goes on at the first
    begin = 0
    for i, (position, _) in enumerate(points):
        arcs.append((begin, position, i))
        begin = position + 1
    overflow = [(place(a, b, points[i][1]), b, i) for a, b, i in arcs]
    for begin, end, i in overflow:
        while begin < end:
            i = (i + 1) % len(points)
            begin = place(begin, end, points[i][1])
    return sorted(runs)


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """One row per input row: the identifier, ``size`` (UTF-8 bytes plus 8), ``text_crc32``,
    ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard, gapless from 0.

    Null and empty texts are alike. Repeated rows are placed one by one.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.xxhash64(text).alias("spot"), F.lit(None).cast("int").alias("owner"), F.col(id_col).alias("id"),
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    number = F.col("id")
    ring = spark.range(shards * virtual_nodes).select(
        F.xxhash64(F.lit("ring point"), number).alias("spot"), F.floor(number / virtual_nodes).cast("int").alias("owner"),
        F.lit(None).cast(rows.schema["id"].dataType).alias("id"), F.lit(0).cast("long").alias("size"), F.lit(0).cast("long").alias("text_crc32"),
    )
    order = ["spot", "owner", "id", "size", "text_crc32"]
    path = scratch_path(spark, "ring-order")
    # Stored, because sorting again could cut the partitions elsewhere. The generated number holds
    # the partition in its upper bits and the row's place in the partition in the lower 33.
    rows.unionByName(ring).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("part", F.shiftright("at", 33)).withColumn("at", F.col("at").bitwiseAND((1 << 33) - 1))
    sizes = placed.groupBy("part").count().orderBy("part").collect()
    offsets, total = [], 0
    for row in sizes:
        offsets.append((row["part"], total))
        total += row["count"]
    before = dict(offsets)
    points = sorted((before[r["part"]] + r["at"], r["owner"]) for r in placed.filter("owner is not null").select("part", "at", "owner").collect())
    runs = fill_shards(points, total - len(points), shards)

    block = total // LOOKUP_BLOCKS + 1
    pieces = [(k, *run) for run in runs for k in range(run[0] // block, (run[1] - 1) // block + 1)]
    lookup = spark.createDataFrame(pieces, "block long, begin long, end long, shard int, first long")
    starts = spark.createDataFrame(offsets, "part long, before long")
    # Both tables are bounded: one row per partition, and per run or block of the order.
    found = placed.filter("owner is null").join(F.broadcast(starts), "part").withColumn("at", F.col("at") + F.col("before"))
    found = found.withColumn("block", F.expr(f"at div {block}")).join(F.broadcast(lookup), "block").filter("at >= begin and at < end")
    return found.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first") + F.col("at") - F.col("begin")).alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents of ``base`` in 24 shards whose row counts differ by one at most."""
    return assign_shards(spark.read.parquet(f"{base}/documents.parquet"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
