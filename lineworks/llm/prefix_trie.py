"""A trie of conversations that begin alike, for reusing the work on shared beginnings.

Equal conversations are collapsed into one sequence with a weight and a list of those that end
there. Sequences that only begin another one are found by an anti-join; the others are the leaves.
The beginnings of all sequences are then summed up with their weights.

A node is named by its smallest conversation and its depth. Below the node where a conversation
becomes the smallest one, it stays so, and each node has one such owner. Sums over a subtree are
therefore sums over the sequences through its top, each counting the nodes it owns, and no node is
ever paired with the nodes above it. Nothing but hashes, lengths and identifiers is shuffled more than once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineworks.llm.workers import send_library
from lineworks.session import scratch_path

# Conversations that end at one node are listed in rows of at most this many consecutive identifiers.
BLOCK = 1024
NODE = ["depth", "a", "b"]


class Trie(NamedTuple):
    """``nodes`` has one row per node: ``conv_id`` (its smallest conversation), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes`` (of its whole
    subtree) and ``ending`` (the smallest conversation that ends here, if any).

    ``ends`` lists those that end at a node: ``ending``, ``block`` and ``conv_ids`` in ascending order.
    """

    nodes: DataFrame
    ends: DataFrame


def in_order(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv``, ``place`` (from 1), ``role`` and ``text`` of every turn, null ones as empty.

    Turns come in the order of ``turn_col``, null first, then of role and text. Repeated rows are all kept.
    """
    named = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))])
    return named.withColumn("place", F.row_number().over(Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text"))).drop("turn")


def _beginnings(turns: DataFrame) -> DataFrame:
    """For each turn a hash of all turns up to it (``a`` and ``b``), their bytes, and whether it is the last."""
    order = Window.partitionBy("conv").orderBy("place")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = turns.select("*", F.xxhash64("place", "role", "text").alias("x"), F.xxhash64("text", "role", "place").alias("y"), F.octet_length("text").alias("size")).drop("role", "text")
    return hashed.select(
        "conv", F.col("place").alias("depth"), F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"),
        F.sum("size").over(so_far).alias("bytes"), "size", F.lead("place").over(order).isNull().alias("last"),
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prefix_trie(turns: DataFrame, listed: DataFrame | None = None, **columns: str) -> Trie:
    """The trie of all conversations in ``turns``; ``columns`` are those of ``in_order``.

    ``listed`` names conversations (in its first column) that count even if ``turns`` has none of
    their turns; they end at the root. Rows without a conversation identifier take no part. Turns are
    compared by role and text, as two 64-bit hashes. Without conversations there are no nodes.
    """
    conv_col = columns.get("conv_col", "conv_id")
    zero = F.lit(0).cast("long")
    root = [F.lit(0).alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("bytes")]
    beginnings = _stored(_beginnings(in_order(turns.filter(F.col(conv_col).isNotNull()), **columns)), "beginnings")
    whole = beginnings.filter("last").select("conv", *NODE, "bytes")
    if listed is not None:
        ids = listed.select(F.col(listed.columns[0]).cast("long").alias("conv")).filter("conv is not null").distinct()
        whole = whole.unionByName(ids.join(whole, "conv", "left_anti").select("conv", *root))

    # Equal conversations become one sequence, named by the smallest of them.
    sequences = _stored(whole.groupBy(*NODE).agg(F.min("conv").alias("seq"), F.count("*").alias("weight"), F.first("bytes").alias("total")), "sequences")
    about = sequences.select("seq", F.col("depth").alias("length"), "weight", "total")
    steps = beginnings.select(F.col("conv").alias("seq"), *NODE, "bytes", "size").unionByName(sequences.select("seq", *root, F.lit(0).alias("size")))
    steps = _stored(steps.join(about, "seq"), "sequence-beginnings")

    leaves = sequences.join(steps.filter("depth < length").select(*NODE).distinct(), NODE, "left_anti").select("seq", F.lit(True).alias("leaf"))
    # The first node of which a sequence is the smallest, and the node above it with its own smallest sequence.
    owners = steps.groupBy(*NODE).agg(F.min("seq").alias("owner"))
    tops = owners.groupBy(F.col("owner").alias("seq")).agg(F.min("depth").alias("top"))
    above = steps.select("seq", *NODE, "bytes").join(tops.select("seq", (F.col("top") - 1).alias("depth")), ["seq", "depth"])
    above = above.join(owners, NODE).select("seq", F.col("bytes").alias("borrowed"), F.col("owner").alias("parent"))
    owned = tops.join(above, "seq", "left").withColumn("borrowed", F.coalesce("borrowed", zero))

    weighted = steps.join(owned, "seq", "left").join(leaves, "seq", "left")
    before = F.col("bytes") - F.col("size")
    # Bytes from here on in all its copies, less those of the nodes that it owns, which have to be kept once.
    saved = F.col("weight") * (F.col("total") - before) - F.coalesce(F.col("total") - F.greatest(before, F.col("borrowed")) + F.col("top") * 0, zero)
    nodes = weighted.groupBy(*NODE).agg(
        F.min(F.struct("seq", "top", "parent")).alias("own"), F.sum("weight").alias("n_convs"), F.count_if((F.col("length") > F.col("depth")) & (F.col("top") <= F.col("depth") + 1)).alias("n_children"),
        F.count_if("leaf").alias("n_leaves"), F.sum(saved).alias("saved_bytes"), F.max(F.when(F.col("length") == F.col("depth"), F.col("seq"))).alias("ending"),
    )
    nodes = nodes.select(
        F.col("own.seq").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.when(F.col("depth") > F.col("own.top"), F.col("own.seq")).otherwise(F.col("own.parent")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes", "ending",
    )
    blocks = whole.groupBy(*NODE, F.floor(F.col("conv") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list("conv")).alias("conv_ids"))
    return Trie(nodes, blocks.join(sequences.select(*NODE, F.col("seq").alias("ending")), NODE).select("ending", "block", "conv_ids"))


def list_digests(ends: DataFrame) -> DataFrame:
    """``ending`` and ``ends_sha256``, the SHA-256 of all identifiers in its list in ascending order, joined by commas.

    The blocks of a list pass through a task one after another, so its length is not bounded by memory.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[int, str]] = []
            for ending, conv_ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ending != current:
                    if current is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest, comma = ending, hashlib.sha256(), ""
                digest.update((comma + ",".join(map(str, conv_ids))).encode())
                comma = ","
            yield rows(done)
        if current is not None:
            yield rows([(current, digest.hexdigest())])

    def rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], names=["ending", "ends_sha256"])

    send_library(ends.sparkSession)
    ordered = ends.repartition("ending").sortWithinPartitions("ending", "block").select("ending", "conv_ids")
    return ordered.mapInArrow(run, "ending long, ends_sha256 string")
