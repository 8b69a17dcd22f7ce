"""Near-duplicate groups by a Jaccard similarity join over word n-grams with adaptive prefixes.

All documents order their n-grams alike, the rarest first. Two documents that are similar
enough share at least m n-grams among the first ``size - needed + m`` of each, where ``needed`` is
the overlap that the document's size asks for. With m = 1 a single shared n-gram makes a
candidate. A document whose prefix holds common n-grams would get many candidates that way, so it
takes a longer prefix and asks for m shared n-grams, with m chosen by the estimated cost.

A share of all n-grams, picked by their hashes and a little larger than the prefixes, comes first in
this order. Only these are counted exactly, over all documents. Hashed counters of a fixed size tell
the few very common n-grams, which come last. N-grams that one document alone has take up
places in its prefix, but go no further: they can't make a candidate.

Documents with equal n-gram sets are one node. Large groups of near copies are not compared pair
by pair: the members of each prefix bucket are first compared with one pivot, the member with the
fewest rare n-grams, and only members that do not link to it are compared with the rest. Each
bucket entry carries a 256-bit parity sketch of its n-gram set. Sketches differ in no more bits
than the sets differ in n-grams, so most pairs are ruled out inside the bucket without an error.
The pairs that remain are held against longer sketches, which grow with the documents, before any
n-gram set is made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.llm.hashing import blocks, shingle_sets
from lineworks.operators.graph import connected_components
from lineworks.llm.workers import send_library, small_batches
from lineworks.session import scratch_path

# N-gram frequencies are counted in this many hashed counters, which every task gets a copy of.
COUNTERS = 1 << 20
SLICE = 1 << 14
MAX_MATCHES = 4
# A table of three numbers a row is sent to every task up to this many rows, about 30 MB.
BROADCAST_ROWS = 1 << 20
# Bits of the parity sketches in buckets, kept in columns of 64.
SKETCH_BITS = 256
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]
# Comparing a candidate costs about as much as handling this many prefix entries.
CANDIDATE_COST = 20


def sketch(grams: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """For each remainder of the hashes by ``bits`` whether an odd number of n-grams has it, packed into 64-bit integers."""
    odd = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_sketch(grams: np.ndarray) -> np.ndarray:
    """A sketch with at least half as many bits as there are n-grams, which tells unlike long documents apart."""
    return sketch(grams, max(SKETCH_BITS, 1 << (len(grams) // 2).bit_length()))


def bits_apart(x: Column, y: Column) -> Column:
    """In how many bits two sketches differ, the longer one folded to the length of the other.

    Sizes of documents that can be similar differ by less than a factor of two, and so do their sketches' lengths at most.
    """
    half = lambda c: (F.size(c) / 2).cast("int")
    fold = lambda c: F.zip_with(F.slice(c, F.lit(1), half(c)), F.slice(c, half(c) + 1, half(c)), lambda i, j: i.bitwiseXOR(j))
    x, y = F.when(F.size(x) > F.size(y), fold(x)).otherwise(x), F.when(F.size(y) > F.size(x), fold(y)).otherwise(y)
    return F.aggregate(F.zip_with(x, y, lambda i, j: F.bit_count(i.bitwiseXOR(j))), F.lit(0), lambda total, k: total + k)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents have an n-gram in each hashed counter; a common n-gram stands out in its own."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.uint32)
        for _, raw in blocks(batches, 1):
            grams = np.concatenate(shingle_sets(raw, width))
            np.add.at(totals, (grams % np.uint64(COUNTERS)).astype(np.int64), 1)
        if totals.any():
            slices = totals.reshape(-1, SLICE)
            yield pa.record_batch([pa.array(range(len(slices)), pa.int32()), pa.array([s.tobytes() for s in slices])], names=["slice", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pa.record_batch(
            [pa.array(totals, pa.int32()), pa.array([np.minimum(t, 0xFFFFFFFF).astype(np.uint32).tobytes() for t in totals.values()], pa.binary())],
            names=["slice", "counts"],
        )

    schema = "slice int, counts binary"
    with small_batches(texts.sparkSession):
        rows = texts.mapInArrow(count, schema).repartition(COUNTERS // SLICE, "slice").mapInArrow(add, schema).collect()
    totals = np.zeros((COUNTERS // SLICE, SLICE), np.uint32)
    for row in rows:
        totals[row["slice"]] = np.frombuffer(row["counts"], np.uint32)
    return totals.ravel()


def split_grams(grams: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams to be counted exactly; and, if they may not fill the prefix, those that follow, in order, with rough counts.

    ``counts`` are the counters of ``frequencies`` and ``usual`` their mean, which is what n-grams
    that share a counter by chance add to each other.
    """
    often = counts[(grams % np.uint64(len(counts))).astype(np.int64)]
    common = often > 4 * usual + 64
    first = ~common & ((grams >> np.uint64(54)).astype(np.int64) < 10.24 * (110 - percent))
    missing = len(grams) - needed(len(grams), percent) + MAX_MATCHES - int(first.sum())
    if missing <= 0:
        return grams[first], grams[:0], often[:0]
    rest, often = grams[~first], np.where(common, often, 1)[~first]
    order = np.lexsort((rest, np.log2(often).astype(np.int64)))[:missing]
    return grams[first], rest[order], often[order]


def needed(size: int, percent: int) -> int:
    """How many n-grams a set of this size must share with any similar one."""
    return -(-size * percent // 100)


def prefix(size: int, counted: int, grams: np.ndarray, often: np.ndarray, late: np.ndarray, late_often: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """The part of a document's prefix that others share, the places in it, how many shared n-grams it asks for, and how many it has alone.

    ``grams`` are those of its ``counted`` n-grams that occur ``often`` (twice at least); ``late`` ones follow them.
    """
    order = np.lexsort((grams, often))
    alone = counted - len(grams)
    places = np.append(np.arange(alone, counted), np.arange(counted, counted + len(late)))
    others = np.append(often[order], late_often) - 1
    least = size - needed(size, percent)
    candidates = [int(others[places < least + m].sum()) for m in range(1, MAX_MATCHES + 1)]
    costs = [m + CANDIDATE_COST * total / m**2 for m, total in enumerate(candidates, 1)]
    matches = 1 + int(np.argmin(costs)) if candidates[0] > least + 1 else 1
    kept = places < least + matches
    return np.append(grams[order], late)[kept], places[kept], matches, min(alone, least + matches)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: the identifier (as long), ``n_shingles`` (number of distinct
    n-grams) and ``component_id``, the smallest identifier that can be reached over links between
    documents whose n-gram sets have at least ``percent`` % of their union in common.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A text with
    fewer than ``width`` words has its whole sequence as its only n-gram. A text without words, or
    null, links to nothing and is its own component. A row without an identifier is never compared
    with other texts, but shares the component of equal n-gram sets. ``percent`` is 50 at least.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    send_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("h"), F.col(text_col).cast("string").alias("text"))
    counts = frequencies(texts.select("h", "text"), width)
    usual, longs = float(counts.mean()), pa.list_(pa.int64())

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, raw in blocks(batches, 2):
            sets = shingle_sets(raw, width)
            nodes = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
            counted, late, late_often = zip(*(split_grams(s, counts, usual, percent) for s in sets))
            columns = [
                block.column(0), block.column(1), pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                *map(pa.array, np.array([sketch(s) for s in sets]).T), pa.array([long_sketch(s) for s in sets], longs),
                pa.array([c.view(np.int64) for c in counted], longs), pa.array([x.view(np.int64) for x in late], longs), pa.array([x.astype(np.int64) for x in late_often], longs),
            ]
            yield pa.record_batch(columns, names=["id", "h", "node", "n", *SKETCH, "sketch", "counted", "late", "late_often"])

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            lists = (np.split(np.asarray(c.flatten()), np.cumsum(c.value_lengths())[:-1]) for c in batch.columns[3:])
            for node, n, counted, *lists in zip(*(c.to_pylist() for c in batch.columns[:3]), *lists):
                found = prefix(n, counted, *lists, percent)
                if len(found[0]):
                    rows.append((node, *found))
            kinds = [pa.int64(), longs, longs, pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=["node", "prefix", "places", "m", "rare"])

    sketches = ", ".join(f"{c} long" for c in SKETCH)
    described = _stored(texts.mapInArrow(describe, f"id long, h long, node long, n long, {sketches}, sketch array<long>, counted array<long>, late array<long>, late_often array<long>"), "ngram-sets")
    usable = described.filter("id is not null and n > 0")
    about = F.min(F.struct("id", "h", "n", *SKETCH, "sketch", F.size("counted").alias("counted"), "late", "late_often"))
    nodes = _stored(usable.groupBy("node").agg(about.alias("one")).select("node", "one.*"), "ngram-nodes")
    # Members of a node have the same n-grams, so any of them will do. Very common ones are not among these.
    grams = usable.groupBy("node").agg(F.first("counted").alias("counted")).select("node", F.explode("counted").alias("gram"))
    shared = grams.withColumn("often", F.count("*").over(Window.partitionBy("gram"))).filter("often > 1")
    shared = shared.groupBy("node").agg(F.collect_list(F.struct("gram", "often")).alias("s")).select("node", F.col("s.gram").alias("grams"), F.col("s.often").alias("often"))
    chosen = nodes.join(shared, "node", "left").select("node", "n", "counted", *[F.coalesce(c, F.array().cast("array<long>")) for c in ("grams", "often", "late", "late_often")])
    chosen = _stored(chosen.mapInArrow(choose, "node long, prefix array<long>, places array<long>, m int, rare int"), "ngram-prefixes")
    entries = nodes.select("node", "n", *SKETCH).join(chosen, "node").select("node", "n", "m", "rare", *SKETCH, F.explode(F.arrays_zip("places", "prefix")).alias("p"))
    entries = entries.select("node", "n", "m", "rare", *SKETCH, F.col("p.places").alias("place"), F.col("p.prefix").alias("gram"))
    pivot = F.min(F.struct("rare", F.xxhash64("node").alias("tie"), F.col("node").alias("pivot"), F.col("n").alias("pivot_n"), *[F.col(c).alias(f"pivot_{c}") for c in SKETCH]))
    pivots = _stored(entries.groupBy("gram").agg(pivot.alias("p"), F.count("*").alias("size")).filter("size > 1").select("gram", "p.*").drop("rare", "tie"), "ngram-pivots")
    buckets = _stored(entries.drop("rare").join(pivots, "gram"), "shared-prefixes")

    def enough(both: Column, n: Column, n2: Column) -> Column:
        return 100 * both >= percent * (n + n2 - both)

    def room(apart: Column, n: Column, n2: Column) -> Column:
        """Whether sets that differ in ``apart`` n-grams or more can be similar enough."""
        return (100 + percent) * apart <= (100 - percent) * (n + n2)

    def likely(other_n: str, other_sketch: list[str]) -> Column:
        """Whether size and sketch leave room for enough n-grams in common."""
        apart = sum(F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(SKETCH, other_sketch))
        return (100 * F.least("n", other_n) >= percent * F.greatest("n", other_n)) & room(apart, F.col("n"), F.col(other_n))

    def list_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, raw in blocks(batches, 1):
            yield pa.record_batch([block.column(0), pa.array([s.view(np.int64) for s in shingle_sets(raw, width)], pa.list_(pa.int64()))], names=["node", "grams"])

    def links(pairs: DataFrame, name: str) -> DataFrame:
        """Those of the distinct pairs ``a``, ``b`` whose whole n-gram sets are similar enough."""
        sketches = nodes.select("node", "n", "sketch")
        pairs = pairs.join(sketches.toDF("a", "na", "x"), "a").join(sketches.toDF("b", "nb", "y"), "b")
        pairs = _stored(pairs.filter(room(bits_apart(F.col("x"), F.col("y")), F.col("na"), F.col("nb"))).select("a", "b"), f"{name}-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = _stored(nodes.select("node", "id", "h").join(wanted, "node"), f"{name}-nodes")
        # Few enough rows go to every task; otherwise the texts are shuffled to them.
        sets = texts.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted, ["id", "h"]).dropDuplicates(["node"]).select("node", "text").mapInArrow(list_sets, "node long, grams array<long>")
        sets = _stored(sets, f"{name}-sets")
        compared = (
            pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b")
            .filter(enough(F.size(F.array_intersect("x", "y")), F.size("x"), F.size("y")))
        )
        return _stored(compared.select("a", "b"), f"{name}-links")

    # Each document tries the pivot that most of its buckets offer, so this work grows with the documents alone.
    offered = buckets.filter((F.col("node") != F.col("pivot")) & likely("pivot_n", [f"pivot_{c}" for c in SKETCH]))
    to_pivots = links(offered.groupBy(F.col("node").alias("b")).agg(F.mode("pivot", True).alias("a")).select("a", "b"), "pivot")

    # Documents linked to the same pivot are in one group already. In each bucket, those that are not
    # linked to its pivot are compared with all that are in another group.
    grouped = buckets.select("gram", "node", "n", "m", "place", "pivot", *SKETCH).join(to_pivots.select(F.col("b").alias("node"), F.col("a").alias("linked")), "node", "left")
    grouped = _stored(grouped.withColumn("group", F.coalesce("linked", "node")).drop("linked"), "grouped-prefixes")
    outside = grouped.filter("group <> pivot").drop("pivot")
    other = grouped.select("gram", (F.col("group") == F.col("pivot")).alias("inside"), *[F.col(c).alias(f"{c}2") for c in ("node", "n", "m", "place", "group", *SKETCH)])
    first = F.col("node") < F.col("node2")
    pick = lambda c, when: F.when(when, F.col(c)).otherwise(F.col(f"{c}2"))
    rest = (
        outside.join(other, "gram")
        .filter((F.col("group") != F.col("group2")) & (F.col("inside") | first) & likely("n2", [f"{c}2" for c in SKETCH]))
        .groupBy(pick("node", first).alias("a"), pick("node", ~first).alias("b"), pick("n", first).alias("na"), pick("n", ~first).alias("nb"))
        .agg(F.count("*").alias("shared"), F.min(F.least("m", "m2")).alias("asked"), F.min(pick("place", first)).alias("pa"), F.min(pick("place", ~first)).alias("pb"))
        # Nothing that comes before the first shared n-gram is shared.
        .filter((F.col("shared") >= F.col("asked")) & enough(F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")), F.col("na"), F.col("nb")))
        .select("a", "b")
    )
    roots = _stored(connected_components(to_pivots.unionByName(links(rest, "remaining"))), "node-roots")

    grouped = described.select("id", "node", "n").join(roots, "node", "left").select("id", "n", F.when(F.col("n") > 0, F.coalesce("root", "node")).alias("root"))
    smallest = grouped.filter("root is not null").groupBy("root").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "root", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet"), width=3, percent=90)
