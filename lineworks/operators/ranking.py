"""Global numbering, quantiles and sharding of ordered values, without a single-task window.

A window ordered over a whole table runs in one task. Instead, rows are first reduced to one
row per distinct key with its multiplicity ``n`` (a map-side-combined aggregate, so a key that
holds a third of the rows costs nothing extra). The distinct keys are range-partitioned and
checkpointed, which freezes the assignment of keys to partitions, then:

1. the per-partition row totals (one small row per partition) become partition offsets;
2. inside each partition a running sum gives every key ``start``, the number of rows with a
   smaller key;
3. rows are re-expanded from ``(start, n)``: keys with few rows where they are, the others in
   fixed-size chunks dealt over all tasks, so no task expands a hot key, or a run of heavy keys,
   alone.

Ties take consecutive numbers, so the key at every rank is fully determined.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineworks.session import ensure_checkpoint_dir

# Copies of one key are produced in chunks of at most this many rows, spread over all tasks.
EXPAND_CHUNK = 1 << 16
# Keys with at most this many rows are expanded where they are, without another shuffle.
IN_PLACE = 64


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def ranked_counts(counts: DataFrame, order: Sequence[str | Column], weight: str = "n") -> tuple[DataFrame, int]:
    """Adds ``start`` (bigint): the total weight of all rows ordered strictly before each row.

    ``counts`` must hold distinct keys; ``order`` is ascending (negate numbers to descend).
    Returns the frame and the total weight N.
    """
    spark = counts.sparkSession
    ensure_checkpoint_dir(spark)
    # No fixed count: adaptive execution merges adjacent ranges to its target size, and merged
    # ranges stay contiguous, so partition ids still follow key order.
    parts = (
        counts.repartitionByRange(*_cols(order))
        .withColumn("_part", F.spark_partition_id())
        # Freezes which keys landed in which range: a recomputation could sample new bounds.
        .checkpoint(eager=True)
    )
    totals = {r["_part"]: r["w"] for r in parts.groupBy("_part").agg(F.sum(weight).alias("w")).collect()}
    offsets, acc = [], 0
    for p in range(max(totals, default=-1) + 1):
        offsets.append(acc)
        acc += totals.get(p, 0) or 0
    base = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets or [0]]), F.col("_part") + 1)
    before = Window.partitionBy("_part").orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    out = parts.withColumn("start", base + F.coalesce(F.sum(weight).over(before), F.lit(0)).cast("long")).drop("_part")
    return out, acc


def expand(df: DataFrame, start: str, count: str, alias: str = "rank") -> DataFrame:
    """Repeats each row ``count`` times, numbering the copies ``start + 1 .. start + count``.

    Rows with up to ``IN_PLACE`` copies stay in their partition. Larger counts are cut into chunks
    of at most ``EXPAND_CHUNK`` copies, which are hashed (by row and chunk index) over the
    session's number of shuffle partitions. That number is passed explicitly because adaptive
    execution would merge partitions by the size of the small chunk descriptors, not of the rows
    they expand into.
    """
    keep = [c for c in df.columns if c not in (start, count)]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = F.col(count) <= IN_PLACE
    light = df.filter(few).select(*keep, F.explode(F.sequence(F.col(start) + 1, F.col(start) + F.col(count))).alias(alias))
    chunk = F.lit(EXPAND_CHUNK).cast("long")
    chunks = (
        df.filter(~few)
        .select(*keep, start, count, F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(`{count}` - 1) div {EXPAND_CHUNK}"))).alias("_k"))
        .repartition(partitions, *keep, start, "_k")
    )
    last = F.least(F.col(start) + (F.col("_k") + 1) * chunk, F.col(start) + F.col(count))
    return light.unionByName(chunks.select(*keep, F.explode(F.sequence(F.col(start) + F.col("_k") * chunk + 1, last)).alias(alias)))


def replicate(df: DataFrame, count: str) -> DataFrame:
    """Repeats each row ``count`` times (the count column is dropped)."""
    return expand(df.withColumn("_s", F.lit(0).cast("long")), "_s", count, "_i").drop("_i")


def global_row_number(df: DataFrame, order: Sequence[str], alias: str = "rank") -> DataFrame:
    """Numbers all rows 1..N in ascending order of ``order``; equal keys take consecutive numbers."""
    counts = df.groupBy(*order).agg(F.count(F.lit(1)).alias("n"))
    ranked, _ = ranked_counts(counts, order)
    return expand(ranked, "start", "n", alias)


def rank_distinct(df: DataFrame, order: Sequence[str | Column], alias: str = "rank") -> DataFrame:
    """Numbers rows that are already distinct on ``order`` 1..N in ascending order."""
    ranked, _ = ranked_counts(df.withColumn("_w", F.lit(1).cast("long")), order, "_w")
    return ranked.withColumn(alias, F.col("start") + 1).drop("start", "_w")


def nearest_rank_quantiles(values: DataFrame, col: str, probabilities: Sequence[float]) -> DataFrame:
    """``p`` and the value at rank max(1, ceil(p * N)) in ascending order (ties counted apart).

    Probabilities are matched to the ranked distinct values with a range join against a literal
    table of at most a few rows.
    """
    spark = values.sparkSession
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked, total = ranked_counts(counts, [col])
    if total == 0:
        return spark.createDataFrame([], f"p double, {col} {dict(values.dtypes)[col]}")
    targets = spark.createDataFrame(
        [(float(p), max(1, _ceil_mul(p, total))) for p in probabilities], "p double, target long"
    )
    # The targets are a literal table of len(probabilities) rows: a proven bound, so broadcast it.
    hit = F.broadcast(targets).join(ranked, (F.col("start") < F.col("target")) & (F.col("target") <= F.col("start") + F.col("n")))
    return hit.select("p", col)


def _ceil_mul(p: float, total: int) -> int:
    return int((Decimal(repr(p)) * total).to_integral_value(rounding=ROUND_CEILING))


def equal_count_shards(values: DataFrame, col: str, shards: int) -> DataFrame:
    """``col`` and ``shard`` = floor((rank - 1) * shards / N) with rank as in ``global_row_number``.

    Works on (value, start, n) runs: a run of equal values straddles at most a few shards, and
    each (value, shard) piece is expanded by its size, never row by row through a window.
    """
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    ranked, total = ranked_counts(counts, [col])
    if total == 0:
        return values.sparkSession.createDataFrame([], f"{col} {dict(values.dtypes)[col]}, shard int")
    k, n_total = F.lit(shards).cast("long"), F.lit(total).cast("long")
    first = F.floor(F.col("start") * k / n_total).cast("long")
    last = F.floor((F.col("start") + F.col("n") - 1) * k / n_total).cast("long")
    pieces = ranked.select(col, "start", "n", F.explode(F.sequence(first, last)).alias("shard"))
    # Zero-based ranks r with floor(r * k / N) = s run from ceil(s * N / k) to ceil((s+1) * N / k) - 1.
    lo = F.greatest(F.col("start"), F.expr(f"(shard * {total} + {shards - 1}) div {shards}"))
    hi = F.least(F.col("start") + F.col("n") - 1, F.expr(f"((shard + 1) * {total} + {shards - 1}) div {shards}") - 1)
    pieces = pieces.select(col, F.col("shard").cast("int").alias("shard"), (hi - lo + 1).alias("pieces")).filter("pieces > 0")
    return replicate(pieces, "pieces")


def range_shards(values: DataFrame, col: str, shards: int, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """``col`` and ``shard``: equal-width value ranges between ``lo`` and ``hi``.

    shard = (value - lo) div ((hi - lo) div shards + 1) in 64-bit integers, clamped to
    0..shards-1 for values outside explicit bounds. Bounds default to the data's min and max,
    fetched as one aggregate row. Null values get a null shard.
    """
    if lo is None or hi is None:
        row = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        lo = row["lo"] if lo is None else lo
        hi = row["hi"] if hi is None else hi
    if lo is None or hi is None:
        return values.select(col, F.lit(None).cast("int").alias("shard")).limit(0)
    width = (int(hi) - int(lo)) // shards + 1
    raw = F.expr(f"(cast(`{col}` as bigint) - ({int(lo)})) div {width}")
    shard = F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(shards - 1)))
    return values.select(col, shard.cast("int").alias("shard"))


def sort_numbers(df: DataFrame, col: str) -> DataFrame:
    """Ascending numeric sort keeping duplicates (a range-partitioned global sort)."""
    return df.orderBy(F.col(col).asc())


def sort_by_key(df: DataFrame, *cols: str) -> DataFrame:
    """Orders rows by the unsigned UTF-8 bytes of string keys ('10' < '9' < 'B' < 'a' < 'é')."""
    return df.orderBy(*[F.col(c).asc() for c in cols])
