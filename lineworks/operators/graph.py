"""Graph walks over child -> parent edges: ancestors, cycles, families and siblings.

Iterative algorithms run one distributed step per round and cut the lineage of every round
with a reliable checkpoint in the session's checkpoint folder, so a lost executor recomputes
at most one round. The loop itself only reads one count per round on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lineworks.session import ensure_checkpoint_dir, scratch_path

# Children with at most this many parents get their sibling count by inclusion-exclusion over
# the subsets of their parent set (at most 2^K - 1 terms); larger parent sets use exact joins.
SUBSET_PARENTS = 10


def _frozen(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("child", "parent").distinct()


def ancestors(edges: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """``person``, ``ancestor``, ``generations``: every ancestor at its shortest distance, for all
    persons or only for the ``person`` column of ``of``.

    Breadth-first and semi-naive: round d joins only the pairs first found at distance d with
    the edges and keeps the pairs not found before. The rounds stop when one finds nothing, so
    cycles terminate. Each round adds its new pairs as a folder of one scratch table, and the
    next round reads that table, so plans stay the same size however deep the graph is.
    """
    spark = edges.sparkSession
    # Parsed once: every round joins against these edges.
    e = _frozen(distinct_edges(edges))
    up = e.select(F.col("child").alias("ancestor"), F.col("parent").alias("next"))
    found = scratch_path(spark, "ancestors")
    first = e.select(F.col("child").alias("person"), F.col("parent").alias("ancestor"))
    if of is not None:
        first = first.join(of.select("person"), "person", "left_semi")
    first.write.parquet(f"{found}/generations=1")
    pairs = StructType([StructField("person", StringType()), StructField("ancestor", StringType()), StructField("generations", IntegerType())])
    generation = 1
    while True:
        known = spark.read.schema(pairs).parquet(found)
        frontier = known.filter(F.col("generations") == generation)
        if frontier.isEmpty():
            return known
        step = frontier.join(up, "ancestor").select("person", F.col("next").alias("ancestor")).distinct()
        fresh = step.join(known, ["person", "ancestor"], "left_anti")
        generation += 1
        fresh.write.parquet(f"{found}/generations={generation}")


def related_parents(edges: DataFrame) -> DataFrame:
    """``child``, ``ancestor``, ``edges``: children whose parents share an ancestor, with the nearest one.

    A person's distance to a parent is the fewest edges leading up, 0 for the parent itself. The two
    nearest of a child's distinct parents count, and ``edges`` is the sum of their distances; ties go
    to the first name by its bytes. Only parents of children with several parents are walked up from.
    Spark keeps the two nearest parents per task before it shuffles, so a child with very many parents is no hot spot.
    """
    e = distinct_edges(edges)
    several = e.groupBy("child").agg(F.count(F.lit(1)).alias("parents")).filter("parents > 1").select("child")
    pairs = _frozen(e.join(several, "child", "left_semi").select("child", F.col("parent").alias("person")))
    parents = pairs.select("person").distinct()
    above = ancestors(edges, of=parents).filter("person <> ancestor")
    reach = above.unionByName(parents.select("person", F.col("person").alias("ancestor"), F.lit(0).alias("generations")))
    nearest = Window.partitionBy("child", "ancestor").orderBy("generations")
    two = pairs.join(reach, "person").withColumn("place", F.row_number().over(nearest)).filter("place <= 2")
    shared = two.groupBy("child", "ancestor").agg(F.sum("generations").alias("edges"), F.max("place").alias("parents")).filter("parents = 2")
    best = shared.groupBy("child").agg(F.min(F.struct("edges", "ancestor")).alias("best"))
    return best.select("child", "best.ancestor", F.col("best.edges").cast("int").alias("edges"))


def generations(edges: DataFrame) -> DataFrame:
    """``person``, ``generation``: 1 for persons without parents, else one more than the highest
    among the parents; null for persons on a cycle and everyone below them.

    Each round settles the persons whose parents are all settled. An edge is dropped once its parent
    is settled, so a round reads only the edges above which something is still open, and there are as
    many rounds as generations. What never settles hangs below a cycle.
    """
    spark = edges.sparkSession
    open_edges = _frozen(distinct_edges(edges))
    found = scratch_path(spark, "generations")
    persons = StructType([StructField("person", StringType()), StructField("generation", IntegerType())])
    settled = open_edges.select(F.col("parent").alias("person")).distinct().join(open_edges.select(F.col("child").alias("person")), "person", "left_anti")
    generation = 1
    while True:
        settled.write.parquet(f"{found}/generation={generation}")
        newest = spark.read.schema(persons).parquet(found).filter(F.col("generation") == generation).select(F.col("person").alias("parent"))
        if newest.isEmpty():
            break
        rest = _frozen(open_edges.join(newest, "parent", "left_anti").select("child", "parent"))
        reached = open_edges.join(newest, "parent", "left_semi").select(F.col("child").alias("person")).distinct()
        settled = reached.join(rest.select(F.col("child").alias("person")), "person", "left_anti")
        open_edges = rest
        generation += 1
    below_cycles = open_edges.select(F.col("child").alias("person"), F.lit(None).cast("int").alias("generation")).distinct()
    return spark.read.schema(persons).parquet(found).unionByName(below_cycles)


def cycle_core(edges: DataFrame) -> DataFrame:
    """The edges that can lie on a cycle: repeatedly drops edges whose child has no incoming
    edge or whose parent has no outgoing edge. What is left holds every cycle and self-loop."""
    e = _frozen(distinct_edges(edges))
    size = e.count()
    while True:
        has_in = e.select(F.col("parent").alias("child")).distinct()
        has_out = e.select(F.col("child").alias("parent")).distinct()
        kept = _frozen(e.join(has_in, "child", "left_semi").join(has_out, "parent", "left_semi").select("child", "parent"))
        kept_size = kept.count()
        if kept_size == size:
            return kept
        e, size = kept, kept_size


def self_ancestors(edges: DataFrame) -> DataFrame:
    """``person``, ``cycle``: persons who are their own ancestor, with the shortest cycle length.

    A shortest cycle stays inside its strongly connected component, and every such component
    survives ``cycle_core``, so the walk only runs over the (small) core of the graph.
    """
    core = cycle_core(edges)
    anc = ancestors(core)
    return anc.filter(F.col("person") == F.col("ancestor")).select("person", F.col("generations").alias("cycle"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``root``: every node of an undirected graph with the smallest node of its component.

    Alternates the large-star and small-star steps of Kiveris et al. (Connected Components in
    MapReduce and Beyond, SoCC 2014) until nothing changes: each node links its larger, then its
    smaller neighbours to the smallest node it sees. Long chains shrink by a large factor in every
    round. Smallest neighbours are found by aggregation, so no task holds a node's neighbour list.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v"))
    nodes = ends.select("u").unionByName(ends.select(F.col("v").alias("u"))).distinct()

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        # Edges point from the larger node u to the smaller node v.
        down = edges if not larger else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = down.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        near = down.join(low, "u")
        moved = near.filter("v > u" if larger else "v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        if not larger:
            moved = moved.unionByName(low.select("u", F.col("low").alias("v")))
        return moved.filter("u <> v").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = _frozen(ends.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = mark(edges)
    while before[0]:
        edges = _frozen(star(star(edges, larger=True), larger=False))
        after = mark(edges)
        if after == before:
            break
        before = after
    return nodes.join(edges, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("root"))


def components(edges: DataFrame) -> DataFrame:
    """``person``, ``family``: connected components ignoring direction, labelled by their
    smallest name (strings compare by unsigned UTF-8 bytes)."""
    return connected_components(distinct_edges(edges), "child", "parent").select(
        F.col("node").alias("person"), F.col("root").alias("family")
    )


def sibling_counts(edges: DataFrame) -> DataFrame:
    """``child``, ``siblings``: distinct persons other than the child sharing a parent with it.

    With P(c) the parents of c and C(p) the children of p, siblings(c) = |U_{p in P(c)} C(p)| - 1
    (c is in each of its parents' child sets). No sibling pairs are ever produced, because a hot
    parent would make them quadratic:

    * Children with the same parent set share the union, so unions are computed once per
      distinct parent set ("signature").
    * For signatures of at most ``SUBSET_PARENTS`` parents, the union size follows from
      inclusion-exclusion, sum over non-empty S of (-1)^(|S|+1) * cnt(S), where cnt(S) counts
      children whose parent set contains S; cnt is built by enumerating subsets of each small
      signature.
    * Children with more parents (rare) are handled exactly by joins: their contribution to the
      unions of small signatures, and their own unions, are found through shared parents. One
      child stands for all that have the same parents. Such sets are told apart by their size and
      two 64-bit hashes, so no task holds a child's parent list.
    """
    e = _frozen(distinct_edges(edges))
    deg = e.groupBy("child").agg(F.count(F.lit(1)).alias("deg"))
    e_deg = e.join(deg, "child")
    small_e = e_deg.filter(F.col("deg") <= SUBSET_PARENTS)
    big_e = e_deg.filter(F.col("deg") > SUBSET_PARENTS).select("child", "parent")

    child_sig = small_e.groupBy("child").agg(F.array_sort(F.collect_list("parent")).alias("sig"))
    child_sig = _frozen(child_sig)
    sigs = child_sig.groupBy("sig").agg(F.count(F.lit(1)).alias("mult"))

    def subsets(df: DataFrame) -> DataFrame:
        mask = F.explode(F.expr("sequence(1, (1 << size(sig)) - 1)")).alias("mask")
        with_mask = df.select("*", mask)
        subset = F.expr("filter(sig, (x, i) -> ((mask >> i) & 1) = 1)")
        return with_mask.withColumn("subset", subset).withColumn(
            "sign", F.when(F.bit_count("mask") % 2 == 1, F.lit(1)).otherwise(F.lit(-1))
        )

    cnt = subsets(sigs).groupBy("subset").agg(F.sum("mult").alias("cnt"))
    ie = (
        subsets(sigs.select("sig"))
        .join(cnt, "subset")
        .groupBy("sig")
        .agg(F.sum(F.col("sign") * F.col("cnt")).alias("union_small"))
    )

    # Members of each unit (a small signature or a big parent set) by parent, for exact joins.
    sig_members = sigs.select("sig", "mult", F.explode("sig").alias("parent"))
    hashes = F.sum(F.xxhash64("parent").cast("decimal(38,0)")).alias("sum"), F.bit_xor(F.xxhash64("parent", F.lit(1))).alias("xor")
    big_sets = big_e.groupBy("child").agg(F.struct(F.count(F.lit(1)).alias("size"), *hashes).alias("parents"))
    stand_ins = _frozen(big_sets.groupBy("parents").agg(F.min("child").alias("big"), F.count(F.lit(1)).alias("mult")))
    big_members = big_e.withColumnRenamed("child", "big").join(stand_ins.select("big", "mult"), "big")

    # Big parent sets sharing a parent with a small signature join its union.
    big_into_small = (
        sig_members.select("sig", "parent").join(big_members, "parent").select("sig", "big", "mult").distinct().groupBy("sig").agg(F.sum("mult").alias("union_big"))
    )
    small_unions = ie.join(big_into_small, "sig", "left").select(
        "sig", (F.col("union_small") + F.coalesce(F.col("union_big"), F.lit(0))).alias("union")
    )
    small_out = child_sig.join(small_unions, "sig").select("child", (F.col("union") - 1).alias("siblings"))

    # Unions of big parent sets: small signatures and other big sets reached through parents.
    via_small = big_members.select("big", "parent").join(sig_members, "parent").select("big", "sig", "mult").distinct().groupBy("big").agg(F.sum("mult").alias("u1"))
    via_big = (
        big_members.select("big", "parent")
        .join(big_members.withColumnRenamed("big", "other"), "parent")
        .select("big", "other", "mult")
        .distinct()
        .groupBy("big")
        .agg(F.sum("mult").alias("u2"))
    )
    big_unions = via_big.join(via_small, "big", "left").select("big", (F.coalesce(F.col("u1"), F.lit(0)) + F.col("u2")).alias("union"))
    big_out = big_sets.join(stand_ins, "parents").join(big_unions, "big").select("child", (F.col("union") - 1).alias("siblings"))
    return small_out.unionByName(big_out).select("child", F.col("siblings").cast("long"))
