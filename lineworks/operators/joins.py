"""Equi-joins: the two-hop self-join and the lookup join, with their outer and anti forms.

No join here gathers a side into memory or broadcasts a side of unknown size: Catalyst and
adaptive execution pick the physical join from measured stage sizes (a side is broadcast only
when its shuffle output is below the adaptive broadcast threshold), and adaptive skew handling
splits a partition that holds a hot key. Output per key is the product of both sides' rows,
which is what the result must contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def two_hop_join(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """One row per path of exactly two edges: ``grandchild``, ``grandparent``.

    Repeated edges and self-loops count like any edge; this is not a transitive closure.
    """
    a = edges.select(F.col(child).alias("grandchild"), F.col(parent).alias("_mid"))
    b = edges.select(F.col(child).alias("_mid"), F.col(parent).alias("grandparent"))
    return a.join(b, "_mid").select("grandchild", "grandparent")


def weighted_edges(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Distinct edges with multiplicity ``k``: how many kept lines give the same edge."""
    return edges.groupBy(F.col(child).alias("child"), F.col(parent).alias("parent")).agg(F.count(F.lit(1)).alias("k"))


def path_counts(pairs: DataFrame, edges_w: DataFrame, src: str, dst: str, paths: str, out_src: str, out_dst: str) -> DataFrame:
    """Extends weighted paths by one edge: (src -> dst, paths) x (dst -> parent, k) -> (src, parent, paths * k) summed."""
    step = pairs.join(edges_w.withColumnRenamed("child", dst), dst)
    return step.groupBy(F.col(src).alias(out_src), F.col("parent").alias(out_dst)).agg(
        F.sum(F.col(paths) * F.col("k")).cast("long").alias("paths")
    )


def lookup_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Many-to-many equi-join on a string key compared byte for byte ('01' differs from '1')."""
    return left.join(right, on, how)
