"""Mixes sources to target weights with a budget that runs down a tree of domain, language and source.

A node's budget is split among its children by weight. A child that cannot use its part, because
all of its text has been repeated as often as allowed, leaves the rest to its siblings; only when a
whole subtree is used up does anything go back to the level above. Each leaf then takes its texts in
seeded random order, epoch after epoch, until its budget is spent.

The tree is handled with grouped sums and windows over one row per node. Documents are never sorted:
for each leaf the end of its last epoch is a threshold on a hash, found from a histogram.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.session import scratch_path

BYTES_PER_TOKEN = 4
MAX_EPOCHS = 4
NO_NAME = "(none)"
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def estimated_tokens(text: Column) -> Column:
    """About how many tokens a text has (null: none)."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN).cast("long")


def split_budget(children: DataFrame, parent: Sequence[str], name: str) -> DataFrame:
    """Adds ``budget``: ``parent_budget`` split by ``weight``, no child over its ``capacity``.

    Children are filled in the order of capacity by weight. The first that has room for its part of
    what is left sets the rate for itself and all later ones.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.expr("if(weight > 0, capacity / weight, double('inf'))"), name)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = children.withColumn("rate", F.when(weight_left > 0, F.greatest(left, F.lit(0)) / weight_left).otherwise(0.0))
    rated = rated.withColumn("full", F.col("rate") * F.col("weight") >= F.col("capacity") * (1 - 1e-9))
    common = F.coalesce(F.max(F.when(~F.col("full"), F.col("rate"))).over(siblings), F.lit(0.0))
    return rated.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(common * F.col("weight"))).drop("rate", "full", "parent_budget")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    budget: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """The chosen documents with all their columns, a struct ``mix`` (level values and ``tokens``)
    and ``epoch`` from 1; a document chosen in several epochs has a row for each.

    ``levels`` names the tree's levels from the root down and how a document's value is found;
    nulls count as a value of their own. ``weights`` gives the weights of a level's values, 1 where
    it says nothing. ``budget`` is in tokens, by default as many as the documents have. No leaf gets
    more than its budget. Repeated rows are chosen together. Input columns ``mix`` and ``epoch`` are
    replaced.
    """
    names = list(levels)
    leaf = F.struct(*[F.coalesce(c.cast("string"), F.lit(NO_NAME)).alias(n) for n, c in levels.items()], estimated_tokens(F.col(text_col)).alias("tokens"))
    docs = docs.drop("epoch").withColumn("mix", leaf)
    narrow = docs.select(F.xxhash64(F.lit(seed), F.col(id_col)).alias("h"), "mix.*")
    leaves = _stored(narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mix-leaves").withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    tree = None
    for depth, name in enumerate(names, 1):
        children = leaves.groupBy(*names[:depth]).agg(F.sum("capacity").alias("capacity"))
        weight = F.lit(1.0)
        for value, w in weights.get(name, {}).items():
            weight = F.when(F.col(name) == value, float(w)).otherwise(weight)
        children = children.withColumn("weight", weight)
        above = children.withColumn("parent_budget", F.lit(float(budget))) if tree is None else children.join(tree.select(*names[: depth - 1], F.col("budget").alias("parent_budget")), names[: depth - 1])
        tree = split_budget(above, names[: depth - 1], name)
    plan = leaves.join(tree.select(*names, "budget"), names).filter("tokens > 0")
    plan = plan.select(*names, F.expr("floor(budget / tokens + 1e-9)").cast("int").alias("whole"), "tokens", "budget")
    plan = _stored(plan.select(*names, "whole", F.expr("cast(floor(greatest(budget - whole * tokens, 0) + 1e-6) as bigint)").alias("rest")), "mix-budgets")

    # The last epoch is cut where its running token count passes the rest of the budget: first the
    # slice of hash values that holds the cut, then the exact value inside that slice.
    turn = F.xxhash64("h", "whole").alias("turn")
    last = narrow.join(plan.filter("rest > 0"), names).select(*names, "tokens", "rest", turn)
    by_leaf = Window.partitionBy(*names)
    slices = last.groupBy(*names, "rest", F.shiftright("turn", 52).alias("slice")).agg(F.sum("tokens").alias("tokens"))
    slices = slices.withColumn("upto", F.sum("tokens").over(by_leaf.orderBy("slice"))).filter("upto > rest")
    cut_slice = _stored(slices.groupBy(*names).agg(F.min("slice").alias("slice"), F.min_by(F.col("upto") - F.col("tokens"), "slice").alias("before")), "mix-slices")
    inside = last.join(cut_slice, names).filter(F.shiftright("turn", 52) == F.col("slice")).groupBy(*names, "rest", "before", "turn").agg(F.sum("tokens").alias("tokens"))
    inside = inside.withColumn("upto", F.col("before") + F.sum("tokens").over(by_leaf.orderBy("turn"))).filter("upto <= rest")
    cuts = cut_slice.select(*names, "slice").join(inside.groupBy(*names).agg(F.max("turn").alias("cut")), names, "left")
    plan = _stored(plan.join(cuts, names, "left").select(F.struct(*names).alias("leaf"), "whole", "slice", "cut"), "mix-plan")

    # Everything that comes with the plan lies in one struct, so it cannot clash with a column of the documents.
    own = docs.columns
    docs = docs.select(F.struct(*own).alias("doc"), F.struct(*[F.col(f"mix.{n}").alias(n) for n in names]).alias("leaf"))
    turn = F.xxhash64(F.xxhash64(F.lit(seed), F.col(f"doc.{id_col}")), F.col("whole"))
    extra = (F.shiftright(turn, 52) < F.col("slice")) | F.coalesce(turn <= F.col("cut"), F.lit(False))
    epochs = F.col("whole") + F.when(extra, 1).otherwise(0)
    chosen = docs.join(plan, "leaf").select("doc", epochs.alias("epochs")).filter("epochs > 0")
    return chosen.select("doc", F.explode(F.sequence(F.lit(1), "epochs")).alias("epoch")).select("doc.*", "epoch")


def tree_levels() -> dict[str, Column]:
    """Domain, language and source of a document; a source's domain is its name without the number behind it."""
    return {"domain": F.regexp_replace("source", "[0-9]+$", ""), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents of ``base`` mixed to the language weights, sources of a language alike: one row per document and epoch."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang", "source")
    return mix_sources(docs, tree_levels(), {"lang": LANGUAGE_WEIGHTS}).select("doc_id", "mix.domain", "mix.lang", "mix.source", "mix.tokens", "epoch")
