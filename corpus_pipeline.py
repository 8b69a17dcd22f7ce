"""Prepares a training corpus: filters, deduplicates, mixes and encodes documents.

Each stage takes all that the stage before it kept and returns the columns of ``documents``; the
last returns token ids. ``run`` writes every stage's result below the session's checkpoint folder
and reads it again, so a lost executor repeats at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm import byte_bpe, jaccard_join, quality_votes, source_mix, suffix_dedup
from lineworks.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    judged = quality_votes.judge(docs, carry=tuple(c for c in docs.columns if c != "doc_id"))
    return judged.filter("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so repeated rows, rows without a doc_id and different
    texts under one doc_id are each judged by their text. A row without a doc_id comes last in its group.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = jaccard_join.near_duplicates(rows, id_col="_row", width=5, percent=80).select("_row", "component_id").distinct()
    members = rows.select("_row", "doc_id").distinct().join(groups, "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first._row")
    return rows.dropDuplicates(["_row"]).join(kept, "_row").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes passages of over 50 words that occur more than once out of the texts."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = suffix_dedup.remove_repeats(docs, words=51, whole_characters=True, carry=others)
    text = F.col("kept").cast("string")
    return cut.select("doc_id", text.alias("text"), *[F.col("carried")[c].alias(c) for c in others], F.length(text).cast("long").alias("n_chars")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chooses documents so that languages and sources have their weights; some come in several epochs."""
    mixed = source_mix.mix_sources(docs, source_mix.tree_levels(), {"lang": source_mix.LANGUAGE_WEIGHTS})
    return mixed.select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    return byte_bpe.encode(docs, ranks).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
