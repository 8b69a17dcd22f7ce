"""Quality filtering by weak supervision: rules vote, their reliability is estimated, posteriors decide.

Each rule looks at a few text statistics and votes that a document is junk or clean, or abstains.
Documents are counted by voting pattern, and expectation-maximisation over these counts estimates
how often each rule's votes are right. A document is kept when its
posterior probability of being clean is high enough, so one weak complaint does not reject it.

All per-document work is built-in Spark expressions without a shuffle. The driver only sees
pattern counts, at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.expressions import ascii_words, count_characters, let, neighbours
from lineworks.session import scratch_path

WINDOW = 8
SYMBOLS = "#*$%&|<>"  # valid inside a regular expression class
JUNK, ABSTAIN, CLEAN = -1, 0, 1
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_POSTERIOR = 0.5

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """How many words lie in an 8-word window that occurs twice or more in the same text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            ordered,
            lambda s: F.aggregate(
                F.array_sort(
                    F.transform(
                        F.filter(
                            s,
                            lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)),
                        ),
                        lambda x: x["i"],
                    )
                ),
                F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda a, i: F.struct((a["n"] + WINDOW - F.greatest(F.lit(0), a["end"] - i)).alias("n"), (i + WINDOW).alias("end")),
                lambda a: a["n"],
            ),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    one = lambda span: lambda values: neighbours(values, span, lambda a, b: F.xxhash64(a, b))
    return let(hashes, lambda h: let(one(1)(h), lambda h2: let(one(2)(h2), lambda h4: let(
        one(4)(h4), lambda h8: F.when(F.size(F.array_distinct(h8)) < F.size(h8), covered(h8)).otherwise(F.lit(0))
    ))))


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules look at; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return let(ascii_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, "[ \\t-\\r]+", "")).cast("long").alias("word_chars"),
        count_characters(text, SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        count_characters(text, "A-Z").alias("n_upper"),
        count_characters(text, "!?").alias("n_shouts"),
        F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).cast("long").alias("n_stutters"),
    ))


def rules(s: Column) -> dict[str, Column]:
    """Each rule's vote on a struct of text statistics. A null vote is an abstention."""

    def complain(share: Column, above: float) -> Column:
        return F.when(share > above, JUNK)

    words, chars, lines = (F.greatest(s[c], F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))
    symbols, shouts, upper = s["n_symbols"] / words, s["n_shouts"] / words, s["n_upper"] / chars
    repeats, copies, stutters = s["n_repeat_words"] / words, s["n_dup_lines"] / lines, s["n_stutters"] / words
    length = s["word_chars"] / words
    plain = (symbols < 0.15) & (shouts < 0.3) & (stutters < 0.2)
    return {
        "symbols": complain(symbols, 0.2),
        "shouting": complain(shouts, 0.4),
        "capitals": complain(upper, 0.5),
        "repeated_words": complain(repeats, 0.2),
        "repeated_lines": complain(copies, 0.5),
        "stuttering": complain(stutters, 0.3),
        "word_length": F.when((length < 2) | (length > 20), JUNK),
        "prose_marks": F.when(plain & (upper < 0.4), CLEAN),
        "fresh_text": F.when(plain & (repeats < 0.3) & (copies < 0.6), CLEAN),
    }


def estimate(patterns: Mapping[tuple[int, ...], int], rounds: int = 50) -> list[float]:
    """For each rule, the log odds that its vote is right.

    Expectation-maximisation over counts of voting patterns. Before any vote junk and clean are
    equally likely, an abstention says nothing, and a vote is right as often as the documents on
    which the rule speaks are estimated to be what it says. Every rule starts at 90 %, which also
    counts as a hundredth of the documents, so a rule that hardly ever speaks stays near it.
    No rule is taken to be worse than chance.
    """
    total = sum(patterns.values())
    if not total:
        return []
    n_rules, start, weight = len(next(iter(patterns))), 0.9, total / 100 + 1
    odds = [math.log(start / (1 - start))] * n_rules
    for _ in range(rounds):
        clean = {p: 1 / (1 + math.exp(-sum(o * v for o, v in zip(odds, p)))) for p in patterns}
        for j in range(n_rules):
            spoken = sum(n for p, n in patterns.items() if p[j])
            right = sum(n * (clean[p] if p[j] == CLEAN else 1 - clean[p]) for p, n in patterns.items() if p[j])
            accuracy = max(0.5, (right + weight * start) / (spoken + weight))
            odds[j] = math.log(accuracy / (1 - accuracy))
    return odds


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row: the identifier, the text statistics, ``base_failed``, ``posterior``
    (probability that the text is clean) and ``kept``. Columns named in ``carry`` come along.

    A text with fewer than 20 words, or with over 30 % of its words in repeated 8-word windows,
    fails outright; null and empty texts therefore fail. Equal texts get equal results.
    The statistics are written once to the session's shared folder and read twice.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "quality-votes")
    statistics = docs.select(F.col(id_col).alias("_id"), *[F.col(c).alias(f"_carry_{c}") for c in carry], text_statistics(F.col(text_col)).alias("s"))
    statistics.write.parquet(path)
    votes = [F.coalesce(vote, F.lit(ABSTAIN)) for vote in rules(F.col("s")).values()]
    voted = spark.read.parquet(path).withColumn("votes", F.array(*votes))
    patterns = {tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()}
    odds = F.lit(0.0)
    for j, weight in enumerate(estimate(patterns)):
        odds = odds + F.get("votes", F.lit(j)) * weight
    failed = (F.col("s.n_words") < MIN_WORDS) | (100 * F.col("s.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("s.n_words"))
    posterior = 1 / (1 + F.exp(-odds))
    return voted.select(
        F.col("_id").alias(id_col), *[F.col(f"_carry_{c}").alias(c) for c in carry if c != id_col],
        *[F.col(f"s.{c}").alias(c) for c in BASE if c not in carry],
        failed.alias("base_failed"), posterior.alias("posterior"), (~failed & (posterior >= MIN_POSTERIOR)).alias("kept"),
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics and the verdict for every document of the folder ``base``."""
    scored = judge(spark.read.parquet(f"{base}/documents.parquet"))
    return scored.select("doc_id", *BASE, "base_failed", "kept", "posterior")
