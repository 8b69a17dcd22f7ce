"""Score jobs: validated loads and per-name integer averages of hand-written 'name score' lines.

An empty line is skipped. Other lines are split into words; a line is valid when it has at
least two and the second is a valid 32-bit integer. Sums are 64-bit and averages are the
total divided by the count, truncated toward zero, from whole sums and counts (never from
averages of averages), so the result does not depend on how lines are spread over files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.operators.aggregate import int_avg_by_key, merge_avg_partials
from lineworks.operators.parse import parse_scores, score_rejects as reject_scores
from lineworks.operators.ranking import rank_distinct
from lineworks.sources.sinks import tsv_sink, write_table
from lineworks.sources.tables import raw_lines, unique_lines
from lineworks.plans import sql_views as views

SCORES = "score_lines"


def load_scores(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``name``, ``score`` for every valid line."""
    return unique_lines(parse_scores(raw_lines(spark, base, SCORES), "line", ["file_id", "offset"]))


def score_rejects(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``line`` for every non-empty line that is not a valid score."""
    return unique_lines(reject_scores(raw_lines(spark, base, SCORES), "line"))


def run_load_scores(spark: SparkSession, base: str, table: str, quarantine: str) -> None:
    write_table(load_scores(spark, base), table)
    write_table(score_rejects(spark, base), quarantine)


def score_average(spark: SparkSession, base: str) -> DataFrame:
    """``name``, ``average``: integer average of each name's valid scores."""
    return int_avg_by_key(load_scores(spark, base), ["name"], "score")


def run_score_average(spark: SparkSession, base: str, out: str, quarantine: str) -> DataFrame:
    """Writes 'name TAB average' lines ordered by name bytes, and quarantines invalid lines."""
    result = score_average(spark, base)
    write_table(score_rejects(spark, base), quarantine)
    tsv_sink(result.orderBy("name"), out, ["name", "average"])
    return result


def score_summary(spark: SparkSession, base: str) -> DataFrame:
    """``name``, ``scores``, ``total``, ``minimum``, ``maximum``, ``average`` per name."""
    return load_scores(spark, base).groupBy("name").agg(
        F.count(F.lit(1)).alias("scores"),
        F.sum(F.col("score").cast("long")).alias("total"),
        F.min("score").alias("minimum"),
        F.max("score").alias("maximum"),
        F.expr("sum(cast(score as bigint)) div count(score)").alias("average"),
    )


def score_average_ranked(spark: SparkSession, base: str) -> DataFrame:
    """``rank`` (1..M), ``name``, ``average``: best average first, ties by the name's bytes."""
    avg = score_average(spark, base)
    ranked = rank_distinct(avg, [F.negative(F.col("average")), F.col("name")])
    return ranked.select("rank", "name", "average")


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    """``band`` (10 * floor(score / 10)), ``n``: valid lines per band of ten points."""
    band = (F.col("score").cast("long") - F.pmod(F.col("score").cast("long"), F.lit(10))).alias("band")
    return load_scores(spark, base).groupBy(band).agg(F.count(F.lit(1)).alias("n"))


def score_partials(spark: SparkSession, base: str) -> DataFrame:
    """Per-file partial aggregates: ``file_id``, ``name``, ``total``, ``scores``."""
    return load_scores(spark, base).groupBy("file_id", "name").agg(
        F.sum(F.col("score").cast("long")).alias("total"), F.count(F.lit(1)).alias("scores")
    )


def merged_score_partials(spark: SparkSession, base: str) -> DataFrame:
    """``name``, ``average`` merged from per-file partial sums and counts."""
    return merge_avg_partials(score_partials(spark, base), ["name"], "total", "scores")


def score_median(spark: SparkSession, base: str) -> DataFrame:
    """``name``, ``median``: each name's valid score at rank ceil(n / 2) in ascending order.

    Lines are first counted per (name, score), a map-side-combined aggregate, so a name that
    holds a large share of all lines reaches the window as one row per distinct score, never
    as all of its lines.
    """
    ranked = _score_ranks(load_scores(spark, base))
    target = F.greatest(F.lit(1), F.ceil(F.col("n") / 2))
    return ranked.filter((F.col("below") < target) & (target <= F.col("upto"))).select("name", F.col("score").alias("median"))


def _score_ranks(scores: DataFrame) -> DataFrame:
    """``name``, ``score``, ``below``, ``upto``, ``n``: which ranks each distinct score takes among its name's ``n`` scores."""
    counts = scores.groupBy("name", "score").agg(F.count(F.lit(1)).alias("k"))
    upto = F.sum("k").over(Window.partitionBy("name").orderBy("score").rowsBetween(Window.unboundedPreceding, 0))
    return counts.select("name", "score", (upto - F.col("k")).alias("below"), upto.alias("upto"), F.sum("k").over(Window.partitionBy("name")).alias("n"))


def score_outliers(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``name``, ``score``, ``q1``, ``q3``: valid lines whose score lies more
    than 1.5 times the middle half's width outside that half.

    Quartiles are taken at ranks ceil(n / 4) and ceil(3n / 4) of (name, score) counts. Only the
    distinct outlying scores are joined back to the lines, so a hot name is never gathered.
    """
    lines = load_scores(spark, base)
    ranked = _score_ranks(lines)
    at = lambda quarters: F.max(F.when((F.col("below") < F.ceil(F.col("n") * quarters / 4)) & (F.ceil(F.col("n") * quarters / 4) <= F.col("upto")), F.col("score"))).over(Window.partitionBy("name"))
    quartiles = ranked.select("name", "score", at(1).alias("q1"), at(3).alias("q3"))
    # Twice the distance to the half, compared with three times its width, stays in whole numbers.
    score, q1, q3 = (F.col(c).cast("long") for c in ("score", "q1", "q3"))
    outside = quartiles.filter((2 * (q1 - score) > 3 * (q3 - q1)) | (2 * (score - q3) > 3 * (q3 - q1)))
    return lines.join(outside, ["name", "score"]).select("file_id", "offset", "name", "score", "q1", "q3")


def similar_pairs(names: DataFrame) -> DataFrame:
    """``name``, ``other``, ``lines``, ``other_lines``: pairs of distinct names that differ by one code point.

    Two names of equal length differ in one place when they agree once that place is left out; a name
    is one shorter than another when it equals the other without one character. Both are equality
    joins on hashes of the shortened names, so only names that are close ever meet.
    """
    places = F.expr("sequence(1, char_length(name))")
    left_out = lambda *also: F.transform(places, lambda i: F.xxhash64(*[c(i) for c in also], F.concat(F.expr("name").substr(F.lit(1), i - 1), F.expr("name").substr(i + 1, F.char_length("name")))))
    names = names.filter("name <> ''").select("name", "lines")
    other = names.select(F.col("name").alias("other"), F.col("lines").alias("other_lines"))
    gaps = names.select("name", "lines", F.explode(left_out(lambda i: i)).alias("key"))
    replaced = gaps.join(gaps.select("key", F.col("name").alias("other"), F.col("lines").alias("other_lines")), "key").filter("name < other")
    shortened = names.select("name", "lines", F.explode(F.array_distinct(left_out())).alias("key"))
    removed = shortened.join(other.withColumn("key", F.xxhash64("other")), "key")
    pairs = replaced.unionByName(removed).filter(F.levenshtein("name", "other", 1) == 1)
    first, second = F.struct("name", "lines"), F.struct(F.col("other").alias("name"), F.col("other_lines").alias("lines"))
    ordered = pairs.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    return ordered.select("a.name", F.col("b.name").alias("other"), "a.lines", F.col("b.lines").alias("other_lines"))


def similar_names(spark: SparkSession, base: str) -> DataFrame:
    """Names that may be misspellings of each other, with the number of valid lines of each (see ``similar_pairs``)."""
    return similar_pairs(load_scores(spark, base).groupBy("name").agg(F.count(F.lit(1)).alias("lines")))


def approx_score_name_count(spark: SparkSession, base: str, lg_k: int = 16) -> DataFrame:
    """``names``: HyperLogLog estimate (2^lg_k registers, standard error 1.04 / 2^(lg_k/2), 0.4% by default) of the distinct names with a valid score."""
    valid = parse_scores(raw_lines(spark, base, SCORES), "line")
    return valid.agg(F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k)).cast("double").alias("names"))


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

LOAD_SCORES_SQL = f"SELECT file_id, \"offset\", name, score FROM ({views.VALID_SCORES})"

SCORE_REJECTS_SQL = f"SELECT file_id, \"offset\", line FROM ({views.SCORES}) WHERE line <> '' AND score IS NULL"

SCORE_AVERAGE_SQL = f"SELECT name, (sum(score)::BIGINT // count(*))::BIGINT AS average FROM ({views.VALID_SCORES}) GROUP BY name"

SCORE_SUMMARY_SQL = (
    f"SELECT name, count(*)::BIGINT AS scores, sum(score)::BIGINT AS total, min(score) AS minimum, max(score) AS maximum, "
    f"(sum(score)::BIGINT // count(*))::BIGINT AS average FROM ({views.VALID_SCORES}) GROUP BY name"
)

SCORE_AVERAGE_RANKED_SQL = f"SELECT row_number() OVER (ORDER BY average DESC, name)::BIGINT AS rank, name, average FROM ({SCORE_AVERAGE_SQL})"

SCORE_MEDIAN_SQL = (
    f"SELECT name, score AS median FROM (SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score) AS r, "
    f"count(*) OVER (PARTITION BY name) AS n FROM ({views.VALID_SCORES})) WHERE r = greatest(1, ceil(n / 2))"
)

SCORE_HISTOGRAM_SQL = f"SELECT (10 * floor(score / 10))::BIGINT AS band, count(*)::BIGINT AS n FROM ({views.VALID_SCORES}) GROUP BY 1"

SCORE_OUTLIERS_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY score) AS i, count(*) OVER (PARTITION BY name) AS n "
    f"FROM ({views.VALID_SCORES})), q AS (SELECT name, max(score) FILTER (WHERE i = (n + 3) // 4) AS q1, max(score) FILTER (WHERE i = (3 * n + 3) // 4) AS q3 FROM r GROUP BY name) "
    "SELECT file_id, \"offset\", name, score, q1, q3 FROM r JOIN q USING (name) "
    "WHERE score < q1 - 1.5 * (q3::BIGINT - q1) OR score > q3 + 1.5 * (q3::BIGINT - q1)"
)

SIMILAR_NAMES_SQL = (
    f"WITH n AS (SELECT name, count(*)::BIGINT AS lines FROM ({views.VALID_SCORES}) GROUP BY name), "
    "g AS (SELECT *, substr(name, 1, i - 1) AS head, substr(name, i + 1) AS tail FROM (SELECT *, unnest(range(1, length(name) + 1)) AS i FROM n)), "
    "p AS (SELECT a.name AS x, b.name AS y FROM g a JOIN g b ON a.i = b.i AND a.head = b.head AND a.tail = b.tail AND a.name < b.name "
    "UNION SELECT least(n.name, g.name), greatest(n.name, g.name) FROM n JOIN g ON n.name = g.head || g.tail) "
    "SELECT x AS name, y AS other, a.lines, b.lines AS other_lines FROM p JOIN n a ON a.name = x JOIN n b ON b.name = y"
)
