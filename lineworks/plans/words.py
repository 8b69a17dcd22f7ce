"""Word jobs over the prose files: counts, per-file counts, heavy hitters and vocabulary stats.

A word is a maximal run of characters other than space, tab, LF, CR and form feed (see
``lineworks.functions.text``); words are equal only when their bytes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.functions.text import code_points, words
from lineworks.operators.aggregate import sum_by_key, word_count as count_words
from lineworks.operators.parse import tokenize, tokenize_with_position
from lineworks.session import scratch_path
from lineworks.sources.sinks import tsv_sink, write_table
from lineworks.sources.tables import file_order, lines, raw_lines
from lineworks.plans import sql_views as views

PROSE = "prose_lines"

# Heavy hitters: words holding at least this share of all words must be reported ...
HEAVY_SHARE = 0.002
# ... and words below this share must not be.
LIGHT_SHARE = 0.001
# Frequent-items sketch size: its count error stays under 3.5 / size of all words, far below
# 5% of the lightest word that may be reported.
SKETCH_ITEMS = 200_000
# Folders of the word index.
INDEX_BUCKETS = 64
INDEX_SCHEMA = "word string, file_id long, offsets array<long>, bucket int"


def prose(spark: SparkSession, base: str) -> DataFrame:
    return lines(spark, base, PROSE)


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """``word``, ``n``: occurrences of every word over all prose lines."""
    return count_words(prose(spark, base))


def run_word_count(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Writes word counts as 'word TAB n' lines ordered by the word's UTF-8 bytes."""
    counts = word_count(spark, base)
    tsv_sink(counts.orderBy("word"), out, ["word", "n"])
    return counts


def export_tsv_to(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Writes word counts as tab-separated text into a new folder and reads the lines back."""
    tsv_sink(word_count(spark, base), out, ["word", "n"])
    return spark.read.text(out).withColumnRenamed("value", "line")


def export_tsv(spark: SparkSession, base: str) -> DataFrame:
    """``export_tsv_to`` into a fresh folder under the session's checkpoint folder."""
    return export_tsv_to(spark, base, scratch_path(spark, "export-tsv"))


def word_count_per_file(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``word``, ``n``: occurrences of each word in each prose file."""
    return tokenize(prose(spark, base), "line", ["file_id"]).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n"))


def merged_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Totals per word merged from per-file partial counts, as combiner output is merged."""
    return sum_by_key(word_count_per_file(spark, base), ["word"], "n")


def word_file_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``word``, ``files`` (prose files containing it), ``n`` (total occurrences)."""
    return word_count_per_file(spark, base).groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("n")
    )


def word_count_by_day(spark: SparkSession, base: str) -> DataFrame:
    """``day`` (UTC date a file was first listed), ``word``, ``n``: word counts per landing day.

    Words are counted per file first, so the join with the listing (one row per file) carries
    counts instead of lines.
    """
    days = file_order(spark, base, "prose").select("file_id", F.to_date("first_listed").alias("day"))
    return sum_by_key(word_count_per_file(spark, base).join(days, "file_id"), ["day", "word"], "n")


def word_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """``length`` (code points), ``words`` (occurrences), ``distinct_words`` per word length."""
    counts = word_count(spark, base)
    return counts.groupBy(code_points("word").alias("length")).agg(
        F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank`` (1..k), ``word``, ``n``; ties broken by word bytes.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k followed by one merge of k rows per
    task, so the full vocabulary is never sorted.
    """
    top = word_count(spark, base).orderBy(F.desc("n"), F.asc("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word")))
    return top.select(rank.cast("int").alias("rank"), "word", "n")


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per word occurrence: ``file_id``, ``offset``, ``position`` (0-based), ``word``."""
    out = tokenize_with_position(prose(spark, base), "line", ["file_id", "offset"])
    return out.select("file_id", "offset", F.col("position").cast("int"), "word")


def vocabulary_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: ``lines``, ``empty_lines``, ``blank_lines`` (no word, not empty), ``words``, ``distinct_words``.

    One pass: each line explodes to its words (or one null row when it has none), so line
    statistics are taken from each line's first row and word statistics from the words.
    """
    df = prose(spark, base).select("line", F.posexplode_outer(words("line")).alias("pos", "word"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return df.agg(
        F.count(F.when(first, 1)).alias("lines"),
        F.count(F.when(first & (F.col("line") == ""), 1)).alias("empty_lines"),
        F.count(F.when(F.col("pos").isNull() & (F.col("line") != ""), 1)).alias("blank_lines"),
        F.count("word").alias("words"),
        F.count_distinct("word").alias("distinct_words"),
    )


def approx_distinct_words(spark: SparkSession, base: str, lg_k: int = 16) -> DataFrame:
    """``distinct_words``: HyperLogLog estimate (2^lg_k registers, standard error 1.04 / 2^(lg_k/2), 0.4% by default) of the number of distinct words.

    Each task keeps one sketch (a few tens of KB) and only sketches are shuffled. Copies of a
    line add no new words, so the raw lines are read without deduplication.
    """
    toks = tokenize(raw_lines(spark, base, PROSE))
    return toks.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("double").alias("distinct_words"))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter words with approximate counts, from one frequent-items sketch per task.

    The total W is counted exactly in the same pass; a word is reported when its estimate is
    at least the midpoint of the two shares, which its estimate error cannot cross.
    """
    toks = prose(spark, base).select(F.explode(words("line")).alias("word"))
    max_reported = int(1 / LIGHT_SHARE)
    agg = toks.agg(
        F.count(F.lit(1)).alias("w"),
        F.expr(f"approx_top_k(word, {max_reported}, {SKETCH_ITEMS})").alias("top"),
    )
    threshold = (HEAVY_SHARE + LIGHT_SHARE) / 2
    return (
        agg.select("w", F.explode("top").alias("t"))
        .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("n_estimate"), "w")
        .filter(F.col("n_estimate") >= F.col("w") * F.lit(threshold))
        .drop("w")
    )


def _index_bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_word_index(spark: SparkSession, base: str, path: str, buckets: int = INDEX_BUCKETS) -> None:
    """Writes an inverted index of the prose lines: ``word``, ``file_id`` and ``offsets`` of the lines that hold it.

    The index lies in ``buckets`` folders by a hash of the word. Inside them rows are sorted by word, so
    Parquet's statistics lead to the few row groups that can hold one. A bucket with a very common
    word is written by several tasks.
    """
    # A copy of a line has the same offset, so the set of offsets holds it once.
    placed = raw_lines(spark, base, PROSE).select("file_id", "offset", F.explode(F.array_distinct(words("line"))).alias("word"))
    index = placed.groupBy("word", "file_id").agg(F.array_sort(F.collect_set("offset")).alias("offsets"))
    dealt = index.withColumn("bucket", _index_bucket(F.col("word"), buckets)).repartitionByRange("bucket", "word", "file_id")
    write_table(dealt.sortWithinPartitions("bucket", "word", "file_id"), path, ["bucket"])


def find_word(spark: SparkSession, path: str, word: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """``file_id``, ``offsets`` of one word, from the one folder of the index that can hold it."""
    # The bucket is worked out here, so that Spark sees a constant and skips the other folders.
    bucket = spark.range(1).select(_index_bucket(F.lit(word), buckets)).first()[0]
    return spark.read.schema(INDEX_SCHEMA).parquet(path).filter((F.col("bucket") == bucket) & (F.col("word") == word)).select("file_id", "offsets")


def word_index(spark: SparkSession, base: str) -> DataFrame:
    """The whole index, written to a fresh folder under the session's checkpoint folder and read back."""
    path = scratch_path(spark, "word-index")
    write_word_index(spark, base, path)
    return spark.read.schema(INDEX_SCHEMA).parquet(path).select("word", "file_id", "offsets")


def file_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """``file_id``, ``rank``, ``word``, ``n``, ``files``, ``weight``: the ``k`` words that set each prose file apart.

    The weight is n * ln(N / files), rounded to six decimals, with N the number of files that have words.
    """
    counts = word_count_per_file(spark, base)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = counts.select("file_id").distinct().agg(F.count(F.lit(1)).alias("total"))
    weight = F.round(F.col("n") * F.log(F.col("total") / F.col("files")), 6)
    # The total is a single row.
    weighed = counts.join(spread, "word").join(F.broadcast(total)).select("file_id", "word", "n", "files", weight.alias("weight"))
    rank = F.row_number().over(Window.partitionBy("file_id").orderBy(F.desc("weight"), "word"))
    return weighed.select("file_id", rank.alias("rank"), "word", "n", "files", "weight").filter(F.col("rank") <= k)


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS n FROM (SELECT {views.WORDS} AS word FROM ({views.PROSE})) GROUP BY word"

WORD_COUNT_PER_FILE_SQL = f"SELECT file_id, word, count(*)::BIGINT AS n FROM (SELECT file_id, {views.WORDS} AS word FROM ({views.PROSE})) GROUP BY file_id, word"

WORD_FILE_FREQUENCY_SQL = f"SELECT word, count(DISTINCT file_id)::BIGINT AS files, count(*)::BIGINT AS n FROM (SELECT file_id, {views.WORDS} AS word FROM ({views.PROSE})) GROUP BY word"

WORD_LENGTH_HISTOGRAM_SQL = (
    f"SELECT length(word)::INTEGER AS length, sum(n)::BIGINT AS words, count(*)::BIGINT AS distinct_words FROM ({WORD_COUNT_SQL}) GROUP BY 1"
)

TOP_WORDS_SQL = f"SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank, word, n FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 100"

LINE_TOKENS_SQL = (
    f"SELECT file_id, \"offset\", (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS word "
    f"FROM (SELECT file_id, \"offset\", {views.TOKS} AS t FROM ({views.PROSE}))"
)

VOCABULARY_SUMMARY_SQL = (
    f"SELECT count(*)::BIGINT AS lines, count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines, "
    f"count(*) FILTER (WHERE line <> '' AND len({views.TOKS}) = 0)::BIGINT AS blank_lines, "
    f"sum(len({views.TOKS}))::BIGINT AS words, "
    f"(SELECT count(DISTINCT w) FROM (SELECT {views.WORDS} AS w FROM ({views.PROSE})))::BIGINT AS distinct_words FROM ({views.PROSE})"
)

EXPORT_TSV_SQL = f"SELECT word || chr(9) || n::VARCHAR AS line FROM ({WORD_COUNT_SQL})"

WORD_COUNT_BY_DAY_SQL = (
    "SELECT d.day, w.word, count(*)::BIGINT AS n FROM "
    f"(SELECT file_id, {views.WORDS} AS word FROM ({views.PROSE})) w JOIN "
    "(SELECT file_id, min(listed_at)::DATE AS day FROM landed_files WHERE dataset = 'prose' GROUP BY file_id) d USING (file_id) "
    "GROUP BY ALL"
)

WORD_INDEX_SQL = f"SELECT word, file_id, list_sort(list(DISTINCT \"offset\")) AS offsets FROM (SELECT file_id, \"offset\", {views.WORDS} AS word FROM ({views.PROSE})) GROUP BY ALL"

FILE_KEYWORDS_SQL = (
    f"WITH c AS ({WORD_COUNT_PER_FILE_SQL}), w AS (SELECT *, count(*) OVER (PARTITION BY word) AS files, (SELECT count(DISTINCT file_id) FROM c) AS total FROM c), "
    "s AS (SELECT file_id, word, n, files, round(n * ln(total / files), 6) AS weight FROM w) "
    "SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY weight DESC, word))::INTEGER AS rank, word, n, files, weight FROM s QUALIFY rank <= 10"
)
