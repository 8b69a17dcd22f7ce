"""Jobs over the file listing: a clean listing, late arrivals, daily landing statistics and
checks of every file's lines against its listed size.

A file's byte length is the sum over its lines of (UTF-8 bytes + 1): every line, the last
included, ends with LF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.functions.text import code_points, int_or_null, utf8_bytes, words
from lineworks.sources.sinks import append_table
from lineworks.sources.tables import LINES_TABLES, listing, raw_lines, read_if_exists, unique_lines
from lineworks.plans import sql_views as views
from lineworks.plans.genealogy import EDGE_DROPS_SQL, is_edge
from lineworks.plans.numbers import NUMBER_REJECTS_SQL
from lineworks.plans.registry import is_routed
from lineworks.plans.scores import SCORE_REJECTS_SQL

DAY_SECONDS = 24 * 3600


def current_listing(spark: SparkSession, base: str) -> DataFrame:
    """One row per file with the six listing columns unchanged."""
    return listing(spark, base).select("file_id", "path", "dataset", "size_bytes", "modified_at", "listed_at")


def run_current_listing(spark: SparkSession, base: str, table: str) -> None:
    """Writes the listing table, one row per file; reruns append only files not yet in it.

    Each run is one append job, committed whole or not at all, so after any rerun or restart
    the table still holds exactly one row per file.
    """
    rows = current_listing(spark, base)
    present = read_if_exists(spark, table)
    if present is not None:
        rows = rows.join(present.select("file_id"), "file_id", "left_anti")
    # Also the first write appends: a folder left behind by a stopped run is then no obstacle.
    append_table(rows, table)


def late_files(spark: SparkSession, base: str) -> DataFrame:
    """Files listed more than a day after they were written, with ``delay_seconds`` (rounded down)."""
    micros = F.expr("timestampdiff(MICROSECOND, modified_at, listed_at)")
    return (
        listing(spark, base)
        .filter(F.col("modified_at").isNotNull() & (micros > F.lit(DAY_SECONDS * 1_000_000)))
        .select(
            "file_id", "path", "dataset", "modified_at", "listed_at",
            F.floor(micros / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        )
    )


def late_file_lines(spark: SparkSession, base: str) -> DataFrame:
    """``dataset``, ``day`` (UTC listing day), ``late_files``, ``late_lines``: lines that arrived
    through files listed more than a day after they were written, per dataset and day."""
    late = late_files(spark, base).select("file_id", "dataset", F.to_date("listed_at").alias("day"))
    widths = all_lines(spark, base).select("file_id", "offset", "dataset")
    per_file = unique_lines(widths).groupBy("file_id", "dataset").agg(F.count(F.lit(1)).alias("k"))
    joined = late.join(per_file, ["file_id", "dataset"], "left")
    return joined.groupBy("dataset", "day").agg(
        F.count(F.lit(1)).alias("late_files"), F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("late_lines")
    )


def daily_landing_stats(spark: SparkSession, base: str) -> DataFrame:
    """``dataset``, ``day`` (UTC date of listing), ``files``, ``bytes`` (known sizes), ``unknown_sizes``."""
    day = F.to_date(F.col("listed_at")).alias("day")
    return listing(spark, base).groupBy("dataset", day).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.count(F.when(F.col("size_bytes").isNull(), 1)).alias("unknown_sizes"),
    )


def all_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of every lines table with the ``dataset`` that names it, each place once."""
    parts = [raw_lines(spark, base, table).withColumn("dataset", F.lit(ds)) for ds, table in LINES_TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def file_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``dataset``, ``lines``, ``bytes`` and ``size_ok`` (bytes = listed size) per listed file."""
    widths = all_lines(spark, base).select("file_id", "offset", "dataset", (utf8_bytes("line").cast("long") + 1).alias("width"))
    per_file = unique_lines(widths).groupBy("file_id", "dataset").agg(F.count(F.lit(1)).alias("lines"), F.sum("width").alias("bytes"))
    files = listing(spark, base).select("file_id", "dataset", "size_bytes")
    joined = files.join(per_file, ["file_id", "dataset"], "left")
    lines_n = F.coalesce("lines", F.lit(0)).cast("long")
    nbytes = F.coalesce("bytes", F.lit(0)).cast("long")
    return joined.select(
        "file_id", "dataset", lines_n.alias("lines"), nbytes.alias("bytes"),
        F.when(F.col("size_bytes").isNull(), F.lit(None)).otherwise(nbytes == F.col("size_bytes")).alias("size_ok"),
    )


def file_text_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per listed prose file: ``lines``, ``empty_lines``, ``words``, ``bytes``, ``longest``
    (code points of its longest line) and ``size_ok``; files without lines give zeros."""
    measured = raw_lines(spark, base, LINES_TABLES["prose"]).select(
        "file_id", "offset",
        (F.col("line") == "").alias("empty"),
        F.size(words("line")).alias("words"),
        (utf8_bytes("line").cast("long") + 1).alias("width"),
        code_points("line").alias("chars"),
    )
    per_file = unique_lines(measured).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("empty"), 1)).alias("empty_lines"),
        F.sum("words").cast("long").alias("words"),
        F.sum("width").alias("bytes"),
        F.max("chars").alias("longest"),
    )
    files = listing(spark, base).filter(F.col("dataset") == "prose").select("file_id", "size_bytes")
    j = files.join(per_file, "file_id", "left")
    nbytes = F.coalesce("bytes", F.lit(0)).cast("long")
    return j.select(
        "file_id",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("empty_lines", F.lit(0)).cast("long").alias("empty_lines"),
        F.coalesce("words", F.lit(0)).cast("long").alias("words"),
        nbytes.alias("bytes"),
        F.coalesce("longest", F.lit(0)).cast("int").alias("longest"),
        F.when(F.col("size_bytes").isNull(), F.lit(None)).otherwise(nbytes == F.col("size_bytes")).alias("size_ok"),
    )


def delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed file: ``file_id``, ``dataset``, ``lines``, ``copies`` (rows the loader wrote
    again), ``rejected`` (lines that its dataset's parser sets aside), ``size_ok`` and ``late``.

    Each line is reduced to its place, width and verdict before anything is shuffled.
    """
    dataset, line = F.col("dataset"), F.col("line")
    rejected = (
        F.when(dataset == "numbers", int_or_null(line).isNull())
        .when(dataset == "scores", (line != "") & int_or_null(F.get(words(line), F.lit(1))).isNull())
        .when(dataset == "edges", ~is_edge(line))
        .when(dataset.isin("factories", "addresses"), ~is_routed(line))
        .otherwise(False)
    )
    rows = all_lines(spark, base).select("file_id", "dataset", "offset", (utf8_bytes("line").cast("long") + 1).alias("width"), rejected.alias("rejected"))
    places = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("rows"))
    per_file = places.groupBy("file_id", "dataset").agg(
        F.count(F.lit(1)).alias("lines"), (F.sum("rows") - F.count(F.lit(1))).alias("copies"), F.count_if("rejected").alias("rejected"), F.sum("width").alias("bytes"),
    )
    late = F.coalesce(F.expr("timestampdiff(MICROSECOND, modified_at, listed_at)") > DAY_SECONDS * 1_000_000, F.lit(False))
    files = listing(spark, base).select("file_id", "dataset", "size_bytes", late.alias("late"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return files.join(per_file, ["file_id", "dataset"], "left").select(
        "file_id", "dataset", *[zero(c).alias(c) for c in ("lines", "copies", "rejected")], (zero("bytes") == F.col("size_bytes")).alias("size_ok"), "late"
    )


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

CURRENT_LISTING_SQL = f"SELECT file_id, path, dataset, size_bytes, modified_at, listed_at FROM ({views.LISTING})"

LATE_FILES_SQL = (
    "SELECT file_id, path, dataset, modified_at, listed_at, "
    "((epoch_us(listed_at) - epoch_us(modified_at)) // 1000000)::BIGINT AS delay_seconds "
    f"FROM ({views.LISTING}) WHERE modified_at IS NOT NULL AND epoch_us(listed_at) - epoch_us(modified_at) > 86400000000"
)

DAILY_LANDING_STATS_SQL = (
    "SELECT dataset, listed_at::DATE AS day, count(*)::BIGINT AS files, coalesce(sum(size_bytes), 0)::BIGINT AS bytes, "
    f"count(*) FILTER (WHERE size_bytes IS NULL)::BIGINT AS unknown_sizes FROM ({views.LISTING}) GROUP BY ALL"
)

FILE_LINE_COUNTS_SQL = (
    "SELECT f.file_id, f.dataset, coalesce(l.lines, 0)::BIGINT AS lines, coalesce(l.bytes, 0)::BIGINT AS bytes, "
    "CASE WHEN f.size_bytes IS NULL THEN NULL ELSE coalesce(l.bytes, 0) = f.size_bytes END AS size_ok "
    f"FROM ({views.LISTING}) f LEFT JOIN (SELECT file_id, dataset, count(*) AS lines, sum(strlen(line) + 1) AS bytes FROM ({views.ALL_LINES}) GROUP BY ALL) l "
    "USING (file_id, dataset)"
)

FILE_TEXT_PROFILE_SQL = (
    "SELECT f.file_id, coalesce(l.lines, 0)::BIGINT AS lines, coalesce(l.empty_lines, 0)::BIGINT AS empty_lines, "
    "coalesce(l.words, 0)::BIGINT AS words, coalesce(l.bytes, 0)::BIGINT AS bytes, coalesce(l.longest, 0)::INTEGER AS longest, "
    "CASE WHEN f.size_bytes IS NULL THEN NULL ELSE coalesce(l.bytes, 0) = f.size_bytes END AS size_ok "
    f"FROM (SELECT * FROM ({views.LISTING}) WHERE dataset = 'prose') f LEFT JOIN "
    f"(SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines, sum(len({views.TOKS})) AS words, "
    f"sum(strlen(line) + 1) AS bytes, max(length(line)) AS longest FROM ({views.PROSE}) GROUP BY file_id) l USING (file_id)"
)

LATE_FILE_LINES_SQL = (
    "SELECT f.dataset, f.listed_at::DATE AS day, count(*)::BIGINT AS late_files, coalesce(sum(l.k), 0)::BIGINT AS late_lines "
    f"FROM ({LATE_FILES_SQL}) f LEFT JOIN (SELECT file_id, dataset, count(*) AS k FROM ({views.ALL_LINES}) GROUP BY ALL) l "
    "USING (file_id, dataset) GROUP BY ALL"
)

_UNROUTED_SQL = (
    "SELECT file_id, \"offset\" FROM (SELECT * FROM factory_lines UNION ALL SELECT * FROM address_lines) "
    f"EXCEPT SELECT file_id, \"offset\" FROM ({views.ROUTED})"
)

DELIVERY_REPORT_SQL = (
    "SELECT f.file_id, f.dataset, coalesce(l.lines, 0)::BIGINT AS lines, (coalesce(c.n, 0) - coalesce(l.lines, 0))::BIGINT AS copies, "
    "coalesce(r.n, 0)::BIGINT AS rejected, l.size_ok, f.file_id IN (SELECT file_id FROM late) AS late "
    f"FROM ({views.LISTING}) f LEFT JOIN ({FILE_LINE_COUNTS_SQL}) l USING (file_id, dataset) "
    "LEFT JOIN (SELECT file_id, count(*) AS n FROM (" + " UNION ALL ".join(f"SELECT file_id FROM {t}" for t in LINES_TABLES.values()) + ") GROUP BY file_id) c ON c.file_id = f.file_id "
    "LEFT JOIN (SELECT file_id, count(*) AS n FROM ("
    + " UNION ALL ".join(f"SELECT file_id FROM ({q})" for q in (NUMBER_REJECTS_SQL, SCORE_REJECTS_SQL, EDGE_DROPS_SQL, _UNROUTED_SQL))
    + ") GROUP BY file_id) r ON r.file_id = f.file_id"
)
DELIVERY_REPORT_SQL = f"WITH late AS ({LATE_FILES_SQL}) {DELIVERY_REPORT_SQL}"
