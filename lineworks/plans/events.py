"""Event jobs over raw log lines: typed events per hour, rejected lines and silent hosts.

Letters A-Z are read as a-z. Words are runs of characters other than space and tab. An event line
starts with six words: a UTC time like 2026-10-09t11:17:24.156z, host, level, event, account and
``qty=`` with one to nine digits. Whatever follows is ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineworks.sources.sinks import write_table
from lineworks.sources.tables import raw_lines, unique_lines
from lineworks.plans import sql_views as views

RECORDS = "record_lines"
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}t[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}z\z"
QUANTITY_PATTERN = r"\Aqty=[0-9]{1,9}\z"
SILENCE_SECONDS = 3600


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.translate(line, ascii_uppercase, ascii_lowercase), F.lit(r"[^ \t]+"), F.lit(0))


def utc_time(word: Column) -> Column:
    """The time a word states, null if it is written differently or not a real time."""
    return F.when(word.rlike(TIME_PATTERN), F.upper(word).try_cast("timestamp"))


def hour_of(time: Column) -> Column:
    """The start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def parse_events(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``keep``, ``time``, ``host``, ``level``, ``event``, ``account`` and ``qty``; ``qty`` is null if it is no event."""
    word = [F.get("w", F.lit(i)) for i in range(6)]
    time = utc_time(word[0])
    quantity = F.when(time.isNotNull() & word[5].rlike(QUANTITY_PATTERN), F.substring(word[5], 5, 9).cast("long"))
    return df.select(*keep, _words(F.col("line")).alias("w")).select(
        *keep, time.alias("time"), *[word[i].alias(c) for i, c in enumerate(("host", "level", "event", "account"), 1)], quantity.alias("qty")
    )


def hourly_events(spark: SparkSession, base: str) -> DataFrame:
    """``hour``, ``event``, ``records``, ``errors``, ``accounts`` and ``quantity``; events equal in all six values count once.

    Counts go from distinct events to accounts to hours, so a busy event reaches no task as a whole.
    """
    events = parse_events(raw_lines(spark, base, RECORDS)).filter("qty is not null").distinct()
    by_account = events.groupBy(hour_of(F.col("time")).alias("hour"), "event", "account").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("level") == "error").alias("errors"), F.sum("qty").alias("quantity")
    )
    return by_account.groupBy("hour", "event").agg(
        F.sum("records").alias("records"), F.sum("errors").alias("errors"), F.count(F.lit(1)).alias("accounts"), F.sum("quantity").alias("quantity")
    )


def event_rejects(spark: SparkSession, base: str) -> DataFrame:
    """``file_id``, ``offset``, ``line`` for every non-empty line that is no event."""
    parsed = parse_events(raw_lines(spark, base, RECORDS), ("file_id", "offset", "line"))
    return unique_lines(parsed.filter("line <> '' and qty is null").select("file_id", "offset", "line"))


def run_hourly_events(spark: SparkSession, base: str, table: str, quarantine: str) -> None:
    """Writes the hourly events and sets the rejected lines aside."""
    write_table(hourly_events(spark, base), table)
    write_table(event_rejects(spark, base), quarantine)


def host_outages(spark: SparkSession, base: str) -> DataFrame:
    """``host``, ``silent_from``, ``silent_until``: successive lines of a host more than an hour apart.

    Within one clock hour no two lines are that far apart, so only each hour's first and last line are
    compared, and a busy host is reduced to two times an hour before the shuffle.
    """
    lines = parse_events(raw_lines(spark, base, RECORDS)).filter("time is not null and host is not null")
    hours = lines.groupBy("host", hour_of(F.col("time")).alias("hour")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    before = F.lag("last").over(Window.partitionBy("host").orderBy("hour"))
    gaps = hours.select("host", before.alias("silent_from"), F.col("first").alias("silent_until"))
    return gaps.filter(F.unix_micros("silent_until") - F.unix_micros("silent_from") > SILENCE_SECONDS * 1_000_000)


# Reference SQL (DuckDB): what the jobs above return, stated over the raw tables.

_TIMED_SQL = (
    "SELECT *, CASE WHEN regexp_full_match(w[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}t[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}z') THEN TRY_CAST(replace(w[1][:-2], 't', ' ') AS TIMESTAMP) END AS time "
    f"FROM (SELECT *, regexp_extract_all(translate(line, '{ascii_uppercase}', '{ascii_lowercase}'), '[^ \\t]+') AS w FROM ({views.RECORDS}))"
)

HOURLY_EVENTS_SQL = (
    "SELECT date_trunc('hour', time) AS hour, event, count(*)::BIGINT AS records, count(*) FILTER (WHERE level = 'error')::BIGINT AS errors, "
    "count(DISTINCT account)::BIGINT AS accounts, sum(qty)::BIGINT AS quantity "
    f"FROM (SELECT DISTINCT time, w[2] AS host, w[3] AS level, w[4] AS event, w[5] AS account, w[6][5:]::BIGINT AS qty FROM ({_TIMED_SQL}) "
    "WHERE time IS NOT NULL AND regexp_full_match(w[6], 'qty=[0-9]{1,9}')) GROUP BY ALL"
)

EVENT_REJECTS_SQL = (
    f"SELECT file_id, \"offset\", line FROM ({_TIMED_SQL}) WHERE line <> '' AND NOT coalesce(time IS NOT NULL AND regexp_full_match(w[6], 'qty=[0-9]{{1,9}}'), false)"
)

HOST_OUTAGES_SQL = (
    "SELECT host, silent_from, silent_until FROM (SELECT host, lag(time) OVER (PARTITION BY host ORDER BY time) AS silent_from, time AS silent_until "
    f"FROM (SELECT DISTINCT w[2] AS host, time FROM ({_TIMED_SQL}) WHERE time IS NOT NULL AND w[2] IS NOT NULL)) "
    "WHERE silent_until - silent_from > INTERVAL 1 HOUR"
)
