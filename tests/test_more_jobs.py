"""Generations, events and the word index on small tables that the tests build."""

import datetime as dt

from lineworks.operators import graph
from lineworks.plans import events, words
from tests.helpers import write_lines_table


def test_generations_take_the_longest_path_and_skip_cycles(spark):
    edges = [("b", "a"), ("c", "b"), ("c", "a"), ("d", "c"), ("d", "a"), ("x", "y"), ("y", "x"), ("below", "x"), ("below", "a"), ("self", "self"), ("z", "below"), ("d", "c")]
    found = {r["person"]: r["generation"] for r in graph.generations(spark.createDataFrame(edges, "child string, parent string")).collect()}
    assert found == {"a": 1, "b": 2, "c": 3, "d": 4, "x": None, "y": None, "below": None, "self": None, "z": None}


def test_generations_of_a_long_line(spark):
    edges = spark.createDataFrame([(f"p{i + 1}", f"p{i}") for i in range(12)], "child string, parent string")
    assert {r["person"]: r["generation"] for r in graph.generations(edges).collect()} == {f"p{i}": i + 1 for i in range(13)}


def test_events_are_told_apart_by_their_values(spark, tmp_base):
    # Made up: one event written three ways, then lines that only look like events.
    event = "2026-10-09T11:17:24.156Z\tHost1\tERROR login ann qty=7"
    lines = [event, event.lower() + " ", event.replace("\t", "  ").replace("qty=7", "qty=007 note=x"), event.replace("ann", "bob")]
    odd = ["GET /healthz 200", event.replace("-09T", "-39T"), event.replace("qty=7", "qty=7x"), event.replace("qty=7", "qty=1234567890"), "", "2026-10-09T13:00:00.000Z host1"]
    write_lines_table(spark, tmp_base, "record_lines", ["\n".join(lines + odd) + "\n"])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off the full hours of UTC
    try:
        hourly = events.hourly_events(spark, tmp_base).selectExpr("unix_seconds(hour)", "event", "records", "errors", "accounts", "quantity").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert list(map(tuple, hourly)) == [(int(dt.datetime(2026, 10, 9, 11, tzinfo=dt.timezone.utc).timestamp()), "login", 2, 2, 2, 14)]
    assert sorted(r["line"] for r in events.event_rejects(spark, tmp_base).collect()) == sorted(line for line in odd if line)
    assert [r["host"] for r in events.host_outages(spark, tmp_base).collect()] == ["host1"]


def test_one_word_is_found_in_one_folder_of_the_index(spark, tmp_base):
    write_lines_table(spark, tmp_base, "prose_lines", ["to be or\nnot to be\n", "be\n"])
    words.write_word_index(spark, tmp_base, f"{tmp_base}/index", buckets=8)
    found = words.find_word(spark, f"{tmp_base}/index", "be", buckets=8)
    assert sorted(map(tuple, found.collect())) == [(1, [0, 9]), (2, [0])]
    assert words.find_word(spark, f"{tmp_base}/index", "bee", buckets=8).collect() == []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,be)" in plan
