"""Global numbering, quantiles and shards: exact ranks whatever the partitioning, hot keys included."""

import math
import random

import pytest

from lineworks.operators import ranking


def values_df(spark, values, parts):
    return spark.createDataFrame([(v,) for v in values], "value int").repartition(parts)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_row_number_is_partition_invariant(spark, parts):
    rnd = random.Random(7)
    values = [0] * 300 + [rnd.randint(-50, 50) for _ in range(400)] + [-(2**31), 2**31 - 1]
    got = sorted(tuple(r) for r in ranking.global_row_number(values_df(spark, values, parts), ["value"]).select("rank", "value").collect())
    assert got == list(enumerate(sorted(values), start=1))


def test_hot_key_is_expanded_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "EXPAND_CHUNK", 7)
    monkeypatch.setattr(ranking, "IN_PLACE", 2)
    values = [5] * 100 + [1, 9, 9]
    got = sorted(tuple(r) for r in ranking.global_row_number(values_df(spark, values, 4), ["value"]).select("rank", "value").collect())
    assert got == list(enumerate(sorted(values), start=1))


def test_expansion_spreads_rows(spark, monkeypatch):
    monkeypatch.setattr(ranking, "EXPAND_CHUNK", 5)
    df = spark.createDataFrame([(v, 100) for v in range(10)], "value int, n long").coalesce(1)
    sizes = [len(p) for p in ranking.replicate(df, "n").rdd.glom().collect()]
    assert sum(sizes) == 1000 and sum(s > 0 for s in sizes) == 8 and max(sizes) < 300


def test_ranked_rows_come_from_several_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = ranking.global_row_number(values_df(spark, range(5000), 4), ["value"])
        sizes = [len(p) for p in ranked.rdd.glom().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 5000 and sum(s > 0 for s in sizes) >= 3


def test_equal_count_shards_sizes(spark):
    values = [3] * 10 + list(range(13))
    got = ranking.equal_count_shards(values_df(spark, values, 3), "value", 8).collect()
    n = len(values)
    expected = sorted((v, (r - 1) * 8 // n) for r, v in enumerate(sorted(values), start=1))
    assert sorted(tuple(r) for r in got) == expected


def test_nearest_rank_quantiles(spark):
    values = list(range(1, 101)) + [50] * 20
    ps = [0.0, 0.01, 0.5, 0.99, 1.0]
    got = {r.p: r.value for r in ranking.nearest_rank_quantiles(values_df(spark, values, 5), "value", ps).collect()}
    s = sorted(values)
    assert got == {p: s[max(1, math.ceil(p * len(s))) - 1] for p in ps}


def test_rank_distinct_strings_in_byte_order(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "", "a", "é", "B", "10", "9"]], "line string")
    got = [r.line for r in ranking.rank_distinct(df, ["line"]).orderBy("rank").collect()]
    assert got == ["", "10", "9", "B", "a", "b", "é"]


def test_empty_input(spark):
    df = spark.createDataFrame([], "value int")
    assert ranking.global_row_number(df, ["value"]).count() == 0
    assert ranking.equal_count_shards(df, "value", 8).count() == 0
    assert ranking.nearest_rank_quantiles(df, "value", [0.5]).count() == 0
    assert ranking.range_shards(df, "value", 8).count() == 0
