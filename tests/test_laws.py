"""Laws the jobs must keep, checked on the real tables and under different input partitionings."""

import pytest
from pyspark.sql import functions as F

from lineworks.operators.aggregate import distinct_values, int_avg_by_key
from lineworks.plans import genealogy, numbers, records, scores, words
from lineworks.sources.tables import lines


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def places(df):
    return {(r.file_id, r.offset) for r in df.select("file_id", "offset").collect()}


def test_word_totals_equal_token_count(spark, base):
    total = words.word_count(spark, base).agg(F.sum("n")).first()[0]
    assert total == words.line_tokens(spark, base).count()
    assert words.merged_word_counts(spark, base).agg(F.sum("n")).first()[0] == total


def test_distinct_lines_is_idempotent(spark, base):
    once = records.distinct_lines(spark, base)
    twice = distinct_values(once, "line")
    assert sorted(r.line for r in once.collect()) == sorted(r.line for r in twice.collect())


def test_grandparent_rows_are_in_times_out_degree(spark, base):
    e = genealogy.load_edges(spark, base)
    ins = e.groupBy(F.col("parent").alias("p")).agg(F.count(F.lit(1)).alias("i"))
    outs = e.groupBy(F.col("child").alias("p")).agg(F.count(F.lit(1)).alias("o"))
    expected = ins.join(outs, "p").agg(F.sum(F.col("i") * F.col("o"))).first()[0] or 0
    assert genealogy.grandparents(spark, base).count() == expected
    assert genealogy.distinct_grandparents(spark, base).agg(F.sum("paths")).first()[0] == (expected or None)


def test_ranks_are_exactly_one_to_n(spark, base):
    ranked = numbers.ranked_sort(spark, base).collect()
    assert sorted(r.rank for r in ranked) == list(range(1, len(ranked) + 1))
    by_rank = [r.value for r in sorted(ranked, key=lambda r: r.rank)]
    assert by_rank == sorted(by_rank)


def test_loads_and_rejects_partition_the_lines(spark, base):
    every = places(lines(spark, base, "number_lines"))
    good, bad = places(numbers.load_numbers(spark, base)), places(numbers.number_rejects(spark, base))
    assert good | bad == every and not good & bad
    every = lines(spark, base, "score_lines")
    empty = places(every.filter(F.col("line") == ""))
    good, bad = places(scores.load_scores(spark, base)), places(scores.score_rejects(spark, base))
    assert good | bad | empty == places(every) and not (good & bad or good & empty or bad & empty)
    every = places(lines(spark, base, "edge_lines"))
    good, bad = places(genealogy.load_edges(spark, base)), places(genealogy.edge_drops(spark, base))
    assert good | bad == every and not good & bad


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_average_and_dedup_do_not_depend_on_partitioning(spark, sf001, parts):
    valid = scores.load_scores(spark, sf001).repartition(parts)
    got = {r.name: r.average for r in int_avg_by_key(valid, ["name"], "score").collect()}
    assert got == {r.name: r.average for r in scores.score_average(spark, sf001).collect()}
    raw = lines(spark, sf001, "record_lines").repartition(parts)
    assert distinct_values(raw, "line").count() == records.distinct_lines(spark, sf001).count()
