"""Approximate jobs against exact answers computed from the same tables."""

import bisect
import math

import pytest

from lineworks.plans import numbers, records, scores, words
from tests.reference_rows import duckdb_rows


def exact_count(sql, base):
    return duckdb_rows(f"SELECT count(*) FROM ({sql})", base)[1][0][0]


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_distinct_estimates_within_two_percent(spark, base):
    cases = [
        (words.approx_distinct_words, words.WORD_COUNT_SQL),
        (records.approx_distinct_lines, records.DISTINCT_LINES_SQL),
        (scores.approx_score_name_count, scores.SCORE_AVERAGE_SQL),
    ]
    for job, sql in cases:
        estimate = job(spark, base).first()[0]
        exact = exact_count(sql, base)
        assert abs(estimate - exact) <= 0.02 * exact, (job.__name__, estimate, exact)


def test_heavy_hitters(spark, base):
    counts = dict(duckdb_rows(words.WORD_COUNT_SQL, base)[1])
    total = sum(counts.values())
    got = {r.word: r.n_estimate for r in words.approx_top_words(spark, base).collect()}
    assert {w for w, n in counts.items() if n >= 0.002 * total} <= set(got)
    assert all(counts.get(w, 0) >= 0.001 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.05 * counts[w] for w in got)


def test_quantile_rank_error(spark, base):
    values = sorted(v for (v,) in duckdb_rows(f"SELECT value FROM ({numbers.LOAD_NUMBERS_SQL})", base)[1])
    n = len(values)
    rows = numbers.approx_number_quantiles(spark, base).collect()
    assert sorted(r.p for r in rows) == sorted(numbers.APPROX_QUANTILES)
    for r in rows:
        first, last = bisect.bisect_left(values, r.value) + 1, bisect.bisect_right(values, r.value)
        target = math.ceil(r.p * n)
        distance = 0 if first <= target <= last else min(abs(first - target), abs(last - target))
        assert first <= last and distance <= 0.01 * n
