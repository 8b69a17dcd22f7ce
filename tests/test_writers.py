"""The writing forms of the jobs: typed tables, quarantines and sorted text, refusing to overwrite."""

import glob
from collections import Counter

import pytest
from pyspark.sql.utils import AnalysisException

from lineworks.plans import genealogy, landing, numbers, registry, scores


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def text_of(folder):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(folder + "/part-*")))


def test_typed_tables_and_quarantines(spark, odd, tmp_path):
    t, q = str(tmp_path / "n"), str(tmp_path / "nq")
    numbers.run_load_numbers(spark, odd, t, q)
    assert rows(spark.read.parquet(t)) == rows(numbers.load_numbers(spark, odd))
    assert rows(spark.read.parquet(q)) == rows(numbers.number_rejects(spark, odd))
    with pytest.raises(AnalysisException):
        numbers.run_load_numbers(spark, odd, t, q)
    t, q = str(tmp_path / "s"), str(tmp_path / "sq")
    scores.run_load_scores(spark, odd, t, q)
    assert rows(spark.read.parquet(t)) == rows(scores.load_scores(spark, odd))
    assert rows(spark.read.parquet(q)) == rows(scores.score_rejects(spark, odd))
    t = str(tmp_path / "e")
    genealogy.run_load_edges(spark, odd, t)
    assert rows(spark.read.parquet(t)) == rows(genealogy.load_edges(spark, odd))
    t = str(tmp_path / "l")
    landing.run_current_listing(spark, odd, t)
    landing.run_current_listing(spark, odd, t)
    assert rows(spark.read.parquet(t)) == rows(landing.current_listing(spark, odd))


def test_sorted_text_outputs(spark, odd, tmp_path):
    out, q = str(tmp_path / "avg"), str(tmp_path / "avgq")
    expected = scores.score_average(spark, odd).collect()
    scores.run_score_average(spark, odd, out, q)
    lines = text_of(out).splitlines()
    assert lines == [f"{r.name}\t{r.average}" for r in sorted(expected, key=lambda r: r.name.encode())]

    out, q = str(tmp_path / "rank"), str(tmp_path / "rankq")
    numbers.run_ranked_sort(spark, odd, out, q)
    values = sorted(r.value for r in numbers.load_numbers(spark, odd).collect())
    assert text_of(out).splitlines() == [f"{i}\t{v}" for i, v in enumerate(values, start=1)]

    out = str(tmp_path / "fa")
    registry.run_factory_addresses(spark, odd, out)
    assert Counter(tuple(x.split("\t")) for x in text_of(out).splitlines()) == rows(registry.factory_addresses(spark, odd))
