"""Made-up tables where one key holds a third of the rows: results stay exact when adaptive
execution splits the hot partitions of joins."""

from collections import Counter

import pytest

from lineworks.plans import genealogy, registry, scores
from tests.helpers import write_empty_tables, write_lines_table

FORCED_SPLIT = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def forced_split(spark):
    old = {k: spark.conf.get(k, None) for k in FORCED_SPLIT}
    for k, v in FORCED_SPLIT.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_address_id(spark, tmp_base, forced_split):
    write_empty_tables(spark, tmp_base)
    factories = [f"f{i} {'17' if i % 3 == 0 else i}" for i in range(3000)]
    write_lines_table(spark, tmp_base, "factory_lines", ["\n".join(factories) + "\n"])
    write_lines_table(spark, tmp_base, "address_lines", ["17 Hub\n" + "".join(f"{i} A{i}\n" for i in range(1, 3000, 7))], first_id=10)
    joined = registry.factory_addresses(spark, tmp_base)
    got = Counter(tuple(r) for r in joined.collect())
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    ids = {i for i in range(1, 3000, 7)}
    expected = Counter()
    for i in range(3000):
        key = 17 if i % 3 == 0 else i
        if key == 17:
            expected[(f"f{i}", "Hub")] += 1
        elif key in ids:
            expected[(f"f{i}", f"A{key}")] += 1
    assert got == expected
    per_id = {r.address_id: r.factories for r in registry.factories_per_address(spark, tmp_base).collect()}
    assert per_id["17"] == 1001


def test_hot_parent_and_hot_name(spark, tmp_base, forced_split):
    write_empty_tables(spark, tmp_base)
    edges = [f"c{i} hot" for i in range(2000)] + ["hot g1", "hot g2"] + [f"c{i} p{i}" for i in range(0, 2000, 5)]
    write_lines_table(spark, tmp_base, "edge_lines", ["\n".join(edges) + "\n"])
    got = Counter(tuple(r) for r in genealogy.grandparents(spark, tmp_base).collect())
    assert got == Counter({**{(f"c{i}", "g1"): 1 for i in range(2000)}, **{(f"c{i}", "g2"): 1 for i in range(2000)}})
    siblings = {r.child: r.siblings for r in genealogy.sibling_counts(spark, tmp_base).collect()}
    assert siblings["c0"] == 1999 and siblings["hot"] == 0
    lines = [f"kol {i % 100}" for i in range(3000)] + [f"n{i} {i}" for i in range(1000)]
    write_lines_table(spark, tmp_base, "score_lines", ["\n".join(lines) + "\n"])
    averages = {r.name: r.average for r in scores.score_average(spark, tmp_base).collect()}
    assert averages["kol"] == 49 and averages["n999"] == 999
    medians = {r.name: r.median for r in scores.score_median(spark, tmp_base).collect()}
    assert medians["kol"] == 49
