"""Hard negatives against plain sorting of all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineworks.llm import hard_negatives
from lineworks.llm.hard_negatives import bit_planes, inner_products, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("most", [1, 200, 1 << 20])
def test_inner_products_are_exact(most):
    random = np.random.default_rng(most)
    anchors, candidates = random.integers(-most, most + 1, (5, 24)), random.integers(-most, most + 1, (40, 24))
    assert (inner_products(anchors, *bit_planes(candidates)) == candidates @ anchors.T).all()


def plain_negatives(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, v, label in whole:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in whole)
        for p, i in [(-s, i) for s, i, other in scored if other == label and i != anchor][:positives]:
            close = [(-s, j) for s, j, other in scored if other != label and 80 * p <= -100 * s <= 100 * p][:negatives]
            found += [(anchor, i, rank, j, p, s) for rank, (s, j) in enumerate(close, 1)]
    return sorted(found)


def test_matches_plain_sorting(spark, monkeypatch):
    # Small cells, so that every anchor meets its candidates in several of them.
    monkeypatch.setattr(hard_negatives, "CELL_ANCHORS", 8)
    monkeypatch.setattr(hard_negatives, "CELL_CANDIDATES", 50)
    random = np.random.default_rng(3)
    vectors = random.normal(size=(300, 12)).astype("float32") / 4 + 0.3
    vectors[40:110] = vectors[40]  # many equal vectors, so many ties
    rows = [(i, v.tolist(), int(random.integers(3))) for i, v in enumerate(vectors)]
    rows[20] = (20, None, 1)
    rows[30] = (30, [math.nan] * 12, 1)
    rows[31] = (31, [None] * 12, 1)
    rows[50] = (50, rows[50][1], None)
    rows[60] = (60, rows[60][1][:7], 2)
    rows += [(None, rows[0][1], 1)]
    mined = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = plain_negatives(rows, 3, 4)
    assert len(expected) > 100
    assert sorted(map(tuple, mined.collect())) == expected


@pytest.mark.parametrize("rows", [[], [(10, [0.5], 1)], [(10, [0.5], 1), (11, [0.5], 1)], [(10, [], 1), (11, [], 1), (12, [], 2)]])
def test_few_rows(spark, rows):
    mined = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, mined.collect())) == plain_negatives(rows, 5, 5)
