"""Jobs whose result SQL does not state simply, checked on the real tables: families against a
union-find, the sharded export as an exact round trip."""

import pytest

from lineworks.plans import genealogy, numbers
from tests.reference_rows import duckdb_rows


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def union_find_families(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for child, par in edges:
        a, b = find(child), find(par)
        if a != b:
            parent[max(a, b, key=str.encode)] = min(a, b, key=str.encode)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    return {x: min(group, key=str.encode) for group in members.values() for x in group}


def test_family_components(spark, base):
    edges = [(c, p) for _, _, c, p in duckdb_rows(genealogy.LOAD_EDGES_SQL, base)[1]]
    got = {r.person: r.family for r in genealogy.family_components(spark, base).collect()}
    assert got == union_find_families(edges)


def test_sharded_sorted_export_round_trip(spark, base):
    values = sorted(v for (v,) in duckdb_rows(f"SELECT value FROM ({numbers.LOAD_NUMBERS_SQL})", base)[1])
    shard_of = {v: s for v, s in duckdb_rows(numbers.RANGE_SHARDS_SQL, base)[1]}
    rows = sorted(numbers.sharded_sorted_export(spark, base).collect(), key=lambda r: (r.shard, r.position))
    assert [r.value for r in rows] == values
    assert all(r.shard == shard_of[r.value] for r in rows)
    for prev, cur in zip(rows, rows[1:]):
        assert cur.position == (prev.position + 1 if cur.shard == prev.shard else 1)
    assert all(r.position == 1 for r in rows[:1])
