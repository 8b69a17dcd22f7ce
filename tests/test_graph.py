"""Graph walks against brute force on made-up genealogies with cycles, a hot parent and a child
with many parents."""

import random
from collections import defaultdict

import pytest

from lineworks.operators import graph

EDGES = [
    ("a", "p"), ("b", "p"), ("c", "p"), ("d", "p"), ("e", "p"), ("a", "q"), ("f", "q"), ("g", "r"),
    ("p", "gp"), ("q", "gp"), ("gp", "ggp"), ("x", "x"), ("y", "z"), ("z", "y"), ("big", "p"), ("big", "r"),
    ("big", "s"), ("big", "t"), ("h", "s"), ("h", "t"), ("", "q"), ("lone", "w"), ("a", "p"),
]


def edges_df(spark):
    return spark.createDataFrame(EDGES, "child string, parent string")


def brute_ancestors():
    up = defaultdict(set)
    for c, p in EDGES:
        up[c].add(p)
    out = {}
    for person in list(up):
        dist, frontier, d = {}, {person}, 0
        while frontier:
            d += 1
            nxt = set()
            for x in frontier:
                for p in up.get(x, ()):
                    if p not in dist:
                        dist[p] = d
                        nxt.add(p)
            frontier = nxt
        for anc, g in dist.items():
            out[(person, anc)] = g
    return out


def test_ancestors(spark):
    got = {(r.person, r.ancestor): r.generations for r in graph.ancestors(edges_df(spark)).collect()}
    assert got == brute_ancestors()


def test_self_ancestors(spark):
    got = {r.person: r.cycle for r in graph.self_ancestors(edges_df(spark)).collect()}
    assert got == {p: g for (p, a), g in brute_ancestors().items() if p == a} == {"x": 1, "y": 2, "z": 2}


def test_components(spark):
    got = {r.person: r.family for r in graph.components(edges_df(spark)).collect()}
    nodes = {n for e in EDGES for n in e}
    adj = defaultdict(set)
    for c, p in EDGES:
        adj[c].add(p)
        adj[p].add(c)
    expected = {}
    for n in nodes:
        seen, stack = {n}, [n]
        while stack:
            for m in adj[stack.pop()]:
                if m not in seen:
                    seen.add(m)
                    stack.append(m)
        expected[n] = min(seen, key=lambda s: s.encode())
    assert got == expected


@pytest.mark.parametrize("subset_parents", [1, 2, 10])
def test_sibling_counts(spark, monkeypatch, subset_parents):
    monkeypatch.setattr(graph, "SUBSET_PARENTS", subset_parents)
    kids = defaultdict(set)
    parents = defaultdict(set)
    for c, p in EDGES:
        kids[p].add(c)
        parents[c].add(p)
    expected = {c: len(set().union(*(kids[p] for p in ps)) - {c}) for c, ps in parents.items()}
    got = {r.child: r.siblings for r in graph.sibling_counts(edges_df(spark)).collect()}
    assert got == expected


def test_family_sizes_match_components(spark, tmp_base):
    from collections import Counter

    from lineworks.plans import genealogy
    from tests.helpers import write_empty_tables, write_lines_table

    write_empty_tables(spark, tmp_base)
    write_lines_table(spark, tmp_base, "edge_lines", ["child parent\n" + "".join(f"{c} {p}\n" for c, p in EDGES)])
    families = Counter(r.family for r in genealogy.family_components(spark, tmp_base).collect())
    assert {r.family: r.persons for r in genealogy.family_sizes(spark, tmp_base).collect()} == dict(families)
    assert sum(families.values()) == len({n for e in EDGES for n in e})


def test_long_shuffled_chain_is_one_family_in_few_rounds(spark, monkeypatch):
    from lineworks.operators import graph

    names = [f"p{i:04d}" for i in range(1000)]
    random.Random(7).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "child string, parent string")
    rounds = []
    frozen = graph._frozen
    monkeypatch.setattr(graph, "_frozen", lambda df: rounds.append(1) or frozen(df))
    rows = graph.components(edges).collect()
    assert len(rows) == 1000 and {r["family"] for r in rows} == {"p0000"}
    assert len(rounds) <= 21


def test_deep_chain_keeps_all_ancestors(spark):
    from lineworks.operators import graph

    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(12)], "child string, parent string")
    got = {(r["person"], r["ancestor"]): r["generations"] for r in graph.ancestors(edges).collect()}
    assert got == {(f"n{i}", f"n{j}"): j - i for i in range(13) for j in range(i + 1, 13)}


def test_children_with_the_same_many_parents(spark):
    # 5,000 children share eleven parents; one more child shares one of these and has eleven others.
    shared = [(f"c{i}", f"p{k}") for i in range(5000) for k in range(11)]
    other = [("x", "p0"), *(("x", f"q{k}") for k in range(11)), ("y", "q3"), ("z", "p1")]
    got = {r.child: r.siblings for r in graph.sibling_counts(spark.createDataFrame(shared + other, "child string, parent string")).collect()}
    assert got == {f"c{i}": 5001 for i in range(5000)} | {"x": 5001, "y": 1, "z": 5000}
