import random
from collections import defaultdict

from pyspark.sql import functions as F

from lineworks.llm import source_mix as m


def split(budget, children):
    """Water-filling step by step: whoever cannot use its part is filled and the rest is split again."""
    got, open_ = {}, dict(children)
    while open_:
        rate = budget / sum(w for w, _ in open_.values()) if sum(w for w, _ in open_.values()) else 0
        full = [k for k, (w, c) in open_.items() if w * rate >= c - 1e-6]
        if not full:
            return got | {k: w * rate for k, (w, _) in open_.items()}
        for k in full:
            got[k] = open_.pop(k)[1]
            budget -= got[k]
    return got


def test_leaves_get_their_budgets(spark):
    rng = random.Random(2)
    plan = {("a", "en", "a1"): 300, ("a", "en", "a2"): 12, ("a", "de", "a3"): 9, ("b", "en", "b1"): 60, (None, None, None): 5, ("b", "fr", "b2"): 0}
    rows = [(i, "x" * (4 * rng.randint(1, 9)) if size else None, *leaf, 0) for leaf, size in plan.items() for i in range(hash(str(leaf)) % 1000 * 1000, hash(str(leaf)) % 1000 * 1000 + max(1, size))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, whole int")
    levels = {n: F.col(n) for n in ("domain", "lang", "source")}
    weights = {"domain": {"a": 3.0}, "lang": {"de": 2.0}}
    out = m.mix_sources(docs, levels, weights, budget=1200, max_epochs=3).collect()
    assert set(docs.columns) < set(out[0].asDict())

    have, got, largest = defaultdict(int), defaultdict(int), 9
    for r in rows:
        have[tuple(x or m.NO_NAME for x in r[2:5])] += len(r[1] or "") // 4
    for r in out:
        got[r["mix"]["domain"], r["mix"]["lang"], r["mix"]["source"]] += r["mix"]["tokens"]
    budgets = {(): 1200}
    for depth in (1, 2, 3):
        for parent in [p for p in budgets if len(p) == depth - 1]:
            children = defaultdict(int)
            for leaf, tokens in have.items():
                if leaf[: depth - 1] == parent:
                    children[leaf[:depth]] += 3 * tokens
            level = ("domain", "lang", "source")[depth - 1]
            budgets |= split(budgets[parent], {c: (weights.get(level, {}).get(c[-1], 1.0), n) for c, n in children.items()})
    for leaf in have:
        assert budgets[leaf] - largest <= got[leaf] <= budgets[leaf] + 1e-6, leaf
    seen = defaultdict(list)
    for r in out:
        seen[r["doc_id"]].append(r["epoch"])
    assert all(sorted(e) == list(range(1, len(e) + 1)) and len(e) <= 3 for e in seen.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert m.mix_sources(docs, m.tree_levels(), {}).collect() == []
