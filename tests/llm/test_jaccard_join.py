import random
import re

import numpy as np
from pyspark.sql import functions as F

from lineworks.llm import jaccard_join as j


def brute(rows, width, percent):
    sets = []
    for _, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                root[top(a)] = top(b)
    smallest = {}
    for i, (d, _) in enumerate(rows):
        smallest[top(i)] = min(d, smallest.get(top(i), d))
    return sorted((d, len(sets[i]), smallest[top(i)]) for i, (d, _) in enumerate(rows))


def test_components_equal_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["The", "CAFÉ", "café", "漢字"]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    boilerplate = prose(40)
    texts = [None, "", " \n", "One two", "one  TWO", "one", "x " * 3000, "x " * 2000]
    for size in (12, 30, 80, 200):
        for _ in range(4):
            first = prose(size)
            texts.append(" ".join(first))
            for edits in (1, 1, 2, 3, 6):
                copy = list(first)
                for _ in range(edits):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append("\n".join(copy))
    texts += [" ".join(boilerplate + prose(k)) for k in range(0, 30)]
    chain = prose(120)
    texts += [" ".join(chain[k : k + 80]) for k in range(0, 40, 2)]
    texts += texts[20:24]
    rows = [(1000 - i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, node string, root int")
    for width, percent in ((3, 90), (5, 80)):
        got = sorted(tuple(r) for r in j.near_duplicates(docs, width=width, percent=percent).collect())
        assert got == brute(rows, width, percent)


def test_common_ngrams_lengthen_the_prefix():
    none, grams = np.empty(0, np.int64), np.arange(100)
    often = lambda n: np.full(len(grams), n)
    # Alone with all its n-grams: nothing to look for.
    assert len(j.prefix(100, 100, none, none, none, none, 90)[0]) == 0
    few, _, matches, alone = j.prefix(100, 100, grams[:91], often(2)[:91], none, none, 90)
    assert (len(few), matches, alone) == (2, 1, 9)
    many, places, matches, _ = j.prefix(100, 100, grams, often(1000), none, none, 90)
    assert (len(many), matches) == (10 + j.MAX_MATCHES, j.MAX_MATCHES)
    assert places.tolist() == list(range(len(many)))


def test_ngrams_not_counted_fill_short_prefixes():
    grams = np.random.default_rng(1).integers(0, 1 << 63, 100).astype(np.uint64)
    counts = np.ones(1 << 10, np.uint32)
    counted, late, _ = j.split_grams(grams, counts, 1.0, 90)
    assert len(counted) + len(late) >= 10 + j.MAX_MATCHES
    counts[(grams % np.uint64(len(counts))).astype(np.int64)] = 10_000
    counted, late, often = j.split_grams(grams, counts, 1.0, 90)
    assert (len(counted), len(late)) == (0, 10 + j.MAX_MATCHES) and often.min() == 10_000


def test_empty_table(spark):
    assert j.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sketches_never_overstate_the_difference(spark):
    rng = np.random.default_rng(5)
    for size in (3, 500, 1020, 1030, 9000):
        x = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        y = np.unique(np.append(x[size // 20 :], rng.integers(0, 1 << 63, size // 15, dtype=np.uint64)))
        row = spark.createDataFrame([(j.long_sketch(x).tolist(), j.long_sketch(y).tolist())], "x array<long>, y array<long>")
        apart = row.select(j.bits_apart(F.col("x"), F.col("y"))).first()[0]
        differ = len(np.setxor1d(x, y))
        assert 0.7 * differ <= apart <= differ
