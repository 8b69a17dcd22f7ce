"""Names that differ slightly: misspelt score names, spellings of one person, related parents."""

import random
from collections import Counter
from unicodedata import normalize

import pytest

from lineworks.operators import graph
from lineworks.plans import genealogy, scores
from tests.reference_rows import duckdb_rows
from lineworks.plans.sql_views import ARCHIVE_EDGES, EDGES


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_similar_pairs_against_all_pairs(spark):
    # Made-up names over few characters, some outside the basic plane, so that many are close.
    rng = random.Random(3)
    names = sorted({"".join(rng.choices("abé𝒳", k=rng.randint(1, 6))) for _ in range(250)} | {"nan", "ann", "Ann", "anna", "an", "x" * 3000, "x" * 3001}, key=str.encode)
    found = scores.similar_pairs(spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, lines long"))
    expected = [(a, b, i, j) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and one_edit_apart(a, b)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def merged_by_hand(own, archive):
    key = lambda name: normalize("NFD", normalize("NFD", name).casefold())
    uses = Counter(name for edge in own + archive for name in edge)
    shown = {}
    for name in sorted(uses, key=lambda n: (-uses[n], n.encode())):
        shown.setdefault(key(name), name)
    lines, archive_lines = (Counter(tuple(shown[key(n)] for n in edge) for edge in edges) for edges in (own, archive))
    return sorted((*edge, lines[edge], archive_lines[edge]) for edge in lines | archive_lines)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_genealogy(spark, request, folder):
    base = request.getfixturevalue(folder)
    own, archive = ([(c, p) for _, _, c, p in duckdb_rows(sql, base)[1]] for sql in (EDGES, ARCHIVE_EDGES))
    assert sorted(map(tuple, genealogy.merged_genealogy(spark, base).collect())) == merged_by_hand(own, archive)


def test_spellings_of_one_person(spark):
    # Made up: sharp s against double s, composed against decomposed accents, final sigma.
    own = [("Strauß", "ana"), ("STRAUSS", "Ana"), ("strauß", "Ana"), ("josé", "ὈΔΥΣΣΕΎΣ"), ("", "jose")]
    archive = [("josé", "ὀδυσσεύς"), ("JOSÉ", "ana")]
    stated = [(*edge, own.count(edge), archive.count(edge)) for edge in {*own, *archive}]
    merged = genealogy.merge_spellings(spark.createDataFrame(stated, "child string, parent string, lines long, archive_lines long"))
    assert sorted(map(tuple, merged.collect())) == merged_by_hand(own, archive)
    assert {r["child"] for r in merged.collect()} == {"STRAUSS", "", "JOSÉ"}


def test_related_parents(spark):
    # m and f are siblings; x's parent g is also x's grandparent; loop's parents meet through a cycle; apart's don't meet.
    edges = [("kid", "m"), ("kid", "f"), ("kid", "f"), ("m", "g"), ("f", "g"), ("f", "e"), ("m", "e"), ("x", "m"), ("x", "g"), ("loop", "a"), ("loop", "b"),
             ("a", "b"), ("b", "a"), ("apart", "q"), ("apart", "m"), ("single", "m"), ("self", "self"), ("self", "q")]
    found = graph.related_parents(spark.createDataFrame(edges, "child string, parent string"))
    assert sorted(map(tuple, found.collect())) == [("kid", "e", 2), ("loop", "a", 1), ("self", "q", 1), ("x", "g", 1)]
