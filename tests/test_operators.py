"""Single-operator cases: parsers, Unicode measures, byte order, range shards."""

import pytest

from lineworks.operators.parse import int_rejects, pair_rejects, parse_ints, parse_pairs, parse_scores, score_rejects
from lineworks.operators.ranking import range_shards
from lineworks.plans.text import text_lengths_of, text_offsets_of


def one_col(spark, values, name="line"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_parse_ints(spark):
    ok = ["0", "-0", "+5", "007", "-2147483648", "2147483647", "0000000000000000000042"]
    bad = ["", " 7", "7 ", "7.0", "x", "2147483648", "-2147483649", "+", "-", "1e3", "1,000", "0x1F", "７", "٧", "7 "]
    df = one_col(spark, ok + bad)
    assert sorted(r.value for r in parse_ints(df).collect()) == sorted([0, 0, 5, 7, -2147483648, 2147483647, 42])
    assert sorted(r.line for r in int_rejects(df).collect()) == sorted(bad)


def test_parse_scores(spark):
    df = one_col(spark, ["ann 80", "  ann   80", "ann\t80", "ann 80 retake", "ann +7", "", " ", "ann", "ann 8.5", "name score", "ann 80"])
    assert sorted(tuple(r) for r in parse_scores(df).collect()) == sorted([("ann", 80)] * 4 + [("ann", 7)])
    assert sorted(r.line for r in score_rejects(df).collect()) == sorted([" ", "ann", "ann 8.5", "name score", "ann 80"])


@pytest.mark.parametrize(
    "line,expected",
    [("a b", ("a", "b")), ("a b  ", ("a", "b")), (" b", ("", "b")), ("a b\t", ("a", "b\t")), ("a  b", None),
     (" a b", None), ("a ", None), ("a\tb", None), ("", None), (" ", None)],
)
def test_parse_pairs(spark, line, expected):
    df = one_col(spark, [line])
    got = [tuple(r) for r in parse_pairs(df).collect()]
    assert got == ([expected] if expected else [])
    assert pair_rejects(df).count() == (0 if expected else 1)


def test_range_shards_fixed_bounds(spark):
    df = spark.createDataFrame([(v,) for v in [0, 7768, 7769, 15537, 15538, 23304, -5, 99999, None]], "value int")
    got = {r.value: r.shard for r in range_shards(df, "value", 3, 0, 23304).collect()}
    assert got == {0: 0, 7768: 0, 7769: 1, 15537: 1, 15538: 2, 23304: 2, -5: 0, 99999: 2, None: None}


def test_byte_order_sort(spark):
    df = one_col(spark, ["a", "𐐀", "9", "～", "B", "10", "", "é"])
    assert [r.line for r in df.orderBy("line").collect()] == ["", "10", "9", "B", "a", "é", "～", "𐐀"]


def test_unicode_lengths_and_offsets(spark):
    df = spark.createDataFrame([(1, "Aß東𐐀"), (2, "𐐀z"), (3, "")], "id int, line string")
    lengths = {r.id: (r.code_points, r.utf16_units, r.utf8_bytes) for r in text_lengths_of(df, keep=("id",)).collect()}
    assert lengths == {1: (4, 5, 10), 2: (2, 3, 5), 3: (0, 0, 0)}
    cases = {"A": (0, 0, 0), "ß": (1, 1, 1), "東": (2, 2, 3), "𐐀": (3, 3, 6), "z": (-1, -1, -1)}
    for needle, expected in cases.items():
        got = text_offsets_of(df.filter("id = 1"), needle, keep=("id",)).first()
        assert (got.code_points, got.utf16_units, got.utf8_bytes) == expected
    got = text_offsets_of(df.filter("id = 2"), "z", keep=("id",)).first()
    assert (got.code_points, got.utf16_units, got.utf8_bytes) == (1, 2, 4)
    with pytest.raises(ValueError):
        text_offsets_of(df, "\ud801")


def test_decomposed_accent_does_not_match(spark):
    df = spark.createDataFrame([(1, "café"), (2, "café")], "id int, line string")
    got = {r.id: r.code_points for r in text_offsets_of(df, "é", keep=("id",)).collect()}
    assert got == {1: -1, 2: 3}


def test_null_policy(spark):
    from lineworks.operators.parse import tokenize
    from lineworks.operators.ranking import global_row_number

    df = one_col(spark, [None, "a b", ""])
    assert sorted(r.word for r in tokenize(df).collect()) == ["a", "b"]
    assert parse_ints(df).count() == 0 and int_rejects(df).count() == 3
    assert parse_scores(df).count() == 0 and [r.line for r in score_rejects(df).collect()] == ["a b"]
    assert parse_pairs(df).count() == 1 and pair_rejects(df).count() == 2
    values = spark.createDataFrame([(None,), (3,), (None,), (1,)], "value int")
    got = sorted(tuple(r) for r in global_row_number(values, ["value"]).select("rank", "value").collect())
    assert got == [(1, None), (2, None), (3, 1), (4, 3)]
    lengths = text_lengths_of(spark.createDataFrame([(1, None)], "id int, line string"), keep=("id",)).first()
    assert (lengths.code_points, lengths.utf16_units, lengths.utf8_bytes) == (None, None, None)
