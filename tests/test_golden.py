"""Golden cases: small made-up files with their exact expected results."""

import glob
from collections import Counter

import pytest
from pyspark.sql.utils import AnalysisException

from lineworks.plans import genealogy, numbers, records, registry, scores, words
from tests.helpers import write_empty_tables, write_lines_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def base(spark, tmp_base):
    write_empty_tables(spark, tmp_base)
    return tmp_base


def test_word_count(spark, base):
    # Delimiters are space, tab, LF, CR and form feed; vertical tab and no-break space are word characters.
    write_lines_table(spark, base, "prose_lines", ["to be\tor  not\n\n to be,\n", "To\fbe\r\nx\u000by p\u00a0q"])
    got = rows(words.word_count(spark, base))
    assert got == Counter({("To", 1): 1, ("be", 2): 1, ("be,", 1): 1, ("not", 1): 1, ("or", 1): 1,
                           ("p\u00a0q", 1): 1, ("to", 2): 1, ("x\u000by", 1): 1})


def test_word_count_file_is_sorted_tsv(spark, base, tmp_path):
    write_lines_table(spark, base, "prose_lines", ["b a B\n10 9 é\n", "a\n"])
    out = str(tmp_path / "wc")
    words.run_word_count(spark, base, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(out + "/part-*")))
    assert text == "10\t1\n9\t1\nB\t1\na\t2\nb\t1\né\t1\n"
    with pytest.raises(AnalysisException):
        words.run_word_count(spark, base, out)


def test_dedup(spark, base, tmp_path):
    write_lines_table(spark, base, "record_lines", ["b 1\na 1\n\nb 1\n", "a 1 \nA 1\n\na 1\n"])
    assert rows(records.distinct_lines(spark, base)) == Counter({("",): 1, ("A 1",): 1, ("a 1",): 1, ("a 1 ",): 1, ("b 1",): 1})
    out = str(tmp_path / "dl")
    records.run_distinct_lines(spark, base, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(out + "/part-*")))
    assert text == "\nA 1\na 1\na 1 \nb 1\n"


def test_ranked_sort(spark, base):
    write_lines_table(spark, base, "number_lines", ["10\n9\n007\n", "10\n0\n23304\n"])
    assert sorted(tuple(r) for r in numbers.ranked_sort(spark, base).collect()) == [(1, 0), (2, 7), (3, 9), (4, 10), (5, 10), (6, 23304)]


def test_ranked_sort_any_int_and_rejects(spark, base, tmp_path):
    write_lines_table(spark, base, "number_lines", ["23305\n-2147483648\n2147483647\n-1\n 7\n+5\n-0\n2147483648\n"])
    got = sorted(tuple(r) for r in numbers.ranked_sort(spark, base).collect())
    assert got == [(1, -2147483648), (2, -1), (3, 0), (4, 5), (5, 23305), (6, 2147483647)]
    rejected = sorted(r.line for r in numbers.number_rejects(spark, base).collect())
    assert rejected == [" 7", "2147483648"]
    out, quarantine = str(tmp_path / "rs"), str(tmp_path / "bad")
    numbers.run_ranked_sort(spark, base, out, quarantine)
    text = "".join(open(p).read() for p in sorted(glob.glob(out + "/part-*")))
    assert text == "1\t-2147483648\n2\t-1\n3\t0\n4\t5\n5\t23305\n6\t2147483647\n"
    assert spark.read.parquet(quarantine).count() == 2


def test_average(spark, base):
    write_lines_table(spark, base, "score_lines", ["ann 80\nbo\t-3\n\n  cy  7 ignored\n", "ann 85\nbo -4\n"])
    assert rows(scores.score_average(spark, base)) == Counter({("ann", 82): 1, ("bo", -3): 1, ("cy", 7): 1})


def test_average_uneven_splits_and_overflow(spark, base):
    write_lines_table(spark, base, "score_lines", ["ann 100\nann 100\nann 100\n", "ann 0\nbo 2147483647\nbo 2147483647\n"])
    assert rows(scores.score_average(spark, base)) == Counter({("ann", 75): 1, ("bo", 2147483647): 1})
    assert rows(scores.merged_score_partials(spark, base)) == Counter({("ann", 75): 1, ("bo", 2147483647): 1})


def test_score_rejects(spark, base):
    write_lines_table(spark, base, "score_lines", [" \nann\nann 8.5\nname score\nann 80\n\nok +7\n"])
    assert sorted(r.line for r in scores.score_rejects(spark, base).collect()) == sorted([" ", "ann", "ann 8.5", "name score", "ann 80"])
    assert rows(scores.load_scores(spark, base).select("name", "score")) == Counter({("ok", 7): 1})


def test_grandparents(spark, base, tmp_path):
    write_lines_table(spark, base, "edge_lines", ["child parent\nann bo\nann cy\nbo di\nbo ed  \ncy di\nfay  bo\ngus\tbo\nchild bo\nzed zed\n"])
    expected = Counter({("ann", "di"): 2, ("ann", "ed"): 1, ("zed", "zed"): 1})
    assert rows(genealogy.grandparents(spark, base)) == expected
    out = str(tmp_path / "gp")
    genealogy.run_grandparents(spark, base, out)
    files = sorted(glob.glob(out + "/part-*"))
    text = "".join(open(p).read() for p in files)
    assert text.startswith("grandchild\tgrandparent\n") and text.count("grandchild\tgrandparent") == 1
    assert Counter(tuple(x.split("\t")) for x in text.splitlines()[1:]) == expected


def test_grandparents_fan_out_and_plus(spark, base):
    kids = "".join(f"{c} p\n" for c in "abcdefghijk")
    write_lines_table(spark, base, "edge_lines", [kids + "p q\n", "a+b x\nx z\n"])
    got = rows(genealogy.grandparents(spark, base))
    assert got == Counter({**{(c, "q"): 1 for c in "abcdefghijk"}, ("a+b", "z"): 1})


def test_factory_addresses(spark, base):
    write_lines_table(spark, base, "factory_lines", ["factoryname id\nAcme 1\nBolt 2\nCog 1\nDud 9\n"])
    write_lines_table(spark, base, "address_lines", ["addressid name\n1 Lima\n2 Oslo\n3 Pune\n"], first_id=10)
    assert rows(registry.factory_addresses(spark, base)) == Counter({("Acme", "Lima"): 1, ("Cog", "Lima"): 1, ("Bolt", "Oslo"): 1})
    assert rows(registry.factories_without_address(spark, base)) == Counter({("Dud", "9"): 1})


def test_factory_routing_and_string_keys(spark, base):
    write_lines_table(spark, base, "factory_lines", ["3M 1\nBig Works 1\nreaddress 1\n1 Lima\n", "Acme 01\n"])
    write_lines_table(spark, base, "address_lines", ["1 Oslo\n"], first_id=10)
    assert rows(registry.factory_addresses(spark, base)) == Counter({("3M", "Lima"): 1, ("3M", "Oslo"): 1})
    left = rows(registry.factory_addresses_left(spark, base))
    assert left == Counter({("3M", "1", "Lima"): 1, ("3M", "1", "Oslo"): 1, ("Acme", "01", None): 1})
