"""Folders delivered again: only changed files are replaced, also after a stop."""

import os

import pytest

from lineworks.sources.text import read_whole_files
from lineworks.streaming import redelivery


def deliver(root, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)
    return str(root)


def rows(spark, table) -> list[tuple]:
    return sorted(map(tuple, redelivery.read_delivered(spark, table).collect()))


def test_only_changed_files_are_replaced(spark, tmp_path):
    table = str(tmp_path / "table")
    # Made up: texts that differ in order, in the last line end, or not at all.
    first = deliver(tmp_path / "1", {"a/same.txt": b"x\ny\n", "a/turned.txt": b"1\n2\n", "a/end.txt": b"z\n", "a/gone.txt": b"g\n", "a/emptied.txt": b"e\n"})
    assert redelivery.load_delivery(spark, first, table) == 5
    assert redelivery.load_delivery(spark, first, table) == 0
    second = deliver(tmp_path / "2", {"a/same.txt": b"x\ny\n", "a/turned.txt": b"2\n1\n", "a/end.txt": b"z", "a/new.txt": b"n\n", "a/emptied.txt": b""})
    assert redelivery.load_delivery(spark, second, table) == 5
    expected = [
        ("/a/end.txt", 0, "z", 2), ("/a/new.txt", 0, "n", 2), ("/a/same.txt", 0, "x", 1), ("/a/same.txt", 2, "y", 1),
        ("/a/turned.txt", 0, "2", 2), ("/a/turned.txt", 2, "1", 2),
    ]
    assert rows(spark, table) == expected
    assert redelivery.load_delivery(spark, second, table) == 0
    assert rows(spark, table) == expected


def test_a_stop_before_publishing_leaves_the_old_lines(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    redelivery.load_delivery(spark, deliver(tmp_path / "1", {"a/f.txt": b"old\n"}), table)
    second = deliver(tmp_path / "2", {"a/f.txt": b"new\n"})
    append = redelivery.append_table

    def stop_at_manifest(df, path, partition_by=()):
        if path.endswith("manifest"):
            raise KeyboardInterrupt
        append(df, path, partition_by)

    monkeypatch.setattr(redelivery, "append_table", stop_at_manifest)
    with pytest.raises(KeyboardInterrupt):
        redelivery.load_delivery(spark, second, table)
    assert rows(spark, table) == [("/a/f.txt", 0, "old", 1)]
    monkeypatch.setattr(redelivery, "append_table", append)
    redelivery.load_delivery(spark, second, table)
    assert rows(spark, table) == [("/a/f.txt", 0, "new", 2)]


def test_small_files_are_hashed_without_a_shuffle_and_large_ones_by_lines(spark, tmp_path):
    # Made up: the second folder holds the same lines, two of them in another order.
    first = deliver(tmp_path / "1", {"a/f.txt": b"x\ny\n", "a/g [1].txt": b"1\n2\n3\n", "a/none.txt": b""})
    second = deliver(tmp_path / "2", {"a/f.txt": b"x\ny\n", "a/g [1].txt": b"2\n1\n3\n"})
    assert "Exchange" not in redelivery.fingerprints(spark, first)._jdf.queryExecution().executedPlan().toString()
    for whole in (0, 4, 100):
        one, two = ({r.path: (r["size"], r.digest) for r in redelivery.fingerprints(spark, root, whole).collect()} for root in (first, second))
        assert set(one) == set(two) == {"/a/f.txt", "/a/g [1].txt"}
        assert one["/a/f.txt"] == two["/a/f.txt"]
        assert one["/a/g [1].txt"] != two["/a/g [1].txt"]


def test_one_join_finds_new_changed_and_gone_files(spark, tmp_path):
    columns = "path string, size long, digest string"
    # Made up: /d has the old size and another digest, /e the old digest and another size.
    old = spark.createDataFrame([("/a", 1, "x"), ("/b", 1, "x"), ("/d", 1, "x"), ("/e", 1, "x")], columns)
    new = spark.createDataFrame([("/a", 1, "x"), ("/c", 2, "y"), ("/d", 1, "y"), ("/e", 2, "x")], columns)
    found = redelivery.changes(new, old)
    assert sorted(map(tuple, found.collect())) == [("/b", 1, "x", True), ("/c", 2, "y", False), ("/d", 1, "y", False), ("/e", 2, "x", False)]
    assert redelivery.changes(new, old.limit(0)).count() == 4
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.count("LogicalRDD") == 2


def test_files_are_chosen_by_size_before_tasks_start(spark, tmp_path):
    root = deliver(tmp_path / "1", {"a/f.txt": b"x\ny\n", "a/g.txt": b"1\n"})
    files = read_whole_files(spark, root)
    assert files.filter("length > 4").rdd.getNumPartitions() == 0
    assert [(r.path[-6:], r.length) for r in files.filter("length > 2").collect()] == [("/f.txt", 4)]
