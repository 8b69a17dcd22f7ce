"""Text folders: byte offsets from raw files, tab-separated sinks, sorted range-sharded export."""

import glob
import os

import pytest
from pyspark.sql.utils import AnalysisException

from lineworks.plans.numbers import read_sharded_sorted, shard_order, write_sharded_sorted
from lineworks.sources import text
from lineworks.sources.sinks import tsv_sink, tsv_sink_header
from lineworks.sources.text import read_text_lines


def test_offsets_paths_and_empty_lines(spark, tmp_path):
    root = tmp_path / "land"
    (root / "x y").mkdir(parents=True)
    (root / "x y" / "é+1.txt").write_bytes("l1\n\nl3 é\n".encode())
    (root / "b.txt").write_bytes(b"ab\nx")
    (root / "empty.txt").write_bytes(b"")
    got = sorted(tuple(r) for r in read_text_lines(spark, str(root), root=str(root)).collect())
    assert got == [("/b.txt", 0, "ab"), ("/b.txt", 3, "x"), ("/x y/é+1.txt", 0, "l1"), ("/x y/é+1.txt", 3, ""), ("/x y/é+1.txt", 4, "l3 é")]


@pytest.mark.parametrize("one_pass", [text.ONE_PASS, 1000])
def test_offsets_across_splits(spark, tmp_path, monkeypatch, one_pass):
    monkeypatch.setattr(text, "ONE_PASS", one_pass)
    lines = [("w" * (i % 37)) + str(i) for i in range(20000)]
    path = tmp_path / "big.txt"
    path.write_text("".join(x + "\n" for x in lines), encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = sorted((r.offset, r.line) for r in read_text_lines(spark, str(path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected, off = [], 0
    for x in lines:
        expected.append((off, x))
        off += len(x.encode()) + 1
    assert got == expected


def test_only_large_files_are_read_twice(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "ONE_PASS", 10)
    (tmp_path / "small.txt").write_bytes(b"a\n\nb")
    assert _scans(read_text_lines(spark, str(tmp_path))) == 1
    (tmp_path / "large.txt").write_bytes(b"0123\n5678\n\nx\n")
    both = read_text_lines(spark, str(tmp_path), root=str(tmp_path))
    assert _scans(both) == 3
    large = [("/large.txt", 0, "0123"), ("/large.txt", 5, "5678"), ("/large.txt", 10, ""), ("/large.txt", 11, "x")]
    assert sorted(map(tuple, both.collect())) == [*large, ("/small.txt", 0, "a"), ("/small.txt", 2, ""), ("/small.txt", 3, "b")]


def _scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan text")


def test_tsv_sinks(spark, tmp_path):
    df = spark.createDataFrame([("a,\"b\"\\", 1), ("t ", None)], "k string, v long")
    out = str(tmp_path / "t")
    tsv_sink(df.orderBy("k"), out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(out + "/part-*")))
    assert text == "a,\"b\"\\\t1\nt \t\n"
    with pytest.raises(AnalysisException):
        tsv_sink(df, out)
    out2 = str(tmp_path / "h")
    tsv_sink_header(df.repartition(4), out2)
    files = sorted(glob.glob(out2 + "/part-*"))
    assert open(files[0]).read() == "k\tv\n"
    assert sum(open(p).read().count("k\tv") for p in files) == 1


def test_sharded_sorted_export(spark, tmp_path):
    values = [0] * 50 + list(range(-100, 100, 3)) + [2**31 - 1, -(2**31)]
    df = spark.createDataFrame([(v,) for v in values], "value int").repartition(5)
    out = str(tmp_path / "s")
    write_sharded_sorted(df, out)
    assert sorted(os.listdir(out))[:1] == ["_SUCCESS"] or "shard=0" in os.listdir(out)
    back = sorted(read_sharded_sorted(spark, out).collect(), key=lambda r: (r.shard, r.position))
    assert [r.value for r in back] == sorted(values)
    for prev, cur in zip(back, back[1:]):
        assert cur.position == (prev.position + 1 if cur.shard == prev.shard else 1)


def test_positions_across_splits_and_files(spark, tmp_path):
    from pyspark.sql import functions as F

    from lineworks.sources.text import read_text_positions

    root = tmp_path / "p"
    (root / "g=1").mkdir(parents=True)
    first = [f"a{i:05d}" for i in range(15000)]
    second = [f"b{i}" for i in range(10)]
    (root / "g=1" / "part-0.txt").write_text("".join(x + "\n" for x in first))
    (root / "g=1" / "part-1.txt").write_text("".join(x + "\n" for x in second))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32768")
    try:
        group = F.regexp_extract(F.col("path"), r"/g=([0-9]+)/", 1)
        got = sorted((r.position, r.line) for r in read_text_positions(spark, str(root), group).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(first + second, start=1))


def test_plain_root_drops_scheme_and_authority():
    from lineworks.sources.text import plain_root

    assert plain_root("s3a://bucket/landing/") == "/landing"
    assert plain_root("hdfs://namenode:8020/a/b") == "/a/b"
    assert plain_root("file:/tmp/x") == plain_root("/tmp/x/") == "/tmp/x"


def test_shard_order_follows_from_the_values_alone(spark):
    values = [7] * 200 + list(range(-50, 50)) + [2**31 - 1, -(2**31)]
    df = spark.createDataFrame([(v,) for v in values], "value int")
    first, again = (sorted(tuple(r) for r in shard_order(df.repartition(n)).collect()) for n in (3, 11))
    assert first == again and len(set(first)) == len(values)


def test_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(40):  # more names than Spark lists without a job
        (tmp_path / f"{i}.txt").write_text(f"{i}\n")
    limit = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, tracker = spark.conf.get(limit), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "")
    try:
        read_text_lines(spark, [str(tmp_path / f"{i}.txt") for i in range(40)])
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get(limit) == before
