"""Streaming and incremental jobs over a made-up landing folder, with restarts between arrivals."""

import os

from lineworks.streaming import incremental, landing


def land(root, rel, text, mtime=None):
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_streaming_word_count_survives_restarts(spark, tmp_path):
    root, totals, ck = str(tmp_path / "land"), str(tmp_path / "totals"), str(tmp_path / "ck")
    land(root, "/landing/prose/1.txt", "a b a\n\n", mtime=2_000_000_000)
    landing.start_word_count(spark, root, totals, ck).awaitTermination()
    landing.start_word_count(spark, root, totals, ck).awaitTermination()  # restart with nothing new
    # Written long before the first file, but landing later: must still count.
    land(root, "/landing/prose/2.txt", "b c\n", mtime=1_000_000_000)
    landing.start_word_count(spark, root, totals, ck).awaitTermination()
    got = {r.word: r.n for r in landing.word_totals(spark, totals).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}


def test_streaming_distinct_and_scores(spark, tmp_path):
    root = str(tmp_path / "land")
    out, ck = str(tmp_path / "d"), str(tmp_path / "dck")
    land(root, "/r/1.txt", "x\ny\nx\n")
    landing.start_distinct_lines(spark, root, out, ck).awaitTermination()
    land(root, "/r/2.txt", "y\nz\n\n")
    landing.start_distinct_lines(spark, root, out, ck).awaitTermination()
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["", "x", "y", "z"]

    sroot, totals, sck = str(tmp_path / "sland"), str(tmp_path / "st"), str(tmp_path / "sck")
    land(sroot, "/s/1.txt", "ann 100\nann 100\nann 100\nbad\n")
    landing.start_score_totals(spark, sroot, totals, sck).awaitTermination()
    land(sroot, "/s/2.txt", "ann 0\nbo -7\nbo 0\n")
    landing.start_score_totals(spark, sroot, totals, sck).awaitTermination()
    assert {r.name: r.average for r in landing.score_averages(spark, totals).collect()} == {"ann": 75, "bo": -3}


def test_incremental_ingest_loads_each_file_once(spark, tmp_path):
    root, table = str(tmp_path / "land"), str(tmp_path / "lines")
    land(root, "/landing/prose/a.txt", "one\ntwo\n")
    assert incremental.ingest_new_files(spark, root, table) == 1
    assert incremental.ingest_new_files(spark, root, table) == 0
    land(root, "/landing/records/b c.txt", "x\n\ny\n", mtime=1)
    assert incremental.ingest_new_files(spark, root, table) == 1
    got = sorted(tuple(r) for r in incremental.read_ingested(spark, table).select("dataset", "path", "offset", "line").collect())
    assert got == [("prose", "/landing/prose/a.txt", 0, "one"), ("prose", "/landing/prose/a.txt", 4, "two"),
                   ("records", "/landing/records/b c.txt", 0, "x"), ("records", "/landing/records/b c.txt", 2, ""),
                   ("records", "/landing/records/b c.txt", 3, "y")]


def test_upsert_and_append_are_idempotent(spark, tmp_path):
    batch = spark.createDataFrame([(2, "b c"), (3, "c")], "file_id long, line string")
    totals = spark.createDataFrame([("a", 1), ("b", 1)], "word string, n long")
    applied = spark.createDataFrame([(1,)], "file_id long")
    v0, v1, v2 = (str(tmp_path / f"v{i}") for i in range(3))
    incremental.write_snapshot(totals, applied, v0)
    incremental.upsert_word_counts(spark, v0, batch, v1)
    got = incremental.upsert_word_counts(spark, v1, batch, v2)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 2), ("c", 2)]

    table = str(tmp_path / "dl")
    spark.createDataFrame([("x",)], "line string").write.parquet(table)
    new = spark.createDataFrame([(1, "x"), (1, "y"), (2, "y")], "file_id long, line string")
    incremental.append_distinct_lines(spark, table, new)
    incremental.append_distinct_lines(spark, table, new)
    assert sorted(r.line for r in spark.read.parquet(table).collect()) == ["x", "y"]


def test_unpublished_run_is_ignored_and_reloaded(spark, tmp_path):
    from lineworks.sources.sinks import append_table
    from lineworks.sources.text import read_text_lines

    root, table = str(tmp_path / "land"), str(tmp_path / "lines")
    land(root, "/landing/prose/a.txt", "one\ntwo\n")
    # A run that wrote its lines but stopped before publishing them.
    orphan = read_text_lines(spark, root, root=root).selectExpr("path", "offset", "line", "'stopped' AS run", "'prose' AS dataset")
    append_table(orphan, table + "/lines", ["run", "dataset"])
    land(root, "/landing/prose/b.txt", "three\n")
    assert incremental.ingest_new_files(spark, root, table) == 2
    assert incremental.ingest_new_files(spark, root, table) == 0
    got = sorted(tuple(r) for r in incremental.read_ingested(spark, table).select("path", "offset", "line").collect())
    assert got == [("/landing/prose/a.txt", 0, "one"), ("/landing/prose/a.txt", 4, "two"), ("/landing/prose/b.txt", 0, "three")]


def test_failed_batch_is_replayed_exactly(spark, tmp_path):
    import pytest
    from pyspark.errors import StreamingQueryException

    root, totals, ck = str(tmp_path / "land"), str(tmp_path / "totals"), str(tmp_path / "ck")
    land(root, "/p/1.txt", "a b a\n")
    landing.start_word_count(spark, root, totals, ck).awaitTermination()
    land(root, "/p/2.txt", "a c\n")
    # A plain file where the next batch's folder must go makes that batch's write fail.
    blocker = tmp_path / "totals" / "batch=1"
    blocker.write_text("not a folder")
    with pytest.raises(StreamingQueryException):
        landing.start_word_count(spark, root, totals, ck).awaitTermination()
    blocker.unlink()
    landing.start_word_count(spark, root, totals, ck).awaitTermination()
    assert {r.word: r.n for r in landing.word_totals(spark, totals).collect()} == {"a": 3, "b": 1, "c": 1}


def test_upsert_restarts_after_a_stop(spark, tmp_path):
    batch = spark.createDataFrame([(2, "b c")], "file_id long, line string")
    v0, v1 = str(tmp_path / "v0"), str(tmp_path / "v1")
    incremental.write_snapshot(spark.createDataFrame([("b", 1)], "word string, n long"), spark.createDataFrame([(1,)], "file_id long"), v0)
    # What a run leaves behind that stopped after writing the totals.
    spark.createDataFrame([("b", 99)], "word string, n long").write.parquet(f"{v1}/run=stopped/totals")
    for _ in range(2):
        got = incremental.upsert_word_counts(spark, v0, batch, v1)
        assert sorted(tuple(r) for r in got.collect()) == [("b", 2), ("c", 1)]


def test_compaction_keeps_totals_and_restarts(spark, tmp_path):
    root, totals, ck = str(tmp_path / "land"), str(tmp_path / "totals"), str(tmp_path / "ck")

    def arrive(name, text):
        land(root, f"/landing/prose/{name}", text)
        landing.start_word_count(spark, root, totals, ck, state_partitions=2).awaitTermination()
        return {r.word: r.n for r in landing.word_totals(spark, totals).collect()}

    arrive("a.txt", "a b\n")
    before = arrive("b.txt", "b c\n")
    landing.compact(spark, totals)
    assert {r.word: r.n for r in landing.word_totals(spark, totals).collect()} == before == {"a": 1, "b": 2, "c": 1}
    assert arrive("c.txt", "a c\n") == {"a": 2, "b": 2, "c": 2}
    landing.compact(spark, totals)
    assert arrive("d.txt", "d\n") == {"a": 2, "b": 2, "c": 2, "d": 1}


def test_streams_list_their_folder_in_few_tasks(spark):
    limit = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(limit)
    assert int(landing.state_session(spark).conf.get(limit)) <= spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get(limit) == before
