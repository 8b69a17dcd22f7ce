import zlib
from collections import Counter

from lineworks.llm import ring_shards as r


def rows_of(spark, texts, shards):
    docs = spark.createDataFrame([(i, t, 9, "clash") for i, t in enumerate(texts)], "doc_id long, text string, shard int, spot string")
    return [x.asDict() for x in r.assign_shards(docs, shards, virtual_nodes=16).collect()]


def test_shards_are_even_gapless_and_mostly_stay_when_one_is_added(spark):
    texts = [None, "", "é🙂"] + ["one very common text"] * 400 + [f"text {i % 500}" for i in range(800)]
    rows = rows_of(spark, texts, 7)
    assert sorted(x["doc_id"] for x in rows) == list(range(len(texts)))
    counts = Counter(x["shard"] for x in rows)
    assert len(counts) == 7 and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(x["slot"] for x in rows if x["shard"] == shard) == list(range(n))
    for x in rows:
        raw = (texts[x["doc_id"]] or "").encode()
        assert (x["size"], x["text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
    before = {x["doc_id"]: x["shard"] for x in rows}
    moved = sum(before[x["doc_id"]] != x["shard"] for x in rows_of(spark, texts, 8))
    assert moved < 0.5 * len(texts)  # a remainder of the hash would move seven eighths


def test_overflow_goes_to_the_next_shard_with_room():
    # Positions 0-9 belong to shard 0's point at 10, none to the others.
    assert r.fill_shards([(10, 0), (11, 1), (12, 2)], 10, 3) == [(0, 4, 0, 0), (4, 7, 1, 0), (7, 10, 2, 0)]


def test_fewer_rows_than_shards_and_none(spark):
    assert sorted(x["slot"] for x in rows_of(spark, ["a", "b"], 5)) == [0, 0]
    assert rows_of(spark, [], 5) == []
