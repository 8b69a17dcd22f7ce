"""Removes every byte that belongs to a long string occurring more than once in the corpus.

A suffix array of a whole corpus does not fit anywhere, so suffixes are dealt out by content:

1. Every string of ``length`` bytes names one anchor inside itself: the 64-byte gram with the
   smallest hash, the rightmost of equals. Equal strings name equal grams at equal places, so only
   texts around equal grams have to be compared. Neighbouring strings mostly share their anchor;
   they form one segment, and each string of the corpus lies in exactly one segment.
2. Grams found once are done with. Segments that equal another one are repeated as a whole.
3. The distinct segments around each remaining gram go to one task, which builds the suffix array
   of blocks of them in two stages: suffixes smaller than their successors are sorted directly,
   bucket scans induce the order of the others. Adjacent suffixes with a common prefix of
   ``length`` bytes are repeats.
4. A gram with very many distinct segments, such as one near the edge of a passage that a large
   part of the corpus shares, is not given to one task. Its strings are counted by hash instead,
   in ranges that are narrowed step by step, so few of them have to be looked at one by one.

Positions found are joined back to the texts.

Passages can also be measured in words. Each word is then replaced by a code of ``CODE`` bytes, so
that a number of words is a number of bytes however long the words are, and the steps above run on
the codes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from lineworks.llm.hashing import SubstringHash, blocks, word_bounds
from lineworks.llm.workers import send_library, small_batches
from lineworks.session import scratch_path

LENGTH = 400
GRAM = 64
# Grams with more distinct segments than this are resolved by counting hashes over all tasks.
SORTED_TOGETHER = 400
# Suffix arrays are built over about this many bytes of segments.
ARRAY_BYTES = 1 << 18
# Range sizes, in string starts, in which larger groups are counted.
RANGES = (64, 16, 4, 1)
SEPARATOR = 0xFF  # never part of UTF-8
# Bytes that stand for a word.
CODE = 6
# Longer runs without white space, as in scripts that write none, are not one word. They stand for themselves.
LONGEST_WORD = 60

_PLACE = (1 << 24) - 1


def anchors(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Segments of the texts ``data[begins[i]:ends[i]]``: text number, first and last string start, anchor, gram hash, content hash."""
    window = length - GRAM + 1
    text_of = np.repeat(np.arange(len(begins)), np.maximum(0, ends - begins - length + 1))
    if not len(text_of):
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    counts = np.maximum(0, ends - begins - length + 1)
    starts = np.arange(len(text_of)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[text_of]
    hashes = SubstringHash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes(at, at + GRAM)
    lowest = (grams & np.uint64(~_PLACE & (1 << 64) - 1)) | (_PLACE - (at & _PLACE)).astype(np.uint64)
    span = 1
    while span * 2 <= window:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[: len(lowest) - (window - span)], lowest[window - span :])
    place = _PLACE - (lowest[starts] & np.uint64(_PLACE)).astype(np.int64)
    anchor = starts + ((place - starts) & _PLACE)
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text_of) != 0)))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return text_of[new], first, last, anchor[new], grams[anchor[new]], hashes(first, last + length)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes, by two-stage sorting."""
    n, raw = len(data), data.tobytes()
    step = np.diff(data.astype(np.int16), append=-1)  # the end sorts before any byte
    decided = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    # Stage one: suffixes smaller than their successors, sorted by comparing them.
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: raw[i : i + depth]), np.int64)
    heads = data[direct]
    cuts = np.searchsorted(heads, np.arange(257))
    # Stage two: scanning the buckets in order finds each other suffix right after its successor.
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))

    def induce(found: np.ndarray, bucket: int) -> np.ndarray:
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        byte = data[before]
        later = before[byte > bucket]
        if len(later):
            by_byte = np.argsort(data[later], kind="stable")
            later = later[by_byte]
            new = np.append(0, np.flatnonzero(np.diff(data[later])) + 1)
            for group in np.split(later, new[1:]):
                waiting[data[group[0]]].append(group)
        return before[byte == bucket]

    ordered = []
    for bucket in range(256):
        found = np.concatenate(waiting[bucket]) if waiting[bucket] else direct[:0]
        while len(found):
            ordered.append(found)
            found = induce(found, bucket)
        own = direct[cuts[bucket] : cuts[bucket + 1]]
        ordered.append(own)
        induce(own, bucket)
    return np.concatenate(ordered)


def repeated_starts(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, which of its strings of ``length`` bytes also start elsewhere in the segments."""
    data = np.frombuffer(bytes([SEPARATOR]).join(segments) + bytes([SEPARATOR]) * 8, np.uint8)
    sizes = np.array([len(s) for s in segments])
    begins = np.cumsum(sizes + 1) - sizes - 1
    valid = np.zeros(len(data) + 1, np.int64)
    np.add.at(valid, begins[sizes >= length], 1)
    np.add.at(valid, (begins + sizes - length + 1)[sizes >= length], -1)
    valid = np.cumsum(valid)[:-1] > 0
    order = suffix_array(data, length)
    order = order[valid[order]]
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    pair = np.arange(max(0, len(order) - 1))
    for offset in [*range(0, length - 7, 8), length - 8]:  # adjacent common prefixes, eight bytes at a time
        pair = pair[words[order[pair] + offset] == words[order[pair + 1] + offset]]
    repeated = np.zeros(len(data), bool)
    repeated[order[pair]] = repeated[order[pair + 1]] = True
    return [repeated[b : b + max(0, s - length + 1)] for b, s in zip(begins.tolist(), sizes.tolist())]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return edges[::2], edges[1::2] - 1


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The codes of all words of the texts, where each text's codes end, and for each word its start
    and end in the texts joined by single bytes and the start of its code.

    The first byte of a code occurs nowhere else, so equal strings of codes begin at the same place
    of a word. A run of over ``LONGEST_WORD`` bytes is followed by a space.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, ends = word_bounds(data)
    long = ends - starts > LONGEST_WORD
    sizes = np.where(long, ends - starts + 1, CODE)
    places = np.append(0, np.cumsum(sizes))
    codes = np.full(places[-1], 32, np.uint8)
    for start, end, place in zip(starts[long].tolist(), ends[long].tolist(), places[:-1][long].tolist()):
        codes[place : place + end - start] = data[start:end]
    hashes, at = SubstringHash(data)(starts[~long], ends[~long]), places[:-1][~long]
    codes[at] = 0xF8 | (hashes & np.uint64(3)).astype(np.uint8)
    for i in range(1, CODE):
        codes[at + i] = (hashes >> np.uint64(7 * i) & np.uint64(127)).astype(np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return codes, places[np.searchsorted(starts, text_ends)], starts, ends, places[:-1]


def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the texts in the second column by the codes of their words."""
    for block, raw in blocks(batches, 1):
        codes, ends, *_ = word_codes(raw)
        joined, cuts = codes.tobytes(), [0, *ends.tolist()]
        yield pa.record_batch([block.column(0), pa.array([joined[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["key", "raw"])


def covered(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in one of the ranges."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, begin, 1)
    np.add.at(edge, end, -1)
    return np.cumsum(edge)[:-1] > 0


def covered_words(text: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which bytes of the text belong to words whose whole codes lie in the ranges, or to the white space after them."""
    codes, _, starts, ends, places = word_codes([text])
    gone = covered(len(codes), begin, end)
    whole = np.logical_and.reduceat(gone, places)
    found = np.append(np.zeros(starts[0], bool), np.repeat(whole, np.diff(np.append(starts, len(text)))))
    for i in np.flatnonzero(ends - starts > LONGEST_WORD):
        found[starts[i] : ends[i]] = gone[places[i] : places[i] + ends[i] - starts[i]]
    return found


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _row_key(id_col: str, text_col: str) -> Column:
    return F.struct(F.col(id_col).cast("string").alias("id"), F.xxhash64(text_col).alias("h")).alias("key")


def _counted_ranges(segments: DataFrame, length: int) -> DataFrame:
    """``gram``, ``content``, ``a``, ``b``: ranges of string starts in the segments that occur in
    another segment too, found by counting.

    Segments are cut into ranges of starts at fixed distances from the anchor. All strings of a
    range share its middle bytes, so a range whose middle occurs once holds no repeat, and ranges
    equal as a whole are repeats. Of what is left, one of each distinct range is cut further.
    """
    start = segments.select("gram", "content", F.lit(0).alias("a"), (F.length("segment") - length).alias("b"))
    ranges = []
    for size in RANGES:
        cut = start.join(segments, ["gram", "content"]).withColumn("k", F.explode(F.expr(f"sequence(floor((anchor - b) / {size}), floor((anchor - a) / {size}))")))
        cut = cut.select(
            "gram", "content", "anchor", "segment", F.expr(f"int(greatest(a, anchor - (k + 1) * {size} + 1))").alias("a"), F.expr(f"int(least(b, anchor - k * {size}))").alias("b"),
            F.expr(f"xxhash64(gram, k, substring(segment, int(anchor - k * {size}) + 1, {length - size + 1}))").alias("middle"),
        )
        bytes_of = F.expr(f"xxhash64(a - anchor, b - anchor, substring(segment, a + 1, b - a + {length}))")
        cut = _stored(cut.select("gram", "content", "a", "b", "middle", bytes_of.alias("all")), "ranges")
        kinds = cut.groupBy("middle", "all").agg(F.count("*").alias("n"), F.min(F.struct("gram", "content", "a", "b")).alias("one"))
        kinds = _stored(kinds, "range-kinds")
        ranges.append(cut.join(kinds.filter("n > 1").select("middle", "all"), ["middle", "all"]).select("gram", "content", "a", "b"))
        several = _stored(kinds.groupBy("middle").count().filter("count > 1").select("middle"), "open-middles")
        start = kinds.join(several, "middle").select("one.*")
    return reduce(DataFrame.unionByName, ranges).select("gram", "content", F.col("a").cast("long"), F.col("b").cast("long"))


def repeated_spans(docs: DataFrame, id_col: str, text_col: str, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """``key`` (a struct that identifies a row by identifier and text) and ``begin``, ``end``:
    byte ranges covered by strings of ``length`` bytes that start more than once. Ranges may overlap.
    With ``words`` they are ranges of the texts' word codes, and strings have that many words."""
    if words is not None:
        length = CODE * words
    if length <= max(GRAM + 8, *RANGES):
        raise ValueError(f"length must be at least {GRAM + 9}")
    send_library(docs.sparkSession)
    texts = docs.select(_row_key(id_col, text_col), F.col(text_col).cast("binary").alias("raw"))
    if words is not None:
        texts = texts.mapInArrow(encode_words, "key struct<id:string,h:long>, raw binary")

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, raw in blocks(batches, 1):
            sizes = np.array([len(r) for r in raw])
            if sizes.max(initial=0) < length:
                continue
            begins = np.cumsum(sizes + 1) - sizes - 1
            data = np.frombuffer(bytes([SEPARATOR]).join(raw), np.uint8)
            text, first, last, anchor, gram, content = anchors(data, begins, begins + sizes, length)
            yield pa.record_batch(
                [block.column(0).take(pa.array(text)), pa.array(gram.view(np.int64)), pa.array(content.view(np.int64)), pa.array(first - begins[text]), pa.array(last - begins[text]), pa.array((anchor - first).astype(np.int32))],
                names=["key", "gram", "content", "first", "last", "anchor"],
            )

    found = _stored(texts.mapInArrow(find, "key struct<id:string,h:long>, gram long, content long, first long, last long, anchor int"), "anchors")
    shared = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("content").alias("c0"), F.max("content").alias("c1")).filter("n > 1")
    shared = _stored(shared.select("gram", (F.col("c0") != F.col("c1")).alias("mixed")), "shared-grams")
    found = _stored(found.join(shared, "gram"), "shared-anchors")
    whole = found.filter("not mixed").select("key", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))

    mixed = found.filter("mixed")
    one = F.struct("key.id", "key.h", "first", "last", "anchor")
    distinct = _stored(mixed.groupBy("gram", "content").agg(F.count("*").alias("copies"), F.min(one).alias("one")), "segments")
    many = _stored(distinct.groupBy("gram").count().select("gram", (F.col("count") > SORTED_TOGETHER).alias("many")), "group-sizes")
    places = distinct.join(many, "gram").select(F.struct("one.id", "one.h").alias("key"), "gram", "content", "many", "one.first", "one.last", "one.anchor")
    # A row that occurs several times gives its segment several times.
    segments = texts.join(places, "key").select(
        "gram", "content", "many", "anchor", F.expr(f"substring(raw, int(first) + 1, int(last - first) + {length})").alias("segment")
    ).dropDuplicates(["gram", "content"])
    segments = _stored(segments, "segment-texts")

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: list[int] = []
        contents: list[int] = []
        waiting: list[bytes] = []

        def result() -> pa.RecordBatch:
            rows = [(g, c, int(a), int(b)) for g, c, m in zip(grams, contents, repeated_starts(waiting, length)) for a, b in zip(*runs(m))]
            columns = list(zip(*rows)) or [[]] * 4
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["gram", "content", "a", "b"])

        size = 0
        for batch in batches:
            for gram, content, segment in zip(*(column.to_pylist() for column in batch.columns)):
                if size > ARRAY_BYTES and gram != grams[-1]:  # all segments of a gram stay together
                    yield result()
                    grams, contents, waiting, size = [], [], [], 0
                grams.append(gram)
                contents.append(content)
                waiting.append(segment)
                size += len(segment)
        if waiting:
            yield result()

    few = segments.filter("not many").select("gram", "content", "segment").repartition("gram").sortWithinPartitions("gram")
    ranges = few.mapInArrow(sort, "gram long, content long, a long, b long")

    ranges = ranges.unionByName(_counted_ranges(segments.filter("many").drop("many"), length))

    copied = distinct.filter("copies > 1").select("gram", "content")
    partly = mixed.join(ranges, ["gram", "content"]).select("key", (F.col("first") + F.col("a")).alias("begin"), (F.col("first") + F.col("b") + length).alias("end"))
    fully = mixed.join(copied, ["gram", "content"]).select("key", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))
    return whole.unionByName(partly).unionByName(fully)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, whole_characters: bool = False, carry: Sequence[str] = (), words: int | None = None
) -> DataFrame:
    """One row per input row: the identifier, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``spans`` (their byte ranges) and ``kept`` (the remaining bytes, binary).

    A byte goes when a string of ``length`` bytes that covers it also starts anywhere else, in the
    same text or another; all occurrences go. Texts are judged as given, not after removals, and no
    string runs across texts. Null counts as empty. A row that occurs twice repeats itself.
    With ``whole_characters`` a character of which any byte would stay is kept whole. Columns named
    in ``carry`` come along in a struct ``carried``.

    With ``words``, strings of that many words count instead of ``length`` bytes, whatever white
    space is between the words; the white space after a removed word goes too. In runs of over
    ``LONGEST_WORD`` bytes without white space, every ``CODE`` bytes count as a word.
    """
    spans = repeated_spans(docs, id_col, text_col, length, words)
    found = _stored(spans.groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("found")), "repeat-spans")
    texts = docs.select(_row_key(id_col, text_col), F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("raw"), F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    joined = texts.join(found, "key", "left").select("_id", "raw", "found.begin", "found.end", "carried")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, raw in blocks(batches, 1):
            out = []
            for text, begin, end in zip(raw, block.column(2), block.column(3)):
                if not begin.is_valid or not len(begin):
                    out.append((len(text), 0, 0, [], text))
                    continue
                ranges = begin.values.to_numpy(), end.values.to_numpy()
                gone = covered(len(text), *ranges) if words is None else covered_words(text, *ranges)
                data = np.frombuffer(text, np.uint8)
                if whole_characters:
                    heads = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.append(heads, len(data))))
                first, last = runs(gone)
                out.append((len(text), int(gone.sum()), len(first), np.stack([first, last + 1], 1).tolist(), data[~gone].tobytes()))
            n_bytes, n_removed, n_spans, ranges, kept = zip(*out)
            yield pa.record_batch(
                [block.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(ranges, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary()), block.column(4)],
                names=["_id", "n_bytes", "n_removed", "n_spans", "spans", "kept", "carried"],
            )

    schema = StructType([joined.schema["_id"]]).add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    schema = schema.add("spans", ArrayType(ArrayType(LongType()))).add("kept", "binary").add(joined.schema["carried"])
    result = joined.mapInArrow(cut, schema).withColumnRenamed("_id", id_col)
    return result if carry else result.drop("carried")


def repeat_digests(spark: SparkSession, base: str) -> DataFrame:
    """What ``remove_repeats`` takes from every document of ``base``, with the SHA-256 digest of what stays."""
    cut = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
