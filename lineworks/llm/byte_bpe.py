"""Byte-level BPE encoding and decoding with DuckDB recursive queries inside each partition.

Texts are split into words by a pattern. The words a partition has not seen yet become rows of
(word, token position, token); a recursive query joins neighbouring tokens with the merge table
and contracts each word's leftmost pair of the lowest rank until no pair is left. Decoding joins
token rows with the vocabulary and aggregates their bytes in token order.

Each task holds one block of texts and one bounded dictionary of encoded words. There is no
shuffle. The vocabulary file is read and its merge table made once, where the job is defined; both
have a fixed size.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineworks.llm.workers import send_library

# Splits text into words before merging; merges never cross words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts are worked through in blocks of about this many characters, words in blocks of this many bytes.
TEXT_BLOCK = 400_000
WORD_BLOCK = 200_000
# Merge steps per query. Longer words go on from where they stopped, which bounds the rows of one query.
STEPS = 48
# Encoded words a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
# Tokens that are decoded in one query.
TOKEN_BLOCK = 200_000

MERGE_SQL = f"""
WITH RECURSIVE work(step, word, pos, tok, next_tok, next_pos) AS (
    SELECT 0, word, pos, tok, next_tok, next_pos FROM start
    UNION ALL (
        WITH pairs AS MATERIALIZED (
            SELECT work.*, merges.merged
            FROM work LEFT JOIN merges ON merges.left_tok = work.tok AND merges.right_tok = work.next_tok
            WHERE step < {STEPS}
        ), lowest AS (
            SELECT word, min((merged::BIGINT << 32) + pos) AS key, arg_min(next_pos, (merged::BIGINT << 32) + pos) AS gone
            FROM pairs WHERE merged IS NOT NULL GROUP BY word
        ), chosen AS MATERIALIZED (
            SELECT lowest.word, (key >> 32)::INT AS made, (key & 4294967295)::INT AS spot, gone,
                   pairs.next_tok AS after_tok, pairs.next_pos AS after_pos
            FROM lowest JOIN pairs ON pairs.word = lowest.word AND pairs.pos = lowest.gone
        )
        SELECT step + 1, word, pos,
               CASE WHEN pos = spot THEN made ELSE tok END,
               CASE WHEN pos = spot THEN after_tok WHEN next_pos = spot THEN made ELSE next_tok END,
               CASE WHEN pos = spot THEN after_pos ELSE next_pos END
        FROM pairs JOIN chosen USING (word)
        WHERE pos <> gone
    )
), last AS (SELECT word, max(step) AS step FROM work GROUP BY word)
SELECT step, word, pos, tok, next_tok, next_pos FROM work JOIN last USING (word, step) ORDER BY word, pos
"""

# Each byte is a character up to U+00FF here, as bytes can't be aggregated. One thread keeps the order.
DECODE_SQL = """
SELECT item, string_agg(chars, '')
FROM (SELECT item, pos, chars FROM ids JOIN vocabulary USING (tok) ORDER BY pos)
GROUP BY item
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file (one base64 token and rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary(NamedTuple):
    """Token bytes with their ids, and every pair of tokens that makes up another one: left, right and merged ids."""

    ranks: dict[bytes, int]
    merges: np.ndarray


def vocabulary_of(ranks: dict[bytes, int]) -> Vocabulary:
    merges = [
        (ranks[token[:i]], ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    return Vocabulary(ranks, np.array(merges, np.int32).reshape(-1, 3).T)


class WordCodec:
    """A DuckDB connection that holds one vocabulary, encodes words and decodes lists of ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        ranks, (left, right, merged) = vocabulary
        self._table("merges", left_tok=left, right_tok=right, merged=merged)
        self._table("vocabulary", tok=np.array(list(ranks.values()), np.int32), chars=[token.decode("latin-1") for token in ranks])
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """A dictionary that gives at least these non-empty words their ids, as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = [word for word in words if word not in self.known]
        block: list[bytes] = []
        begin = size = 0
        for end, word in enumerate(new, 1):
            block.append(word.encode())
            size += len(block[-1])
            if size >= WORD_BLOCK or end == len(new):
                self._encode_block(new[begin:end], block)
                begin, size, block = end, 0, []
        return self.known

    def _encode_block(self, names: list[str], words: list[bytes]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        tok = self.byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        pos = (np.arange(len(tok)) - np.repeat(ends - lengths, lengths)).astype(np.int32)
        next_tok = np.append(tok[1:], -1).astype(np.int32)
        next_tok[ends - 1] = -1
        rows = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "pos": pos, "tok": tok, "next_tok": next_tok, "next_pos": pos + 1,
        }
        while len(rows["word"]):
            self._table("start", **rows)
            out = self.db.execute(MERGE_SQL).fetchnumpy()
            rows = {name: np.asarray(out[name]) for name in ("word", "pos", "tok", "next_tok", "next_pos")}
            stopped = np.asarray(out["step"]) >= STEPS
            done, packed = rows["word"][~stopped], rows["tok"][~stopped].astype("<u4").tobytes()
            cuts = np.flatnonzero(np.diff(done, prepend=-1, append=-1)).tolist() if len(done) else []
            for word, begin, end in zip(done[cuts[:-1]].tolist(), cuts, cuts[1:]):
                self.known[names[word]] = packed[4 * begin : 4 * end]
            rows = {name: column[stopped] for name, column in rows.items()}

    def decode(self, items: list[bytes]) -> list[bytes]:
        """The bytes that each item's packed token ids stand for."""
        found = [b""] * len(items)
        begin = 0
        while begin < len(items):
            end, size = begin, 0
            while end < len(items) and (end == begin or size + len(items[end]) <= 4 * TOKEN_BLOCK):
                size += len(items[end])
                end += 1
            if size:
                tok = np.frombuffer(b"".join(items[begin:end]), "<u4").astype(np.int32)
                lengths = [len(item) // 4 for item in items[begin:end]]
                rows = pa.table({"item": np.repeat(np.arange(begin, end), lengths), "pos": np.arange(len(tok), dtype=np.int32), "tok": tok})
                self.db.register("ids", rows)
                for item, chars in self.db.execute(DECODE_SQL).fetchall():
                    found[item] = chars.encode("latin-1")
            begin = end
        return found


def _blocks(batches: Iterable[pa.RecordBatch], column: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each piece holds about ``limit`` characters or bytes, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns: the identifier, ``n_tokens`` (long), ``token_ids`` (binary: ids as little-endian
    unsigned 32-bit integers) and ``decoded`` (binary: the bytes that the ids stand for).

    One row per input row, repeated rows included. A null or empty text has no tokens. Special
    tokens are not recognised: their names in a text are ordinary text. The time for one word
    grows with the square of its length, so an unbroken run of very many letters is slow.
    """

    vocabulary = vocabulary_of(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, split = WordCodec(vocabulary), regex.compile(SPLIT_PATTERN).findall
        for block in _blocks(batches, 1, TEXT_BLOCK):
            split_texts = [split(text) if text else [] for text in block.column(1).to_pylist()]
            ids = codec.learn(set().union(*split_texts))
            packed = [b"".join([ids[word] for word in words]) for words in split_texts]
            texts = codec.decode(packed)
            yield pa.record_batch(
                [block.column(0), pa.array([len(p) // 4 for p in packed], pa.int64()), pa.array(packed, pa.binary()), pa.array(texts, pa.binary())],
                names=[id_col, "n_tokens", "token_ids", "decoded"],
            )

    send_library(docs.sparkSession)
    kept = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    id_type = kept.schema[id_col].dataType.simpleString()
    return kept.mapInArrow(run, f"`{id_col}` {id_type}, n_tokens long, token_ids binary, decoded binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Columns: the identifier and ``bytes``, decoded from packed token ids (null: no bytes)."""

    vocabulary = vocabulary_of(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = WordCodec(vocabulary)
        for block in _blocks(batches, 1, TEXT_BLOCK):
            items = [packed or b"" for packed in block.column(1).to_pylist()]
            yield pa.record_batch([block.column(0), pa.array(codec.decode(items), pa.binary())], names=[id_col, "bytes"])

    send_library(encoded.sparkSession)
    kept = encoded.select(F.col(id_col), F.col(ids_col).alias("_ids"))
    return kept.mapInArrow(run, f"`{id_col}` {kept.schema[id_col].dataType.simpleString()}, bytes binary")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """The rank file ``name`` (default: the multilingual vocabulary) in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and SHA-256 digests of the packed ids and of the decoded bytes."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return encode(docs, read_ranks(vocabulary_path())).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
