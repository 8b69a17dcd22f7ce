"""Packs tokenised documents into training sequences of a fixed length with little padding.

Documents are dealt at random into groups of a few thousand, and each group is packed on its own.
A document longer than a sequence fills whole sequences; what is left of it is packed by first-fit
decreasing. A tournament tree over the room left in the group's sequences finds the first one that
fits. The few sequences that stay far from full are cut into runs whose lengths are powers of two,
which need no padding.

Texts are shuffled once. A task holds the remainders of one group, less than a sequence for each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from lineworks.llm.byte_bpe import SPLIT_PATTERN, read_ranks, vocabulary_path
from lineworks.llm.workers import send_library

GROUP_DOCUMENTS = 4096
BATCH_PIECES = 4096
# A sequence with more padding than one part in this many is cut into powers of two.
OPEN_PART = 20
END_OF_TEXT = "<|endoftext|>"


class Piece(NamedTuple):
    """A run of one document's token ids."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


class FirstFit:
    """Bins of equal capacity; each inner node of the tree knows the most room below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Puts an item into the first bin with enough room and returns the bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            node += room[node] < size
        found = node - self.leaves
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def pack_decreasing(pieces: list[Piece], length: int) -> list[list[Piece]]:
    """First-fit decreasing: longer pieces first, equal ones in the order given."""
    bins = FirstFit(len(pieces), length)
    sequences: list[list[Piece]] = []
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        place = bins.place(len(piece.ids))
        if place == len(sequences):
            sequences.append([])
        sequences[place].append(piece)
    return sequences


def cut_to_powers(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """Cuts a sequence into runs whose lengths are the powers of two that its length is made of."""
    left = sum(len(p.ids) for p in sequence)
    run, room = [], 1 << (left.bit_length() - 1)
    for piece in sequence:
        while len(piece.ids):
            head = piece._replace(ids=piece.ids[:room])
            run.append(head)
            room -= len(head.ids)
            left -= len(head.ids)
            piece = piece._replace(start=piece.start + len(head.ids), ids=piece.ids[len(head.ids) :])
            if not room:
                yield run
                run, room = [], 1 << max(0, left.bit_length() - 1)


def pack_rests(pieces: list[Piece], length: int) -> Iterator[list[Piece]]:
    """The sequences of one group's pieces, each shorter than a sequence."""
    for sequence in pack_decreasing(pieces, length):
        padding = length - sum(len(p.ids) for p in sequence)
        yield from cut_to_powers(sequence) if padding * OPEN_PART > length else [sequence]


def pack_groups(documents: Iterable[tuple[int, Piece]], length: int) -> Iterator[tuple[int, list[Piece]]]:
    """Group and content of each sequence, for whole documents that come group by group."""
    held: list[Piece] = []
    current = 0
    for group, piece in documents:
        # Very many equal rows share a group; it is then packed in several parts.
        if group != current or len(held) == 2 * GROUP_DOCUMENTS:
            yield from ((current, sequence) for sequence in pack_rests(held, length))
            current, held = group, []
        whole = len(piece.ids) // length * length
        for begin in range(0, whole, length):
            yield group, [piece._replace(start=begin, ids=piece.ids[begin : begin + length])]
        if whole < len(piece.ids):
            held.append(piece._replace(start=whole, ids=piece.ids[whole:].copy()))
    yield from ((current, sequence) for sequence in pack_rests(held, length))


def pack_documents(
    docs: DataFrame, ranks: dict[bytes, int], length: int = 1024, end_id: int = 0, special: dict[str, int] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: the identifier, ``start`` (its document's ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens`` (ids of the whole
    document), ``sequence_id`` and ``offset`` (the piece's place in the sequence).

    Every document ends with ``end_id``, so a null or empty text has one id. ``special`` names
    strings in a text that stand for one id each. Repeated rows are packed as often as they occur, and
    rows without an identifier like all others. A sequence shorter than ``length`` is to be padded unless its length is a power of two.
    The result depends on the rows alone, not on how they are partitioned.
    """
    groups = -(-docs.count() // GROUP_DOCUMENTS) or 1
    special = special or {}

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Piece]]:
        encoding = tiktoken.Encoding("documents", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        for batch in batches:
            for doc, text, group in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                yield group, Piece(doc, 0, ids, len(ids))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        current, number = -1, 0
        for group, sequence in pack_groups(tokenise(batches), length):
            number = number + 1 if group == current else 0
            current, offset = group, 0
            for p in sequence:
                rows.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, (group << 32) + number, offset))
                offset += len(p.ids)
            if len(rows) >= BATCH_PIECES:
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=names)

    send_library(docs.sparkSession)
    text = F.col(text_col).cast("string")
    order = F.xxhash64(F.col(id_col), text)
    kept = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.pmod(order, F.lit(groups)).alias("_group"), order.alias("_order"))
    dealt = kept.repartition("_group").sortWithinPartitions("_group", "_order", "_id").select("_id", "_text", "_group")
    schema = StructType([StructField(id_col, kept.schema["_id"].dataType)]).add("start", "long").add("length", "long").add("ids", "binary").add("doc_tokens", "long").add("sequence_id", "long").add("offset", "long")
    names, kinds = schema.names, [to_arrow_type(field.dataType) for field in schema]
    return dealt.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens; ``ids_crc32`` is a checksum of each piece's ids."""
    ranks = read_ranks(vocabulary_path(name="byte_bpe_50k.tiktoken"))
    packed = pack_documents(spark.read.parquet(f"{base}/documents.parquet"), ranks, special={END_OF_TEXT: len(ranks)})
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
