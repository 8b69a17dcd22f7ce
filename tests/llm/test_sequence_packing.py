"""Packed sequences give back every document's ids, whole and once, with little padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lineworks.llm import sequence_packing
from lineworks.llm.byte_bpe import read_ranks, vocabulary_path
from lineworks.llm.sequence_packing import END_OF_TEXT, FirstFit, pack_documents, packed_documents


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(name="byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def padding(rows, length: int) -> int:
    """Checks that sequences are gapless and not too long, and counts their padding."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    total = 0
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end and size > 0
            end += size
        assert end <= length
        total += 0 if end & (end - 1) == 0 else length - end
    return total


def test_first_fit_takes_the_first_bin_with_room():
    random = np.random.default_rng(5)
    bins, room = FirstFit(200, 50), [50] * 200
    for size in random.integers(1, 51, 200).tolist():
        expected = next(i for i, free in enumerate(room) if free >= size)
        room[expected] -= size
        assert bins.place(size) == expected


def test_every_id_lies_in_one_piece(spark, ranks, tokenizer, monkeypatch):
    monkeypatch.setattr(sequence_packing, "GROUP_DOCUMENTS", 40)
    random = np.random.default_rng(7)
    texts = [" ".join(random.choice(["data", "été", "漢字", "x1", "\n\n", "  "], n)) for n in random.integers(0, 150, 200)]
    texts += [None, "", "same", "same", f"a {END_OF_TEXT} inside a text", "z" * 3000, "one two " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_documents(docs, ranks, length=64, special={END_OF_TEXT: len(ranks)}).collect()
    found = defaultdict(dict)
    for row in rows:
        found[row["doc_id"]][row["start"]] = row
    for doc, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = [found[doc][start] for start in sorted(found[doc])]
        assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == ids
        assert [p["start"] for p in pieces] == np.cumsum([0] + [p["length"] for p in pieces])[:-1].tolist()
        assert {p["doc_tokens"] for p in pieces} == {len(ids)}
    assert padding(rows, 64) <= 0.02 * sum(row["length"] for row in rows)
    again = pack_documents(docs.repartition(7), ranks, length=64, special={END_OF_TEXT: len(ranks)}).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_repeated_and_unnamed_rows(spark, ranks):
    rows = pack_documents(spark.createDataFrame([(None, "a b")] * 30 + [(1, "c")] * 2, "doc_id string, text string"), ranks, length=16).collect()
    assert sum(row["length"] for row in rows) == 30 * 3 + 2 * 2
    assert padding(rows, 16) <= 8


def test_no_documents(spark, ranks):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []


def test_given_documents_have_little_padding(spark, sf001):
    rows = packed_documents(spark, sf001).collect()
    assert padding(rows, 1024) <= 0.01 * sum(row["length"] for row in rows)
