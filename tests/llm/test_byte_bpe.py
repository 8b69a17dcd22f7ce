import os

import numpy as np
import tiktoken

from lineworks.llm import byte_bpe


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path(os.environ["TOKENIZER_DIR"]))
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [
        None, "", " ", "\n\n  x", "it's we'll DON'T", "naïve café — 東京タワー 🙂🙂", "a" * 300, "ab" * 200, "   " * 50,
        "<|endoftext|> is ordinary text", "0123456789 " * 30, "word " * 2000, "same", "same", "é‍\x00\x7f",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    encoded = byte_bpe.encode(docs, ranks)
    back = {r["doc_id"]: bytes(r["bytes"]) for r in byte_bpe.decode(encoded, ranks).collect()}
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert r["n_tokens"] * 4 == len(r["token_ids"])
        assert bytes(r["decoded"]) == back[r["doc_id"]] == text.encode()


def test_empty_table(spark):
    ranks = byte_bpe.read_ranks(byte_bpe.vocabulary_path(os.environ["TOKENIZER_DIR"]))
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode(docs, ranks).collect() == []
