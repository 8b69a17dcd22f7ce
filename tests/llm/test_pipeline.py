import random

import numpy as np

import corpus_pipeline
from lineworks.llm import byte_bpe


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(n))
    near = prose(200).split()
    passage = prose(120)
    texts = [prose(150) for _ in range(40)] + [" ".join(near), " ".join(near[:-1] + ["changed"])]
    texts += [prose(200) + " " + passage, passage + " " + prose(200), "buy now " * 60, None, ""]
    rows = [(i, t, "en", f"web{i % 2}", len(t or "")) for i, t in enumerate(texts)] + [(None, prose(90), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen.append({r["doc_id"]: r["text"] for r in docs.collect()})
    assert set(seen[0]) == {None, *range(44)}
    assert set(seen[1]) == {None, *range(44)} - {41}
    assert set(seen[2]) == set(seen[1])
    assert passage not in seen[2][42] and passage not in seen[2][43] and seen[2][0] == texts[0]

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    by_bytes = {v: k for k, v in byte_bpe.read_ranks(byte_bpe.vocabulary_path()).items()}
    for r in out:
        assert b"".join(by_bytes[i] for i in np.frombuffer(r["token_ids"], "<u4").tolist()).decode() == seen[2][r["doc_id"]]
    assert len(out) >= 0.8 * len(seen[2])


def test_repeated_passages_of_51_short_words_go(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda n, longest: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, longest))) for _ in range(n))
    passage, own = prose(51, 4), [prose(100, 8) for _ in range(4)]
    rows = [(i, f"{own[2 * i]} {passage} {own[2 * i + 1]}", "en", "web", 0) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.remove_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert got == {i: f"{own[2 * i]} {own[2 * i + 1]}" for i in range(2)}


def test_one_copy_stays_of_repeated_rows_and_rows_without_identifier(spark, tmp_path):
    rng = random.Random(8)
    repeated, unnamed, named, near, other, alone = (" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(150)) for _ in range(6))
    texts = [(1, repeated), (1, repeated), (None, unnamed), (None, unnamed), (None, named), (2, named), (None, near), (None, near + " more"), (3, other), (4, other), (4, alone)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    got = [(r["doc_id"], r["text"].removesuffix(" more")) for r in docs.collect()]
    assert sorted(got, key=str) == sorted([(1, repeated), (None, unnamed), (2, named), (None, near), (3, other), (4, alone)], key=str)
