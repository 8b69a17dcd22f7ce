import random

import numpy as np

from lineworks.llm import suffix_dedup as s


def brute(texts, length):
    seen = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((int(gone.sum()), len(s.runs(gone)[0]), bytes(np.frombuffer(t, np.uint8)[~gone])))
    return out


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(3)
    for text in (b"banana", b"aaaa", b"abab" * 5, bytes(rng.choice(b"ab\xff") for _ in range(300)), bytes(rng.randrange(256) for _ in range(500))):
        order = s.suffix_array(np.frombuffer(text, np.uint8), 1000).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def test_removal_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghéß漢") for _ in range(rng.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage, shared = prose(60), prose(25)
    near = prose(150).split()
    texts = [None, "", "short", prose(100), "x" * 700, "ab" * 400, prose(40) + passage + prose(3), passage, prose(9) + passage + prose(50) + passage]
    texts += [prose(100)] * 2 + [prose(5) + shared + prose(5) for _ in range(12)]
    for i in range(6):  # copies with one word changed
        changed = list(near)
        changed[20 * i + 3] = word() + "!"
        texts.append(" ".join(changed))
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)] + [(3, texts[3], 1, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gram int, key string")
    want = brute([(t or "").encode() for _, t, *_ in rows], 120)
    for together in (400, 4):  # the second run resolves the larger groups by counting hashes
        monkeypatch.setattr(s, "SORTED_TOGETHER", together)
        got = [(r["doc_id"], (r["n_removed"], r["n_spans"], bytes(r["kept"]))) for r in s.remove_repeats(docs, length=120).collect()]
        assert sorted(got) == sorted((r[0], w) for r, w in zip(rows, want))
    assert [r["n_removed"] for r in s.remove_repeats(docs.limit(0), length=120).collect()] == []
    for r in s.remove_repeats(docs, length=120, whole_characters=True).collect():
        bytes(r["kept"]).decode()


def test_passages_are_measured_in_words(spark):
    rng = random.Random(6)
    prose = lambda n, longest=9: " ".join("".join(rng.choice("abcdefghéß") for _ in range(rng.randint(1, longest))) for _ in range(n))
    short, wide, few = prose(51, 2), prose(51), prose(50, 30)
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(150))
    texts = [f"{prose(30)} {p} {prose(30)}" for p in (short, short, wide, wide.replace(" ", "\n "), few, few)]
    texts += [prose(9) + unspaced + prose(9), "漢" + unspaced, None, "", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in s.remove_repeats(docs, words=51, whole_characters=True).collect()}
    for i, passage in enumerate([short, short, wide, wide.replace(" ", "\n ")]):
        assert kept[i] == texts[i].replace(passage + " ", "")
    assert kept[4] == texts[4] and kept[5] == texts[5]
    assert kept[6] == texts[6].replace(unspaced, "") and kept[7] == "漢"
    assert [kept[i] for i in (8, 9, 10)] == ["", "", " \n"]
