import re
from collections import Counter

from lineworks.llm import quality_votes as q


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def prose(n, k=0):
    return " ".join(f"w{(i * i + k) % 9973}" for i in range(n))


def test_statistics_equal_a_plain_count(spark):
    texts = [
        None, "", " \t\r\n\x0b\x0c ", "one", prose(8), prose(7) + " " + prose(7), prose(9) + "\n" + prose(9), "a " * 5000, prose(60) + "\n\n" + prose(30),
        "x\ny\nx\n \nx \n", "a\xa0b　c é🙂 #*$%&|<>", "tab\tsep\r\nline\r\nline\r\n", prose(3000), prose(20) * 3,
    ]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, n_words int")
    rows = q.judge(docs).collect()
    assert {r["doc_id"]: tuple(r[c] for c in q.BASE) for r in rows} == {i: counted(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_votes_keep_prose_and_reject_each_kind_of_junk(spark):
    # Made-up junk of several kinds among ordinary text.
    clean = [prose(100 + k, k) for k in range(60)]
    junk = [
        " | ".join(prose(80).split()), " ".join(w + "***" for w in prose(80).split()), prose(80).upper().replace(" ", "!! "),
        " ".join(w for w in prose(30).split() for _ in range(6)), "\n".join(["buy now at the shop"] * 20 + [prose(30)]),
    ]
    docs = spark.createDataFrame(list(enumerate(clean + junk + junk[:1])), "doc_id long, text string")
    kept = {r["doc_id"] for r in q.judge(docs).filter("kept").collect()}
    assert kept == set(range(len(clean)))


def test_accuracies_follow_agreement():
    odds = q.estimate({(-1, -1, 0): 80, (1, 1, 0): 800, (1, -1, 0): 5, (0, 0, 1): 100})
    assert all(o >= 0 for o in odds) and odds[0] > 2
    assert q.estimate({}) == []


def test_empty_table(spark):
    assert q.judge(spark.createDataFrame([], "doc_id long, text string")).collect() == []
