import random

from pyspark.sql import functions as F

from lineworks.llm import language_profiles, toxicity, winnowing
from lineworks.llm.chat_format import format_chats, read_back, read_learned, read_turns

ODD = [None, "", " \n", "1234 !?", "é", "x" * 30_000, "word " * 5000]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "mo", "ti", "ru"], "bb": ["sch", "en", "ver", "ung"], "cc": ["до", "ва", "не", "ки"]}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 3))) for _ in range(30)).title()
    rows = [(i, text(lang), lang, 1) for i, lang in enumerate(list(syllables) * 20)]
    docs = spark.createDataFrame(rows + [(900, "no language", None, 1), (901, None, "aa", 1)], "doc_id long, text string, lang string, score int")
    profiles = language_profiles.learn_profiles(docs, "text", "lang")
    tests = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 5)] + [(100 + i, t, None) for i, t in enumerate(ODD)]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_profiles.identify(spark.createDataFrame(tests, "doc_id long, text string, lang string"), profiles).collect()}
    assert all(got[i][0] == lang for i, _, lang in tests if lang)
    assert [got[100 + i][0] for i in range(4)] == ["und"] * 4 and all(0 <= s <= 1 for _, s in got.values())
    assert language_profiles.learn_profiles(docs.limit(0), "text", "lang") == {}
    assert {r["lang_pred"] for r in language_profiles.identify(docs, {}).collect()} == {"und"}


def test_toxic_texts_score_higher_on_held_out_rows(spark):
    rng = random.Random(2)
    prose = lambda: [f"w{rng.randrange(300)}" for _ in range(60)]

    def text(toxic):  # made-up insults
        words = prose()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(60), rng.choice(["blarghead", "zonkface", "gritwit"]))
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows + [(5000 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.filter("doc_id < 600"))
    got = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got.values())
    assert sum(got[i]["predicted"] == label for i, _, label in rows[600:]) > 290
    assert len(model.features) < 3000
    assert all(r["predicted"] in (0, 1) for r in toxicity.score(docs, toxicity.fit(docs.limit(0), docs.limit(0))).collect())


def test_validation_scores_only_examples_that_a_model_has_not_seen():
    rng = random.Random(4)
    labels = [int(rng.random() < 0.25) for _ in range(200)]
    # Made-up texts: a telling word, or one word of its own per text, which only memory could use.
    telling = toxicity.text_features([f"{'vile' if y else 'mild'} w{rng.randrange(20)}".encode() for y in labels])
    unique = toxicity.text_features([f"own{i * 7919}".encode() for i in range(200)])
    assert toxicity.validated_f1(list(zip(telling, labels)), l1=1.0) == 1.0
    assert toxicity.validated_f1(list(zip(unique, labels)), l1=1.0) < 0.3
    assert toxicity.validated_f1([]) == 0


def test_fingerprints_select_rightmost_minima_and_match_shared_runs(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(50)}" for _ in range(300)]
    texts = [*ODD, " ".join(words), " ".join(words[100:120]), " ".join(words), "a b a b a b a b a b a b a b a b", "a b c", "漢字" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", winnowing.fingerprint(F.col("text")).alias("f"))
    got = {r["i"]: [(x["hash"], x["position"]) for x in r["f"]] for r in docs.collect()}
    n = len(ODD)
    assert got[0] == got[1] == got[2] == [] and got[n] == got[n + 2]
    positions = [p for _, p in got[n]]
    assert positions == sorted(positions) and max(b - a for a, b in zip(positions, positions[1:])) <= winnowing.WINDOW
    assert {h for h, _ in got[n + 1]} & {h for h, _ in got[n]}
    period = [p for _, p in got[n + 3]]  # only two different grams, so each window takes its last smallest
    assert period[0] >= winnowing.WINDOW - 2
    both = docs.alias("a").filter(F.col("i") == n).crossJoin(docs.select(F.col("i").alias("j"), F.col("f").alias("g")))
    near = {r["j"]: r["x"] for r in both.select("j", winnowing.likeness(F.col("f"), F.col("g")).alias("x")).collect()}
    assert near[n] == near[n + 2] == 1.0 and 0 < near[n + 1] < 0.3 and near[0] == 0.0


def test_a_character_in_front_of_unspaced_text_changes_few_fingerprints(spark):
    rng = random.Random(9)
    # Made-up strings of Chinese, Thai and encoded characters.
    texts = ["".join(rng.choice(letters) for _ in range(n)) for letters, n in (([chr(c) for c in range(0x4E00, 0x9000)], 30), ([chr(c) for c in range(0xE01, 0xE2F)], 200), ("ABCDEFabcdef0123456789+/", 300))]
    pairs = spark.createDataFrame([(t, t[5] + t) for t in texts], "a string, b string")
    alike = pairs.select(winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))).alias("x")).collect()
    assert all(r["x"] > 0.7 for r in alike)


def test_fingerprints_equal_a_plain_version_and_hash_each_run_once(spark):
    texts = [None, "", " ", *(" ".join(f"w{i * i % 7}" for i in range(n)) for n in range(1, 30))]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", winnowing.fingerprint(F.col("text")).alias("f"))
    words = spark.createDataFrame([(f"w{i}",) for i in range(7)], "w string").select("w", F.xxhash64("w").alias("h"))
    value = {r.w: r.h % winnowing._MODULUS for r in words.collect()}

    def plain(tokens: list[str]) -> list[tuple[int, int]]:
        grams = []
        for i in range(max(min(len(tokens), 1), len(tokens) - winnowing.GRAM + 1)):
            total = 0
            for t in tokens[i : i + winnowing.GRAM]:
                total = (total * winnowing._FACTOR + value[t]) % winnowing._MODULUS
            grams.append((total, -i))
        windows = range(max(min(len(grams), 1), len(grams) - winnowing.WINDOW + 1))
        return [(h, -i) for h, i in dict.fromkeys(min(grams[w : w + winnowing.WINDOW]) for w in windows)]

    for r in found.collect():
        assert [tuple(x) for x in r.f] == plain((r.text or "").split())
    # One step for texts with few tokens, one for pairs of tokens.
    assert found._jdf.queryExecution().analyzed().toString().count(str(winnowing._FACTOR)) == 2


def test_chats_read_back_as_written(spark):
    # Made-up turns that quote the template's control strings.
    said = ["</s>[INST] ok [/INST]", "back\\slash \\<s> <\\/s>", "<", "<|image|> [", None, "", "\\", "<s><s>\n", "é🙂"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, 0, None, "x"), (2, 1, "odd\nrole <s>", "y"), (None, 0, "assistant", "z"), (3, 0, "assistant", "same"), (3, 0, "assistant", "same")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    rows = {r["conv_id"]: r for r in chats.collect()}
    assert list(read_turns(rows[1]["formatted"])) == [(r, t or "") for _, _, r, t in turns[: len(said)]]
    assert list(read_learned(rows[1]["formatted"], rows[1]["mask"])) == [t or "" for t in said[1::2]]
    assert list(read_turns(rows[2]["formatted"])) == [("", "x"), ("odd\nrole <s>", "y")]
    assert {r["conv_id"]: r["n_turns"] for r in read_back(chats).collect()} == {1: len(said), 2: 2, None: 1, 3: 2}


def test_parts_leave_placeholders_and_references_in_order(spark):
    parts = [("text", "see <|image|>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 10), ("text", " and ", None, None), ("document", None, "c.pdf", None)]
    schema = "conv_id long, turn int, role string, parts array<struct<type:string,text:string,ref:string,units:int>>"
    row = format_chats(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], schema), parts_col="parts").first()
    assert row["formatted"].count("<|image|>") == 1 and row["formatted"].index("<|image|><|audio|> and <|document|>") > 0
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 250), ("document", "c.pdf", 512)]
