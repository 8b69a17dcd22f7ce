"""The conversation trie against a trie built in plain Python."""

import hashlib
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lineworks.llm.prefix_trie import BLOCK, list_digests, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = []
    for node in members:
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        children = sum(len(b) == len(node) + 1 for b in below)
        leaves = sum(not any(len(o) == len(b) + 1 and o[: len(b)] == b for o in below) for b in below)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if ends[node] else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), children, leaves, saved, digest))
    return sorted(rows, key=str)


def built_trie(spark, rows, listed=None) -> list[tuple]:
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), listed)
    found = trie.nodes.join(list_digests(trie.ends), "ending", "left").drop("ending")
    return sorted(map(tuple, found.collect()), key=str)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dictionaries(st.integers(-3, 3000), st.lists(st.tuples(st.sampled_from(["user", ""]), st.sampled_from(["a", "é", ""])), min_size=1, max_size=4), min_size=1, max_size=12))
def test_any_conversations(spark, conversations):
    rows = [(conv, i, *turn) for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    assert built_trie(spark, rows) == plain_trie(conversations)


def test_odd_rows(spark):
    # Made up: null and repeated turns, a null identifier, a conversation without turns.
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "", "first"), (None, 0, "user", "lost")]
    conversations = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")], 9: []}
    assert built_trie(spark, rows, spark.createDataFrame([(1,), (9,), (9,), (None,)], "id long")) == plain_trie(conversations)


def test_many_copies_end_in_several_blocks(spark):
    conversations = {conv: [("user", "same")] for conv in range(5, 3 * BLOCK)}
    rows = [(conv, 0, *turns[0]) for conv, turns in conversations.items()]
    assert built_trie(spark, rows) == plain_trie(conversations)


def test_no_conversations(spark):
    assert built_trie(spark, []) == []
