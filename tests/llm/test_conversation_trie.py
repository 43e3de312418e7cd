"""The trie of conversation prefixes against brute force.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shearline.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, skeleton int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        childless = [a for a in below if not any(len(b) == len(a) + 1 and b[: len(a)] == a for b in below)]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode()) for b in below if b)
        ends = ",".join(str(c) for c in sorted(c for c in ids if len(conversations[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(b) == len(node) + 1 for b in below)
        rows.add((min(ids), len(node), parent, len(ids), children, len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def nodes(spark, conversations, **options):
    rows = [(c, n, role, text, "x", 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in conversation_trie.prefix_trie(turns, conversations=ids, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie_matches_brute_force(spark, shards):
    rng = random.Random(shards)
    words = ["hello", "", "où?", "yes", "no\nway"]
    made = {i * 1000: [(rng.choice(["user", "bot"]), rng.choice(words)) for _ in range(rng.randrange(6))] for i in range(150)}
    # Many copies of one conversation, whose ids fill several parts, and a long one.
    made |= {i * 1000 + 1: [("user", "hello"), ("bot", "yes")] for i in range(60)}
    made[7] = [("user", "hello")] + [("bot", "again")] * 50
    assert nodes(spark, made, shards=shards) == brute_force(made)


def test_odd_turns(spark):
    rows = [(1, 2, "bot", None), (1, None, None, "hi"), (2, 1, "", "hi"), (2, 5, "bot", ""), (None, 1, "user", "lost"), (3, 1, "bot", "hi"), (3, 1, "bot", "hi")]
    found = {tuple(r) for r in conversation_trie.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    expected = {1: [("", "hi"), ("bot", "")], 2: [("", "hi"), ("bot", "")], 3: [("bot", "hi"), ("bot", "hi")]}
    assert found == brute_force(expected)


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
