"""The trie of conversation beginnings, list ranking and running totals against brute force."""

from __future__ import annotations

import random
from hashlib import sha256

from nextword.llm import prefix_trie
from nextword.llm.list_ranking import list_places, running_totals
from nextword.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, node int"  # the last two clash with names used inside


def brute_force(conversations):
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes)]
        ends = ",".join(map(str, sorted(c for c in members if len(conversations[c]) == len(path))))
        out.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below), len(leaves),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=repr)


def made_up_conversations():
    rng = random.Random(8)
    texts = ["hi", "ok", "élan", "", "tell me more"]
    conversations = {c: [("user" if i % 2 else "assistant", rng.choice(texts)) for i in range(rng.randrange(6))] for c in rng.sample(range(-50, 5000), 150)}
    conversations |= {10_000 + i: [("user", "same"), ("user", "same")] for i in range(40)}  # a large group of copies
    conversations[20_000] = [("user", str(i % 3)) for i in range(60)]
    return conversations


def rows_of(conversations):
    rows = [(c, i, role, text or None, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_BLOCK_BITS", 3)  # the long conversation spans several blocks
    monkeypatch.setattr(prefix_trie, "list_places", lambda links: list_places(links, walked=100))
    conversations = made_up_conversations()
    turns = spark.createDataFrame([*rows_of(conversations), (None, 0, "user", "lost", "x", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in conversation_trie(turns, ids).collect()), key=repr) == brute_force(conversations)


def test_turns_without_a_number_and_repeated_rows(spark):
    rows = [(1, None, None, "first", "x", 1), (1, 0, "user", "then", "x", 1), (2, None, "", "first", "x", 1), (2, 5, "user", "then", "x", 1), (2, 5, "user", "then", "x", 1)]
    found = conversation_trie(spark.createDataFrame(rows, TURNS)).orderBy("depth").collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in found] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1)]


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_list_places_and_totals(spark):
    items = random.Random(2).sample(range(10**12), 3000)
    links = spark.createDataFrame(list(zip(items, [*items[1:], None])), "item long, next long")
    places = list_places(links, walked=50)
    assert {r.item: r.place for r in places.collect()} == {x: i for i, x in enumerate(items)}
    values = [(i, i % 7) for i in range(500)]
    sums = running_totals(spark.createDataFrame(values, "place long, v long"), "place", ["v"], block_bits=4)
    assert {r.place: r.v for r in sums.collect()} == {i: sum(v for _, v in values[: i + 1]) for i, _ in values}
