"""Removal of shared lines against a brute-force version."""

from __future__ import annotations

import random
import re
from collections import Counter

from nextword.llm.repeated_lines import drop_repeated_lines

ROWS = "doc_id long, text string, n_lines string, marks int"  # the last two clash with names used inside


def brute_force(rows, limit, min_chars=1):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    texts = [(r[0], (r[1] or "").split("\n")) for r in rows]
    documents = Counter(k for _, lines in texts for k in {key(x) for x in lines} if len(k) >= min_chars)
    out = []
    for doc, lines in texts:
        kept = [x for x in lines if documents[key(x)] < limit]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def made_up_rows():
    rng = random.Random(3)
    shared = ["Home | About", "  home | ABOUT\t", "Élan", "élan", "ÉLAN", "x", "", "   ", "All rights reserved.\r"]
    rows = []
    for i in range(60):
        lines = [rng.choice(shared) if rng.random() < 0.4 else f"line {rng.randrange(400)}" for _ in range(rng.randrange(1, 12))]
        rows.append((i, "\n".join(lines), "x", 1))
    rows += [(100, None, "x", 1), (101, "", "x", 1), (102, "\n\n", None, 1), (None, "home | about\nother", "x", 1), (None, "home | about", "x", 1)]
    rows += [rows[0]] * 3  # repeated rows
    rows.append((103, "home | about\n" * 5000 + "end", "x", 1))
    return rows


def test_shared_lines_go_in_every_document(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, ROWS)
    for limit, min_chars in ((5, 1), (12, 3), (1, 1)):
        found = sorted((tuple(r) for r in drop_repeated_lines(docs, limit, min_chars).collect()), key=repr)
        assert found == brute_force(rows, limit, min_chars)


def test_frequent_lines_joined_by_a_shuffle_give_the_same(spark):
    docs = spark.createDataFrame(made_up_rows(), ROWS)
    expected = sorted(drop_repeated_lines(docs, 5).collect(), key=repr)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(drop_repeated_lines(docs, 5).collect(), key=repr) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], ROWS)).collect() == []
