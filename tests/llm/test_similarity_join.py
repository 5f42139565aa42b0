"""Similar documents against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from nextword.llm import similarity_join
from nextword.llm.components import connected_components
from nextword.llm.similarity_join import column_block_keys, overlap_counts, similarity_components

ROWS = "doc_id long, text string, component_id string"  # the last column clashes with the result's


def brute_force(rows, size, percent):
    sets = {}
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = range(max(1, len(words) - size + 1)) if words else ()
        sets[key] = {tuple(words[i : i + size]) for i in runs}
    group, links = {k: k for k in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            links[a] += a != b and both > 0 and 100 * both >= percent * len(sets[a] | sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k], links[k]) for k in sets}


def made_up_rows():
    """Copies, chains of small changes around the limit, shared passages, short and blank texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows, passage = [], rng.choices(words, k=60)
    for base in range(6):
        text = rng.choices(words, k=rng.choice((12, 40, 120)))
        for _ in range(12):
            text = list(text)
            for _ in range(rng.choice((0, 1, 2))):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append(" ".join(text))
        rows.append(" ".join(passage + rng.choices(words, k=30)))
    rows += ["One", "one", "one two", "ONE\ttwo\n", "", "  ", None, " ".join(passage)]
    return [(i * 3, t, "x") for i, t in enumerate(rows)]


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_components_and_links_equal_brute_force_in_small_blocks(spark, monkeypatch, size, percent):
    monkeypatch.setattr(similarity_join, "BLOCK_ROWS", 5)
    rows = made_up_rows()
    found = similarity_components(spark.createDataFrame(rows, ROWS), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found} == brute_force(rows, size, percent)


def test_a_shared_passage_does_not_hold_unlike_sets_together(spark):
    passage, own = list(range(20)), lambda i: list(range(1000 * i, 1000 * i + 30))
    sets = [(i, i, passage + own(i)) for i in range(1, 8)] + [(8, 8, passage + own(7)[1:] + [9999])]
    found = similarity_join._closer_clusters(spark.createDataFrame(sets, "id long, s1 long, grams array<long>"), 80).collect()
    assert sorted(map(tuple, found)) == [(7, 7), (8, 7)]


def test_repeated_rows_and_rows_without_a_key(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "a b c d", "x"), (2, "A b c d", "x")]
    found = similarity_components(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.n_links) for r in found) == [(0, None, 0), (1, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert similarity_components(spark.createDataFrame([], ROWS)).collect() == []


def test_linked_sets_share_a_column_block():
    rng = np.random.default_rng(3)
    for _ in range(300):
        n = int(rng.integers(9, 400))
        a = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        b = np.unique(np.concatenate((a[int(len(a) * 0.05) :], rng.integers(0, 2**64, max(0, len(a) // 25), dtype=np.uint64))))
        both = len(np.intersect1d(a, b))
        if 100 * both >= 90 * (len(a) + len(b) - both) and both < max(len(a), len(b)):
            for frequent in (None, a[::2], a):  # whichever n-grams count as frequent
                assert set(column_block_keys(a, 90, frequent)) & set(column_block_keys(b, 90, frequent))
    assert overlap_counts([a, b], [b]).tolist() == [[both], [len(b)]]


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 51: 50}
