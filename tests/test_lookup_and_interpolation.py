"""Lookups in the published table, and next words by mixed shares."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from nextword import jobs
from nextword.plans import lookup

WORDS = ["the", "river", "stone", "élan", "of", "light"]
MESSAGES = [(1, 1, "The RIVER"), (1, 2, "of the river."), (1, 2, "of the river."), (2, 1, "river"), (2, 2, None), (2, 3, "12 the-river!?"), (None, None, "xx yy"), (3, 1, "ther iver")]


def documents(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(WORDS, [6, 5, 4, 3, 2, 1], k=40)) for _ in range(12)]
    return texts, spark.createDataFrame([(i, "s", t, "en", "u") for i, t in enumerate(texts)], "doc_id long, source string, text string, lang string, url string")


def read_rows(df):
    """Rows that the scan of a plan without shuffles returned to its filter."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_few_contexts_are_read_from_few_row_groups(spark, scratch_dir):
    rows = [(f"w{i:05d} x y", f"w{i:05d}", "x", "y", f"w{i:05d}x", 0.5, 1) for i in range(20_000)]
    table = spark.createDataFrame(rows, "gram string, w1 string, w2 string, w3 string, ctx string, p double, rank int")
    path = str(scratch_dir / "published")
    lookup.publish_predictions(table.repartitionByRange(20, "ctx").sortWithinPartitions("ctx"), path)
    found = lookup.read_contexts(spark, path, [("w00007", "x"), ("w19000", "x"), ("w0000", "7x")])
    assert sorted(r.w1 for r in found.collect()) == ["w00007", "w19000"]
    assert read_rows(found) < 3000
    # Between the smallest and largest context of a row group, its Bloom filter tells.
    assert read_rows(lookup.read_contexts(spark, path, [("w00007a", "x")])) == 0
    assert lookup.read_contexts(spark, path, []).collect() == []
    part = pq.ParquetFile(next(scratch_dir.glob("published/*.parquet"))).metadata.row_group(0)
    assert {part.column(i).compression for i in range(part.num_columns)} == {"ZSTD"}


def test_suggestions_follow_the_table(spark, scratch_dir):
    table = [("the river a", 0.1), ("the river b", 0.3), ("the river c", 0.3), ("the river d", 0.0), ("ther iver z", 0.2), ("yy zz a", 0.1)]
    rows = [(g, *g.split(), "".join(g.split()[:2]), p, 1) for g, p in table]
    table = spark.createDataFrame(rows, "gram string, w1 string, w2 string, w3 string, ctx string, p double, rank int")
    requests = lookup.last_two_words(spark.createDataFrame(MESSAGES, "conv_id long, turn long, text string")).drop("text")
    found = Counter((r.conv_id, r.turn, r.place, r.w3) for r in lookup.suggest_next_words(requests, table).collect())
    three = lambda conv, turn: {(conv, turn, i + 1, w): 1 for i, w in enumerate("bca")}
    assert found == three(1, 1) | {k: 2 for k in three(1, 2)} | three(2, 3) | {(3, 1, 1, "z"): 1}


def brute_force(texts):
    """Shares by counting, weights by many small steps of expectation maximisation."""
    folds = defaultdict(Counter)
    for text in texts:
        words = text.split()
        accepted = [g for g in zip(words, words[1:], words[2:]) if re.fullmatch("[a-zß-öø-ÿ]+", "".join(g))]
        for k, gram in enumerate(accepted):
            folds[1 - k % 2][gram] += 1

    def shares(counts):
        sums = Counter()
        for (a, b, c), n in counts.items():
            for key in ((a, b, None), (None, b, c), (None, b, None), (None, None, c), None):
                sums[key] += n
        ratio = lambda x, y: x / y if y else 0.0
        return lambda a, b, c: (ratio(counts[a, b, c], sums[a, b, None]), ratio(sums[None, b, c], sums[None, b, None]), ratio(sums[None, None, c], sums[None]))

    of_one, weights = shares(folds[1]), [1 / 3] * 3
    samples = [(n, f) for gram, n in folds[0].items() if (f := of_one(*gram))[2]]
    for _ in range(3000):
        part = [0.0] * 3
        for n, f in samples:
            total = sum(w * x for w, x in zip(weights, f))
            part = [p + n * w * x / total for p, w, x in zip(part, weights, f)]
        weights = [p / sum(part) for p in part]
    both = folds[0] + folds[1]
    return {g: sum(w * x for w, x in zip(weights, shares(both)(*g))) for g in both}


def test_interpolation_equals_brute_force(spark, monkeypatch):
    texts, docs = documents(spark)
    monkeypatch.setattr(jobs, "_documents", lambda *_: docs)
    found = jobs.interpolated_next_words(spark, "").collect()
    want = brute_force(texts)
    assert {(r.w1, r.w2, r.w3) for r in found} == want.keys()
    assert all(math.isclose(r.p, want[r.w1, r.w2, r.w3], rel_tol=0.005) for r in found)
    groups = defaultdict(list)
    for r in sorted(found, key=lambda r: r.rank):
        groups[r.w1, r.w2].append(r)
    for rows in groups.values():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and sum(r.p for r in rows) <= 1 + 1e-9
        assert rows == sorted(rows, key=lambda r: (-r.p, r.w3))


def test_registered_tables_agree(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    table = {(r.w1, r.w2): r for r in jobs.documents_predictions(spark, folder).orderBy("p").collect()}
    found = jobs.suggest_next_words(spark, folder).where("place = 1").collect()
    assert all(r.p == pytest.approx(table[r.w1, r.w2].p) for r in found)
