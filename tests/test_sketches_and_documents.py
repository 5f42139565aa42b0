"""Sketches against exact counts, documents against a plain-Python tokeniser, grouped tables."""

from __future__ import annotations

import random
import re

from nextword.operators.sketches import approx_distinct_trigrams, approx_frequent_trigrams
from tests.fixtures import heb


def test_approx_distinct_within_two_percent(spark):
    rng = random.Random(3)
    rows = [(1, i, heb(f"a b {rng.randint(0, 30000)}".replace("0", "c").replace("1", "d"))) for i in range(60000)]
    # Only letter-and-space trigrams count: map digits 2-9 to letters as well.
    rows = [(f, k, "".join("e" if ch.isdigit() else ch for ch in g)) for f, k, g in rows]
    records = spark.createDataFrame([(f, k, heb(g)) for f, k, g in rows], "file_id long, row_key long, gram string")
    exact = records.select("gram").distinct().count()
    approx = approx_distinct_trigrams(records).collect()[0].approx_trigrams
    assert abs(approx - exact) <= 0.02 * exact


def test_heavy_trigrams_against_exact_counts(spark):
    rng = random.Random(5)
    grams = []
    # One hot trigram with a tenth of the records, a few medium ones, a long tail.
    for i in range(50000):
        u = rng.random()
        if u < 0.1:
            grams.append("a b c")
        elif u < 0.12:
            grams.append("a b d")
        elif u < 0.1207:
            grams.append("a b e")
        else:
            grams.append(f"x{rng.randint(0, 20000)}")
    records = spark.createDataFrame(
        [(1, i, g) for i, g in enumerate(grams)], "file_id long, row_key long, gram string"
    ).repartition(6)
    n = len(grams)
    exact = {}
    for g in grams:
        exact[g] = exact.get(g, 0) + 1
    got = {r.gram: r.est_r for r in approx_frequent_trigrams(records).collect()}
    for g, r in exact.items():
        if r >= 0.001 * n:
            assert g in got
        if r < 0.0005 * n:
            assert g not in got
    for g, e in got.items():
        assert abs(e - exact[g]) <= 0.0005 * n
    assert "a b c" in got


def _tokens(text):
    return re.findall(r"[^ \t\r\n]+", text.lower())


# Made-up documents for the test, with odd rows: no text, too few tokens,
# capitals, tabs and newlines, non-Latin words that break the alternation.
DOCS = [
    (1, "The cat sat on the mat. The cat sat", "en", "s", 0),
    (2, None, "en", "s", 0),
    (3, "two words", "fr", "s", 0),
    (4, "Über\tdie  Brücke\nüber die brücke über die", "de", "s", 0),
    (5, "a b c 1 2 a b c d", None, "s", 0),
    (6, "la la la la la la la", "fr", "s", 0),
]
