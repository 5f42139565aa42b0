"""Random small corpora: the Spark plan equals the plain-Python model and obeys the estimator's laws."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nextword.plans.estimation import corpus_estimation
from nextword.schemas import NGRAM_LINES
from tests.fixtures import heb
from tests.model import estimate, records_of

TRIGRAMS = ["a b c", "a b d", "a b e", "ab c a", "a bc a", "a c a", "a b", "b c d e"]


@st.composite
def corpora(draw):
    n_files = draw(st.integers(1, 3))
    rows = []
    for f in range(n_files):
        n = draw(st.integers(0, 24))
        keys = sorted(draw(st.sets(st.integers(0, 10_000), min_size=n, max_size=n)))
        for k in keys:
            g = draw(st.sampled_from(TRIGRAMS + ["a 7 b"]))
            rows.append((f, k, heb(g) + "\t2000\t1\t1\t1"))
    copies = draw(st.lists(st.sampled_from(rows), max_size=4)) if rows else []
    return rows + copies


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(corpora())
def test_plan_equals_model(spark, rows):
    raw = spark.createDataFrame(rows, NGRAM_LINES).repartition(3)
    est = corpus_estimation(raw)
    model = estimate(records_of(rows))
    got_counts = {r.gram: r.r for r in est.counts.collect()}
    assert got_counts == model["counts"]
    got_est = {r.r: r.p for r in est.estimates.collect()}
    assert got_est.keys() == model["estimates"].keys()
    for k, p in got_est.items():
        assert p == model["estimates"][k]
        assert 0 <= p < 1
    assert len(got_est) <= math.sqrt(2 * max(model["n"], 1))
    preds = [(r.gram, r.w1, r.w2, r.w3, r.ctx, r.p, r.rank) for r in est.predictions.collect()]
    assert preds == model["predictions"]
    stats = est.fold_stats.collect()
    assert sum(s.r * (s.n0 + s.n1) for s in stats) == model["n"]
    shared = sum(v for g, v in model["counts"].items() if model["folds"][0][g] and model["folds"][1][g])
    assert sum(s.t01 + s.t10 for s in stats) == shared
    est.release()


def test_counts_by_fold_equal_those_of_single_records(spark):
    from nextword.operators.counting import gram_fold_table
    from nextword.operators.folds import assign_folds, gram_counts_by_fold

    # Made-up records with gaps in their keys, some delivered up to three times.
    rows = [(f, k, f"g{k * k % 7}") for f in range(3) for k in range(0, 200, f + 1) for _ in range(1 + k % 3) if k % 11]
    copies = spark.createDataFrame(rows, "file_id long, row_key long, gram string").repartition(5)
    folded = assign_folds(copies.distinct())
    for keep in ([], ["file_id"]):
        want = gram_fold_table(folded, keep)
        assert sorted(gram_counts_by_fold(copies, keep, block_bits=2).collect()) == sorted(want.collect())
