"""The worked example, step by step and through the single-scan plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nextword.operators.counting import corpus_size, count_by_fold, count_ngrams, join_fold_counts
from nextword.operators.estimation import (
    attach_probability,
    count_of_counts,
    estimate_probability,
    held_out_totals,
    merge_fold_stats,
)
from nextword.operators.folds import assign_folds
from nextword.operators.predictions import sort_predictions
from nextword.plans.estimation import corpus_estimation
from nextword.schemas import NGRAM_LINES
from nextword.sources.corpus import accepted_records
from tests.fixtures import WORKED_PREDICTIONS, heb, worked_lines


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(worked_lines(), NGRAM_LINES)


def test_counts_and_total(raw):
    records = accepted_records(raw)
    counts = {r.gram: r.r for r in count_ngrams(records).collect()}
    assert counts == {heb("a b c"): 7, heb("a b d"): 2, heb("a b e"): 1, heb("a bc a"): 1, heb("a c a"): 2, heb("ab c a"): 3}
    assert corpus_size(records).collect()[0].n_total == 16


def test_folds_and_stats(raw):
    folded = assign_folds(accepted_records(raw))
    folds = [r.fold for r in folded.orderBy("row_key").collect()]
    assert folds == [1, 0, 1, 0, 1, 0, 1, 0, 1, 0, 1, 0, 1, 0, 1, 0]
    fc = count_by_fold(folded)
    joined = join_fold_counts(fc, count_ngrams(accepted_records(raw)))
    t = {(r.fold, r.r_fold): r.t_r for r in held_out_totals(joined).collect()}
    n = {(r.fold, r.r_fold): r.n_r for r in count_of_counts(fc).collect()}
    assert t == {(0, 1): 4, (0, 3): 4, (1, 1): 2, (1, 2): 1, (1, 4): 3}
    assert n == {(0, 1): 5, (0, 3): 1, (1, 1): 2, (1, 2): 1, (1, 4): 1}
    stats = merge_fold_stats(held_out_totals(joined), count_of_counts(fc))
    est = {r.r: r.p for r in estimate_probability(stats, corpus_size(accepted_records(raw))).collect()}
    assert est == {1: 6 / 112, 2: 1 / 16, 3: 4 / 16, 4: 3 / 16}


def test_predictions_composed_and_single_scan(raw):
    records = accepted_records(raw)
    folded = assign_folds(records)
    fc = count_by_fold(folded)
    counts = count_ngrams(records)
    joined = join_fold_counts(fc, counts)
    stats = merge_fold_stats(held_out_totals(joined), count_of_counts(fc))
    scored = attach_probability(counts, estimate_probability(stats, corpus_size(records)))
    composed = [(r.gram, r.p, r.ctx, r.rank) for r in sort_predictions(scored.select("gram", "p")).collect()]
    expected = [(heb(g), p, heb(c), k) for g, p, c, k in WORKED_PREDICTIONS]
    assert composed == expected
    single = [(r.gram, r.p, r.ctx, r.rank) for r in corpus_estimation(raw).predictions.collect()]
    assert single == expected


def test_split_boundary_changes_estimates(spark):
    raw = spark.createDataFrame(worked_lines(split_last=True), NGRAM_LINES)
    est = corpus_estimation(raw)
    rows = {r.r: (r.t01, r.t10, r.n0, r.n1) for r in est.fold_stats.collect()}
    assert rows == {1: (3, 1, 4, 1), 2: (0, 1, 0, 2), 3: (4, 0, 1, 0), 4: (0, 3, 0, 1)}
    p = {r.r: r.p for r in est.estimates.collect()}
    assert p == {1: 0.05, 2: 0.03125, 3: 0.25, 4: 0.1875}
    assert est.total.collect()[0].n_total == 16


def test_copies_and_row_order_do_not_matter(spark):
    rows = worked_lines()
    shuffled = list(reversed(rows)) + rows[3:9]
    raw = spark.createDataFrame(shuffled, NGRAM_LINES).repartition(5)
    got = [(r.gram, r.p, r.rank) for r in corpus_estimation(raw).predictions.collect()]
    assert got == [(heb(g), p, k) for g, p, _, k in WORKED_PREDICTIONS]


def test_malformed_trigrams_can_stop_the_table(spark):
    from nextword.operators.predictions import split_trigram_words

    scored = spark.createDataFrame([("a b c", 0.5), ("a b", 0.25), ("", 0.0), ("   ", 0.0)], "gram string, p double")
    assert [r.gram for r in split_trigram_words(scored).collect()] == ["a b c"]
    with pytest.raises(Exception, match="fewer than three words"):
        split_trigram_words(scored, on_malformed="error").collect()
