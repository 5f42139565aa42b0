"""Jobs whose result SQL cannot state exactly, checked against brute-force versions on the small tables."""

from __future__ import annotations

from collections import Counter

from nextword import jobs
from tests.test_job_and_layouts import java_double


def test_prediction_text_is_numbered_in_order(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    table = jobs.sort_predictions(spark, sf).collect()
    text = jobs.write_predictions_text(spark, sf).collect()
    assert [r.seq for r in text] == list(range(1, len(table) + 1))
    assert [r.line for r in text] == [f"{r.w1} {r.w2} {r.w3}\t{java_double(r.p)}" for r in table]


def test_distinct_estimate_within_two_percent(spark, data_dir):
    sf = str(data_dir / "sf0.01")
    exact = jobs.trigram_counts(spark, sf).count()
    approx = jobs.approx_distinct_trigrams(spark, sf).collect()[0].approx_trigrams
    assert abs(approx - exact) <= 0.02 * exact


def test_heavy_trigrams_meet_their_bounds(spark, data_dir):
    sf = str(data_dir / "sf0.01")
    counts = {r.gram: r.r for r in jobs.trigram_counts(spark, sf).collect()}
    n = sum(counts.values())
    got = {r.gram: r.est_r for r in jobs.approx_frequent_trigrams(spark, sf).collect()}
    for gram, r in counts.items():
        if r >= 0.001 * n:
            assert gram in got
        if r < 0.0005 * n:
            assert gram not in got
    for gram, est in got.items():
        assert abs(est - counts[gram]) <= 0.0005 * n
    hottest = Counter(counts).most_common(1)[0][0]
    assert hottest in got
