"""Saved step text: strict readers, the quarantine, resume points and the step jobs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from nextword.plans import steps
from nextword.schemas import STAGE_LINES
from nextword.sources.stage import (
    read_stage,
    resume_point_by_run,
    saved_stage_consistency,
    stage_line_quarantine,
)

# Made-up saved lines for the test: two runs, with the kinds of damage saved
# text shows (carriage returns, a tab turned into a space, bad numbers, copies).
LINES = [
    # run 1, counts
    (1, "counts", 0, 1, "a b c\t7"),
    (1, "counts", 0, 2, "a b d\t2\r"),
    (1, "counts", 0, 3, "a b e 1"),  # tab became a space: short
    (1, "counts", 0, 4, ""),  # empty: short
    (1, "counts", 0, 5, "a-b c\t12a"),  # bad number
    (1, "counts", 0, 6, " a b \t3"),  # outer spaces kept
    (1, "counts", 0, 7, "a b c\t9"),  # same gram again, larger count
    (1, "counts", 0, 7, "a b c\t9"),  # exact copy
    (1, "counts", 1, 1, "x y z\t99999999999999999999"),  # does not fit 64 bits
    (1, "counts", 1, 2, "q r s\t١٢"),  # Arabic-Indic digits
    # run 1, total
    (1, "total", 0, 1, "3000000000"),
    # run 1, fold_counts
    (1, "fold_counts", 0, 1, "a b c-1\t4"),
    (1, "fold_counts", 0, 2, "a-b c-0\t3"),  # hyphen inside the gram: split at the last one
    (1, "fold_counts", 0, 3, "a b c-2\t1"),  # bad fold
    (1, "fold_counts", 0, 4, "no hyphen\t1"),  # short
    (1, "fold_counts", 0, 5, "a b d-0\t"),  # empty number
    (1, "fold_counts", 0, 6, "q q q-1\t5"),  # no counts line for this gram
    # run 1, joined
    (1, "joined", 0, 1, "a b c\t7 1 4"),
    (1, "joined", 0, 2, "a b c\t7 0 3"),
    (1, "joined", 0, 3, "a b d\t2 1"),  # too few parts: short
    (1, "joined", 0, 4, "a b d\t2 x 1"),  # bad fold
    (1, "joined", 0, 5, "a b d\t3 0 "),  # an empty part at the end does not count: short
    (1, "joined", 0, 6, "a b d\t 0 3"),  # one at the start does: bad number
    # run 1, t_stats and n_stats
    (1, "t_stats", 0, 1, "0 1\t4"),
    (1, "t_stats", 0, 2, "0 1\t2"),  # same key twice: summed by step 6
    (1, "t_stats", 0, 3, "1 2\t--3"),
    (1, "t_stats", 0, 4, "1\t3"),  # short
    (1, "t_stats", 0, 5, "0 \t3"),  # short
    (1, "n_stats", 0, 1, "0 1\t5"),
    (1, "n_stats", 0, 2, "1 3\t0x1F"),
    (1, "n_stats", 0, 3, "1 7\t0"),  # count with no held-out total: n0 + n1 = 0 stays 0 here
    # run 1, estimates
    (1, "estimates", 0, 1, "7\t0.25"),
    (1, "estimates", 0, 2, "2\t4.42E-7"),
    (1, "estimates", 0, 3, "3\tNaN"),
    (1, "estimates", 0, 4, "5\tInfinity\r"),
    (1, "estimates", 0, 5, "6\t1,5"),
    (1, "estimates", 0, 6, "7\t0.5"),  # second estimate for r = 7: the larger wins
    # run 1, scored
    (1, "scored", 0, 1, "a b c\t0"),
    (1, "scored", 0, 2, "a b d\t0.0"),
    (1, "scored", 0, 3, "a b e\tNaN"),
    (1, "scored", 0, 4, "a b\t0.5"),  # two words: left out of the sorted output
    (1, "scored", 0, 5, "ab c d\t0.5"),
    (1, "scored", 0, 6, "a bc e\t0.5"),
    (1, "scored", 0, 7, "x\tx"),
    # run 2: counts and a total with a leading space only
    (2, "counts", 0, 1, "k l m\t5"),
    (2, "total", 0, 1, " 5"),
]


@pytest.fixture()
def stage_lines(spark):
    return spark.createDataFrame(LINES, STAGE_LINES)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counts_reader(stage_lines):
    got = rows(read_stage(stage_lines, "counts"), "run_id", "part_no", "line_no", "gram", "r")
    assert got == [
        (1, 0, 1, "a b c", 7),
        (1, 0, 2, "a b d", 2),
        (1, 0, 6, " a b ", 3),
        (1, 0, 7, "a b c", 9),
        (2, 0, 1, "k l m", 5),
    ]


def test_total_reader(stage_lines):
    assert rows(read_stage(stage_lines, "total"), "run_id", "n_total") == [(1, 3000000000)]


def test_fold_counts_split_at_last_hyphen(stage_lines):
    got = rows(read_stage(stage_lines, "fold_counts"), "line_no", "gram", "fold", "r_fold")
    assert got == [(1, "a b c", 1, 4), (2, "a-b c", 0, 3), (6, "q q q", 1, 5)]


def test_doubles_and_zero_forms(stage_lines):
    est = {r.line_no: r.p for r in read_stage(stage_lines, "estimates").collect()}
    assert est[1] == 0.25 and est[2] == 4.42e-7 and math.isnan(est[3]) and est[4] == math.inf
    assert 5 not in est
    scored = {r.line_no: r.p for r in read_stage(stage_lines, "scored").collect()}
    assert scored[1] == 0.0 and scored[2] == 0.0 and math.isnan(scored[3])


def test_quarantine_accounts_for_every_line(stage_lines):
    q = stage_line_quarantine(stage_lines)
    reasons = {(r.relation, r.part_no, r.line_no): r.reason for r in q.collect()}
    assert reasons[("counts", 0, 3)] == "short"
    assert reasons[("counts", 0, 4)] == "short"
    assert reasons[("counts", 0, 5)] == "bad_number"
    assert reasons[("counts", 1, 1)] == "bad_number"
    assert reasons[("counts", 1, 2)] == "bad_number"
    assert reasons[("fold_counts", 0, 3)] == "bad_number"
    assert reasons[("fold_counts", 0, 4)] == "short"
    assert reasons[("fold_counts", 0, 5)] == "bad_number"
    assert reasons[("joined", 0, 3)] == reasons[("joined", 0, 5)] == reasons[("t_stats", 0, 5)] == "short"
    assert reasons[("joined", 0, 6)] == "bad_number"
    assert reasons[("total", 0, 1)] == "bad_number"
    # Law: returned + quarantined = distinct lines, per relation.
    distinct = stage_lines.dropDuplicates(["run_id", "relation", "part_no", "line_no"])
    for rel in ["counts", "total", "fold_counts", "joined", "t_stats", "n_stats", "estimates", "scored"]:
        n_all = distinct.where(F.col("relation") == rel).count()
        n_ok = read_stage(stage_lines, rel).count()
        n_bad = q.where(F.col("relation") == rel).count()
        assert n_ok + n_bad == n_all, rel


def test_resume_points(stage_lines):
    got = rows(resume_point_by_run(stage_lines), "run_id", "last_step", "next_step")
    assert got == [(1, 7, 8), (2, 1, 2)]


def test_saved_stage_consistency(stage_lines):
    got = {r.run_id: r for r in saved_stage_consistency(stage_lines).collect()}
    assert got[1].n_total == 3000000000 and got[1].sum_r == 21 and got[1].total_matches is False
    # grams: a b c (r 16, folds 4), a b d (2, 0), " a b " (3, 0), a-b c (0, 3), q q q (0, 5)
    assert got[1].fold_mismatch == 5
    assert got[2].n_total is None and got[2].total_matches is None and got[2].fold_mismatch is None


def test_step_join_totals(stage_lines):
    got = rows(steps.step_join_totals(stage_lines), "line_no", "gram", "fold", "r", "r_fold")
    assert got == [(1, "a b c", 1, 9, 4), (2, "a-b c", 0, 0, 3), (6, "q q q", 1, 0, 5)]


def test_step_estimates_sums_and_zero_denominator(stage_lines):
    got = {r.r: r for r in steps.step_estimates(stage_lines).collect()}
    assert got[1].t01 == 6 and got[1].n0 == 5 and got[1].p == 6 / (3000000000 * 5)
    assert got[7].n1 == 0 and got[7].t01 == 0 and math.isnan(got[7].p)


def test_step_scored_takes_largest_estimate(stage_lines):
    got = {(r.line_no): r.p for r in steps.step_scored(stage_lines).where(F.col("run_id") == 1).collect()}
    assert got[1] == 0.5 and got[2] == 4.42e-7 and math.isnan(got[6]) and got[7] == 0.0


def test_step_sorted_predictions_order(stage_lines):
    got = [(r.gram, r.ctx, r.rank) for r in steps.step_sorted_predictions(stage_lines).collect()]
    assert got == [
        ("a b e", "ab", 1),
        ("a b c", "ab", 2),
        ("a b d", "ab", 3),
        ("a bc e", "abc", 1),
        ("ab c d", "abc", 2),
    ]
