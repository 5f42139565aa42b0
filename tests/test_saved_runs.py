"""Steps 3 to 8 from folders to a folder, for several saved runs at once."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from nextword.plans import saved_runs
from nextword.schemas import STAGE_LINES

BIG = 2**63 - 1
# Saved lines made up for the test.  Runs 1 and 2 hold the same trigrams with
# other counts; run 3 has two totals, run 4 no fold counts, run 5 an N of 0.
TEXT = {
    (1, "counts"): ["a b c\t3", "a b d\t1\r", "a b e\t1", "ab\t1", "a bc d\t2", "a b c\t2", " a b\t1", "a-b c d \t3", "bad\tx"],
    (1, "total"): ["12"],
    (1, "fold_counts"): ["a b c-0\t2", "a b c-1\t1", "a b d-0\t1", "a b e-1\t1", "ab-0\t1", "a bc d-0\t1", "a bc d-1\t1", "a-b c d -1\t3", "x y z-0\t2", "a b c-2\t9"],
    (1, "estimates"): ["1\t0.99"],  # left by a later step of the run; not to be used
    (2, "counts"): ["a b c\t1", "a b d\t5", f"a b e\t{BIG}", f"a b f\t{BIG}"],
    (2, "total"): ["7"],
    (2, "fold_counts"): ["a b c-1\t1", "a b d-0\t5", "a b e-0\t1", "a b f-0\t1"],
    (3, "counts"): ["a b c\t1"],
    (3, "total"): ["1", "2"],
    (3, "fold_counts"): ["a b c-0\t1"],
    (4, "counts"): ["a b c\t1"],
    (4, "total"): ["1"],
    (5, "counts"): ["a b c\t1", "a b d\t2", "a b e\t3"],
    (5, "total"): ["0"],
    (5, "fold_counts"): ["a b c-0\t1", "a b d-0\t2", "a b e-0\t1", "x y z-1\t3"],
}


def stage_rows(runs=range(1, 6)):
    return [(run, relation, i % 2, i, line) for (run, relation), lines in TEXT.items() if run in runs for i, line in enumerate(lines)]


def expected(run):
    """The run's table by plain arithmetic, in order."""
    keys = {line: (i % 2, i) for i, line in enumerate(TEXT[run, "counts"])}
    counts = [(keys[line], gram, int(r)) for line in keys for gram, r in [line.rstrip("\r").split("\t")] if r.isdigit()]
    most = defaultdict(int)
    for _, gram, r in counts:
        most[gram] = max(most[gram], r)
    n, held_out = Counter(), Counter()
    for line in TEXT[run, "fold_counts"]:
        gram, r_fold = line.split("\t")
        if gram[-1] in "01":
            n[int(r_fold)] += 1
            held_out[int(r_fold)] += most[gram[:-2]] - int(r_fold)
    total = int(TEXT[run, "total"][0])
    sign = lambda t: math.nan if t == 0 else math.copysign(math.inf, t)
    p = {r: held_out[r] / (total * n[r]) if total else sign(held_out[r]) for r in n}
    rows = []
    for key, gram, r in counts:
        words = gram.rstrip(" ").split(" ")
        if len(words) >= 3:
            rows.append((run, *key, gram, r, *words[:3], words[0] + words[1], p.get(r, 0.0)))
    rows.sort(key=lambda x: (x[8], -math.inf if math.isnan(x[9]) else -x[9] if x[9] < math.inf else -1e300, x[3], x[1], x[2]))
    seen = Counter()
    return [(*row, seen.update([row[8]]) or seen[row[8]]) for row in rows]


def finished(spark, rows, folder):
    first = [f"{folder}/{r}" for r in ("counts", "total", "fold_counts")]
    saved_runs.lay_out_runs(spark.createDataFrame(rows, STAGE_LINES), *first)
    return [tuple(r) for r in saved_runs.finish_runs(spark, str(folder)).collect()]


def test_several_runs_at_once(spark, scratch_dir):
    found = finished(spark, stage_rows() + stage_rows()[:5], scratch_dir)  # some lines are saved twice
    assert repr(found) == repr([row for run in (1, 2, 5) for row in expected(run)])


def test_runs_do_not_affect_each_other(spark, scratch_dir):
    assert finished(spark, stage_rows([2]), scratch_dir) == expected(2)


def test_steps_run_alone_and_keep_what_exists(spark, scratch_dir):
    finished(spark, stage_rows(), scratch_dir)
    saved_runs.score(spark, f"{scratch_dir}/counts", f"{scratch_dir}/estimates", f"{scratch_dir}/again")
    again, first = (saved_runs.read_runs(spark, f"{scratch_dir}/{name}", "scored") for name in ("again", "scored"))
    assert again.count() == 15 and again.exceptAll(first).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        saved_runs.score(spark, f"{scratch_dir}/counts", f"{scratch_dir}/estimates", f"{scratch_dir}/again")


def test_text_of_a_run_stays_apart(spark, scratch_dir):
    finished(spark, stage_rows(), scratch_dir)
    read = lambda relation, run: sorted(r.value for r in spark.read.option("lineSep", "\n").text(f"{scratch_dir}/{relation}/run_id={run}").collect())
    assert read("t_stats", 2) == sorted([f"0 1\t{2 * BIG - 2}", "0 5\t0", "1 1\t0"])
    assert read("malformed", 1) == ["ab\t" + read("estimates", 1)[0].split("\t")[1] + "\t1\t1\t3"]
    lines = [r.value.split("\t") for r in spark.read.text(f"{scratch_dir}/predictions/run_id=2").collect()]
    assert [(words, float(p)) for words, p in lines] == [(f"{w1} {w2} {w3}", p) for *_, w1, w2, w3, _, p, _ in expected(2)]


def test_no_runs(spark, scratch_dir):
    assert finished(spark, [], scratch_dir) == []
