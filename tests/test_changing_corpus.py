"""Results follow the corpus as it is now, and damage to saved data is an error, not a smaller table."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from nextword import jobs
from nextword.operators.ranking import release
from nextword.plans import reports
from nextword.plans.estimation import corpus_folds, deleted_estimation
from nextword.plans.steps import step_estimates
from nextword.schemas import NGRAM_LINES
from nextword.sources.corpus import accepted_records
from nextword.sources.text_layout import read_relation
from tests.fixtures import heb, worked_lines


def _table(spark, folder, rows, mode="errorifexists", parts=1):
    spark.createDataFrame(rows, NGRAM_LINES).repartition(parts).write.mode(mode).parquet(f"{folder}/ngram_lines.parquet")


def test_streams_read_a_table_of_part_files(spark, scratch_dir):
    _table(spark, scratch_dir, worked_lines(), parts=3)
    assert jobs.streaming_corpus_size(spark, str(scratch_dir)).first() == jobs.corpus_size(spark, str(scratch_dir)).first()
    assert sorted(jobs.streaming_trigram_counts(spark, str(scratch_dir)).collect()) == sorted(jobs.trigram_counts(spark, str(scratch_dir)).collect())


def test_a_new_file_is_seen_and_release_drops_everything(spark, scratch_dir):
    spark.catalog.clearCache()
    _table(spark, scratch_dir, worked_lines())
    before = jobs.sort_predictions(spark, str(scratch_dir))
    n = before.count()
    _table(spark, scratch_dir, [(99, 1, heb("d e a") + "\t1")], mode="append")
    after = jobs.sort_predictions(spark, str(scratch_dir))
    assert after.count() == n + 1
    release(before), release(after)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_damaged_saved_text_stops_the_reader(spark, scratch_dir):
    # Made-up damage: the second line lost its tab.
    spark.createDataFrame([("a b c\t3",), ("a b d 4",)], "value string").write.text(f"{scratch_dir}/counts")
    with pytest.raises(Exception, match="damaged counts line"):
        read_relation(spark, f"{scratch_dir}/counts", "counts").collect()


def test_one_run_with_huge_sums_leaves_the_others(spark):
    big = 2**63 - 1
    lines = [(run, rel, 0, i, line) for run in (1, 2) for i, (rel, line) in enumerate([("total", "10"), ("t_stats", f"0 1\t{big if run == 1 else 4}"), ("t_stats", f"0 1\t{big if run == 1 else 1}"), ("n_stats", "0 1\t2")])]
    found = {r.run_id: r for r in step_estimates(spark.createDataFrame(lines, "run_id long, relation string, part_no int, line_no long, line string")).collect()}
    assert found[1].t01 is None and math.isclose(found[1].p, 2 * big / 20)
    assert (found[2].t01, found[2].p) == (5, 0.25)


def test_consistency_check_notices_lost_records(spark):
    raw = spark.createDataFrame(worked_lines(), NGRAM_LINES)
    records, folded = accepted_records(raw), corpus_folds(raw)
    assert reports.estimate_consistency_check(spark, records, folded, deleted_estimation(folded)).first().ok
    lost = folded.where("row_key > 3")
    assert not reports.estimate_consistency_check(spark, records, lost, deleted_estimation(lost)).first().ok


def test_counts_by_year(spark, scratch_dir):
    gram = heb("a b c")
    fields = ["\t1999\t1", "\t1999", "\t19x9\t2", "", "\t\t5", "\t2147483648", "\t0012", "\t+12"]
    rows = [(1, i, gram + f) for i, f in enumerate(fields)] + [(1, 0, gram + fields[0]), (1, 50, None), (1, 51, "x\t1999")]
    _table(spark, scratch_dir, rows)
    found = {r.year: r.r for r in jobs.counts_by_year(spark, str(scratch_dir)).collect()}
    assert found == {1999: 2, 12: 1, None: 5}


def test_held_out_likelihood(spark, scratch_dir):
    _table(spark, scratch_dir, worked_lines())
    folded = [(r.file_id, r.row_key, r.gram, r.fold) for r in jobs.assign_folds(spark, str(scratch_dir)).collect()]
    found = {r.fold: r for r in jobs.held_out_likelihood(spark, str(scratch_dir)).collect()}
    for fold in (0, 1):
        halves, places = (Counter(), Counter()), Counter()
        for file, _, gram, f in sorted(folded):
            if f != fold:
                places[file] += 1
                halves[places[file] % 2][gram] += 1
        whole, n = halves[0] + halves[1], sum(places.values())
        p = {}
        for k in {c for h in halves for c in h.values()}:
            seen = [(g, o) for h, o in ((halves[0], halves[1]), (halves[1], halves[0])) for g in h if h[g] == k]
            p[k] = sum(o[g] for g, o in seen) / (n * len(seen))
        held = [gram for *_, gram, f in folded if f == fold]
        logs = [math.log(p[whole[g]]) for g in held if p.get(whole[g], 0) > 0]
        assert (found[fold].records, found[fold].scored) == (len(held), len(logs))
        assert math.isclose(found[fold].log_likelihood, sum(logs), abs_tol=1e-9)
