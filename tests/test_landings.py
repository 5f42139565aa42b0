"""Statistics kept by differences, against estimates made anew from all files at every landing."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from nextword import jobs
from nextword.plans.estimation import corpus_folds
from nextword.schemas import NGRAM_LINES
from nextword.streaming.landings import LandingStore, estimate_standard_errors
from tests.fixtures import heb

FILES = 7
DAY = dt.datetime(2024, 1, 1)
# Made up: the landing order is 3, 1, 2, 5, then the files missing from the manifest.
LANDED = {3: 0, 1: 1, 2: 1, 5: 2}
ORDER = [3, 1, 2, 5, 4, 6]


def corpus():
    """File 7 holds no accepted record; file 6 repeats file 4."""
    rng = random.Random(3)
    rows = []
    for file in range(1, FILES):
        if file < 6:
            grams = rng.choices(["a b c", "a b d", "b c d", "c d e", "a c e", "e e e", f"{'abcde'[file - 1]} a a"], [9, 5, 3, 2, 1, 1, 2], k=rng.randrange(5, 40))
        rows += [(file, i, heb(g) + "\t1990\t1") for i, g in enumerate(grams)]
    return rows + [(7, 1, "latin letters only\t1990")]


def estimates(rows):
    """Deleted estimation by plain arithmetic: ``{r: p}``."""
    counts, place = {}, {}
    for file, _, line in sorted(rows):
        gram = line.split("\t")[0]
        if any("a" <= c <= "z" for c in gram):
            continue
        fold = place.get(file, 0) % 2
        place[file] = place.get(file, 0) + 1
        counts.setdefault(gram, [0, 0])[fold] += 1
    n, t = {}, {}
    for pair in counts.values():
        for mine, other in (pair, pair[::-1]):
            if mine:
                n[mine] = n.get(mine, 0) + 1
                t[mine] = t.get(mine, 0) + other
    return {r: t[r] / (sum(place.values()) * n[r]) for r in n}, sum(place.values()), len(counts)


@pytest.fixture(scope="module")
def tables(spark):
    manifest = spark.createDataFrame([(f, DAY + dt.timedelta(days=d)) for f, d in LANDED.items()], "file_id bigint, landed_at timestamp")
    return spark.createDataFrame(corpus(), NGRAM_LINES), manifest


@pytest.mark.parametrize("stops", [[], [0], [0, 1, 2]])
def test_any_series_of_landings_equals_full_runs(spark, tables, scratch_dir, stops):
    store = LandingStore(spark, str(scratch_dir / "store"))
    for day in stops:
        store.land(*tables, landed_until=DAY + dt.timedelta(days=day))
    store.land(*tables)
    store.land(*tables)  # nothing new
    found = {(r.landing, r.file_id, r.r): r.p for r in store.estimates().collect()}
    runs = [estimates([row for row in corpus() if row[0] in ORDER[: i + 1]]) for i in range(len(ORDER))]
    want = {(i + 1, ORDER[i], r): p for i, (ps, _, _) in enumerate(runs) for r, p in ps.items()}
    assert found == pytest.approx(want, rel=1e-12)
    growth = [(r.landing, r.file_id, r.n_total, round(r.approx_trigrams)) for r in store.growth().orderBy("landing").collect()]
    assert growth == [(i + 1, ORDER[i], n, grams) for i, (_, n, grams) in enumerate(runs)]


def test_unfinished_landing_is_passed_over(spark, tables, scratch_dir):
    store = LandingStore(spark, str(scratch_dir / "store"))
    store.land(*tables, landed_until=DAY)
    before = sorted(store.estimates().collect())
    for name in ("grams", "changes"):  # as a landing leaves them that stops before its last write
        spark.read.parquet(f"{store.dir}/{name}").drop("part").write.parquet(f"{store.dir}/{name}/part=stopped")
    assert sorted(store.estimates().collect()) == before


def test_standard_errors_equal_leaving_out_each_file(spark, tables):
    rows = corpus()
    found = {r.r: (r.p, r.std_error) for r in estimate_standard_errors(corpus_folds(tables[0])).collect()}
    without = [estimates([row for row in rows if row[0] != file])[0] for file in range(1, FILES)]
    m = len(without)
    assert found.keys() == estimates(rows)[0].keys()
    for r, p in estimates(rows)[0].items():
        values = [ps.get(r) for ps in without]
        assert found[r][0] == pytest.approx(p)
        if None in values:
            assert found[r][1] is None
        else:
            assert found[r][1] == pytest.approx(math.sqrt((m - 1) / m * sum((v - statistics.mean(values)) ** 2 for v in values)), rel=1e-6)
    assert {e is None for _, e in found.values()} == {True, False}


def test_equal_files_have_no_error_and_one_file_has_none(spark):
    rows = [(file, i, heb(g)) for file in (1, 2, 3) for i, g in enumerate(["a b c", "a b c", "b c d", "c d e"])]
    errors = lambda files: {r.std_error for r in estimate_standard_errors(corpus_folds(spark.createDataFrame([r for r in rows if r[0] <= files], NGRAM_LINES))).collect()}
    assert errors(1) == {None}
    assert errors(3) <= {0.0, None}


def test_last_landing_equals_the_batch_job(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    by_landing = jobs.estimates_by_landing(spark, folder)
    last = by_landing.agg({"landing": "max"}).first()[0]
    assert {(r.r, r.p) for r in by_landing.where(f"landing = {last}").collect()} == {tuple(r) for r in jobs.estimate_probability(spark, folder).collect()}
    growth = jobs.corpus_growth(spark, folder).orderBy("landing").collect()[-1]
    assert growth.n_total == jobs.corpus_size(spark, folder).first()[0]
    assert growth.approx_trigrams == pytest.approx(jobs.trigram_counts(spark, folder).count(), rel=0.02)
