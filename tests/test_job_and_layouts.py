"""Text layouts round-trip, and the eight-step job gives the same table however often it is stopped."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nextword.plans.estimation import corpus_estimation
from nextword.plans.job import run_job
from nextword.schemas import NGRAM_LINES
from nextword.sources.text_layout import read_relation, to_lines, write_lines, write_relation
from tests.fixtures import heb, worked_lines


def test_counts_and_fold_counts_round_trip(spark, scratch_dir):
    counts = spark.createDataFrame(
        [("", 3), (" a b ", 2), ("a-b-c d", 5), ("a  b", 1)], "gram string, r long"
    )
    write_relation(counts, "counts", str(scratch_dir / "counts"))
    back = read_relation(spark, str(scratch_dir / "counts"), "counts")
    assert sorted(back.collect()) == sorted(counts.collect())
    folds = spark.createDataFrame(
        [("", 0, 3), (" a-b ", 1, 2), ("a-b-c d", 0, 5)], "gram string, fold int, r_fold long"
    )
    write_relation(folds, "fold_counts", str(scratch_dir / "folds"))
    back = read_relation(spark, str(scratch_dir / "folds"), "fold_counts")
    assert sorted(back.collect()) == sorted(folds.collect())


def test_writer_refuses_existing_target(spark, scratch_dir):
    lines = spark.createDataFrame([("x",)], "line string")
    write_lines(lines, str(scratch_dir / "out"))
    with pytest.raises(Exception):
        write_lines(lines, str(scratch_dir / "out"))


def test_probability_text(spark):
    df = spark.createDataFrame(
        [("a", "b", "c", 0.0625), ("a", "b", "d", 1e-5), ("a", "b", "e", 0.0), ("a", "b", "f", 4.4207971805878576e-07)],
        "w1 string, w2 string, w3 string, p double",
    )
    got = [r.line for r in to_lines(df, "predictions").collect()]
    assert got == ["a b c\t0.0625", "a b d\t1.0E-5", "a b e\t0.0", "a b f\t4.4207971805878576E-7"]


def java_double(x: float) -> str:
    """Shortest round-trip decimal, plain for 1e-3 <= x < 1e7, else mantissa, E and exponent."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = repr(x)
        return text if "." in text else text + ".0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    exponent = len(digits) + exp - 1
    shown = "".join(map(str, digits)).rstrip("0") or "0"
    return ("-" if sign else "") + shown[0] + "." + (shown[1:] or "0") + "E" + str(exponent)


@pytest.fixture()
def corpus_path(spark, scratch_dir):
    rows = worked_lines() + [(3, k, heb("a b c") + "\t1\t1\t1\t1") for k in range(5)]
    path = str(scratch_dir / "ngram_lines.parquet")
    spark.createDataFrame(rows, NGRAM_LINES).write.parquet(path)
    return path


def _table(df):
    return [(r.gram, r.w1, r.w2, r.w3, r.ctx, r.p, r.rank) for r in df.collect()]


def test_job_writes_every_relation_in_order(spark, scratch_dir, corpus_path):
    out = str(scratch_dir / "job")
    table = _table(run_job(spark, corpus_path, out))
    expected = _table(corpus_estimation(spark.read.parquet(corpus_path)).predictions)
    assert table == expected
    # Part files are read in name order, as a consumer of the table does.
    parts = sorted((scratch_dir / "job" / "predictions").glob("part-*"))
    text = [line for part in parts for line in part.read_text(encoding="utf-8").splitlines()]
    assert text == [f"{w1} {w2} {w3}\t{java_double(p)}" for _, w1, w2, w3, _, p, _ in table]
    total = spark.read.text(f"{out}/total").collect()
    assert [r.value for r in total] == ["21"]
    with pytest.raises(FileExistsError):
        run_job(spark, corpus_path, out)


@pytest.mark.parametrize("stop", [1, 2, 3, 5, 7])
def test_restart_after_any_step(spark, scratch_dir, corpus_path, stop):
    out = str(scratch_dir / f"job-{stop}")
    assert run_job(spark, corpus_path, out, stop_after=stop) is None
    before = {p.name for p in (scratch_dir / f"job-{stop}").iterdir()}
    table = _table(run_job(spark, corpus_path, out, resume=True))
    expected = _table(corpus_estimation(spark.read.parquet(corpus_path)).predictions)
    assert table == expected
    after = {p.name for p in (scratch_dir / f"job-{stop}").iterdir()}
    assert before <= after


def test_incomplete_step_is_redone_elsewhere(spark, scratch_dir, corpus_path):
    out = scratch_dir / "job-incomplete"
    run_job(spark, corpus_path, str(out), stop_after=2)
    # A stop while step 3 was writing leaves its folder without a marker.
    (out / "joined").mkdir()
    (out / "joined" / "part-00000").write_text("half a line")
    table = _table(run_job(spark, corpus_path, str(out), resume=True))
    assert (out / "joined.attempt-1").is_dir()
    assert (out / "joined" / "part-00000").read_text() == "half a line"
    expected = _table(corpus_estimation(spark.read.parquet(corpus_path)).predictions)
    assert table == expected
