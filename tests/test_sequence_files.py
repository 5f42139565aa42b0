"""A corpus of SequenceFiles: folds restart in every input split, or in every file."""

from __future__ import annotations

from nextword.plans.job import run_job
from nextword.sources.sequence_files import read_ngram_corpus, sequence_corpus_folds

# Made-up records; every seventh has a letter outside the alphabet and takes no part.
LINES = [f"{'x' if i % 7 == 0 else 'א'}ב ג{'ד' * (i % 5)} ה\t1999\t{i:030d}" for i in range(20_000)]


def _expected_folds(lines):
    """Per split, its accepted trigrams in order with alternating folds, starting with fold 1."""
    out = {}
    for split, pos, line in sorted(lines):
        gram = line.split("\t")[0]
        if "x" not in gram:
            rows = out.setdefault(split, [])
            rows.append((pos, gram, 1 - len(rows) % 2))
    return out


def _check(lines, splits):
    rows = [tuple(r) for r in lines.collect()]
    assert sorted(r[2] for r in rows) == sorted(LINES)
    want = _expected_folds(rows)
    assert splits(len(want))
    got = {}
    for r in sequence_corpus_folds(lines).orderBy("split_id", "pos").collect():
        got.setdefault(r.split_id, []).append((r.pos, r.gram, r.fold))
    assert got == want


def test_folds_restart_in_every_split_of_one_file(spark, tmp_path):
    path = str(tmp_path / "corpus")
    spark.sparkContext.parallelize(list(enumerate(LINES)), 1).saveAsSequenceFile(path)
    _check(read_ngram_corpus(spark, path, min_splits=4), lambda n: n > 1)
    _check(read_ngram_corpus(spark, path, whole_files=True), lambda n: n == 1)


def test_a_stopped_job_keeps_no_table_in_memory(spark, tmp_path):
    path = str(tmp_path / "corpus")
    spark.sparkContext.parallelize(list(enumerate(LINES)), 1).saveAsSequenceFile(path)
    held = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before = held()
    run_job(spark, path, str(tmp_path / "out"), stop_after=2, sequence_files=True, whole_files=True)
    assert held() <= before
