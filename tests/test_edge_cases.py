"""Edge cases of single operators: alphabet bounds, word splitting, overflow, lone rows, empty input."""

from __future__ import annotations

from pyspark.sql import functions as F

from nextword.functions.text import gram_context, gram_fields, gram_word, has_three_words, in_alphabet
from nextword.operators.counting import join_fold_counts
from nextword.operators.estimation import estimate_probability, merge_fold_stats
from nextword.plans.estimation import corpus_estimation
from nextword.schemas import HEBREW, NGRAM_LINES


def test_alphabet_bounds(spark):
    # First, final-form and last letters, the empty trigram, spaces only, two letters.
    kept = ["\u05d0", "\u05da", "\u05ea", "", "   ", "\u05d0 \u05d1"]
    # Code points next to the letter block, a letter followed by a pointing mark,
    # maqaf, geresh, no-break space, newline or tab, and a Latin letter.
    rejected = [
        "\u05cf",
        "\u05eb",
        "\u05d0\u05b8",
        "\u05d0\u05be",
        "\u05d0\u05f3",
        "\u05d0\u00a0",
        "\u05d0\n",
        "\u05d0\t",
        "A",
    ]
    df = spark.createDataFrame([(g,) for g in kept + rejected], "gram string")
    got = {r.gram: r.ok for r in df.select("gram", in_alphabet("gram", HEBREW).alias("ok")).collect()}
    assert all(got[g] for g in kept)
    assert not any(got[g] for g in rejected)


def test_word_fields(spark):
    cases = {
        "a b c d": ["a", "b", "c", "d"],
        "a b c ": ["a", "b", "c"],
        "a  b": ["a", "", "b"],
        " a b": ["", "a", "b"],
        "a b": ["a", "b"],
        "a b ": ["a", "b"],
        "": [""],
        "   ": [],
    }
    df = spark.createDataFrame([(g,) for g in cases], "gram string")
    got = {r.gram: list(r.f) for r in df.select("gram", gram_fields("gram").alias("f")).collect()}
    assert got == cases


def test_probability_without_overflow(spark):
    stats = spark.createDataFrame([(1, 2_000_000_000, 2_000_000_000, 1, 1)], "r long, t01 long, t10 long, n0 long, n1 long")
    total = spark.createDataFrame([(8_000_000_000,)], "n_total long")
    assert estimate_probability(stats, total).collect()[0].p == 0.25


def test_fold_row_without_total_keeps_zero(spark):
    folds = spark.createDataFrame([("x", 0, 2), ("y", 1, 1)], "gram string, fold int, r_fold long")
    counts = spark.createDataFrame([("y", 1)], "gram string, r long")
    got = {r.gram: r.r for r in join_fold_counts(folds, counts).collect()}
    assert got == {"x": 0, "y": 1}


def test_count_in_one_statistic_only(spark):
    t = spark.createDataFrame([(0, 1, 4)], "fold int, r_fold long, t_r long")
    n = spark.createDataFrame([(0, 1, 5), (1, 3, 2)], "fold int, r_fold long, n_r long")
    got = {r.r: (r.t01, r.t10, r.n0, r.n1) for r in merge_fold_stats(t, n).collect()}
    assert got == {1: (4, 0, 5, 0), 3: (0, 0, 0, 2)}


def test_one_record_and_no_record(spark):
    one = spark.createDataFrame([(1, 1, "א ב ג\t1999")], NGRAM_LINES)
    est = corpus_estimation(one)
    assert est.total.collect()[0].n_total == 1
    rows = est.predictions.collect()
    assert len(rows) == 1 and rows[0].p == 0.0 and rows[0].rank == 1
    none = spark.createDataFrame([(1, 1, "latin words only"), (1, 2, None), (1, 3, "\t\t")], NGRAM_LINES)
    est = corpus_estimation(none)
    assert est.total.collect()[0].n_total == 0
    assert est.predictions.collect() == []
    assert est.estimates.collect() == []
    assert est.total.where(F.col("n_total") == 0).count() == 1


def test_positions_across_blocks_and_superblocks(spark):
    import random

    from pyspark.sql import Window

    from nextword.operators.folds import record_positions

    rng = random.Random(11)
    # One big file whose keys span many 4-key blocks and several superblocks,
    # plus a small second file; keys have gaps.
    keys = sorted(rng.sample(range(0, 200_000), 6000))
    rows = [(1, k, "g") for k in keys] + [(2, k, "g") for k in (5, 9, 70_000)]
    records = spark.createDataFrame(rows, "file_id long, row_key long, gram string")
    got = record_positions(records, block_bits=2)
    want = records.withColumn("position", F.row_number().over(Window.partitionBy("file_id").orderBy("row_key")))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_words_cut_from_a_trigram_are_its_fields(spark):
    grams = ["", " ", "   ", "a", "a b", "a b ", "a b  ", "a  b", "a b c", " a b", "  c", "a  c ", "a b c d", "é ü ß  ", None]
    df = spark.createDataFrame([(g,) for g in grams], "gram string")
    words = [gram_word("gram", i) for i in (1, 2, 3)]
    for r in df.select(gram_fields("gram").alias("f"), has_three_words("gram").alias("whole"), F.array(*words).alias("w"), gram_context("gram").alias("ctx")).collect():
        assert bool(r.whole) == (len(r.f or []) >= 3), r
        if r.whole:
            assert (r.w, r.ctx) == (r.f[:3], r.f[0] + r.f[1])
