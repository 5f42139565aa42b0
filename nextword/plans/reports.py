"""Monitoring and audit reports over the corpus, its manifest and an estimator run.

Single-row summaries are built from scalar subqueries, each a small
aggregate that Spark runs once, so no table is joined to a one-row table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.functions.text import gram_of_line, in_alphabet, is_record_line
from nextword.operators.estimation import estimates_from_fold_stats, fold_stats_from_gram_table
from nextword.operators.folds import assign_folds
from nextword.operators.predictions import shared_contexts, split_trigram_words
from nextword.operators.ranking import keep_alive, kept
from nextword.plans.estimation import Estimation, deleted_estimation
from nextword.schemas import HEBREW
from nextword.sources.documents import document_folds


def _one_row(spark: SparkSession, **values) -> DataFrame:
    return spark.range(1).select(*[v.alias(k) for k, v in values.items()])


def corpus_profile(spark: SparkSession, raw: DataFrame, est: Estimation) -> DataFrame:
    """One row of sizes for monitoring a corpus build.

    ``records, n_total, fold0, fold1, trigrams, estimates, unestimated,
    malformed, top_r, shared_contexts``; ``top_r`` is null for an empty corpus.
    """
    records = (
        raw.where(is_record_line("line")).select("file_id", "row_key").distinct().agg(F.count(F.lit(1))).scalar()
    )
    grams = est.grams.agg(
        F.coalesce(F.sum(F.col("c0") + F.col("c1")), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum("c0"), F.lit(0)).cast("bigint").alias("f0"),
        F.coalesce(F.sum("c1"), F.lit(0)).cast("bigint").alias("f1"),
        F.count(F.lit(1)).alias("t"),
        F.max(F.col("c0") + F.col("c1")).alias("top"),
    )
    return _one_row(
        spark,
        records=records,
        n_total=grams.select("n").scalar(),
        fold0=grams.select("f0").scalar(),
        fold1=grams.select("f1").scalar(),
        trigrams=grams.select("t").scalar(),
        estimates=est.estimates.agg(F.count(F.lit(1))).scalar(),
        unestimated=est.unestimated.agg(F.count(F.lit(1))).scalar(),
        malformed=est.malformed.agg(F.count(F.lit(1))).scalar(),
        top_r=grams.select("top").scalar(),
        shared_contexts=shared_contexts(est.words).agg(F.count(F.lit(1))).scalar(),
    )


def fold_balance_by_file(folded: DataFrame) -> DataFrame:
    """``file_id, accepted, fold0, fold1`` for every file with an accepted record."""
    return folded.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("fold") == 0).alias("fold0"),
        F.count_if(F.col("fold") == 1).alias("fold1"),
    )


def estimate_consistency_check(spark: SparkSession, accepted: DataFrame, folded: DataFrame, est: Estimation) -> DataFrame:
    """The identities every correct run satisfies, checked in one row.

    ``accepted`` are the records before folding.  ``n_total`` (their number), ``weighted`` (sum of r (n0 + n1)), ``held_out`` (sum of
    t01 + t10), ``shared_r`` (sum of r over trigrams seen in both folds),
    ``fold_gap`` (fold-1 minus fold-0 records), ``odd_files`` (files with an
    odd number of accepted records) and ``ok``.
    """
    per_file = fold_balance_by_file(folded)
    files = per_file.agg(
        F.coalesce(F.sum(F.col("fold1") - F.col("fold0")), F.lit(0)).cast("bigint").alias("gap"),
        F.count_if(F.col("accepted") % 2 == 1).alias("odd"),
    )
    stats = est.fold_stats.agg(
        F.coalesce(F.sum(F.col("r") * (F.col("n0") + F.col("n1"))), F.lit(0)).cast("bigint").alias("w"),
        F.coalesce(F.sum(F.col("t01") + F.col("t10")), F.lit(0)).cast("bigint").alias("h"),
    )
    grams = est.grams.agg(
        F.coalesce(
            F.sum(F.when((F.col("c0") > 0) & (F.col("c1") > 0), F.col("c0") + F.col("c1"))), F.lit(0)
        ).cast("bigint").alias("s"),
    )
    row = _one_row(
        spark,
        n_total=accepted.agg(F.count(F.lit(1))).scalar(),
        weighted=stats.select("w").scalar(),
        held_out=stats.select("h").scalar(),
        shared_r=grams.select("s").scalar(),
        fold_gap=files.select("gap").scalar(),
        odd_files=files.select("odd").scalar(),
    )
    return row.withColumn(
        "ok",
        (F.col("weighted") == F.col("n_total"))
        & (F.col("held_out") == F.col("shared_r"))
        & (F.col("fold_gap") == F.col("odd_files")),
    )


def filter_report_by_file(raw: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW) -> DataFrame:
    """Per file, an account of every row read.

    ``file_id, rows, records, copies, null_lines, tab_lines, accepted,
    rejected``, with ``records = null_lines + tab_lines + accepted + rejected``.
    Copies are counted in a first aggregation by record.  Nearly all records are
    different, so rows, without their lines, are dealt out before it: a task then
    holds the records of one partition, not all those of the part of the file it reads.
    """
    kind = (
        F.when(F.col("line").isNull(), F.lit(0))
        .when(~is_record_line("line"), F.lit(1))
        .when(in_alphabet(gram_of_line("line"), alphabet), F.lit(2))
        .otherwise(F.lit(3))
    )
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = raw.select("file_id", "row_key", kind.alias("kind")).repartition(parts, "file_id", "row_key")
    per_record = rows.groupBy("file_id", "row_key").agg(F.count(F.lit(1)).alias("n"), F.max("kind").alias("kind"))
    return per_record.groupBy("file_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.count_if(F.col("kind") == 0).alias("null_lines"),
        F.count_if(F.col("kind") == 1).alias("tab_lines"),
        F.count_if(F.col("kind") == 2).alias("accepted"),
        F.count_if(F.col("kind") == 3).alias("rejected"),
    )


def corpus_file_validation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """``file_id, declared_records, actual_records, status`` for every manifest entry.

    ``actual_records`` counts distinct record keys (copies once, null lines
    included).  Status: undeclared, complete, incomplete or excess.
    """
    actual = (
        raw.select("file_id", "row_key")
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("actual_records"))
    )
    joined = manifest.select("file_id", "declared_records").join(actual, "file_id", "left")
    a = F.coalesce(F.col("actual_records"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_records").isNull(), F.lit("undeclared"))
        .when(a == F.col("declared_records"), F.lit("complete"))
        .when(a < F.col("declared_records"), F.lit("incomplete"))
        .otherwise(F.lit("excess"))
    )
    return joined.select("file_id", "declared_records", a.alias("actual_records"), status.alias("status"))


def arrival_order_report(manifest: DataFrame) -> DataFrame:
    """``file_id, file_no, written_at, landed_at, delay_seconds, overtaken``.

    A file is overtaken if some file written strictly later landed strictly
    earlier.  The earliest landing among later-written files is a suffix
    minimum in write order, computed in two levels: per calendar day of
    writing (a small table of days) and within each day.
    """
    m = manifest.select(
        "file_id",
        "file_no",
        "written_at",
        "landed_at",
        F.unix_micros("written_at").alias("_w"),
        F.to_date("written_at").alias("_day"),
    )
    day_min = m.groupBy("_day").agg(F.min("landed_at").alias("_day_land"))
    later_days = day_min.select(
        "_day",
        F.min("_day_land")
        .over(Window.orderBy("_day").rowsBetween(1, Window.unboundedFollowing))
        .alias("_later_days_land"),
    )
    within = m.withColumn(
        "_later_in_day",
        F.min("landed_at").over(
            Window.partitionBy("_day").orderBy("_w").rangeBetween(1, Window.unboundedFollowing)
        ),
    ).join(later_days, "_day", "left")
    earliest_later = F.least(F.col("_later_in_day"), F.col("_later_days_land"))
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("written_at")) / F.lit(1_000_000)).cast("bigint")
    return within.select(
        "file_id",
        "file_no",
        "written_at",
        "landed_at",
        delay.alias("delay_seconds"),
        F.coalesce(earliest_later < F.col("landed_at"), F.lit(False)).alias("overtaken"),
    )


def count_class_calibration(est: Estimation) -> DataFrame:
    """Per whole-corpus count r: how the estimate compares with plain counting.

    ``r, trigrams, has_estimate, p, relative_frequency`` where ``trigrams`` is
    the number of distinct trigrams seen r times, ``p`` the probability they
    receive (0.0 without an estimate) and ``relative_frequency`` is r / N.
    The count table is aggregated by r with map-side combining (count 1 is a
    very common key); the estimates (at most sqrt(2N) rows) are broadcast.
    """
    classes = est.counts.groupBy("r").agg(F.count(F.lit(1)).alias("trigrams"))
    estimates = F.broadcast(est.estimates.select("r", F.col("p").alias("_p")))
    n_total = est.grams.agg(F.sum(F.col("c0") + F.col("c1"))).scalar()
    joined = classes.join(estimates, "r", "left")
    return joined.select(
        "r",
        "trigrams",
        F.col("_p").isNotNull().alias("has_estimate"),
        F.coalesce(F.col("_p"), F.lit(0.0)).alias("p"),
        (F.col("r").cast("double") / n_total.cast("double")).alias("relative_frequency"),
    )


def context_fanout(est: Estimation) -> DataFrame:
    """Per context: its continuations and how much of its mass the best one takes.

    ``ctx, n_grams, n_words, records, best_gram, best_share``: the trigrams
    with the context, their distinct third words, their records, the first
    trigram of the context in the prediction table and its share of the
    context's records.  All of it is aggregation, so a context shared by very
    many trigrams is combined on the map side rather than gathered in one task.
    """
    from nextword.operators.predictions import split_trigram_words

    words = split_trigram_words(est.scored, keep=["r", "p"])
    per_ctx = words.groupBy("ctx").agg(
        F.count(F.lit(1)).alias("n_grams"),
        F.count_distinct("w3").alias("n_words"),
        F.sum("r").cast("bigint").alias("records"),
        F.min(F.struct((-F.col("p")).alias("neg_p"), F.col("gram").alias("gram"), F.col("r").alias("r"))).alias("b"),
    )
    return per_ctx.select(
        "ctx",
        "n_grams",
        "n_words",
        "records",
        F.col("b.gram").alias("best_gram"),
        (F.col("b.r").cast("double") / F.col("records").cast("double")).alias("best_share"),
    )


def held_out_likelihood(folded: DataFrame) -> DataFrame:
    """``fold, records, scored, log_likelihood`` for each fold held out in turn.

    The other fold is a corpus of its own: its records alternate between two
    folds again, and its estimates score the held-out trigrams by their count in
    it.  Trigrams that are absent there, or without a positive estimate, are not
    scored.
    """
    rows = None
    for fold in (0, 1):
        other = assign_folds(folded.where(F.col("fold") != fold).drop("fold"))
        scored = deleted_estimation(other, persist=False).scored.select("gram", "p")
        held = folded.where(F.col("fold") == fold).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
        found = held.join(scored, "gram", "left").withColumn("n_scored", F.when(F.col("p") > 0, F.col("n")).otherwise(0))
        zero = lambda c: F.coalesce(F.sum(c), F.lit(0))
        row = found.agg(
            zero("n").cast("bigint").alias("records"),
            zero("n_scored").cast("bigint").alias("scored"),
            zero(F.when(F.col("p") > 0, F.col("n") * F.ln("p"))).cast("double").alias("log_likelihood"),
        ).select(F.lit(fold).alias("fold"), "records", "scored", "log_likelihood")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def next_word_accuracy(documents: DataFrame) -> DataFrame:
    """``fold, records, known, hits``: how often the likeliest next word is right on held-out prose.

    Each fold of the documents is tested on the prediction table of the other
    fold alone.  A record is ``known`` if that table has its context, and a hit
    if the context's first row has the record's third word.  Always two rows.
    """
    # c01 counts a trigram's records in fold 0 that are in fold 1 of that fold's own split.
    count = lambda fold, inner: F.count_if((F.col("fold") == fold) & (F.col("inner_fold") == inner)).alias(f"c{fold}{inner}")
    grams = kept(document_folds(documents).groupBy("gram").agg(*(count(f, i) for f in (0, 1) for i in (0, 1))))
    scored = grams.select("gram", *((F.col(f"c{f}0") + F.col(f"c{f}1")).alias(f"r{f}") for f in (0, 1)))
    for f in (0, 1):
        own = grams.select(F.col(f"c{f}0").alias("c0"), F.col(f"c{f}1").alias("c1"))
        estimates = estimates_from_fold_stats(fold_stats_from_gram_table(own)).toDF(f"r{f}", f"p{f}")
        scored = scored.join(F.broadcast(estimates), f"r{f}", "left")
    # Within a context, trigrams are ordered like the end of their first word and then the third
    # word, as a space sorts before every letter; so the trigram itself is not carried along.
    end = F.length("w1").alias("end")
    words = split_trigram_words(scored, keep=["r0", "r1", "p0", "p1"])
    likeliest = lambda f: F.min(F.when(F.col(f"r{f}") > 0, F.struct((-F.coalesce(f"p{f}", F.lit(0.0))).alias("p"), end))).alias(f"b{f}")
    thirds = words.groupBy("ctx", "w3").agg(F.sum("r0").alias("r0"), F.sum("r1").alias("r1"), likeliest(0), likeliest(1))
    # The records that one table is built from are those that the other one is tested on.
    best = lambda f: F.min(F.when(F.col(f"b{f}").isNotNull(), F.struct(f"b{f}.p", f"b{f}.end", "w3", F.col(f"r{1 - f}").alias("hits")))).alias(f"b{f}")
    contexts = thirds.groupBy("ctx").agg(F.sum("r0").alias("r0"), F.sum("r1").alias("r1"), best(0), best(1))
    tested = lambda held_out, b: F.struct(F.lit(held_out).alias("held_out"), F.col(f"r{held_out}").alias("r"), F.col(f"{b}.hits").alias("hits"))
    sums = (
        contexts.select(F.inline(F.array(tested(0, "b1"), tested(1, "b0"))))
        .groupBy("held_out")
        .agg(F.sum("r").alias("records"), F.sum(F.when(F.col("hits").isNotNull(), F.col("r"))).alias("known"), F.sum("hits").alias("hits"))
    )
    folds = documents.sparkSession.range(2).select(F.col("id").cast("int").alias("held_out"))
    result = folds.join(sums, "held_out", "left").select(
        F.col("held_out").alias("fold"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "known", "hits"))
    )
    keep_alive(result, grams)
    return result
