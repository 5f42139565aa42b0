"""Statistics of a growing corpus, kept by differences, and what single files do to its estimates.

A trigram with counts c0 and c1 in the two folds has two shares in the statistics
of deleted estimation: with ``r = c0`` it adds 1 to the number of trigrams and c1
to the held-out records, and with ``r = c1`` the other way round.  When a file
lands, only its own trigrams change.  Their old shares are taken out and their new
ones put in; nothing else is counted again.  In the same way the statistics without
one file follow from those of the whole corpus by the shares of its trigrams.

Sums by trigram run over the files that hold it, so no group has more rows than
there are files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.operators.estimation import fold_stats_from_gram_table, probability
from nextword.operators.folds import gram_counts_by_fold
from nextword.operators.ranking import keep_alive, kept
from nextword.schemas import HEBREW
from nextword.sources.corpus import accepted_copies
from nextword.streaming.incremental import records_of
from nextword.streaming.parts import PartStore

#: log2 of the registers of a distinct-count sketch; its standard error is then 0.4%.
SKETCH_SIZE = 16


def file_fold_counts(folded: DataFrame) -> DataFrame:
    """``file_id, gram, c0, c1``: each file's records of each trigram in the two folds."""
    in_fold = lambda fold: F.count_if(F.col("fold") == fold).alias(f"c{fold}")
    return folded.groupBy("file_id", "gram").agg(in_fold(0), in_fold(1))


def _shares(c0: Column, c1: Column, sign: int) -> list[Column]:
    share = lambda r, other: F.struct(r.alias("r"), (sign * other).alias("t"), F.lit(sign).cast("bigint").alias("n"))
    return [share(c0, c1), share(c1, c0)]


def _share_changes(rows: DataFrame, by: str, old: tuple[Column, Column], new: tuple[Column, Column]) -> DataFrame:
    """``by, r, t, n``: what changing each row's trigram from old to new fold counts adds to the statistics of ``r``."""
    shares = rows.select(by, F.explode(F.array(*_shares(*old, -1), *_shares(*new, 1))).alias("s")).select(by, "s.*").where("r > 0")
    return shares.groupBy(by, "r").agg(F.sum("t").alias("t"), F.sum("n").alias("n")).where("t <> 0 or n <> 0")


def estimate_standard_errors(folded: DataFrame) -> DataFrame:
    """``r, p, std_error``: every estimate with its jackknife standard error over whole files.

    ``folded`` has ``file_id, gram, fold``.  Each file is left out once and the
    estimate made from the others.  The error is null with fewer than two files,
    and where leaving out a file leaves no estimate for ``r``; below 1e-9 times
    the estimate it is 0.

    A count that a file's trigrams do not touch changes only through the corpus
    size.  The sums over those files follow from sums over all files, so a row
    is made only for pairs of a file and a count that it does touch.
    """
    own = kept(file_fold_counts(folded))
    everywhere = Window.partitionBy("gram")
    total = [F.sum(c).over(everywhere) for c in ("c0", "c1")]
    rows = own.select("file_id", "c0", "c1", total[0].alias("all0"), total[1].alias("all1"))
    left_out = _share_changes(rows, "file_id", (F.col("all0"), F.col("all1")), (F.col("all0") - F.col("c0"), F.col("all1") - F.col("c1")))

    files = kept(own.groupBy("file_id").agg(F.sum(F.col("c0") + F.col("c1")).alias("records")))
    n_total, m = files.agg(F.sum("records")).scalar(), files.agg(F.count("*")).scalar()
    # a is 1 / N without the file; a count with t records and n trigrams that the file does not touch becomes a * t / n.
    rest = n_total - F.col("records")
    files = files.select("file_id", F.when(rest > 0, 1 / rest).alias("a"))
    mean_a, spread_a = files.agg(F.avg("a")).scalar(), files.agg(F.var_pop("a") * F.count("*")).scalar()

    stats = fold_stats_from_gram_table(own.groupBy("gram").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1")))
    stats = stats.select("r", (F.col("t01") + F.col("t10")).alias("t"), (F.col("n0") + F.col("n1")).alias("n"))
    stats = kept(stats.withColumns({"p": probability(F.col("t"), F.lit(0), F.col("n"), F.lit(0), n_total), "q": F.col("t") / F.col("n")}))

    touched = left_out.toDF("file_id", "r", "dt", "dn").join(F.broadcast(files), "file_id").join(stats.select("r", "t", "n", "q"), "r")
    trigrams = F.col("n") + F.col("dn")
    touched = kept(touched.select("r", (F.col("q") * F.col("a")).alias("plain"), F.when(trigrams > 0, (F.col("t") + F.col("dt")) / trigrams * F.col("a")).alias("u")))
    sums = touched.groupBy("r").agg(F.count("*").alias("k"), F.count("u").alias("known"), F.sum("u").alias("sum_u"), F.sum("plain").alias("sum_plain"))
    counts = stats.join(sums, "r", "left").fillna(0, ["k", "known", "sum_u", "sum_plain"])
    others = lambda value: F.when(F.col("k") < m, value).otherwise(0.0)  # what the files that do not touch the count add
    counts = counts.withColumn("mean", (F.col("sum_u") + others(m * F.col("q") * mean_a - F.col("sum_plain"))) / m)

    # Squares are taken of differences to the mean, never of the values, so equal values give 0.
    square = lambda value: F.pow(value - F.col("mean"), F.lit(2))
    squares = touched.join(counts.select("r", "mean"), "r").groupBy("r").agg(F.sum(square(F.col("u"))).alias("of_u"), F.sum(square(F.col("plain"))).alias("of_plain"))
    counts = counts.join(squares, "r", "left").fillna(0, ["of_u", "of_plain"])
    of_all = F.col("q") * F.col("q") * spread_a + m * square(F.col("q") * mean_a)
    error = F.sqrt((m - 1) / m * (F.col("of_u") + others(F.greatest(of_all - F.col("of_plain"), F.lit(0.0)))))
    known = (m >= 2) & (F.col("known") == F.col("k"))
    result = counts.select("r", "p", F.when(known, F.when(error < 1e-9 * F.col("p"), 0.0).otherwise(error)).alias("std_error"))
    keep_alive(result, own, stats, touched)
    return result


class LandingStore(PartStore):
    """Statistics after each landed file.

    Of its tables, ``grams`` has the fold counts that each file brought,
    ``changes`` what each landing changed in the statistics, and ``files`` a row
    per file with its number of records and a sketch of its trigrams.
    """

    def files(self) -> DataFrame:
        """``landing, file_id, records, sketch``; files without accepted records have no landing."""
        return self.read("files", "landing int, file_id bigint, records bigint, sketch binary")

    def land(self, raw: DataFrame, manifest: DataFrame, landed_until=None, alphabet: Iterable[tuple[int, int]] = HEBREW) -> None:
        """Add the files of ``raw`` that are not stored yet, one landing each.

        They land by ``landed_at`` of the manifest, ties by file id, files missing
        from it last.  ``landed_until`` leaves later files, and those missing, for
        another time.  Only trigrams of the new files are compared with earlier ones.
        """
        part = uuid.uuid4().hex
        last = self.files().agg(F.coalesce(F.max("landing"), F.lit(0))).first()[0]
        new = raw.select("file_id").distinct().join(manifest.select("file_id", "landed_at"), "file_id", "left").join(self.files(), "file_id", "left_anti")
        if landed_until is not None:
            new = new.where(F.col("landed_at") <= F.lit(landed_until))
        before = self.read("grams", "gram string, c0 bigint, c1 bigint")
        brought = self.write(gram_counts_by_fold(accepted_copies(records_of(raw, new), alphabet), keep=["file_id"]), "grams", part)

        summaries = brought.groupBy("file_id").agg(F.sum(F.col("c0") + F.col("c1")).alias("records"), F.hll_sketch_agg("gram", SKETCH_SIZE).alias("sketch"))
        place = F.row_number().over(Window.orderBy(F.col("records").isNull(), F.col("landed_at").asc_nulls_last(), "file_id")) + last
        landed = new.join(summaries, "file_id", "left").select(F.when(F.col("records").isNotNull(), place).alias("landing"), "file_id", F.coalesce("records", F.lit(0)).alias("records"), "sketch")
        landed = self.write(landed, "files", part)

        before = before.join(brought.select("gram").distinct(), "gram", "left_semi")
        before = before.groupBy("gram").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1")).withColumn("landing", F.lit(last))
        rows = brought.join(F.broadcast(landed.select("file_id", "landing")), "file_id").drop("file_id").unionByName(before)
        so_far = Window.partitionBy("gram").orderBy("landing").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.select("landing", "c0", "c1", F.sum("c0").over(so_far).alias("now0"), F.sum("c1").over(so_far).alias("now1")).where(F.col("landing") > last)
        changes = _share_changes(rows, "landing", (F.col("now0") - F.col("c0"), F.col("now1") - F.col("c1")), (F.col("now0"), F.col("now1")))
        self.write(changes, "changes", part)
        self.finish(part)

    def estimates(self) -> DataFrame:
        """``landing, file_id, r, p``: the estimates from all files landed so far, after each landing."""
        so_far = Window.orderBy("landing").rowsBetween(Window.unboundedPreceding, 0)  # one row per file
        sizes = self.files().where("landing is not null").select("landing", "file_id", F.sum("records").over(so_far).alias("n_total"))
        by_count = Window.partitionBy("r").orderBy("landing")
        total = lambda c: F.sum(c).over(by_count.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
        last = sizes.agg(F.max("landing")).scalar()
        until = F.coalesce(F.lead("landing").over(by_count) - 1, last)
        stats = self.read("changes", "landing int, r bigint, t bigint, n bigint").select("r", total("t"), total("n"), F.sequence("landing", until).alias("landings")).where("n > 0")
        stats = stats.select("r", "t", "n", F.explode("landings").alias("landing")).join(F.broadcast(sizes), "landing")
        return stats.select("landing", "file_id", "r", probability(F.col("t"), F.lit(0), F.col("n"), F.lit(0), F.col("n_total")).alias("p"))

    def growth(self) -> DataFrame:
        """``landing, file_id, n_total, approx_trigrams``: records and estimated distinct trigrams of all files landed so far."""
        so_far = Window.orderBy("landing").rowsBetween(Window.unboundedPreceding, 0)  # one small sketch per file
        distinct = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double")
        return self.files().where("landing is not null").select("landing", "file_id", F.sum("records").over(so_far).alias("n_total"), distinct.alias("approx_trigrams"))
