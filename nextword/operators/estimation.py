"""Deleted estimation over two folds (Jelinek and Mercer, 1985).

For a count k, with N the corpus size, N_f(k) the number of distinct trigrams
seen k times in fold f, and T_f(k) the records those trigrams have in the
other fold::

    P(k) = (T_0(k) + T_1(k)) / (N * (N_0(k) + N_1(k)))

Estimates are indexed by per-fold counts but looked up by whole-corpus counts,
so frequent trigrams usually find no estimate and get 0.0.  The value is a joint
probability and is not normalised.

Every statistic here is aggregated down to one row per count k.  k distinct
counts need at least k(k+1)/2 records, so these tables have at most sqrt(2N)
rows per corpus, which is what makes broadcasting them safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.operators.folds import null_safe_equal


def held_out_totals(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``fold, r_fold, t_r``: for trigrams seen ``r_fold`` times in a fold, their records in the other."""
    return joined.groupBy(*by, "fold", "r_fold").agg(
        F.sum(F.col("r") - F.col("r_fold")).cast("bigint").alias("t_r")
    )


def count_of_counts(fold_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``fold, r_fold, n_r``: how many distinct trigrams occur exactly ``r_fold`` times in a fold."""
    return fold_counts.groupBy(*by, "fold", "r_fold").agg(F.count(F.lit(1)).alias("n_r"))


def merge_fold_stats(t_stats: DataFrame, n_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per count: ``r, t01, t10, n0, n1``; a cell without input is 0.

    The two statistics are stacked and pivoted in one aggregation, which does
    the work of a full outer join without one.
    """
    stacked = t_stats.select(
        *by, "fold", "r_fold", F.col("t_r").cast("bigint").alias("t"), F.lit(None).cast("bigint").alias("n")
    ).unionByName(
        n_stats.select(
            *by, "fold", "r_fold", F.lit(None).cast("bigint").alias("t"), F.col("n_r").cast("bigint").alias("n")
        )
    )
    return _pivot_folds(stacked, by)


def _pivot_folds(stacked: DataFrame, by: Sequence[str]) -> DataFrame:
    def part(value: str, fold: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("fold") == fold, F.col(value))), F.lit(0)).cast("bigint")

    return stacked.groupBy(*by, F.col("r_fold").alias("r")).agg(
        part("t", 0).alias("t01"),
        part("t", 1).alias("t10"),
        part("n", 0).alias("n0"),
        part("n", 1).alias("n1"),
    )


def probability(t01: Column, t10: Column, n0: Column, n1: Column, n_total: Column) -> Column:
    """``(t01 + t10) / (N * (n0 + n1))`` as a double, without integer overflow.

    Sums are exact, also beyond 64 bits; the product is formed in double
    precision.  A zero denominator gives Infinity for a positive numerator and
    NaN for a zero one, as Java's division does.
    """
    wide = lambda a, b: (a.cast("decimal(37,0)") + b.cast("decimal(37,0)")).cast("double")
    num = wide(t01, t10)
    den = n_total.cast("double") * wide(n0, n1)
    return (
        F.when(den != 0, num / den)
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def estimate_probability(fold_stats: DataFrame, total: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``r, p`` for every row of ``fold_stats``, with N taken from ``total`` (``n_total``)."""
    if by:
        t = total.select(*by, "n_total")  # one row per group; how many groups there are is not known
        withn = fold_stats.join(t, null_safe_equal(fold_stats, t, by), "inner").select(
            *[fold_stats[k] for k in by], *[fold_stats[c] for c in ("r", "t01", "t10", "n0", "n1")], t["n_total"]
        )
        n = F.col("n_total")
    else:
        withn = fold_stats
        n = total.select("n_total").scalar()
    return withn.select(
        *by,
        "r",
        probability(F.col("t01"), F.col("t10"), F.col("n0"), F.col("n1"), n).alias("p"),
    )


def fold_stats_from_gram_table(grams: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``r, t01, t10, n0, n1`` straight from the ``gram, c0, c1`` table.

    Each trigram contributes a fold-0 row (k = c0, other fold c1) when c0 > 0
    and a fold-1 row (k = c1, other fold c0) when c1 > 0; one aggregation then
    gives both held-out totals and both counts of counts.
    """
    stacked = grams.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("fold"), F.col("c0").alias("k"), F.col("c1").alias("other")),
                F.struct(F.lit(1).alias("fold"), F.col("c1").alias("k"), F.col("c0").alias("other")),
            )
        ).alias("s"),
    ).where(F.col("s.k") > 0)
    return stacked.groupBy(*by, F.col("s.k").alias("r")).agg(
        F.sum(F.when(F.col("s.fold") == 0, F.col("s.other")).otherwise(0)).cast("bigint").alias("t01"),
        F.sum(F.when(F.col("s.fold") == 1, F.col("s.other")).otherwise(0)).cast("bigint").alias("t10"),
        F.count_if(F.col("s.fold") == 0).alias("n0"),
        F.count_if(F.col("s.fold") == 1).alias("n1"),
    )


def estimates_from_fold_stats(fold_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``r, p`` when ``fold_stats`` comes from a consistent run.

    N is then the sum of ``r * (n0 + n1)`` over the table, so it is computed
    from the small statistics table itself (at most sqrt(2N) rows per corpus)
    instead of being joined in from a separate count.
    """
    weighted = F.col("r") * (F.col("n0") + F.col("n1"))
    if by:
        n_total = F.sum(weighted).over(Window.partitionBy(*by))
    else:
        n_total = fold_stats.agg(F.sum(weighted)).scalar()
    return fold_stats.select(
        *by,
        "r",
        probability(F.col("t01"), F.col("t10"), F.col("n0"), F.col("n1"), n_total).alias("p"),
    )


def attach_probability(counts: DataFrame, estimates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``gram, r, p``: each trigram gets the estimate of its whole-corpus count, else 0.0.

    ``estimates`` has at most sqrt(2N) rows, so it is broadcast and the large
    ``counts`` table is never shuffled on ``r`` (where count 1 would be one
    very hot key).  With groups their number is not bounded; Spark then broadcasts
    the estimates if it knows them to be small, so keep and count them first, and
    else splits hot keys.
    """
    keys = [*by, "r"]
    est = estimates.select(*keys, "p") if by else F.broadcast(estimates.select(*keys, "p"))
    joined = counts.join(est, null_safe_equal(counts, est, keys), "left")
    return joined.select(
        *[counts[k] for k in by],
        counts["gram"],
        counts["r"],
        F.coalesce(est["p"], F.lit(0.0)).alias("p"),
    )
