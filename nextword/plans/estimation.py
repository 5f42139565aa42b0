"""The whole estimator as one DataFrame plan.

Composing the step operators one after another scans the corpus several times
and joins whole-corpus counts back onto per-fold counts.  This plan instead:

1. filters, removes copies, assigns folds and aggregates once to
   ``gram, c0, c1`` (the records of each trigram in fold 0 and fold 1);
2. derives ``r = c0 + c1``, the per-fold counts and N from that table;
3. stacks each trigram into ``(fold 0, k = c0, other = c1)`` and
   ``(fold 1, k = c1, other = c0)`` and aggregates by k, which gives both
   held-out totals and both counts of counts in one small table;
4. broadcasts the estimates (at most sqrt(2N) rows) onto the trigrams and
   orders them.

Every relation of the step-by-step job is available from the same plan, so
reports and the writers reuse it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.operators.counting import gram_fold_table
from nextword.operators.estimation import (
    attach_probability,
    estimates_from_fold_stats,
    fold_stats_from_gram_table,
)
from nextword.operators.folds import assign_folds, gram_counts_by_fold
from nextword.operators.ranking import held_by, keep_alive, kept, release
from nextword.operators.predictions import (
    malformed_trigrams,
    sort_predictions,
    split_trigram_words,
    unestimated_trigrams,
)
from nextword.schemas import HEBREW
from nextword.sources.corpus import accepted_copies, accepted_records


@dataclass
class Estimation:
    """All relations of one deleted-estimation run, built lazily from ``grams``.

    ``grams`` has one row per trigram (and per ``by`` group) with ``c0`` and
    ``c1``, the trigram's records in fold 0 and fold 1.
    """

    grams: DataFrame
    by: tuple[str, ...] = ()
    persist: bool = True

    def __post_init__(self) -> None:
        # Every relation below reads this table; keeping it means the corpus
        # is scanned, de-duplicated and folded once for all of them.
        if self.persist:
            self.grams = kept(self.grams)

    def _holding(self, result: DataFrame) -> DataFrame:
        """A result whose ``release`` also drops the kept trigram table."""
        if self.persist:
            keep_alive(result, self.grams)
        return result

    def release(self) -> None:
        """Drop the kept tables once the results have been consumed."""
        for name in ("predictions", "scored"):
            if name in self.__dict__:
                release(self.__dict__[name])
        self.grams.unpersist()

    @cached_property
    def counts(self) -> DataFrame:
        """``gram, r``."""
        return self.grams.select(*self.by, "gram", (F.col("c0") + F.col("c1")).alias("r"))

    @cached_property
    def fold_counts(self) -> DataFrame:
        """``gram, fold, r_fold`` with no row for a zero count."""
        stacked = self.grams.select(
            *self.by,
            "gram",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("fold"), F.col("c0").alias("r_fold")),
                    F.struct(F.lit(1).alias("fold"), F.col("c1").alias("r_fold")),
                )
            ).alias("s"),
        )
        return stacked.where(F.col("s.r_fold") > 0).select(
            *self.by, "gram", F.col("s.fold").alias("fold"), F.col("s.r_fold").alias("r_fold")
        )

    @cached_property
    def joined(self) -> DataFrame:
        """``gram, fold, r, r_fold``: per-fold counts with the whole-corpus count beside them."""
        stacked = self.grams.select(
            *self.by,
            "gram",
            (F.col("c0") + F.col("c1")).alias("r"),
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("fold"), F.col("c0").alias("r_fold")),
                    F.struct(F.lit(1).alias("fold"), F.col("c1").alias("r_fold")),
                )
            ).alias("s"),
        )
        return stacked.where(F.col("s.r_fold") > 0).select(
            *self.by, "gram", F.col("s.fold").alias("fold"), "r", F.col("s.r_fold").alias("r_fold")
        )

    @cached_property
    def total(self) -> DataFrame:
        """``n_total``: accepted records."""
        return self.grams.groupBy(*self.by).agg(
            F.coalesce(F.sum(F.col("c0") + F.col("c1")), F.lit(0)).cast("bigint").alias("n_total")
        )

    @cached_property
    def fold_stats(self) -> DataFrame:
        """``r, t01, t10, n0, n1``."""
        return fold_stats_from_gram_table(self.grams, self.by)

    @cached_property
    def t_stats(self) -> DataFrame:
        """``fold, r_fold, t_r``."""
        return self._per_fold("t01", "t10", "n0", "n1", "t_r")

    @cached_property
    def n_stats(self) -> DataFrame:
        """``fold, r_fold, n_r``."""
        return self._per_fold("n0", "n1", "n0", "n1", "n_r")

    def _per_fold(self, v0: str, v1: str, k0: str, k1: str, name: str) -> DataFrame:
        stacked = self.fold_stats.select(
            *self.by,
            "r",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("fold"), F.col(v0).alias("v"), F.col(k0).alias("present")),
                    F.struct(F.lit(1).alias("fold"), F.col(v1).alias("v"), F.col(k1).alias("present")),
                )
            ).alias("s"),
        )
        return stacked.where(F.col("s.present") > 0).select(
            *self.by, F.col("s.fold").alias("fold"), F.col("r").alias("r_fold"), F.col("s.v").alias(name)
        )

    @cached_property
    def estimates(self) -> DataFrame:
        """``r, p``."""
        return estimates_from_fold_stats(self.fold_stats, self.by)

    @cached_property
    def scored(self) -> DataFrame:
        """``gram, r, p``."""
        if not (self.by and self.persist):
            return self._holding(attach_probability(self.counts, self.estimates, self.by))
        # Groups are not bounded in number, so Spark has to know how many estimates there are before
        # it plans the join.  If they are few, it broadcasts them and moves no trigram by its count.
        estimates = kept(self.estimates)
        estimates.count()
        result = self._holding(attach_probability(self.counts, estimates, self.by))
        keep_alive(result, estimates)
        return result

    @cached_property
    def words(self) -> DataFrame:
        """``gram, w1, w2, w3, ctx`` for the well-formed trigrams."""
        return split_trigram_words(self.counts, keep=self.by)

    @cached_property
    def malformed(self) -> DataFrame:
        """``gram, n_words, r`` for trigrams of fewer than three words."""
        return malformed_trigrams(self.counts, self.by)

    @cached_property
    def unestimated(self) -> DataFrame:
        """``gram, r`` for trigrams without an estimate for their count."""
        return unestimated_trigrams(self.counts, self.estimates, self.by)

    @cached_property
    def predictions(self) -> DataFrame:
        """``gram, w1, w2, w3, ctx, p, rank`` in the table's global order."""
        result = sort_predictions(self.scored.select(*self.by, "gram", "p"), self.by)
        keep_alive(result, *held_by(self.scored))
        return result


def deleted_estimation(folded: DataFrame, by: Sequence[str] = (), persist: bool = True) -> Estimation:
    """Run the estimator over records that carry their ``fold``: ``[by...], gram, fold``.

    ``persist`` keeps the per-trigram table for reuse; leave it on whenever
    more than one relation of the run is consumed.
    """
    return Estimation(gram_fold_table(folded, by), tuple(by), persist)


def corpus_folds(raw: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW) -> DataFrame:
    """Accepted, distinct corpus records with their fold: ``file_id, row_key, gram, fold``."""
    return assign_folds(accepted_records(raw, alphabet), "file_id", "row_key")


def corpus_estimation(raw: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW, persist: bool = True) -> Estimation:
    """The estimator over a raw ``ngram_lines`` table."""
    return Estimation(gram_counts_by_fold(accepted_copies(raw, alphabet)), persist=persist)
