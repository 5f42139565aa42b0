"""Counting operators: trigram counts, the corpus size N and per-fold counts.

All of them are hash aggregations with map-side partial aggregation, so a
trigram that holds a large share of the records is reduced to one row per task
before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import gram_of_line, in_alphabet, is_record_line
from nextword.operators.folds import null_safe_equal
from nextword.schemas import HEBREW


def count_ngrams(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accepted records per trigram: ``gram, r``.

    Every record counts once; trigrams are equal only if their text is
    identical.
    """
    return records.groupBy(*by, "gram").agg(F.count(F.lit(1)).alias("r"))


def corpus_size(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The number N of accepted records: one row with ``n_total`` (0 for an empty corpus)."""
    return records.groupBy(*by).agg(F.count(F.lit(1)).alias("n_total"))


def count_by_fold(folded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Records per trigram and fold: ``gram, fold, r_fold``; no row for a zero count."""
    return folded.groupBy(*by, "gram", "fold").agg(F.count(F.lit(1)).alias("r_fold"))


def join_fold_counts(fold_counts: DataFrame, counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach each trigram's whole-corpus count ``r`` to its per-fold counts.

    One row per row of ``fold_counts``.  A fold row without a total keeps
    ``r = 0``, which only happens with inconsistent inputs.
    """
    keys = [*by, "gram"]
    joined = fold_counts.join(counts.select(*keys, "r"), null_safe_equal(fold_counts, counts, keys), "left")
    return joined.select(
        *[fold_counts[k] for k in keys],
        fold_counts["fold"],
        F.coalesce(counts["r"], F.lit(0)).cast("bigint").alias("r"),
        fold_counts["r_fold"],
    )


def gram_fold_table(folded: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both fold counts of each trigram in one aggregation: ``gram, c0, c1``.

    This one table carries everything the estimator needs: ``r = c0 + c1``,
    the per-fold counts and, summed, N.  It replaces the join of whole-corpus
    and per-fold counts.
    """
    return folded.groupBy(*by, "gram").agg(
        F.count_if(F.col("fold") == 0).alias("c0"),
        F.count_if(F.col("fold") == 1).alias("c1"),
    )


def counts_by_year(raw: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW) -> DataFrame:
    """``gram, year, r``: accepted records per trigram and year.

    The year is the line's second tab-separated field if it consists of the
    digits 0-9 and fits an int, else null.
    """
    year = F.get(F.split("line", "\t"), 1)
    valid = F.when(year.rlike(r"\A[0-9]+\z"), year.try_cast("int"))
    records = raw.where(is_record_line("line")).select("file_id", "row_key", gram_of_line("line").alias("gram"), valid.alias("year"))
    accepted = records.where(in_alphabet("gram", alphabet)).select("file_id", "row_key", "gram", "year").distinct()
    return accepted.groupBy("gram", "year").agg(F.count(F.lit(1)).alias("r"))
