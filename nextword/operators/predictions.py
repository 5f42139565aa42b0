"""From scored trigrams to the ordered next-word table and the reports built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import gram_context, gram_fields, gram_word, has_three_words
from nextword.operators.folds import null_safe_equal
from nextword.operators.ranking import held_by, keep_alive, rank_in_order


def split_trigram_words(df: DataFrame, keep: Sequence[str] = (), on_malformed: str = "drop") -> DataFrame:
    """``gram, w1, w2, w3, ctx`` for every trigram of at least three words.

    The trigram is split at single spaces, empty fields at the end dropped.
    Words past the third are ignored, and ``ctx`` is ``w1`` followed directly
    by ``w2``.  Trigrams of fewer than three words give no row with
    ``on_malformed="drop"`` (see ``malformed_trigrams``) and fail the job
    with ``on_malformed="error"``.  ``keep`` names columns of ``df`` to carry
    along.
    """
    if on_malformed not in ("drop", "error"):
        raise ValueError("on_malformed must be 'drop' or 'error'")
    complete = has_three_words("gram")
    if on_malformed == "error":
        failed = F.raise_error(F.concat(F.lit("trigram with fewer than three words: "), F.col("gram")))
        checked = df.select(*keep, "gram", F.when(~complete, failed).otherwise(F.col("gram")).alias("_g"))
    else:
        checked = df.where(complete).select(*keep, "gram", F.col("gram").alias("_g"))
    return checked.select(*keep, "gram", *_words("_g"), gram_context("_g").alias("ctx"))


def _words(gram: str) -> list[Column]:
    return [gram_word(gram, i).alias(f"w{i}") for i in (1, 2, 3)]


def malformed_trigrams(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``gram, n_words, r`` for accepted trigrams of fewer than three words.

    They still count in N and in every fold statistic; they only cannot enter
    the prediction table.
    """
    fields = gram_fields("gram")
    return counts.select(*by, "gram", F.size(fields).cast("int").alias("n_words"), "r").where(
        F.col("n_words") < 3
    )


def sort_predictions(
    scored: DataFrame, by: Sequence[str] = (), position_col: str | None = None, on_malformed: str = "drop"
) -> DataFrame:
    """The prediction table: ``gram, w1, w2, w3, ctx, p, rank`` in global order.

    Rows are ordered by context ascending, probability descending and trigram
    ascending (all by code point).  ``rank`` is the 1-based position within
    the context.  Trigrams of four or more words keep their own row.  With
    ``position_col`` the row's 1-based position in the whole table is added.
    """
    # Words and context follow from the trigram, so only the trigram and its probability are sorted.
    rows = split_trigram_words(scored, keep=[*by, "p"], on_malformed=on_malformed)
    if on_malformed == "error":
        rows = rows.withColumn("gram", F.when(F.col("w1").isNotNull(), F.col("gram")))  # reads the words, so the check runs
    ranked = rank_in_order(
        rows.select(*by, "gram", "p"),
        [*by, "ctx"],
        [F.col("p").desc(), F.col("gram").asc()],
        position_col=position_col,
        derived={"ctx": gram_context("gram")},
    )
    result = ranked.select(*by, "gram", *_words("gram"), "ctx", "p", "rank", *([position_col] if position_col else []))
    keep_alive(result, *held_by(ranked))
    return result


def best_next_word(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``ctx, gram, w3, p``: the first row of each context in the prediction table.

    One aggregation picks, per context, the highest probability and among equal
    probabilities the smallest trigram.  It combines on the map side, so a
    context shared by very many trigrams is never gathered in one task.
    """
    words = split_trigram_words(scored, keep=[*by, "p"])
    best = words.groupBy(*by, "ctx").agg(
        F.min(F.struct((-F.col("p")).alias("neg_p"), F.col("gram").alias("gram"), F.col("w3").alias("w3"))).alias(
            "b"
        )
    )
    return best.select(
        *by,
        "ctx",
        F.col("b.gram").alias("gram"),
        F.col("b.w3").alias("w3"),
        (-F.col("b.neg_p")).alias("p"),
    )


def shared_contexts(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``ctx, n_pairs, n_grams`` for contexts that at least two different word pairs run into."""
    pairs = words.groupBy(*by, "ctx", "w1", "w2").agg(F.count(F.lit(1)).alias("g"))
    return (
        pairs.groupBy(*by, "ctx")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("g").cast("bigint").alias("n_grams"))
        .where(F.col("n_pairs") >= 2)
    )


def unestimated_trigrams(counts: DataFrame, estimates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``gram, r`` for trigrams whose whole-corpus count has no estimate (their p is 0.0)."""
    keys = [*by, "r"]
    est = estimates.select(*keys) if by else F.broadcast(estimates.select(*keys))
    return counts.join(est, null_safe_equal(counts, est, keys), "left_anti").select(*by, "gram", "r")
