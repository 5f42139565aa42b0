"""Steps 3 to 8 as separate jobs that start from the text earlier runs saved.

Each function takes the ``stage_lines`` table (many runs, many relations) and
computes one step for every run at once: the run id is simply one more
grouping or join key.  Only valid lines take part (see ``sources.stage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import gram_fields
from nextword.operators.estimation import probability
from nextword.operators.ranking import rank_in_order
from nextword.sources.stage import read_stage


# Saved counts reach 2^63 - 1, so their sums need more than 64 bits.
WIDE = "decimal(19,0)"


def step_join_totals(stage_lines: DataFrame) -> DataFrame:
    """Step 3: ``run_id, part_no, line_no, gram, fold, r, r_fold``.

    Each valid fold-count line gets the largest ``r`` of its run's valid count
    lines with exactly the same trigram text, 0 if there is none.  Runs without
    valid count lines give no rows.
    """
    counts = read_stage(stage_lines, "counts")
    totals = counts.groupBy("run_id", "gram").agg(F.max("r").alias("r"))
    runs = counts.select("run_id").distinct()
    folds = read_stage(stage_lines, "fold_counts").join(runs, "run_id", "left_semi")
    joined = folds.join(totals, ["run_id", "gram"], "left")
    return joined.select(
        "run_id", "part_no", "line_no", "gram", "fold", F.coalesce("r", F.lit(0)).cast("bigint").alias("r"), "r_fold"
    )


def step_held_out_totals(stage_lines: DataFrame) -> DataFrame:
    """Step 4: ``run_id, fold, r_fold, t_r``, summing ``r - r_fold`` over each run's valid joined lines.

    A total beyond 64 bits is null.
    """
    joined = read_stage(stage_lines, "joined")
    return joined.groupBy("run_id", "fold", "r_fold").agg(
        F.sum(F.col("r").cast(WIDE) - F.col("r_fold")).try_cast("bigint").alias("t_r")
    )


def step_count_of_counts(stage_lines: DataFrame) -> DataFrame:
    """Step 5: ``run_id, fold, r_fold, n_r``, counting each run's valid fold-count lines."""
    folds = read_stage(stage_lines, "fold_counts")
    return folds.groupBy("run_id", "fold", "r_fold").agg(F.count(F.lit(1)).alias("n_r"))


def step_estimates(stage_lines: DataFrame) -> DataFrame:
    """Step 6: ``run_id, r, t01, t10, n0, n1, p`` for runs with exactly one valid N.

    Several valid lines with the same fold and count are summed; a sum beyond
    64 bits is null, and its estimate is still exact.  A zero
    denominator gives Infinity (positive numerator) or NaN (zero numerator).
    """
    totals = (
        read_stage(stage_lines, "total")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("k"), F.max("n_total").alias("n_total"))
        .where(F.col("k") == 1)
        .select("run_id", "n_total")
    )
    t = read_stage(stage_lines, "t_stats").select(
        "run_id", "fold", "r_fold", F.col("t_r").alias("t"), F.lit(None).cast("bigint").alias("n")
    )
    n = read_stage(stage_lines, "n_stats").select(
        "run_id", "fold", "r_fold", F.lit(None).cast("bigint").alias("t"), F.col("n_r").alias("n")
    )

    def part(value: str, fold: int):
        return F.coalesce(F.sum(F.when(F.col("fold") == fold, F.col(value).cast(WIDE))), F.lit(0))

    stats = (
        t.unionByName(n)
        .join(totals.select("run_id"), "run_id", "left_semi")
        .groupBy("run_id", F.col("r_fold").alias("r"))
        .agg(part("t", 0).alias("t01"), part("t", 1).alias("t10"), part("n", 0).alias("n0"), part("n", 1).alias("n1"))
    )
    withn = stats.join(totals, "run_id")
    return withn.select(
        "run_id",
        "r",
        *(F.col(c).try_cast("bigint").alias(c) for c in ("t01", "t10", "n0", "n1")),
        probability(F.col("t01"), F.col("t10"), F.col("n0"), F.col("n1"), F.col("n_total")).alias("p"),
    )


def step_scored(stage_lines: DataFrame) -> DataFrame:
    """Step 7: ``run_id, part_no, line_no, gram, r, p`` for every valid count line.

    ``p`` is the largest valid estimate of the run for that ``r``, else 0.0.
    The saved estimates of all runs together grow with the number of runs, so
    this is a plain equi-join; adaptive execution splits the partition of a
    very common count (such as ``r = 1``) if it is skewed.
    """
    counts = read_stage(stage_lines, "counts")
    estimates = read_stage(stage_lines, "estimates").groupBy("run_id", "r").agg(F.max("p").alias("p"))
    joined = counts.join(estimates, ["run_id", "r"], "left")
    return joined.select(
        "run_id", "part_no", "line_no", "gram", "r", F.coalesce("p", F.lit(0.0)).alias("p")
    )


def short_scored_lines(stage_lines: DataFrame) -> DataFrame:
    """Valid scored lines whose trigram has fewer than three words: set aside by step 8."""
    scored = read_stage(stage_lines, "scored")
    return scored.where(F.size(gram_fields("gram")) < 3)


def step_sorted_predictions(stage_lines: DataFrame) -> DataFrame:
    """Step 8: each run's valid scored lines ordered by context and probability.

    ``run_id, part_no, line_no, gram, w1, w2, w3, ctx, p, rank``; NaN sorts
    above every number, ties go to trigram, part and line number, and
    ``rank`` restarts for each run and context.  Lines whose trigram has fewer
    than three words are left out.
    """
    scored = read_stage(stage_lines, "scored")
    fields = gram_fields("gram")
    words = scored.select("run_id", "part_no", "line_no", "gram", "p", fields.alias("_f")).where(F.size("_f") >= 3)
    words = words.select(
        "run_id",
        "part_no",
        "line_no",
        "gram",
        F.get("_f", 0).alias("w1"),
        F.get("_f", 1).alias("w2"),
        F.get("_f", 2).alias("w3"),
        F.concat(F.get("_f", 0), F.get("_f", 1)).alias("ctx"),
        "p",
    )
    return rank_in_order(
        words,
        ["run_id", "ctx"],
        [F.col("p").desc(), F.col("gram").asc(), F.col("part_no").asc(), F.col("line_no").asc()],
    )
