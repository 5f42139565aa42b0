"""Finish earlier runs from the text of their first two steps, as separate jobs from folders to a folder.

A folder holds one relation of many runs, the text of each run in a folder of its
own (``run_id=7``).  Lines are in the layout of ``sources.text_layout``; where a
later step needs to know which saved line a row stands for, its part and line
number (and count) follow as further tab-separated fields, which readers of the
plain layout pass over.

Every step reads only its input folders and writes one new folder, so any step
can run alone, on another day or cluster, and a stopped chain goes on with the
first folder that is missing.  A step fails if its output folder exists.  The run
id is part of every key, so runs never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import context_of, gram_fields
from nextword.operators.estimation import probability
from nextword.operators.ranking import rank_in_order
from nextword.sources.stage import read_stage
from nextword.sources.text_layout import layout

# Saved counts reach 2^63 - 1; sums of them stay exact in this type.
_EXACT = "decimal(37,0)"

#: Fields that follow the plain layout of a relation.
_MORE = {"counts": ["part_no", "line_no"], "scored": ["r", "part_no", "line_no"]}


def _field(n: int, kind: str, name: str) -> str:
    return f"cast(split_part(value, '\t', {n}) as {kind}) as {name}"


def _part(n: int, part: int, kind: str, name: str) -> str:
    return f"cast(split_part(split_part(value, '\t', {n}), ' ', {part}) as {kind}) as {name}"


#: How the fields of each relation are read back.  A number that does not parse fails the step.
_FIELDS = {
    "counts": [_field(1, "string", "gram"), _field(2, "bigint", "r"), _field(3, "int", "part_no"), _field(4, "bigint", "line_no")],
    "total": [_field(1, "bigint", "n_total")],
    "fold_counts": [
        "regexp_extract(value, '(?s)\\\\A([^\t]*)-', 1) as gram",
        "cast(substring_index(split_part(value, '\t', 1), '-', -1) as int) as fold",
        _field(2, "bigint", "r_fold"),
    ],
    "joined": [_field(1, "string", "gram"), _part(2, 1, "bigint", "r"), _part(2, 2, "int", "fold"), _part(2, 3, "bigint", "r_fold")],
    "t_stats": [_part(1, 1, "int", "fold"), _part(1, 2, "bigint", "r_fold"), _field(2, _EXACT, "t_r")],
    "n_stats": [_part(1, 1, "int", "fold"), _part(1, 2, "bigint", "r_fold"), _field(2, "bigint", "n_r")],
    "estimates": [_field(1, "bigint", "r"), _field(2, "double", "p")],
    "scored": [_field(1, "string", "gram"), _field(2, "double", "p"), _field(3, "bigint", "r"), _field(4, "int", "part_no"), _field(5, "bigint", "line_no")],
}


def read_runs(spark: SparkSession, folder: str, relation: str) -> DataFrame:
    """``run_id`` and the typed columns of a relation's folder."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    run = "run_id" if "run_id" in lines.columns else "null"  # a folder without runs
    return lines.selectExpr(f"cast({run} as bigint) as run_id", *_FIELDS[relation])


def write_runs(rows: DataFrame, relation: str, folder: str) -> None:
    """Write a relation of many runs, each into its own folder below ``folder``, which must not exist.

    Rows of small runs are brought together and large runs are spread, so the
    number of files follows the amount of text.
    """
    line = F.concat_ws("\t", layout(relation), *_MORE.get(relation, []))
    rows.select("run_id", line.alias("line")).hint("rebalance", "run_id").write.partitionBy("run_id").option("lineSep", "\n").text(folder)


def lay_out_runs(stage_lines: DataFrame, counts_dir: str, total_dir: str, fold_counts_dir: str) -> None:
    """Write the first two steps' valid lines of every run that can be finished from them.

    Such a run has a valid counts line, a valid fold-counts line and exactly one
    valid total line.  Saved text of later steps is not read.
    """
    relations = {r: read_stage(stage_lines, r) for r in ("counts", "total", "fold_counts")}
    lines = lambda r: relations[r].groupBy("run_id").agg(F.count(F.lit(1)).alias(r))
    complete = lines("total").where("total = 1").join(lines("counts"), "run_id").join(lines("fold_counts"), "run_id").select("run_id")
    for relation, folder in (("counts", counts_dir), ("total", total_dir), ("fold_counts", fold_counts_dir)):
        write_runs(relations[relation].join(complete, "run_id", "left_semi"), relation, folder)


def join_totals(spark: SparkSession, counts_dir: str, fold_counts_dir: str, out_dir: str) -> None:
    """Step 3: each fold count beside its trigram's largest count in the run, 0 if there is none."""
    totals = read_runs(spark, counts_dir, "counts").groupBy("run_id", "gram").agg(F.max("r").alias("r"))
    joined = read_runs(spark, fold_counts_dir, "fold_counts").join(totals, ["run_id", "gram"], "left")
    write_runs(joined.withColumn("r", F.coalesce("r", F.lit(0))), "joined", out_dir)


def held_out_totals(spark: SparkSession, joined_dir: str, out_dir: str) -> None:
    """Step 4: per fold and count, the other fold's records of the trigrams with that count.  It may be negative in damaged runs."""
    other = F.col("r").cast(_EXACT) - F.col("r_fold")
    totals = read_runs(spark, joined_dir, "joined").groupBy("run_id", "fold", "r_fold").agg(F.sum(other).alias("t_r"))
    write_runs(totals, "t_stats", out_dir)


def count_of_counts(spark: SparkSession, fold_counts_dir: str, out_dir: str) -> None:
    """Step 5: per fold and count, how many fold-count lines have it."""
    counted = read_runs(spark, fold_counts_dir, "fold_counts").groupBy("run_id", "fold", "r_fold").agg(F.count(F.lit(1)).alias("n_r"))
    write_runs(counted, "n_stats", out_dir)


def estimate(spark: SparkSession, t_stats_dir: str, n_stats_dir: str, total_dir: str, out_dir: str) -> None:
    """Step 6: the probability of each count.  A zero N gives Infinity, -Infinity or NaN by the numerator's sign."""
    none = F.lit(0).cast(_EXACT)
    t = read_runs(spark, t_stats_dir, "t_stats").select("run_id", "r_fold", "fold", F.col("t_r").alias("t"), none.alias("n"))
    n = read_runs(spark, n_stats_dir, "n_stats").select("run_id", "r_fold", "fold", none.alias("t"), F.col("n_r").cast(_EXACT).alias("n"))
    part = lambda value, fold: F.sum(F.when(F.col("fold") == fold, F.col(value)).otherwise(none)).alias(f"{value}{fold}")
    stats = t.unionByName(n).groupBy("run_id", F.col("r_fold").alias("r")).agg(*(part(v, f) for v in "tn" for f in (0, 1)))
    stats = stats.join(read_runs(spark, total_dir, "total"), "run_id")
    write_runs(stats.select("run_id", "r", probability(*map(F.col, ("t0", "t1", "n0", "n1", "n_total"))).alias("p")), "estimates", out_dir)


def score(spark: SparkSession, counts_dir: str, estimates_dir: str, out_dir: str) -> None:
    """Step 7: the estimate of each counts line's count, 0.0 if there is none.

    Spark knows the size of the estimates' files: small ones are broadcast, and
    otherwise adaptive execution splits the partition of a very common count.
    """
    scored = read_runs(spark, counts_dir, "counts").join(read_runs(spark, estimates_dir, "estimates"), ["run_id", "r"], "left")
    write_runs(scored.withColumn("p", F.coalesce("p", F.lit(0.0))), "scored", out_dir)


def order_predictions(spark: SparkSession, scored_dir: str, out_dir: str, aside_dir: str) -> DataFrame:
    """Step 8: each run's prediction table, in order; trigrams of fewer than three words go to ``aside_dir``.

    Returns ``run_id, part_no, line_no, gram, r, w1, w2, w3, ctx, p, rank``.  NaN
    sorts above every number; ties go to trigram, part and line number.
    """
    scored = read_runs(spark, scored_dir, "scored").withColumn("words", gram_fields("gram"))
    write_runs(scored.where(F.size("words") < 3), "scored", aside_dir)
    words = [F.get("words", i).alias(f"w{i + 1}") for i in range(3)]
    table = scored.where(F.size("words") >= 3).select("run_id", "part_no", "line_no", "gram", "r", *words, context_of(*(F.get("words", i) for i in (0, 1))).alias("ctx"), "p")
    ranked = rank_in_order(table, ["run_id", "ctx"], [F.col("p").desc(), "gram", "part_no", "line_no"])
    in_order = ranked.select("run_id", "ctx", "rank", layout("predictions").alias("line")).sortWithinPartitions("run_id", "ctx", "rank")
    in_order.select("run_id", "line").write.partitionBy("run_id").option("lineSep", "\n").text(out_dir)
    return ranked


def finish_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Steps 3 to 8 over ``counts``, ``total`` and ``fold_counts`` below ``folder``, each into its own folder beside them."""
    at = lambda relation: f"{folder.rstrip('/')}/{relation}"
    join_totals(spark, at("counts"), at("fold_counts"), at("joined"))
    held_out_totals(spark, at("joined"), at("t_stats"))
    count_of_counts(spark, at("fold_counts"), at("n_stats"))
    estimate(spark, at("t_stats"), at("n_stats"), at("total"), at("estimates"))
    score(spark, at("counts"), at("estimates"), at("scored"))
    return order_predictions(spark, at("scored"), at("predictions"), at("malformed"))
