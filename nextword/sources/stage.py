"""Readers for the text that earlier runs of the job saved, one relation at a time.

Saved text is untrusted: it may hold empty lines, a tab turned into a space, a
trailing carriage return, numbers that are not numbers and exact copies of
lines.  Every line is parsed once into a typed row with a ``status``:

* ``ok``: returned by the relation's reader;
* ``short``: too few fields, skipped (empty lines included);
* ``bad_number``: a number or fold that does not parse, set aside for repair.

Numbers must be ASCII digits that fit 64 bits; probabilities are plain or
scientific decimals, ``NaN`` or ``Infinity``.  A fold is ``0`` or ``1``.
The same parsing serves the ``stage_lines`` table (many runs, many relations)
and plain text files written by one run of the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import strict_double, strict_fold, strict_long, strip_carriage_return
from nextword.schemas import STAGE_LINES

RELATIONS = ("counts", "total", "fold_counts", "joined", "t_stats", "n_stats", "estimates", "scored")
LINE_KEY = ["run_id", "relation", "part_no", "line_no"]

# Typed columns of the parsed table, by relation.
VALUE_COLUMNS = {
    "counts": ["gram", "r"],
    "total": ["n_total"],
    "fold_counts": ["gram", "fold", "r_fold"],
    "joined": ["gram", "r", "fold", "r_fold"],
    "t_stats": ["fold", "r_fold", "t_r"],
    "n_stats": ["fold", "r_fold", "n_r"],
    "estimates": ["r", "p"],
    "scored": ["gram", "p"],
}


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    """The ``stage_lines`` table with its declared schema."""
    return spark.read.schema(STAGE_LINES).parquet(path)


def _status(short: Column, valid: Column) -> Column:
    return F.when(short, F.lit("short")).when(valid, F.lit("ok")).otherwise(F.lit("bad_number"))


def _parse(relation: str, raw_line: Column) -> dict[str, Column]:
    """Typed values and status of one line of ``relation``."""
    if relation == "total":
        n = strict_long(raw_line)
        return {"status": _status(F.lit(False), n.isNotNull()), "n_total": n}
    line = strip_carriage_return(raw_line)
    fields = F.split(line, "\t", -1)
    nf = F.size(fields)
    f0 = F.get(fields, 0)
    f1 = F.get(fields, 1)
    if relation == "counts":
        r = strict_long(f1)
        return {"status": _status(nf < 2, r.isNotNull()), "gram": f0, "r": r}
    if relation == "scored":
        p = strict_double(f1)
        return {"status": _status(nf < 2, p.isNotNull()), "gram": f0, "p": p}
    if relation == "estimates":
        r = strict_long(f0)
        p = strict_double(f1)
        return {"status": _status(nf < 2, r.isNotNull() & p.isNotNull()), "r": r, "p": p}
    if relation == "fold_counts":
        fold_text = F.substring_index(f0, "-", -1)
        gram = F.expr("substring(_f0, 1, length(_f0) - length(_fold_text) - 1)")
        fold = strict_fold(fold_text)
        r_fold = strict_long(f1)
        return {
            "status": _status((nf < 2) | ~f0.contains("-"), fold.isNotNull() & r_fold.isNotNull()),
            "gram": gram,
            "fold": fold,
            "r_fold": r_fold,
            "_helpers": {"_f0": f0, "_fold_text": fold_text},
        }
    if relation == "joined":
        parts = F.split(F.rtrim(f1), " ", -1)  # empty parts at the end do not count
        r = strict_long(F.get(parts, 0))
        fold = strict_fold(F.get(parts, 1))
        r_fold = strict_long(F.get(parts, 2))
        return {
            "status": _status((nf < 2) | (F.size(parts) < 3), r.isNotNull() & fold.isNotNull() & r_fold.isNotNull()),
            "gram": f0,
            "r": r,
            "fold": fold,
            "r_fold": r_fold,
        }
    if relation in ("t_stats", "n_stats"):
        parts = F.split(F.rtrim(f0), " ", -1)
        fold = strict_fold(F.get(parts, 0))
        r_fold = strict_long(F.get(parts, 1))
        value = strict_long(f1)
        name = "t_r" if relation == "t_stats" else "n_r"
        return {
            "status": _status(
                (nf < 2) | (F.size(parts) < 2), fold.isNotNull() & r_fold.isNotNull() & value.isNotNull()
            ),
            "fold": fold,
            "r_fold": r_fold,
            name: value,
        }
    raise ValueError(f"unknown relation {relation!r}")


def parse_relation_lines(lines: DataFrame, relation: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Parse a table with a ``line`` column as lines of ``relation``.

    Returns ``keep`` columns, ``status`` and the relation's typed columns.
    """
    parsed = _parse(relation, F.col("line"))
    helpers = parsed.pop("_helpers", {})
    base = lines.select(*keep, "line", *[c.alias(n) for n, c in helpers.items()]) if helpers else lines.select(
        *keep, "line"
    )
    cols = [c.alias(n) for n, c in parsed.items()]
    return base.select(*keep, "line", *cols)


def distinct_stage_lines(stage_lines: DataFrame, relation: str | None = None) -> DataFrame:
    """Stage lines of one relation (or all), exact copies counted once.

    Copies are identical rows, so a ``distinct`` over the key and the line
    removes them with a hash aggregation that combines on the map side.
    """
    df = stage_lines if relation is None else stage_lines.where(F.col("relation") == relation)
    return df.select(*LINE_KEY, "line").distinct()


def parsed_stage(stage_lines: DataFrame, relation: str) -> DataFrame:
    """All distinct lines of ``relation`` with their status and typed values."""
    return parse_relation_lines(
        distinct_stage_lines(stage_lines, relation), relation, ["run_id", "relation", "part_no", "line_no"]
    )


def read_stage(stage_lines: DataFrame, relation: str) -> DataFrame:
    """The valid rows of ``relation``: ``run_id, part_no, line_no`` and the typed columns."""
    return (
        parsed_stage(stage_lines, relation)
        .where(F.col("status") == "ok")
        .select("run_id", "part_no", "line_no", *VALUE_COLUMNS[relation])
    )


def stage_line_quarantine(stage_lines: DataFrame) -> DataFrame:
    """Every saved line a reader skips or rejects: ``run_id, relation, part_no, line_no, line, reason``.

    One scan and one removal of copies serve all relations: the status of a
    line is chosen by its relation in a single expression.
    """
    status = None
    for relation in RELATIONS:
        rule = _parse(relation, F.col("line"))["status"]
        status = (F.when if status is None else status.when)(F.col("relation") == relation, rule)
    lines = distinct_stage_lines(stage_lines).where(F.col("relation").isin(*RELATIONS))
    return (
        lines.select(*LINE_KEY, "line", status.alias("reason"))
        .where(F.col("reason") != "ok")
        .select(*LINE_KEY, "line", "reason")
    )


def resume_point_by_run(stage_lines: DataFrame) -> DataFrame:
    """``run_id, last_step, next_step``: the steps whose output a run left, and where a restart goes on."""
    present = stage_lines.groupBy("run_id").agg(
        *[F.max(F.when(F.col("relation") == r, 1).otherwise(0)).alias(f"has_{r}") for r in RELATIONS]
    )
    step_done = [
        (F.col("has_counts") == 1) & (F.col("has_total") == 1),
        F.col("has_fold_counts") == 1,
        F.col("has_joined") == 1,
        F.col("has_t_stats") == 1,
        F.col("has_n_stats") == 1,
        F.col("has_estimates") == 1,
        F.col("has_scored") == 1,
    ]
    last = F.lit(7)
    for s in range(7, 0, -1):
        last = F.when(~step_done[s - 1], F.lit(s - 1)).otherwise(last)
    return present.select("run_id", last.cast("int").alias("last_step"), (last + 1).cast("int").alias("next_step"))


def saved_stage_consistency(stage_lines: DataFrame) -> DataFrame:
    """Per run: does the saved N equal the sum of saved counts, and do fold counts add up per trigram?

    ``run_id, n_total, sum_r, total_matches, fold_mismatch``.
    """
    runs = stage_lines.select("run_id").distinct()
    present = stage_lines.groupBy("run_id").agg(
        F.max(F.when(F.col("relation") == "counts", 1).otherwise(0)).alias("has_counts"),
        F.max(F.when(F.col("relation") == "fold_counts", 1).otherwise(0)).alias("has_fold_counts"),
    )
    totals = read_stage(stage_lines, "total").groupBy("run_id").agg(
        F.when(F.count(F.lit(1)) == 1, F.max("n_total")).alias("n_total")
    )
    counts = read_stage(stage_lines, "counts")
    sums = counts.groupBy("run_id").agg(F.sum(F.col("r").cast("decimal(19,0)")).try_cast("bigint").alias("sum_r"))
    per_gram = (
        counts.select("run_id", "gram", F.col("r").alias("a"), F.lit(0).cast("bigint").alias("b"))
        .unionByName(
            read_stage(stage_lines, "fold_counts").select(
                "run_id", "gram", F.lit(0).cast("bigint").alias("a"), F.col("r_fold").alias("b")
            )
        )
        .groupBy("run_id", "gram")
        .agg(F.sum(F.col("a").cast("decimal(19,0)")).alias("a"), F.sum(F.col("b").cast("decimal(19,0)")).alias("b"))
    )
    mismatch = per_gram.groupBy("run_id").agg(F.count_if(F.col("a") != F.col("b")).alias("fold_mismatch"))
    out = (
        runs.join(present, "run_id", "left")
        .join(totals, "run_id", "left")
        .join(sums, "run_id", "left")
        .join(mismatch, "run_id", "left")
    )
    both = (F.col("has_counts") == 1) & (F.col("has_fold_counts") == 1)
    return out.select(
        "run_id",
        "n_total",
        "sum_r",
        (F.col("n_total") == F.col("sum_r")).alias("total_matches"),
        F.when(both, F.coalesce(F.col("fold_mismatch"), F.lit(0))).cast("bigint").alias("fold_mismatch"),
    )
