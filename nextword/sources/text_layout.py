"""Text layouts of the step relations, and writing them as headerless part files.

Each relation is turned into one ``line`` column with built-in string
functions and written with Spark's text writer, which fails if the target
exists.  Probabilities are printed as the shortest decimal that reads back as
the same double (``0.0625``, ``1.0E-5``), zero as ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import double_text
from nextword.sources.stage import VALUE_COLUMNS, parse_relation_lines


def _num(c: str) -> Column:
    return F.col(c).cast("string")


def layout(relation: str) -> Column:
    """The ``line`` expression of ``relation`` over its typed columns."""
    tab = F.lit("\t")
    space = F.lit(" ")
    if relation == "counts":
        return F.concat(F.col("gram"), tab, _num("r"))
    if relation == "total":
        return _num("n_total")
    if relation == "fold_counts":
        return F.concat(F.col("gram"), F.lit("-"), _num("fold"), tab, _num("r_fold"))
    if relation == "joined":
        return F.concat(F.col("gram"), tab, _num("r"), space, _num("fold"), space, _num("r_fold"))
    if relation == "t_stats":
        return F.concat(_num("fold"), space, _num("r_fold"), tab, _num("t_r"))
    if relation == "n_stats":
        return F.concat(_num("fold"), space, _num("r_fold"), tab, _num("n_r"))
    if relation == "estimates":
        return F.concat(_num("r"), tab, double_text("p"))
    if relation == "scored":
        return F.concat(F.col("gram"), tab, double_text("p"))
    if relation == "predictions":
        return F.concat(F.col("w1"), space, F.col("w2"), space, F.col("w3"), tab, double_text("p"))
    if relation == "malformed":
        return F.concat(F.col("gram"), tab, _num("r"))
    raise ValueError(f"unknown relation {relation!r}")


def to_lines(df: DataFrame, relation: str) -> DataFrame:
    """A one-column ``line`` table in the layout of ``relation``."""
    return df.select(layout(relation).alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a ``line`` table as headerless text part files; fails if ``path`` exists.

    The part files follow the partitions, so a table in global order reads
    back in order when its files are read in name order.
    """
    lines.select("line").write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_relation(df: DataFrame, relation: str, path: str) -> None:
    """Write ``df`` in the text layout of ``relation``."""
    lines = to_lines(df, relation)
    if relation == "total":
        lines = lines.coalesce(1)
    write_lines(lines, path)


def read_relation(spark: SparkSession, path: str, relation: str) -> DataFrame:
    """Read text written by ``write_relation`` back into typed rows.

    A line that does not parse fails the read: the text is damaged, and going
    on without the line would give a wrong table.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    parsed = parse_relation_lines(lines, relation)
    damaged = F.raise_error(F.concat(F.lit(f"damaged {relation} line in {path}: "), "line")).cast("boolean")
    return parsed.where(F.when(F.col("status") == "ok", True).otherwise(damaged)).select(*VALUE_COLUMNS[relation])
