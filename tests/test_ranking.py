"""The skew-safe ranking agrees with a plain window rank and keeps global order."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from nextword.operators.ranking import rank_in_order


def test_rank_matches_window_with_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        # One context holds half the rows; a few rows have a null group.
        g = "hot" if i % 2 == 0 else (None if i % 97 == 0 else f"g{rng.randint(0, 40)}")
        rows.append((g, float(rng.randint(0, 5)), f"w{i:05d}"))
    df = spark.createDataFrame(rows, "ctx string, p double, gram string").repartition(7)
    got = rank_in_order(df, ["ctx"], [F.col("p").desc(), F.col("gram").asc()], position_col="seq")
    w = Window.partitionBy("ctx").orderBy(F.col("p").desc(), F.col("gram").asc())
    want = df.withColumn("rank", F.row_number().over(w)).orderBy("ctx", F.col("p").desc(), "gram")
    got_rows = [(r.ctx, r.p, r.gram, r.rank) for r in got.collect()]
    want_rows = [(r.ctx, r.p, r.gram, r.rank) for r in want.collect()]
    assert got_rows == want_rows
    assert [r.seq for r in got.collect()] == list(range(1, len(rows) + 1))


def test_rank_by_a_column_made_from_others(spark):
    rows = [(f"{'ab'[i % 2]}{i:03d}", float(i % 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "gram string, p double").repartition(5)
    order = [F.col("p").desc(), F.col("gram").asc()]
    first = F.substring("gram", 1, 1)
    got = rank_in_order(df, ["first"], order, derived={"first": first})
    want = rank_in_order(df.withColumn("first", first), ["first"], order)
    assert got.columns == want.columns and got.collect() == want.collect()


def test_rank_on_many_small_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        rows = [("a" if i < 500 else "b", float(i % 3), f"x{i:04d}") for i in range(700)]
        df = spark.createDataFrame(rows, "ctx string, p double, gram string")
        got = rank_in_order(df, ["ctx"], [F.col("p").desc(), F.col("gram").asc()])
        ranks = {}
        for r in got.collect():
            ranks.setdefault(r.ctx, []).append(r.rank)
        assert ranks["a"] == list(range(1, 501))
        assert ranks["b"] == list(range(1, 201))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_empty_input(spark):
    df = spark.createDataFrame([], "ctx string, p double, gram string")
    assert rank_in_order(df, ["ctx"], [F.col("p").desc()]).collect() == []


def test_hot_group_is_spread_over_partitions(spark):
    # One context holds nine rows in ten; a window per context would put them in one task.
    rows = [("hot" if i % 10 else f"c{i}", float(i % 7), f"g{i:06d}") for i in range(20000)]
    df = spark.createDataFrame(rows, "ctx string, p double, gram string")
    ranked = rank_in_order(df, ["ctx"], [F.col("p").desc(), F.col("gram").asc()])
    sizes = ranked.rdd.glom().map(len).collect()
    assert sum(sizes) == len(rows)
    assert max(sizes) < 0.5 * len(rows)
    hot = [r.rank for r in ranked.where(F.col("ctx") == "hot").collect()]
    assert hot == list(range(1, len(hot) + 1))
