"""Connected components of an undirected graph, by alternating star steps.

Large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) link every node to ever smaller neighbours until
each component is one star around its smallest node.  A step is an aggregation
and a join; a node with very many neighbours is combined before the shuffle
and split by the adaptive skew join.  No links reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextword.llm.tables import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to the smallest node of its neighbourhood."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them.  ``edges``: a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Links of a node with itself and repeated links are allowed; an empty table
    gives an empty result.
    """
    linked = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = written(linked, "links")
    state = None
    while True:
        # A node of a finished star has one link, to a node that has none itself:
        # then both steps change nothing, so equal sums mean that they are done.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        stars = written(_small_star(_large_star(stars)), "links")
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of links that already connect all that the link matrix connects."""
    rows, columns = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    open_rows, open_columns = linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(open_rows):
        if not open_rows[start]:
            continue
        front = np.array([start])
        open_rows[start] = False
        while len(front):
            reach = np.flatnonzero(open_columns)
            part = linked[np.ix_(front, reach)]
            new = part.any(axis=0)
            if not new.any():
                break
            rows.append(front[part[:, new].argmax(axis=0)])
            columns.append(reach[new])
            open_columns[reach[new]] = False
            reach, last = np.flatnonzero(open_rows), reach[new]
            part = linked[np.ix_(reach, last)]
            new = part.any(axis=1)
            front = reach[new]
            columns.append(last[part[new].argmax(axis=1)])
            rows.append(front)
            open_rows[front] = False
    return np.concatenate(rows), np.concatenate(columns)
