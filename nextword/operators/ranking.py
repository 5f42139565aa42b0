"""Global ordering with a rank inside each group, safe against very large groups.

``Window.partitionBy(group).orderBy(...)`` puts every row of a group into one
task.  A context shared by a large share of all trigrams would then be sorted
and numbered by a single task.  Here the rows are instead range-partitioned and
sorted on the full ordering key, which splits a large group over many tasks,
and the rank is assembled in two steps:

1. Inside each partition, a pass over Arrow batches numbers the rows of each run
   of equal group keys (the partition is already sorted, so a group is one
   contiguous run).
2. A run at the start of a partition may continue a group from earlier
   partitions.  A table with one row per partition (its first group, its last
   group and the length of its last run) gives that carry; it is bounded by the
   number of partitions and is broadcast back.

Both steps read the same persisted partitions, so the partition numbers they
see always agree, also when tasks are retried.  The result keeps those
partitions: partition i holds the i-th range of the order, sorted, so reading
the partitions in turn gives the global order without a second range shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _run_ranks(group_cols: list[str], columns: list[str]):
    """The per-partition pass over Arrow batches, as a closure that needs only numpy and pyarrow.

    Group keys are compared with Arrow compute kernels, so strings never
    become Python objects.  Besides the run rank and position it flags the
    first (1) and last (2) row of the partition in ``_edge``, so the carry
    table is built from at most two rows per partition.  One batch is held
    back to know which row is the last.  Only ``columns`` are handed on.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_key: tuple | None = None
        last_rank = 0
        seen = 0
        held: tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray] | None = None

        def emit(batch, rank, pos, edge):
            out = batch.select(columns).append_column("_pid", pa.array(np.full(batch.num_rows, pid, dtype=np.int32)))
            out = out.append_column("_run_rank", pa.array(rank))
            out = out.append_column("_pos", pa.array(pos))
            return out.append_column("_edge", pa.array(edge))

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            starts = np.zeros(n, dtype=bool)
            for name in group_cols:
                col = batch.column(name)
                if n > 1:
                    cur, prev = col.slice(1), col.slice(0, n - 1)
                    differ = pc.fill_null(pc.not_equal(cur, prev), False)
                    one_null = pc.xor(pc.is_null(cur), pc.is_null(prev))
                    starts[1:] |= pc.or_(differ, one_null).to_numpy(zero_copy_only=False)
            first_key = tuple(batch.column(name)[0].as_py() for name in group_cols)
            starts[0] = last_key is None or first_key != last_key
            pos = np.arange(n, dtype=np.int64)
            run_start = np.maximum.accumulate(np.where(starts, pos, 0))
            rank = pos - run_start + 1
            if not starts[0]:
                head = int(np.argmax(starts)) if starts.any() else n
                rank[:head] = pos[:head] + 1 + last_rank
            edge = np.zeros(n, dtype=np.int8)
            if seen == 0:
                edge[0] = 1
            if held is not None:
                yield emit(*held)
            held = (batch, rank, pos + seen, edge)
            last_key = tuple(batch.column(name)[n - 1].as_py() for name in group_cols)
            last_rank = int(rank[-1])
            seen += n
        if held is not None:
            held[3][-1] |= 2
            yield emit(*held)

    return scan


def rank_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    rank_type: str = "int",
    position_col: str | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``df`` sorted by ``group_cols`` then ``order_cols``, with the 1-based ``rank_col``
    of each row within its group.

    ``order_cols`` are sort expressions such as ``F.desc("p")``; together with
    the group columns they should order the rows totally.  With no group
    columns the rank is the row's position in the whole table.  With
    ``position_col`` the 1-based position in the whole order is added too.

    ``derived`` has group columns that follow from the columns of ``df``.  They
    are made where they are needed, so they are neither shuffled nor kept, and
    come after the columns of ``df``.
    """
    group_cols, derived = list(group_cols), dict(derived or {})
    final_keys = [F.col(c).asc() for c in group_cols] + list(order_cols)
    work = df
    if not group_cols:
        work = df.withColumn("_all", F.lit(0))
        group_cols = ["_all"]
    sort_keys = [F.col(c).asc() for c in group_cols] + list(order_cols)
    place = [derived.get(c, F.col(c)).asc() for c in group_cols] + list(order_cols)
    ordered = work.repartitionByRange(*place).withColumns(derived).sortWithinPartitions(*sort_keys)
    schema = T.StructType(
        list(work.schema.fields)
        + [T.StructField("_pid", T.IntegerType(), False), T.StructField("_run_rank", T.LongType(), False),
           T.StructField("_pos", T.LongType(), False), T.StructField("_edge", T.ByteType(), False)]
    )
    local = kept(ordered.mapInArrow(_run_ranks(group_cols, work.columns), schema))

    group = F.struct(*[derived.get(c, F.col(c)).alias(c) for c in group_cols])
    # Per partition: its first group, its last group, the length of its last
    # run and its row count, read from the (at most two) flagged edge rows.
    edges = local.where(F.col("_edge") != 0).select("_pid", group.alias("g"), "_run_rank", "_pos", "_edge")
    firsts = edges.where((F.col("_edge") % 2) == 1).select("_pid", F.col("g").alias("first_g"))
    lasts = edges.where(F.col("_edge") >= 2).select(
        F.col("_pid").alias("_lpid"),
        F.col("g").alias("last_g"),
        F.col("_run_rank").alias("last_n"),
        (F.col("_pos") + 1).alias("rows"),
    )
    bounds = firsts.join(lasts, firsts["_pid"] == lasts["_lpid"]).select("_pid", "first_g", "last_g", "last_n", "rows")
    # The bounds table has one row per partition, so these windows run over a
    # handful of rows (the partition count), never over the data.  Groups are
    # contiguous in partition order, so the rows of a group held by earlier
    # partitions are the running sum of its last runs up to the previous
    # partition.
    by_pid = Window.orderBy("_pid")
    bounds = bounds.select(
        "*",
        F.sum("last_n")
        .over(Window.partitionBy("last_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
        .alias("chain"),
        F.coalesce(F.sum("rows").over(by_pid.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "c_offset"
        ),
    )
    carry = bounds.select(
        F.col("_pid").alias("c_pid"),
        F.when(
            F.lag("last_g").over(by_pid).eqNullSafe(F.col("first_g")), F.lag("chain").over(by_pid)
        )
        .otherwise(F.lit(0))
        .alias("c_carry"),
        "c_offset",
    )
    carry = F.broadcast(carry)
    joined = local.join(carry, local["_pid"] == carry["c_pid"], "left")
    # A row of the partition's first run has as many rows before it as its run has.
    rank = local["_run_rank"] + F.when(local["_run_rank"] == local["_pos"] + 1, carry["c_carry"]).otherwise(F.lit(0))
    extra = []
    if position_col:
        extra.append((carry["c_offset"] + local["_pos"] + 1).cast("bigint").alias(position_col))
    result = joined.select(*[local[c] for c in df.columns], *(c.alias(name) for name, c in derived.items()), rank.cast(rank_type).alias(rank_col), *extra)
    # The persisted partitions are the ranges of the sort, in order, and the
    # broadcast join keeps each partition's rows in place, so the rows are
    # already in global order; re-sorting inside each partition states that
    # order without a second range shuffle.
    ordered_result = result.sortWithinPartitions(*final_keys)
    keep_alive(ordered_result, local)
    return ordered_result


def kept(df: DataFrame) -> DataFrame:
    """Persist ``df`` under a plan of its own.

    Spark takes persisted data for any later DataFrame with an equal plan, also
    when files were added at the same path since.  A literal that no other plan
    has keeps every run to its own rows; the optimizer drops the filter.
    """
    return df.where(F.lit(uuid.uuid4().hex) != "").persist(StorageLevel.MEMORY_AND_DISK)


def keep_alive(df: DataFrame, *persisted: DataFrame) -> None:
    """Remember the persisted tables ``df`` reads, so that ``release`` can drop them."""
    df._nextword_persisted = [*held_by(df), *persisted]


def held_by(df: DataFrame) -> list[DataFrame]:
    """The persisted tables that ``release`` would drop for ``df``."""
    return list(getattr(df, "_nextword_persisted", []))


def release(df: DataFrame) -> None:
    """Drop the persisted tables that ``df`` was built on, once its result is consumed."""
    for p in held_by(df):
        p.unpersist()
