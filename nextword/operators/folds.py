"""Two-fold split of the corpus for deleted estimation.

Within each input file the accepted records, in ``row_key`` order, alternate
between the folds: the first, third, fifth ... record goes to fold 1 and the
second, fourth ... to fold 0.  Every file starts again with fold 1.

The fold of a record is the parity of its position in its file.  Computing that
position with one window per file would send a whole file to one task, and a
single file may hold a large share of the corpus.  Instead the order key is cut
into fixed-width blocks: a window numbers the records inside each
``(file, block)`` (bounded by the block width), small tables of block and
superblock sizes give each block's offset by running sums, and the two add up
to the position.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Widths, as powers of two, of an order-key block and of a superblock (in
# blocks).  A block holds at most 4,096 records of one file, so the window that
# numbers records never sorts more than that per group; block offsets are a
# running sum inside each superblock (at most 4,096 blocks) plus a running sum
# over the superblocks of a file (one row per 2^24 keys).  Every window is
# bounded, whatever the size of a file.
DEFAULT_BLOCK_BITS = 12
SUPERBLOCK_BITS = 12


def null_safe_equal(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition that also matches null keys with each other."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def fold_of_position(position: Column) -> Column:
    """Fold of the record at 1-based ``position`` in its file: odd gives 1, even gives 0."""
    return (position % 2).cast("int")


def _block_offsets(sizes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, _block, _before``: the records of the same file in earlier blocks, from ``keys, _block, _size``."""
    sizes = sizes.withColumn("_super", F.shiftright("_block", SUPERBLOCK_BITS))
    earlier = Window.unboundedPreceding
    in_super = sizes.select(
        *keys,
        "_super",
        "_block",
        F.coalesce(
            F.sum("_size").over(Window.partitionBy(*keys, "_super").orderBy("_block").rowsBetween(earlier, -1)),
            F.lit(0),
        ).alias("_before_in_super"),
    )
    supers = sizes.groupBy(*keys, "_super").agg(F.sum("_size").alias("_super_size"))
    super_offsets = supers.select(
        *keys,
        "_super",
        F.coalesce(
            F.sum("_super_size").over(Window.partitionBy(*keys).orderBy("_super").rowsBetween(earlier, -1)),
            F.lit(0),
        ).alias("_before_super"),
    )
    return in_super.join(super_offsets, [*keys, "_super"], "inner").select(
        *keys, "_block", (F.col("_before_super") + F.col("_before_in_super")).alias("_before")
    )


def record_positions(
    records: DataFrame,
    split_col: str = "file_id",
    order_col: str = "row_key",
    by: Sequence[str] = (),
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add ``position``: the 1-based rank of each record within ``(by, split_col)`` by ``order_col``.

    ``(by, split_col, order_col)`` must be unique, as it is for distinct
    records, and never null.  The work is split by order-key blocks so that no task holds more
    than one block of one file.
    """
    keys = [*by, split_col]
    # A non-nullable block number: the null checks Spark would infer from the
    # joins below are then trivially true and dropped, so every branch keeps
    # the same plan below the records' exchange and shares it.
    block = F.coalesce(F.shiftright(F.col(order_col), block_bits), F.lit(-1))
    numbered = records.withColumn("_block", block).withColumn(
        "_in_block",
        F.row_number().over(Window.partitionBy(*keys, "_block").orderBy(order_col)),
    )
    # Block sizes come from the records themselves (not from the window), so
    # this small aggregation shares the records' exchange instead of
    # computing the window twice.
    sizes = records.withColumn("_block", block).groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_size"))
    offsets = _block_offsets(sizes, keys)
    # Keys are never null (file ids and blocks of records), so plain
    # equi-joins on column names apply: the join on (keys, block) then reuses
    # the window's hash partitioning and only the small offsets table moves.
    return numbered.join(offsets, [*keys, "_block"], "inner").select(
        *records.columns, (F.col("_before") + F.col("_in_block")).alias("position")
    )


def assign_folds(
    records: DataFrame,
    split_col: str = "file_id",
    order_col: str = "row_key",
    by: Sequence[str] = (),
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add ``fold`` (int) to accepted, distinct records by alternating within each split.

    Rejected records must already be filtered out: they do not advance the
    alternation.  ``by`` names extra columns that separate independent corpora
    (for example an alphabet), each with its own alternation.
    """
    positioned = record_positions(records, split_col, order_col, by, block_bits)
    return positioned.select(*records.columns, fold_of_position(F.col("position")).alias("fold"))


def gram_counts_by_fold(
    copies: DataFrame,
    keep: Sequence[str] = (),
    split_col: str = "file_id",
    order_col: str = "row_key",
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """``[keep...], gram, c0, c1``: accepted records per trigram in fold 0 and fold 1.

    The counts are those of ``assign_folds`` over the distinct rows of ``copies``,
    but no record is moved twice.  Records are dealt out by blocks as they are read,
    without a table of them where the file is read; copies lie next to each other in
    a sorted block and are left out there.  Each block is then summed by trigram into
    records at odd and at even places, which trade folds if an odd number of records
    comes before the block.  ``keep`` may name ``split_col``, for counts per file.
    """
    block = F.coalesce(F.shiftright(F.col(order_col), block_bits), F.lit(-1))
    in_order = Window.partitionBy("_block", split_col).orderBy(order_col, "gram")
    # Sorted records shuffle to so few bytes that Spark would merge many partitions into one
    # large task; a given number of partitions is left as it is.
    partitions = int(copies.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = copies.select(split_col, order_col, "gram", block.alias("_block")).repartition(partitions, "_block", split_col)
    placed = dealt.select(
        "*", F.dense_rank().over(in_order).alias("_place"), (F.row_number().over(in_order) == F.rank().over(in_order)).alias("_first")
    )
    odd = F.col("_place") % 2 == 1
    sums = placed.where("_first").groupBy(split_col, "_block", "gram").agg(F.count_if(odd).alias("_odd"), F.count_if(~odd).alias("_even"))
    # Both the sizes and the counts read these sums; dealt out once more, they are not made twice.
    # For that both must read the same columns, so the sizes ask for the trigram too (it is never null).
    sums = sums.repartition(split_col, "_block")
    size = F.sum(F.when(F.col("gram").isNotNull(), F.col("_odd") + F.col("_even")))
    sizes = sums.groupBy(split_col, "_block").agg(size.alias("_size"))
    both = sums.join(_block_offsets(sizes, [split_col]), [split_col, "_block"])
    moved = F.col("_before") % 2 == 1
    return both.groupBy(*keep, "gram").agg(
        F.sum(F.when(moved, F.col("_odd")).otherwise(F.col("_even"))).alias("c0"),
        F.sum(F.when(moved, F.col("_even")).otherwise(F.col("_odd"))).alias("c1"),
    )
