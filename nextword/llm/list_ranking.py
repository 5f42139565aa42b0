"""Places in very long linked lists, and running totals along them, as Spark jobs.

Ranking follows the random-mate scheme: every element draws a coin from its id
and the round.  One with heads takes over the element after it when that one
has tails, and remembers how far away it was.  A round removes a quarter of the
elements with one join, so that after a logarithmic number of rounds the rest
fits in one task of fixed size.  Then the rounds are undone in reverse order,
each giving the elements taken over in it their places.

Every round is written to the shared checkpoint folder, so a lost executor
costs one round and plans stay short.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextword.llm.tables import written

#: A list of at most this many elements is walked by one task.
WALKED = 50_000
#: Running totals are summed in blocks of 2**16 places.
BLOCK_BITS = 16


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    if not table.num_rows:
        return
    items, following = table["item"].to_pylist(), table["next"].to_pylist()
    steps = dict(zip(items, zip(following, table["steps"].to_pylist())))
    at, place, found = (set(items) - set(following)).pop(), 0, []
    while at is not None:
        found.append((at, place))
        at, step = steps[at]
        place += step
    items, places = zip(*found)
    yield pa.record_batch({"item": pa.array(items, pa.int64()), "place": pa.array(places, pa.int64())})


def list_places(links: DataFrame, walked: int = WALKED) -> DataFrame:
    """``item, place``: how many elements come before each one of the list ``item, next``.

    Items are unique numbers; the last one has a null ``next``.  All rows form one list.
    """
    rounds: list[DataFrame] = []
    state = links.select("item", "next", F.lit(1).cast("bigint").alias("steps"))
    while state.count() > walked:
        heads = lambda c, n=len(rounds): F.xxhash64(F.lit(n), F.col(c)) % 2 == 0
        taking = heads("item") & ~heads("next") & F.col("next").isNotNull()
        owners = state.where(taking).select(F.col("item").alias("owner"), F.col("next").alias("item"), F.col("steps").alias("away"))
        joined = state.where(~taking).join(owners, "item", "left")
        taken = F.col("owner").isNotNull()
        rounds.append(written(joined.select(
            F.coalesce("owner", "item").alias("item"), "next", (F.col("steps") + F.coalesce("away", F.lit(0))).alias("steps"),
            F.when(taken, F.col("item")).alias("taken"), "away",
        ), "list-round"))
        state = rounds[-1].select("item", "next", "steps")
    places = state.repartition(1).mapInArrow(_walk, "item bigint, place bigint")
    for taken in reversed(rounds):
        known = taken.join(written(places, "list-places"), "item")
        both = F.array(F.struct("item", "place"), F.struct(F.col("taken").alias("item"), (F.col("place") + F.col("away")).alias("place")))
        places = known.select(F.explode(both).alias("p")).select("p.item", "p.place").where("item is not null")
    return places


def running_totals(rows: DataFrame, place: str, values: Sequence[str], block_bits: int = BLOCK_BITS) -> DataFrame:
    """``rows`` with every column of ``values`` replaced by its sum over all rows up to this place.

    Places are unique and at least 0.  A task sums one block of places; the blocks'
    own totals, one row per block, give what came before.
    """
    rows = written(rows.withColumn("_block", F.shiftright(place, block_bits)), "list-values")
    totals = rows.groupBy("_block").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_block", *(F.coalesce(F.sum(f"_{v}").over(earlier), F.lit(0)).alias(f"_{v}") for v in values))
    within = Window.partitionBy("_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    summed: dict[str, Column] = {v: F.sum(v).over(within) for v in values}
    joined = rows.withColumns(summed).join(before, "_block")
    return joined.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select([c for c in rows.columns if c != "_block"])
