"""Shards that each hold the same mixture of sources.

Proportional stratified interleaving: within each source, rows are shuffled by
a seeded hash and ranked; all rows are then ordered by rank / rows of the
source and cut into equal runs.  Every run holds each source in its share of
the whole table, and sizes differ by one row at most.

Ranks come from a range-partitioned sort and the row counts of the partitions,
so no source is gathered in one task, however large.  Only keys are sorted,
never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.llm.tables import read_table, written

_LOW = 33  # bits of monotonically_increasing_id() that number the rows of a partition


def with_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's 0-based place in the order of all rows; ties fall in any order, without gaps."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = written(placed, "order")
    part = F.shiftright("_place", _LOW)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))  # one row for each partition
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << _LOW) - 1))
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(name, place).drop("_part", "_place", "_start")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source", seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``key, source, shard, slot`` and the ``keep`` columns of every row.

    ``shard`` is 0..shards-1, ``slot`` counts the rows of a shard from 0 without
    gaps.  The same table, seed and number of shards give the same result, but
    for identical repeated rows, which are interchangeable.  Rows without a
    source are a source of their own; rows without a key are placed like others.
    With fewer rows than shards some shards stay empty.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"), *(F.col(c) for c in keep))
    rows = rows.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("_key").cast("string")))
    ranked = with_position(rows, [F.col("_source").asc_nulls_first(), F.col("_draw"), F.col("_key")], "_rank")
    sources = ranked.groupBy("_source").agg(F.min("_rank").alias("_first"), F.count("*").alias("_rows")).withColumnRenamed("_source", "_of")
    fraction = (F.col("_rank") - F.col("_first") + 0.5) / F.col("_rows")
    mixed = ranked.join(sources, F.col("_source").eqNullSafe(F.col("_of"))).select("_key", "_source", *keep, "_draw", fraction.alias("_fraction"))
    placed = with_position(mixed, [F.col("_fraction"), F.col("_draw"), F.col("_key")], "_at")
    total = placed.count()
    shard = F.expr(f"int(_at * {shards} div {max(total, 1)})")
    first = F.expr(f"(_shard * {total}L + {shards - 1}) div {shards}")
    return placed.withColumn("_shard", shard).select(
        F.col("_key").alias(key), F.col("_source").alias(source), *keep, F.col("_shard").alias("shard"), (F.col("_at") - first).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 40 shards of equal row counts and equal mixture, with each text's size and checksum."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(docs, 40, keep=("size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
