"""Input tables and intermediate tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs one read, not the work before it,
    and every later branch reads the same rows.  Like Spark's own checkpoint
    files, the table stays until the checkpoint folder is cleared.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def hash_fold(key: Column, folds: int) -> Column:
    """The fold 0..folds-1 of a row: crc32 of its key as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def text_rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple[list, ...]]:
    """The columns of each Arrow batch as Python lists; the last one usually holds the text."""
    for batch in batches:
        yield tuple(batch.column(c).to_pylist() for c in columns)


#: Up to this many keys are broadcast; more are matched by a shuffle.
BROADCAST_KEYS = 2_000_000


def key_table(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """The distinct keys of ``rows``, written, and marked for a broadcast where they are few."""
    keys = written(rows.select(key).distinct(), "keys")
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not among the rejected ones; rows without a key stay."""
    return docs.join(key_table(rejected, key), key, "left_anti").select(docs.columns)


def text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive parts of an array of texts that end as soon as they hold ``size`` bytes."""
    first = total = 0
    for i, n in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        total += n
        if total >= size:
            yield texts[first : i + 1]
            first, total = i + 1, 0
    if first < len(texts):
        yield texts[first:]
