"""Scans of the trigram corpus and its file manifest.

A corpus record is one ``(file_id, row_key)``; exact copies of a row (records
delivered twice) count once.  Within a file, ``row_key`` gives the record order
that the fold alternation follows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import gram_of_line, in_alphabet, is_record_line
from nextword.schemas import HEBREW, NGRAM_FILES, NGRAM_LINES


def read_corpus_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw ``ngram_lines`` table read with its declared schema (never inferred)."""
    return spark.read.schema(NGRAM_LINES).parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The ``ngram_files`` manifest read with its declared schema."""
    return spark.read.schema(NGRAM_FILES).parquet(path)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per record ``(file_id, row_key)`` with its line as stored, null lines included.

    Copies are identical rows, so they are removed by a ``distinct``: a hash
    aggregation that combines on the map side, so a record delivered many
    times is reduced before the shuffle.
    """
    return raw.select("file_id", "row_key", "line").distinct()


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan the corpus: ``file_id, row_key, line`` for every distinct record."""
    return distinct_lines(read_corpus_table(spark, path))


def _keyed_record():
    # Record keys are never null.  Stating it at the scan keeps the filters
    # Spark infers from later equi-joins identical in every branch, so
    # branches that read the same records share one exchange.
    return F.col("file_id").isNotNull() & F.col("row_key").isNotNull() & is_record_line("line")


def parse_ngram_records(raw: DataFrame) -> DataFrame:
    """One trigram per record: ``file_id, row_key, gram``.

    The trigram is the text before the first tab, unchanged.  Null lines and
    lines made only of tabs carry no record.
    """
    return raw.where(_keyed_record()).select("file_id", "row_key", gram_of_line("line").alias("gram")).distinct()


def accepted_copies(raw: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW) -> DataFrame:
    """Rows of accepted records, each as often as it was delivered: ``file_id, row_key, gram``.

    A filter and a projection on the scan, for results that copies cannot change.
    """
    return (
        raw.where(_keyed_record())
        .select("file_id", "row_key", gram_of_line("line").alias("gram"))
        .where(in_alphabet("gram", alphabet))
    )


def accepted_records(raw: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW) -> DataFrame:
    """Records whose trigram is written only in ``alphabet``: ``file_id, row_key, gram``.

    The line filter, the projection to the trigram and the alphabet test all run
    before the copies are removed, so only accepted trigrams are shuffled.
    Copies of a record are identical rows, so removing them is a ``distinct``
    over the three columns: a hash aggregation without aggregate buffers that
    combines on the map side, and whose exchange later steps can share.
    """
    return accepted_copies(raw, alphabet).distinct()


def repeated_corpus_rows(raw: DataFrame) -> DataFrame:
    """Records delivered more than once: ``file_id, row_key, copies``."""
    return (
        raw.groupBy("file_id", "row_key")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
