"""Trigram counts and N kept current while corpus files stream in.

The corpus folder is read as a file stream.  Every micro-batch lands in a
``RecordStore``, which drops copies of records from any earlier batch, and leaves
the counts of its new accepted records beside them.  Sums over these small tables
are the current counts.  Nothing is kept per record but the stored record itself.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import gram_of_line, is_record_line
from nextword.operators.filtering import filter_alphabet
from nextword.schemas import HEBREW, NGRAM_LINES
from nextword.session import is_dir
from nextword.streaming.parts import PartStore, RecordStore, start_store


def corpus_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of ``ngram_lines`` rows from the parquet files of ``source_dir``."""
    reader = spark.readStream.schema(NGRAM_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def corpus_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """A stream of the rows of one ``ngram_lines`` table, stored as a folder of part files or as one file."""
    if is_dir(spark, table):
        return corpus_stream(spark, table)
    folder, _, name = table.rpartition("/")
    return corpus_stream(spark, folder, file_glob=name)


def _accepted(records: DataFrame, alphabet: Iterable[tuple[int, int]]) -> DataFrame:
    return filter_alphabet(records.where(is_record_line("line")).select(gram_of_line("line").alias("gram")), alphabet)


def start_trigram_counts(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    alphabet: Iterable[tuple[int, int]] = HEBREW,
    available_now: bool = True,
):
    """Start the streaming count of accepted records per trigram; returns the query handle."""
    counts = lambda new: _accepted(new, alphabet).groupBy("gram").agg(F.count(F.lit(1)).alias("r"))
    store = RecordStore(stream.sparkSession, table_dir, {"counts": counts})
    return start_store(stream, store, checkpoint_dir, available_now)


def start_corpus_size(
    stream: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    alphabet: Iterable[tuple[int, int]] = HEBREW,
    available_now: bool = True,
):
    """Start the streaming count of accepted records (N); returns the query handle."""
    size = lambda new: _accepted(new, alphabet).agg(F.count(F.lit(1)).alias("n_total"))
    store = RecordStore(stream.sparkSession, table_dir, {"size": size})
    return start_store(stream, store, checkpoint_dir, available_now)


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``gram, r``: the latest count of every trigram written by the streaming job."""
    return PartStore(spark, table_dir).read("counts", "gram string, r bigint").groupBy("gram").agg(F.sum("r").alias("r"))


def current_corpus_size(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row ``n_total``: the latest N written by the streaming job (0 before any record)."""
    return PartStore(spark, table_dir).read("size", "n_total bigint").agg(F.coalesce(F.sum("n_total"), F.lit(0)).alias("n_total"))


def run_to_end(query) -> None:
    """Wait until an available-now query has processed everything, then surface its errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
