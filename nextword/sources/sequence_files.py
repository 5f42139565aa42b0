"""Reading a trigram corpus stored as Hadoop SequenceFiles of ``(LongWritable, Text)``.

The fold alternation restarts in every input split, so the reader keeps each
record's split (the partition that read it) and its position within that
split.  PySpark opens SequenceFiles only through the RDD API, so the records
pass through Python once here, a thousand to a row; everything after is DataFrame
work.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.functions.text import gram_of_line, is_record_line
from nextword.operators.filtering import filter_alphabet
from nextword.operators.folds import assign_folds, gram_counts_by_fold
from nextword.schemas import HEBREW


def read_ngram_corpus(spark: SparkSession, path: str, min_splits: int = 1, whole_files: bool = False) -> DataFrame:
    """``split_id, pos, line``: every record of the SequenceFiles at ``path``.

    ``split_id`` is the input split that read the record and ``pos`` its
    0-based position in that split; the keys of the files are not used.
    With ``min_splits=1`` files are cut only at block boundaries, as a
    MapReduce job over the same files would cut them; with ``whole_files``
    they are not cut at all, whatever their size.
    """
    if whole_files:
        rdd = spark.sparkContext.hadoopRDD(
            "org.apache.hadoop.mapred.SequenceFileInputFormat",
            "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.Text",
            conf={"mapreduce.input.fileinputformat.inputdir": path, "mapreduce.input.fileinputformat.split.minsize": str(2**62)},
        )
    else:
        rdd = spark.sparkContext.sequenceFile(path, minSplits=min_splits)

    def in_lists(split: int, records):
        lines, first = (value for _, value in records), 0
        while some := list(islice(lines, 1000)):
            yield split, first, some
            first += len(some)

    # The values are texts by the type of the files, so they are not checked one by one.
    rows = spark.createDataFrame(rdd.mapPartitionsWithIndex(in_lists), "split_id long, first long, lines array<string>", verifySchema=False)
    return rows.select("split_id", "first", F.posexplode("lines").alias("at", "line")).select("split_id", (F.col("first") + F.col("at")).alias("pos"), "line")


def _accepted_lines(lines: DataFrame, alphabet: Iterable[tuple[int, int]]) -> DataFrame:
    records = lines.where(is_record_line("line")).select("split_id", "pos", gram_of_line("line").alias("gram"))
    return filter_alphabet(records, alphabet)


def sequence_corpus_folds(lines: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW) -> DataFrame:
    """Accepted records of a split corpus with their fold: ``split_id, pos, gram, fold``."""
    return assign_folds(_accepted_lines(lines, alphabet), "split_id", "pos")


def sequence_corpus_counts(lines: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW) -> DataFrame:
    """Accepted records of a split corpus per trigram and fold: ``gram, c0, c1``."""
    return gram_counts_by_fold(_accepted_lines(lines, alphabet), split_col="split_id", order_col="pos")
