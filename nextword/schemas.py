"""Schemas of the input tables and of the relations the jobs pass between steps.

Every relation is a flat table.  The text layouts are the ones the step jobs
write and read back (``⇥`` is a tab):

=============  ========================================  ==========================
relation       columns                                   text layout
=============  ========================================  ==========================
counts         gram, r                                   ``gram⇥r``
total          n_total                                   bare integer
fold_counts    gram, fold, r_fold                        ``gram-fold⇥r_fold``
joined         gram, r, fold, r_fold                     ``gram⇥r fold r_fold``
t_stats        fold, r_fold, t_r                         ``fold r_fold⇥t_r``
n_stats        fold, r_fold, n_r                         ``fold r_fold⇥n_r``
estimates      r, p                                      ``r⇥p``
scored         gram, p                                   ``gram⇥p``
predictions    gram, w1, w2, w3, ctx, p, rank            ``w1 w2 w3⇥p``
=============  ========================================  ==========================
"""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed code point ranges (inclusive) of the built-in alphabets.
# Hebrew: the space and the letters U+05D0 (alef) to U+05EA (tav).
HEBREW: tuple[tuple[int, int], ...] = ((32, 32), (1488, 1514))
# Latin: the space, a-z, U+00DF-U+00F6 and U+00F8-U+00FF (lower-case letters only).
LATIN: tuple[tuple[int, int], ...] = ((32, 32), (97, 122), (223, 246), (248, 255))

NGRAM_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("row_key", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

NGRAM_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("file_no", T.IntegerType()),
        T.StructField("declared_records", T.LongType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

STAGE_LINES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("relation", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

ALPHABETS = T.StructType(
    [
        T.StructField("alphabet", T.StringType()),
        T.StructField("first_code", T.IntegerType()),
        T.StructField("last_code", T.IntegerType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

# The eight steps of the job, the relations each one writes, in order.
STEP_RELATIONS: dict[int, tuple[str, ...]] = {
    1: ("counts", "total"),
    2: ("fold_counts",),
    3: ("joined",),
    4: ("t_stats",),
    5: ("n_stats",),
    6: ("estimates",),
    7: ("scored",),
    8: ("predictions",),
}

PREDICTION_COLUMNS = ("gram", "w1", "w2", "w3", "ctx", "p", "rank")
