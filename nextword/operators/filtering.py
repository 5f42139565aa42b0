"""Alphabet filters: which trigrams the estimator accepts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextword.functions.text import alphabet_regex, in_alphabet
from nextword.schemas import HEBREW


def filter_alphabet(records: DataFrame, alphabet: Iterable[tuple[int, int]] = HEBREW) -> DataFrame:
    """Keep the records whose ``gram`` uses only characters of ``alphabet``.

    ``alphabet`` is a list of inclusive code point ranges.  The empty trigram
    and trigrams of only spaces pass; the number of words is not checked.
    """
    return records.where(in_alphabet("gram", alphabet))


def alphabet_ranges(alphabets: DataFrame) -> dict[str, list[tuple[int, int]]]:
    """The alphabet table as ``{name: [(first_code, last_code), ...]}``.

    The table is a small, fixed configuration list (a handful of rows), so it
    is read on the driver and compiled into one regular expression per
    alphabet.
    """
    out: dict[str, list[tuple[int, int]]] = {}
    for row in alphabets.select("alphabet", "first_code", "last_code").distinct().collect():
        if row.alphabet is None or row.first_code is None or row.last_code is None:
            continue
        out.setdefault(row.alphabet, []).append((row.first_code, row.last_code))
    return out


def in_any_alphabet(gram: Column, alphabets: DataFrame) -> Column:
    """Whether at least one alphabet of the table accepts a trigram."""
    return reduce(or_, (in_alphabet(gram, ranges) for ranges in alphabet_ranges(alphabets).values()), F.lit(False))


def filter_by_alphabets(records: DataFrame, alphabets: DataFrame) -> DataFrame:
    """One row per alphabet and record that belongs to it: ``alphabet`` plus the record columns.

    Each record is tested against every alphabet in one pass and exploded to
    the alphabets that accept it; nothing is shuffled.
    """
    ranges = alphabet_ranges(alphabets)
    names = sorted(ranges)
    if not names:
        return records.select(F.lit(None).cast("string").alias("alphabet"), *records.columns).where(F.lit(False))
    members = F.array(
        *[F.when(F.col("gram").rlike(alphabet_regex(ranges[n])), F.lit(n)) for n in names]
    )
    return records.select(F.explode(F.array_compact(members)).alias("alphabet"), *records.columns)
