"""Column expressions for trigram text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gram_of_line(line: Column | str) -> Column:
    """The trigram of a corpus line: its text before the first tab.

    A line without a tab is all trigram; a line starting with a tab gives the
    empty trigram.  Fields after the first tab (year and occurrence counts) are
    never read, so every line counts as one record.
    """
    return F.substring_index(_col(line), "\t", 1)


def is_record_line(line: Column | str) -> Column:
    """True for lines that hold a record: not null and not made only of tabs."""
    c = _col(line)
    return c.isNotNull() & ~c.rlike(r"\A\t+\z")


def alphabet_class(ranges: Iterable[tuple[int, int]]) -> str:
    """A Java character class of the code points in ``ranges``; without any, it matches no character."""
    parts = []
    for first, last in sorted(set((int(a), int(b)) for a, b in ranges)):
        if first > last:
            continue
        if first == last:
            parts.append(f"\\x{{{first:X}}}")
        else:
            parts.append(f"\\x{{{first:X}}}-\\x{{{last:X}}}")
    return "[" + ("".join(parts) or r"^\x{0}-\x{10FFFF}") + "]"


def alphabet_regex(ranges: Iterable[tuple[int, int]]) -> str:
    """A Java regular expression accepting strings whose every code point is in ``ranges``.

    ``\\A`` and ``\\z`` anchor at the true ends of the string, so a trailing
    newline is a rejected character rather than an allowed line end.  The empty
    string matches.
    """
    return rf"\A{alphabet_class(ranges)}*\z"


def in_alphabet(gram: Column | str, ranges: Iterable[tuple[int, int]]) -> Column:
    """True if every character of ``gram`` lies in one of the code point ``ranges``."""
    return _col(gram).rlike(alphabet_regex(ranges))


def gram_fields(gram: Column | str) -> Column:
    """Split a trigram at every single space, dropping empty fields at the end only.

    The empty trigram has one empty field; a trigram of only spaces has none.
    A leading or doubled space gives an empty word in place.
    """
    g = _col(gram)
    trimmed = F.rtrim(g)
    return (
        F.when(g == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_count(gram: Column | str) -> Column:
    """Number of fields of ``gram_fields`` as an int."""
    return F.size(gram_fields(gram)).cast("int")


def has_three_words(gram: Column | str) -> Column:
    """True if ``gram_fields`` has three fields or more, found without splitting."""
    trimmed = F.rtrim(_col(gram))
    return F.substring_index(trimmed, " ", 2) != trimmed


def gram_word(gram: Column | str, place: int) -> Column:
    """The first, second or third word (``place`` 1 to 3) of a trigram that has three, as ``gram_fields`` has it."""
    return F.substring_index(F.substring_index(_col(gram), " ", place), " ", -1)


def gram_context(gram: Column | str) -> Column:
    """``context_of`` the first two words of a trigram that has three."""
    return F.replace(F.substring_index(_col(gram), " ", 2), F.lit(" "), F.lit(""))


def context_of(w1: Column | str, w2: Column | str) -> Column:
    """The context key: the first word followed directly by the second, no separator."""
    return F.concat(_col(w1), _col(w2))


# Strict number formats of the saved text relations.
UNSIGNED_DIGITS = r"\A[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def strict_long(text: Column | str) -> Column:
    """ASCII digits that fit a signed 64-bit integer, else null."""
    t = _col(text)
    return F.when(t.rlike(UNSIGNED_DIGITS), t.try_cast("bigint"))


def strict_double(text: Column | str) -> Column:
    """A plain or scientific decimal, ``NaN`` or ``Infinity`` read as a double, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def strict_fold(text: Column | str) -> Column:
    """The fold digit ``0`` or ``1`` as an int, else null."""
    t = _col(text)
    return F.when(t.isin("0", "1"), t.cast("int"))


def double_text(p: Column | str) -> Column:
    """A double printed as the shortest decimal that reads back as the same value.

    Plain notation with at least one decimal for 0.001 <= |p| < 10^7
    (``0.0625``), otherwise mantissa and exponent (``4.4207971805878576E-7``);
    zero is ``0.0``.  This is Spark's own double-to-string cast.
    """
    return _col(p).cast("string")


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")
