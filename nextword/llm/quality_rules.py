"""Quality rules: a table of thresholds compiled into one projection.

Everything is a column expression, so a filter on the verdict runs inside the
scan of the documents, without shuffles and without Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.tables import read_table

#: Very frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with was on be by at or this are from as "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als er sie es "
    "de la le et les en un du une que est pour qui dans par sur au pas il elle on "
    "el y a los se del las por con no su para al lo"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure / per <= high``; one of the bounds may be missing."""

    name: str
    measure: str
    per: str
    low: float | None = None
    high: float | None = None

    def passes(self) -> Column:
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (F.col(self.measure) >= self.low * F.col(self.per))
        if self.high is not None:
            ok = ok & (F.col(self.measure) <= self.high * F.col(self.per))
        return ok


#: Measures are those of ``with_measures``.
RULES = (
    Rule("word_length", "word_chars", "n_words", 2.5, 15),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
)

_SPACE = r"[ \t-\r]"
_RUN = 5  # words of a repeated passage


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of five words that occur at least twice in the list, first occurrences included."""
    at = lambda a, i: F.get(a, i)
    run_keys = lambda h: F.slice(
        F.transform(h, lambda x, i: F.xxhash64(x, *(at(h, i + k) for k in range(1, _RUN)))), 1, F.greatest(F.size(h) - (_RUN - 1), F.lit(0))
    )
    # Equal runs stand side by side once sorted; their places, sorted again, are joined into covered stretches.
    by_key = lambda keys: F.array_sort(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    repeated = lambda s: F.filter(s, lambda x, j: F.coalesce(x["k"] == at(s, j + 1)["k"], F.lit(False)) | F.coalesce(x["k"] == F.when(j > 0, at(s, j - 1)["k"]), F.lit(False)))
    places = lambda s: F.array_sort(F.transform(repeated(s), lambda x: x["i"]))
    covered = lambda p: F.aggregate(
        p,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, i: F.struct((s["n"] + i + _RUN - F.greatest(i, s["end"])).alias("n"), (i + _RUN).alias("end")),
        lambda s: s["n"],
    )
    count = lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_let(by_key(keys), lambda s: covered(places(s))))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(run_keys(h), count))


def with_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures that rules compare, each a bigint.

    Words are runs of anything but ASCII white space.  ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_stop_words``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier line) and ``n_repeat_words`` (words in five-word runs
    found twice or more).  All are 0 for null and blank texts.  Existing columns
    of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, f"{_SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    plain = docs.withColumns({"_words": words, "_lines": lines})
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(text) - F.regexp_count(text, F.lit(_SPACE)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }
    return plain.withColumns({k: v.cast("bigint") for k, v in measures.items()}).drop("_words", "_lines")


def apply_quality_rules(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed``: fewer than ten words, or more than a fifth of the words in
    repeated passages.  ``failed_rules`` names the rules of the table that the
    text breaks; a text is ``kept`` if nothing failed.  Null and blank texts fail.
    """
    failed = F.array_compact(F.array(*(F.when(~r.passes(), F.lit(r.name)) for r in rules))) if rules else F.array().cast("array<string>")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return with_measures(docs, text_col).withColumns({"base_failed": base, "failed_rules": failed}).withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )
