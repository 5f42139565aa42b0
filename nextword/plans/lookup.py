"""Look up contexts in a published prediction table.

The table is written in its own order, by context, so each file and each row group
holds a range of contexts.  Their smallest and largest context and a Bloom filter
are stored with them, and a reader that asks for a few contexts opens only the row
groups that may hold them.  Many requests at once are a join.

The context column runs both words together; words are compared one by one, so
``ab c`` never answers a request for ``a bc``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextword.functions.text import context_of

#: Contexts of a row group that its Bloom filter is made for.
_CONTEXTS = 200_000
#: Lower-case letters without normalisation: a-z and those of Latin-1.
_WORD = "[a-zß-öø-ÿ]+"


def publish_predictions(predictions: DataFrame, path: str) -> None:
    """Write a prediction table, which comes in its global order, for lookups; fails if ``path`` exists."""
    # Neighbours in the order share most of their text, which zstd packs more tightly than the default does.
    options = {"compression": "zstd", "parquet.bloom.filter.enabled#ctx": "true", "parquet.bloom.filter.expected.ndv#ctx": str(_CONTEXTS)}
    predictions.write.options(**options).parquet(path)


def read_contexts(spark: SparkSession, path: str, contexts: Iterable[tuple[str, str]]) -> DataFrame:
    """The published rows of a few contexts, given as pairs of words."""
    table = spark.read.parquet(path)
    # Single comparisons, unlike a long list, are checked against each row group's Bloom filter.
    wanted = [(F.col("ctx") == w1 + w2) & (F.col("w1") == w1) & (F.col("w2") == w2) for w1, w2 in contexts]
    return table.where(reduce(or_, wanted)) if wanted else table.limit(0)


def last_two_words(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``w1, w2``, the last two words of each message in lower case; messages with fewer words are left out."""
    words = F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), F.lit(0))
    two = messages.withColumn("_two", F.slice(words, -2, 2)).where(F.size("_two") == 2)
    return two.withColumns({"w1": F.get("_two", 0), "w2": F.get("_two", 1)}).drop("_two")


def suggest_next_words(requests: DataFrame, table: DataFrame, most: int = 3) -> DataFrame:
    """Every request ``w1, w2, ...`` with up to ``most`` next words from the table, likeliest first: ``place, w3, p`` are added.

    The table is cut down to the requested contexts before any of it is ordered,
    and each context keeps ``most`` candidates before the shuffle.  They become one
    row, so a context that very many requests share is joined like any other.
    """
    asked = requests.select("w1", "w2").distinct().withColumn("ctx", context_of("w1", "w2"))
    order = Window.partitionBy("w1", "w2").orderBy(F.col("p").desc(), "gram")
    found = table.join(asked, ["ctx", "w1", "w2"], "left_semi").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    found = found.groupBy("w1", "w2").agg(F.sort_array(F.collect_list(F.struct("place", "w3", "p"))).alias("found"))
    return requests.join(found, ["w1", "w2"]).select(*requests.columns, F.inline("found"))
