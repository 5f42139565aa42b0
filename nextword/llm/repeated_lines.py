"""Remove lines that many documents share, such as menus, notices and licence lines.

Every document is exploded into its lines.  A line's key is the line without
white space at its ends and with A-Z as a-z; its 128-bit hash stands for it.
The number of documents per hash comes from an aggregation that combines before
the shuffle, as a document names each of its keys once.  The keys found in many
documents are then joined back to the exploded lines, and each document is
reassembled from its other lines by position.

Only hashes and positions are shuffled for that, never the text of the lines.
Spark broadcasts the table of frequent keys where it is small; otherwise a very
common line is split by the adaptive skew join.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.tables import read_table, written

#: A line is frequent from this many documents on.
MIN_DOCUMENTS = 10
#: ASCII white space.
_BLANK = " \t\n\x0b\f\r"


def _key(line: Column, min_chars: int) -> Column:
    core = F.btrim(line, F.lit(_BLANK))
    ascii_only = F.octet_length(core) == F.length(core)
    lower = F.when(ascii_only, F.lower(core)).otherwise(F.translate(core, ascii_uppercase, ascii_lowercase))
    return F.when(F.length(core) >= min_chars, F.unhex(F.md5(lower)))


def line_keys(lines: Column, min_chars: int = 1) -> Column:
    """The hashed key of every line; null for lines whose key has fewer than ``min_chars`` characters."""
    return F.transform(lines, lambda line: _key(line, min_chars))


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without its frequent lines: ``id_col, text, n_lines, n_dropped``.

    A key found in at least ``min_documents`` documents loses all its lines, in
    every document and however often it occurs there.  ``n_lines`` counts the
    lines before that.  Null and empty texts are one empty line, which has no
    key and stays.  Every row is a document, also one that repeats another row
    or has no id.  Other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.split(text, "\n", -1).alias("lines"))
    # Which lines go depends on the text alone, so rows equal in both hashes share one answer.
    rows = rows.withColumns({"id_key": F.xxhash64("id"), "text_key": F.unhex(F.md5("text"))})

    named = rows.select(F.explode(F.array_distinct(line_keys(F.col("lines"), min_chars))).alias("key")).where("key is not null")
    frequent = written(named.groupBy("key").count().where(F.col("count") >= min_documents).select("key"), "frequent-lines")

    places = rows.select("id_key", "text_key", F.posexplode(line_keys(F.col("lines"), min_chars)).alias("place", "key"))
    places = places.join(frequent.withColumn("drop", F.lit(True)), "key", "left").select("id_key", "text_key", "place", F.col("drop").isNotNull().alias("drop"))
    marks = places.groupBy("id_key", "text_key").agg(F.collect_set(F.struct("place", "drop")).alias("marks"), F.max("drop").alias("any"))
    marks = marks.where("any").select("id_key", "text_key", F.transform(F.sort_array("marks"), lambda m: m["drop"]).alias("marks"))

    joined = rows.join(marks, ["id_key", "text_key"], "left")
    kept = F.when(F.col("marks").isNull(), F.col("text")).otherwise(F.array_join(F.filter("lines", lambda line, i: ~F.get("marks", i)), "\n"))
    dropped = F.coalesce(F.size(F.filter("marks", lambda m: m)), F.lit(0))
    return joined.select(F.col("id").alias(id_col), kept.alias("text"), F.size("lines").cast("bigint").alias("n_lines"), dropped.cast("bigint").alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its lines, those that ten or more documents share, and a digest of the text without them."""
    cleaned = drop_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
