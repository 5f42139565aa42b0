"""Conversations as training text that a parser turns back into the same turns.

Every turn is written as ``[INST] role [/INST] text</s>``.  A deterministic
parser reads the text back.  Where a turn does not come back as it was, because
its text holds marks of the format, the marks inside it are escaped: one
backslash after the first character of the mark, one more than it had before.
The parser takes one away, so any text survives, also one that is about this
very format.

Only column expressions are used; a conversation's rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


OPEN, CLOSE, END = "[INST] ", " [/INST] ", "</s>"
_MARK = r"(/?s>|/?INST\])"


def escape_marks(text: Column) -> Column:
    """Put one more backslash into every mark of the format."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_MARK}", r"$1\\$2$3")


def unescape_marks(text: Column) -> Column:
    """Take one backslash out of every escaped mark."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_MARK}", "$1$2$3")


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as ``array<struct<role, text>>``."""

    def turn(part: Column) -> Column:
        split = F.instr(part, CLOSE)
        role = F.substring(part, F.lit(len(OPEN) + 1), split - len(OPEN) - 1)
        text = F.substring(part, split + len(CLOSE), F.length(part))
        return F.struct(unescape_marks(role).alias("role"), unescape_marks(text).alias("text"))

    parts = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(parts, turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conversation, formatted, loss_mask, verified``.

    ``loss_mask`` lists the byte ranges (``first``, ``length``) of ``formatted``,
    in UTF-8, that hold the texts of the role ``learn``, one range for each of
    its turns.  ``verified`` tells that the parser returns the source turns.

    Rows are ordered by turn, those without a turn first; rows of the same turn
    by role and text, repeated rows are repeated turns.  A null role or text
    counts as empty; rows without a conversation form one conversation.
    """
    rows = turns.select(
        F.col(conversation).alias("_conv"), F.col(turn).alias("_turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    source = F.array(F.struct("role", "text"))
    same = parse_turns(write_turn(F.col("role"), F.col("text"))) == source
    rows = rows.withColumn("_same", same)
    as_written = lambda c: F.when(F.col("_same"), F.col(c)).otherwise(escape_marks(F.col(c)))
    rows = rows.withColumns({"_role": as_written("role"), "_text": as_written("text")}).withColumn("_part", write_turn(F.col("_role"), F.col("_text")))
    order = Window.partitionBy("_conv").orderBy("_turn", "role", "text")
    before = F.coalesce(F.sum(F.octet_length("_part")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    body = F.octet_length("_role") + len(OPEN) + len(CLOSE)
    rows = rows.withColumn("_at", before)
    whole = rows.groupBy("_conv").agg(F.array_sort(F.collect_list(F.struct("_at", "_part", "role", "text", (F.col("_at") + body).alias("first"), F.octet_length("_text").alias("length")))).alias("_rows"))
    mask = F.transform(F.filter("_rows", lambda r: r["role"] == learn), lambda r: F.struct(r["first"].alias("first"), r["length"].cast("bigint").alias("length")))
    whole = whole.withColumns({"formatted": F.array_join(F.transform("_rows", lambda r: r["_part"]), ""), "loss_mask": mask})
    turns_of = F.transform("_rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    return whole.select(F.col("_conv").alias(conversation), "formatted", "loss_mask", (parse_turns(F.col("formatted")) == turns_of).alias("verified"))


def masked_text(formatted: Column, mask: Column) -> Column:
    """The texts below a loss mask, unescaped, one after the other."""
    part = lambda raw, m: unescape_marks(F.substring(raw, (m["first"] + 1).cast("int"), m["length"].cast("int")).cast("string"))
    return F.array_join(F.transform(F.array(formatted.cast("binary")), lambda raw: F.array_join(F.transform(mask, lambda m: part(raw, m)), "")), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from the formatted text."""
    read = format_conversations(turns).withColumns({"_turns": parse_turns(F.col("formatted")), "_loss": masked_text(F.col("formatted"), F.col("loss_mask"))})
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("_turns").cast("bigint").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("_loss").cast("bigint").alias("loss_chars"), digest(F.col("_loss")).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"), "verified",
    )
