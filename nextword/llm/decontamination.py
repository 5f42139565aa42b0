"""Benchmark passages inside documents, found by Wu-Manber multi-pattern search over words.

The search strings are the benchmark items' windows of ten consecutive words;
an item of fewer words is one shorter window.  For the strings of one length, a
shift table says for every two-word block how far the search may move without
missing an occurrence, a bucket per closing block selects the strings that can
end there, and comparing the words confirms an occurrence (Wu and Manber, "A Fast Algorithm for
Multi-Pattern Searching", 1994).  Most positions of a clean document are
skipped.

Documents are never shuffled.  The benchmark goes to every task in blocks of
bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.tables import read_table, text_rows, written
from nextword.llm.words import ALPHANUMERIC

WINDOW = 10
#: Bytes of benchmark text that one pass sends to every task; its search tables take about fifty times as much.
BLOCK_BYTES = 6_000_000
_CLEANED = bytes(ord(chr(b).lower()) if b < 0x80 and ALPHANUMERIC[b] else b if b >= 0x80 else 0x20 for b in range(256))
_BLOCK = 2  # words


def benchmark_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_CLEANED).split()


class WindowSearch:
    """All occurrences of word strings of one length in a list of words.

    The strings are windows of ``texts`` (lists of words), given by the position
    where they start once all texts are laid end to end.  Tables hold hashes and
    positions instead of the strings; as the words are compared in the end, equal
    hashes cost time but never a wrong answer.
    """

    def __init__(self, length: int, words: list[bytes], starts: Iterable[int]):
        self.length, self.words = length, words
        self.block = min(_BLOCK, length)
        self.longest = length - self.block + 1
        self.shift: dict[int, int] = {}
        self.buckets: dict[int, int | tuple[int, ...]] = {}
        for start in starts:
            for end in range(self.block, length + 1):
                block = hash(tuple(words[start + end - self.block : start + end]))
                if self.shift.get(block, self.longest) > length - end:
                    self.shift[block] = length - end
            string = hash(tuple(words[start : start + length]))
            known = self.buckets.get(string)
            self.buckets[string] = start if known is None else (*(known if isinstance(known, tuple) else (known,)), start)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, list[int]]]:
        """First word of every occurrence, and the positions of the strings that it equals."""
        end, last, block, length = self.length, len(words), self.block, self.length
        shift, longest = self.shift.get, self.longest
        while end <= last:
            step = shift(hash(tuple(words[end - block : end])), longest)
            if step:
                end += step
                continue
            string = words[end - length : end]
            known = self.buckets.get(hash(tuple(string)), ())
            same = [at for at in (known if isinstance(known, tuple) else (known,)) if self.words[at : at + length] == string]
            if same:
                yield end - length, same
            end += 1


class BenchmarkSearch:
    """Finds the windows of all items, with one search for each length of window."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.words: list[bytes] = []
        self.names: list[str] = []
        self.firsts: list[int] = []  # where each item starts
        one_object: dict[bytes, bytes] = {}
        starts: dict[int, list[range]] = {}
        for name, text in items:
            words = [one_object.setdefault(w, w) for w in benchmark_words(text)]
            size, first = min(window, len(words)), len(self.words)
            if size:
                starts.setdefault(size, []).append(range(first, first + len(words) - size + 1))
                self.names.append(name), self.firsts.append(first)
                self.words += words
        self.searches = [WindowSearch(size, self.words, chain.from_iterable(ranges)) for size, ranges in sorted(starts.items())]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of all occurrences, and the items they belong to."""
        hits, names = [], set()
        for search in self.searches:
            for start, same in search.find(words):
                hits.append((start, start + search.length))
                names.update(self.names[bisect_right(self.firsts, at) - 1] for at in same)
        return hits, names


def _search(items: list[tuple[str, str | None]], window: int, columns: list[str], text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = BenchmarkSearch(items, window)
        for batch in batches:
            counts, spans, found = [], [], []
            for (texts,) in text_rows(iter([batch]), text_col):
                for text in texts:
                    words = benchmark_words(text)
                    hits, names = search.find(words)
                    merged: list[list[int]] = []
                    for start, end in sorted(hits):
                        if merged and start <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], end)
                        else:
                            merged.append([start, end])
                    counts.append(len(words))
                    spans.append([{"first": a, "end": b} for a, b in merged])
                    found.append(sorted(names))
            arrays = {c: batch.column(c) for c in columns}
            span = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch(arrays | {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(spans, span), "items": pa.array(found, pa.list_(pa.string()))})

    return run


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Where documents repeat benchmark items: ``id_col, n_words, hits, items, n_hit``.

    ``hits`` are ranges of word positions (``end`` excluded) inside occurrences,
    ``items`` the ids (as strings) of the items that occur, ``n_hit`` the number
    of words inside any occurrence.  Null and blank texts have no words.
    Benchmark items without words match nothing, items without an id do not
    count; an empty benchmark finds nothing.  Every input row gives one row, also
    without an id or with a repeated one.  Other columns are not read.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("text")).where("item is not null")
    size = items.agg(F.sum(F.octet_length("text") + F.lit(64))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    plain = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias(text_col))
    kind = plain.schema[id_col].dataType.simpleString()
    columns, schema = [id_col], f"`{id_col}` {kind}, n_words bigint, hits array<struct<first:bigint,end:bigint>>, items array<string>"
    if blocks > 1:  # written, so that every pass sees the same row numbers
        plain = written(plain.withColumn("_row", F.monotonically_increasing_id()), "numbered")
        columns, schema = ["_row", id_col], f"_row bigint, {schema}"
    found = None
    for k in range(blocks):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()]
        one = plain.mapInArrow(_search(part, window, columns, text_col), schema)
        found = one if found is None else found.unionByName(one)
    if blocks > 1:
        found = found.groupBy(*columns).agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        ).drop("_row")
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))
    add = lambda s, h: F.struct(
        (s["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(s["end"], h["first"]))).alias("n"), F.greatest(s["end"], h["end"]).alias("end")
    )
    return found.withColumn("n_hit", F.aggregate("hits", start, add, lambda s: s["n"]))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and the items found in it, with a digest of the item ids."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
