"""How the tokens of two tokenizers cover the same texts.

Both tokenizers report which part of a text each token stands for: the byte-level
one in characters, the piece-based one in bytes.  These spans are coarse cuts.
Where a character is split over several tokens they say nothing about its inside,
so there the bytes that the tokens decode to place the cuts.

Two tokens are linked where their bytes overlap.  Places where tokens of both
sides end cut a text into groups, the smallest parts that both can replace.

Neither vocabulary has a token over a space between two visible characters, so
texts fall apart there.  Each distinct part is tokenized and aligned once while a
task remembers it, many parts at a time, and long texts never are in one piece.

Texts are tokenized once.  Each document's links are written with it; counting
them over the corpus and rating them by these counts only read numbers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.tables import read_table, text_slices, written

#: A task forgets the parts it has aligned once they hold this many characters.
REMEMBERED_CHARS = 4_000_000
#: At most this many token pairs, the most frequent ones, are sent to all tasks; rarer ones are joined.
COMMON_PAIRS = 2_000_000
#: Bytes of text that a task cuts into parts at a time.
SLICE_BYTES = 1_000_000
#: Parts that are aligned at a time, and those of them that form one text for the tokenizers.
_BLOCK, _TOGETHER = 10_000, 100
#: Pairs that a task collects before it adds them up.
_COUNTED = 3_000_000
#: A space between two characters from a range without white space (ASCII, Latin letters and signs).
_CUT = re.compile(r" (?<=[!-~¡-ɏ] )(?=[!-~¡-ɏ])")
#: Parts with such characters at both ends.  Others, at the ends of texts, could share tokens with a neighbour.
_CLOSED = re.compile(r"[!-~¡-ɏ](.*[!-~¡-ɏ])?", re.DOTALL)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def refined_ends(first: np.ndarray, last: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token of a text ends, in bytes.

    ``first`` and ``last`` are whole characters.  A token that shares its last
    character with the next one, or has no span of its own, ends ``sizes`` bytes
    after the token before it.
    """
    whole = (last > first) & (np.append(first[1:], last[-1:]) >= last)
    spelled = np.cumsum(sizes)
    known = np.maximum.accumulate(np.where(whole, np.arange(len(sizes)), -1))
    return np.where(known < 0, spelled, last[known] + spelled - spelled[known])


def _flat(values: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(values), np.int64)


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` cut into consecutive lists of these sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _sums(sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive lists of these sizes; 0 for empty ones."""
    before = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])
    ends = np.cumsum(sizes)
    return before[ends] - before[ends - sizes]


class Parts(NamedTuple):
    """Aligned parts of texts."""

    counts: np.ndarray  #: per part: tokens of both sides, groups, links, and 1 if both sides spell it
    links: np.ndarray  #: the links of all parts, one after the other, as ``a << 32 | b``
    groups: pa.Array  #: per part, its groups as text


class Aligner:
    """Tokenizes texts twice and remembers the alignment of their parts."""

    def __init__(self, byte_level_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        byte_of = byte_characters()
        entries = {i: bytes(byte_of[c] for c in entry) for entry, i in self.a.get_vocab(with_added_tokens=False).items() if all(c in byte_of for c in entry)}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.strip("▁") or (p.endswith("▁") and p.strip("▁")) for p in pieces):
            raise ValueError(f"{piece_file} has pieces that go over a space between words")
        self.a_bytes = pa.array([entries.get(i, b"") for i in range(self.a.get_vocab_size() + 1)])
        self.b_bytes = pa.array([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.names = pa.array([str(i) for i in range(max(len(self.a_bytes), len(pieces)))])
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.parts = Parts(np.empty((0, 5), np.int64), np.empty(0, np.int64), pa.array([], pa.string()))

    def align(self, parts: list[str], together: int = 1) -> Parts:
        """Align the tokens of parts, which a space precedes; ``together`` of them fail together."""
        texts = [" ".join(parts[i : i + together]) for i in range(0, len(parts), together)]
        a = self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)
        b = [t.pieces for t in self.b.encode(texts, return_type="proto", num_threads=1)]
        n_a, n_b = np.array([len(t) for t in a]), np.array([len(t) for t in b])
        a_ids, a_spans = _flat(t.ids for t in a), _flat(span for t in a for span in t.offsets).reshape(-1, 2)
        b_ids, *b_spans = _flat((p.id, p.begin + 1, p.end + 1) for t in b for p in t).reshape(-1, 3).T
        b_spans = np.stack(b_spans, axis=1)
        b_spans[(np.cumsum(n_b) - n_b)[n_b > 0], 0] = 0  # the first piece holds the space

        # Only texts that both sides spell byte by byte are aligned.  They are laid end to end.
        raw = pa.array([" " + t for t in texts]).cast(pa.binary())
        a_spelled, b_spelled = self.a_bytes.take(pa.array(a_ids)), self.b_bytes.take(pa.array(b_ids))
        spelled = [pc.equal(pc.binary_join(_lists(n, s), b""), raw) for n, s in ((n_a, a_spelled), (n_b, b_spelled))]
        right = pc.and_(*spelled).to_numpy(zero_copy_only=False)
        sizes = np.where(right, pc.binary_length(raw).to_numpy(), 0)
        starts = np.cumsum(sizes) - sizes
        a_text, b_text = (np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b))
        a_kept, b_kept = right[a_text], right[b_text]
        a_ids, b_ids = a_ids[a_kept], b_ids[b_kept]
        text = np.frombuffer(b"".join(raw.filter(pa.array(right)).to_pylist()), np.uint8)
        characters = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))  # where each one starts
        a_spans = characters[np.searchsorted(characters, starts)[a_text[a_kept], None] + a_spans[a_kept]]
        b_spans = starts[b_text[b_kept], None] + b_spans[b_kept]
        a_ends = refined_ends(*a_spans.T, pc.binary_length(a_spelled).to_numpy()[a_kept])
        b_ends = refined_ends(*b_spans.T, pc.binary_length(b_spelled).to_numpy()[b_kept])

        right = np.repeat(right, together)[: len(parts)]
        ends = np.cumsum(np.where(right, pc.binary_length(pa.array(parts)).to_numpy() + 1, 0))
        cuts, common = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        links = (a_ids[np.searchsorted(a_ends, cuts)] << 32) + b_ids[np.searchsorted(b_ends, cuts)]
        up_to = lambda places, these: np.diff(np.searchsorted(places, these, "right"), prepend=0)
        sides = [pc.binary_join(_lists(up_to(e, common), self.names.take(pa.array(ids))), ",") for e, ids in ((a_ends, a_ids), (b_ends, b_ids))]
        n_groups = up_to(common, ends)
        groups = pc.binary_join(_lists(n_groups, pc.binary_join_element_wise(*sides, "|")), ";")
        return Parts(np.stack([up_to(a_ends, ends), up_to(b_ends, ends), n_groups, up_to(cuts, ends), right], axis=1), links, groups)

    def learn(self, parts: list[str], together: int = _TOGETHER) -> None:
        """Align and remember new parts.  Those of a text that failed are tried again one by one."""
        if not parts:
            return
        found = Parts(*zip(*(self.align(parts[i : i + _BLOCK], together) for i in range(0, len(parts), _BLOCK))))
        self.known.update(zip(parts, range(len(self.parts.counts), len(self.parts.counts) + len(parts))))
        right = np.concatenate(found.counts)[:, 4] == 1
        self.parts = Parts(*(join([old, *new]) for join, old, new in zip((np.concatenate, np.concatenate, pa.concat_arrays), self.parts, found)))
        if together > 1 and not right.all():
            self.learn([part for part, fine in zip(parts, right) if not fine], 1)

    def documents(self, texts: list[str | None]) -> tuple[np.ndarray, pa.Array, pa.ListArray, pa.ListArray]:
        """Per text: its four counts, its groups, its distinct links in order, and how often each one occurs."""
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        split = [_CUT.split(t) if t else [] for t in texts]
        new = list({p: None for parts in split for p in parts if p not in self.known})
        if new:
            self.chars += sum(map(len, new))
            closed = [_CLOSED.fullmatch(p) is not None for p in new]
            self.learn([p for p, c in zip(new, closed) if c])
            self.learn([p for p, c in zip(new, closed) if not c], 1)
        counts, links, groups = self.parts

        part = np.fromiter((self.known[p] for parts in split for p in parts), np.int64)
        n_parts = np.array([len(parts) for parts in split])
        right = _sums(n_parts, counts[part, 4]) == n_parts  # one part that is not spelled leaves the text without tokens
        part, n_parts = part[np.repeat(right, n_parts)], n_parts * right
        totals = _sums(n_parts, counts[part, :4])

        n_links = counts[part, 3]
        skipped = (np.cumsum(counts[:, 3]) - counts[:, 3])[part] - (np.cumsum(n_links) - n_links)
        found = links[np.arange(n_links.sum()) + np.repeat(skipped, n_links)]
        text = np.repeat(np.arange(len(texts)), totals[:, 3])
        order = np.lexsort((found, text))
        found, text = found[order], text[order]
        first = np.flatnonzero(np.append(True, (np.diff(found) != 0) | (np.diff(text) != 0))[: len(found)])
        times = np.diff(np.append(first, len(found)))
        n_distinct = np.bincount(text[first], minlength=len(texts))
        return totals, pc.binary_join(_lists(n_parts, groups.take(pa.array(part))), ";"), _lists(n_distinct, pa.array(found[first])), _lists(n_distinct, pa.array(times, pa.int32()))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _align(files: tuple[str, str], digest: Callable[[str], str]):
    """Each text's counts and groups, its distinct links and how often each one occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text"), SLICE_BYTES):
                totals, groups, links, times = aligner.documents(texts.to_pylist())
                columns = [batch.column("id").slice(done, len(texts)), *map(pa.array, totals.T), pa.array(map(digest, groups.to_pylist()), pa.string()), links, times]
                columns[5] = pc.if_else(pc.equal(columns[1], 0), "", columns[5])  # no tokens, no digest
                yield pa.record_batch(columns, ["id", *_COUNTS, "groups", "links", "times"])
                done += len(texts)

    return run


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each token pair is linked, as ``pair, n``; a pair may have several rows."""
    waiting, size = [], 0

    def added_up() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
        return pa.record_batch({"pair": pairs, "n": n.astype(np.int64)})

    for batch in batches:
        waiting.append(batch.column(0).flatten().to_numpy())
        size += len(waiting[-1])
        if size > _COUNTED:
            yield added_up()
            waiting, size = [], 0
    if waiting:
        yield added_up()


def _rate(common):
    """Replace ``links`` and ``times`` by the two ratings under the common pairs, and the links that are not among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = common.value
        for batch in batches:
            links, times = (batch.column(c).flatten().to_numpy() for c in ("links", "times"))
            sizes = pc.list_value_length(batch.column("links")).to_numpy()
            at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
            found = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
            known = np.where(found, times, 0)
            ratings = _sums(sizes, np.stack([known * best[at], known * n[at]], axis=1) if len(pairs) else np.zeros((len(links), 2), np.int64))
            rare = [_lists(_sums(sizes, ~found), pa.array(values[~found])) for values in (links, times)]
            kept = [c for c in batch.schema.names if c not in ("links", "times")]
            yield pa.record_batch([*(batch.column(c) for c in kept), *map(pa.array, ratings.T), *rare], [*kept, "n_best", "count_sum", "rare", "rare_times"])

    return run


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, digest: Callable[[str], str] = str, common_pairs: int = COMMON_PAIRS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two vocabularies align, per document and against the whole corpus.

    The files are a byte-level BPE vocabulary (A) and a SentencePiece model with
    byte fallback (B).  Returned are ``id_col``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, and ``groups``: the ids of all groups as
    ``a1,a2|b1;a3|b2,b3``, passed through ``digest``.  The count of a linked pair
    of ids is the number of documents that link it somewhere; ``count_sum`` adds
    up the counts of a document's links, and ``n_best`` tells how many of them
    have the highest count of their A id, ties included.

    Texts are tokenized as if a space stood before them.  Null and empty texts,
    and texts that either vocabulary cannot spell byte by byte, have no tokens:
    zeros and empty ``groups``.  Every row is a document, also a repeated one or
    one without an id.  Other columns are ignored.
    """
    spark, files = docs.sparkSession, (byte_level_file, piece_file)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    result = ", ".join([f"id {rows.schema['id'].dataType.simpleString()}", *(f"{c} bigint" for c in _COUNTS), "groups string"])
    aligned = written(rows.mapInArrow(_align(files, digest), f"{result}, links array<bigint>, times array<int>"), "aligned")

    counts = written(aligned.select("links").mapInArrow(_count_links, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))  # one row per id of A
    counts = written(counts.join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pairs")

    # Not more than common_pairs pairs can each have a common_pairs-th part of all counts.
    size = counts.agg(F.count("*").alias("pairs"), F.coalesce(F.sum("n"), F.lit(0)).alias("total")).first()
    least = 1 if size.pairs <= common_pairs else size.total // common_pairs + 1
    common = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    common = spark.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("pair", "n", "best")))

    rated = aligned.mapInArrow(_rate(common), f"{result}, n_best bigint, count_sum bigint, rare array<bigint>, rare_times array<int>")
    columns = [F.col("id").alias(id_col), *_COUNTS, "n_best", "count_sum", "groups"]
    if least == 1:
        return rated.select(columns)
    rated = written(rated.withColumn("row", F.monotonically_increasing_id()), "rated")
    rare = rated.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("r")).select("row", F.col("r.rare").alias("pair"), F.col("r.rare_times").alias("times"))
    rare = rare.join(counts.where(F.col("n") < least), "pair").groupBy("row")
    rare = rare.agg(F.sum(F.col("n") * F.col("times")).alias("rare_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"))
    plus = lambda c, more: F.col(c) + F.coalesce(more, F.lit(0))
    return rated.join(rare, "row", "left").withColumns({"n_best": plus("n_best", "rare_best"), "count_sum": plus("count_sum", "rare_sum")}).select(columns)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document under the two vocabularies of the folder in TOKENIZER_DIR."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(read_table(spark, folder, "documents"), *files, digest=lambda groups: sha256(groups.encode()).hexdigest())
    return aligned.withColumnRenamed("groups", "groups_sha256")
