"""Sampled subword segmentations of texts, and their lossless decoding.

All segmentations of a text into the pieces of a SentencePiece vocabulary form
a lattice, weighted by a unigram model over the pieces.  Forward filtering sums
the weights of all paths up to every position; backward sampling then draws a
path from the end, each piece with its exact probability (Kudo, "Subword
Regularization", 2018).  Random numbers come from the row's key, so a row is
always segmented in the same way, on any executor and in any order.

No piece goes over the start of a run of spaces or over a line end, so the
lattice falls apart into chunks, mostly short ones.  The distinct chunks of a group
of texts are filtered together, and all their occurrences are sampled together.
The few that are much longer, such as encoded data, are walked one by one; the same
random numbers give the same path either way.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, count
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.tables import read_table, unused_name
from nextword.llm.words import mix

#: Characters of text that a task segments at a time.
GROUP_CHARS = 600_000
_CHUNK = re.compile(r" *[^ \n]+| +|\n")
#: Chunks are walked one by one from this length on, and where fewer than so many are longer.
_LONG, _FEW = 256, 140
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
_STEP = np.uint64(0xD1B54A32D192ED03)


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: the text of every usable piece, its log probability, and the ids of the 256 byte pieces."""

    ids: list[int]
    texts: list[str]
    log_p: np.ndarray
    byte_ids: list[int]
    size: int
    longest: int = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "longest", max(map(len, self.texts)))


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte fallback.

    Merge-based vocabularies have ranks instead of log probabilities; their
    pieces get probabilities that fall with the rank as word frequencies do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    plain = [i for i in plain if "▁" not in model.id_to_piece(i).lstrip("▁")]
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.rint(scores)).all():
        scores = -np.log(np.maximum(-scores, 0) + 10)
        scores -= np.log(np.exp(scores).sum())
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(model.is_byte(i) for i in byte_ids):
        raise ValueError(f"{model_file} has no byte pieces, so it cannot write every text")
    return Pieces(plain, [model.id_to_piece(i).replace("▁", " ") for i in plain], scores, byte_ids, n)


class PieceSampler:
    """Draws segmentations of whole texts."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        hashes = []
        for text in pieces.texts:
            h = 0
            for char in text:
                h = (h * int(_BASE) + ord(char) + 1) % 2**64
            hashes.append(h)
        hashes = np.array(hashes, dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids, self.log_p = hashes[order], np.array(pieces.ids)[order], pieces.log_p[order]
        self.slots = np.full(1 << _FILTER_BITS, -1, dtype=np.int32)
        self.slots[self._slot(self.hashes)] = np.arange(len(self.hashes))
        self.fallback = float(pieces.log_p.min()) - 1  # for a character without a piece
        self.byte_ids = np.array(pieces.byte_ids)
        self.of_text = dict(zip(pieces.texts, zip(pieces.ids, pieces.log_p.tolist())))

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _STEP) >> np.uint64(64 - _FILTER_BITS)

    def _lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are pieces, and where those stand in the vocabulary."""
        at = self.slots[self._slot(hashes)]
        rows = np.flatnonzero(at >= 0)
        at, hashes = at[rows], hashes[rows]
        other = np.flatnonzero(self.hashes[at] != hashes)  # some pieces share a slot
        at[other] = np.minimum(np.searchsorted(self.hashes, hashes[other]), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        return rows[found], at[found]

    def _filter(self, chunks: list[str], lengths: np.ndarray):
        """Edges of all chunks' lattices, by the node where they end.

        ``chunks`` come longest first, so the first ones have a node at every
        place.  Returns the first node of each place, and for the edges: the
        first one of each node, the piece (below 0: a character written as
        bytes), the length, and the summed probability up to this edge.
        """
        codes = np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        starts = np.cumsum(lengths) - lengths
        alive = np.searchsorted(-lengths, -np.arange(lengths[0] + 1), "right")  # chunks with a node at this place
        firsts = np.concatenate(([0], np.cumsum(alive)))
        forward = np.zeros(firsts[-1])
        runs: list[np.ndarray] = []
        first_edge, pieces, sizes, cumulated, edges = [np.zeros(alive[0], dtype=np.int64)], [], [], [], 0
        for end in range(1, int(lengths[0]) + 1):
            n = int(alive[end])
            char = codes[starts[:n] + end - 1]
            runs = [char + np.uint64(1)] + [r[:n] * _BASE + char + np.uint64(1) for r in runs[: self.pieces.longest - 1]]
            owner, piece, size, weight = [], [], [], []
            for length, run in enumerate(runs, 1):
                rows, at = self._lookup(run)
                before = forward[firsts[end - length] + rows]
                owner.append(rows), piece.append(self.ids[at]), size.append(np.full(len(rows), length)), weight.append(before + self.log_p[at])
                if length == 1 and len(rows) < n:
                    rest = np.setdiff1d(np.arange(n), rows, assume_unique=True)
                    owner.append(rest), piece.append(-1 - char[rest].astype(np.int64)), size.append(np.ones(len(rest), dtype=np.int64))
                    weight.append(forward[firsts[end - 1] + rest] + self.fallback)
            owner, piece, size, weight = map(np.concatenate, (owner, piece, size, weight))
            order = np.argsort(owner, kind="stable")
            owner, weight = owner[order], weight[order]
            first = np.searchsorted(owner, np.arange(n))
            top = np.maximum.reduceat(weight, first)
            part = np.exp(weight - top[owner])
            total = np.add.reduceat(part, first)
            forward[firsts[end] : firsts[end + 1]] = top + np.log(total)
            summed = np.cumsum(part / total[owner])
            summed -= np.concatenate(([0.0], summed))[first][owner]
            summed[np.append(first[1:], len(owner)) - 1] = 2.0  # the last edge takes what is left
            first_edge.append(first + edges), pieces.append(piece[order]), sizes.append(size[order]), cumulated.append(summed)
            edges += len(owner)
        return firsts, np.concatenate(first_edge), np.concatenate(pieces), np.concatenate(sizes), np.concatenate(cumulated)

    def _edges(self, chunk: str, end: int, forward: list[float]) -> list[tuple[int, int, float]]:
        """The pieces that end at a place of one chunk: id (below 0: a character written as bytes), length, summed log weight."""
        found = []
        for size in range(1, min(end, self.pieces.longest) + 1):
            piece = self.of_text.get(chunk[end - size : end])
            if piece:
                found.append((piece[0], size, forward[end - size] + piece[1]))
            elif size == 1:
                found.append((-1 - ord(chunk[end - 1]), 1, forward[end - 1] + self.fallback))
        return found

    def _walk_forward(self, chunk: str) -> list[float]:
        forward = [0.0]
        for end in range(1, len(chunk) + 1):
            weights = [w for *_, w in self._edges(chunk, end, forward)]
            top = max(weights)
            forward.append(top + log(sum(exp(w - top) for w in weights)))
        return forward

    def _walk_back(self, chunk: str, forward: list[float], seed: np.ndarray) -> list[int]:
        """One path through a chunk, from its end."""
        place, drawn = len(chunk), []
        while place:
            seed = mix(seed + _BASE)
            u, summed = float((seed >> np.uint64(11))[0]) * 2.0**-53, 0.0
            for piece, size, weight in self._edges(chunk, place, forward):  # the last one takes what is left
                summed += exp(weight - forward[place])
                if summed > u:
                    break
            drawn.append(piece)
            place -= size
        return drawn

    def sample(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after the other, and where each text ends."""
        names: defaultdict[str, int] = defaultdict(count().__next__)
        parts = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        per_text = np.array([len(p) for p in parts], dtype=np.int64)
        which = np.fromiter(map(names.__getitem__, chain.from_iterable(parts)), np.int64, int(per_text.sum()))
        del parts
        if not len(which):
            return which, np.zeros(len(texts), dtype=np.int64)
        chunks = list(names)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        chunks, lengths = [chunks[i] for i in order.tolist()], lengths[order]
        n_long = int(np.searchsorted(-lengths, -max([_LONG, *lengths[_FEW : _FEW + 1].tolist()])))
        if n_long < len(chunks):
            firsts, first_edge, pieces, sizes, cumulated = self._filter(chunks[n_long:], lengths[n_long:])
        within = np.arange(len(which)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        seed = np.repeat(mix(keys.astype(np.uint64)), per_text) + within.astype(np.uint64) * _STEP
        steps, drawn, walked, forward = np.zeros(len(which), dtype=np.int64), [], {}, {}
        for row in np.flatnonzero(rank[which] < n_long).tolist():
            long = int(rank[which[row]])
            if long not in forward:
                forward[long] = self._walk_forward(chunks[long])
            walked[row] = self._walk_back(chunks[long], forward[long], seed[row : row + 1])
            steps[row] = len(walked[row])
        rows = np.flatnonzero(rank[which] >= n_long)
        seed, chunk = seed[rows], rank[which[rows]] - n_long
        place = lengths[chunk + n_long]
        while len(rows):  # one piece of every chunk that is not at its start yet
            seed = mix(seed + _BASE)
            u = (seed >> np.uint64(11)) * 2.0**-53
            edge = first_edge[firsts[place] + chunk]
            more = np.flatnonzero(cumulated[edge] <= u)
            while len(more):
                edge[more] += 1
                more = more[cumulated[edge[more]] <= u[more]]
            drawn.append((rows, pieces[edge]))
            steps[rows] += 1
            place = place - sizes[edge]
            on = np.flatnonzero(place)
            rows, seed, place, chunk = rows[on], seed[on], place[on], chunk[on]
        ends = np.cumsum(steps)
        out = np.empty(int(ends[-1]), dtype=np.int64)
        for k, (rows, ids) in enumerate(drawn):  # drawn from the end of each chunk
            out[ends[rows] - 1 - k] = ids
        for row, ids in walked.items():
            out[ends[row] - len(ids) : ends[row]] = ids[::-1]
        ends = np.concatenate(([0], ends))[np.cumsum(per_text)]
        return self._write_bytes(out, ends)

    def _write_bytes(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        rows = np.flatnonzero(ids < 0)
        if not len(rows):
            return ids, ends
        chars, char = np.unique(-1 - ids[rows], return_inverse=True)
        raw = [chr(c).encode("utf-8", "surrogatepass") for c in chars.tolist()]
        width = np.ones(len(ids), dtype=np.int64)
        width[rows] = np.array([len(r) for r in raw])[char]
        stops = np.cumsum(width)
        out = np.repeat(ids, width)
        for k in range(4):
            have = np.array([len(r) > k for r in raw])[char]
            value = self.byte_ids[np.array([r[k] if len(r) > k else 0 for r in raw])[char[have]]]
            out[(stops - width)[rows[have]] + k] = value
        return out, np.concatenate(([0], stops))[ends]


def _groups(lengths: list[int]) -> Iterator[tuple[int, int]]:
    first = total = 0
    for i, n in enumerate(lengths):
        total += n
        if total >= GROUP_CHARS:
            yield first, i + 1
            first, total = i + 1, 0
    if first < len(lengths):
        yield first, len(lengths)


def _spelled(pieces: Pieces) -> np.ndarray:
    """The bytes of every piece, by id."""
    spelled = [b""] * pieces.size
    for i, text in zip(pieces.ids, pieces.texts):
        spelled[i] = text.encode("utf-8")
    for b, i in enumerate(pieces.byte_ids):
        spelled[i] = bytes([b])
    return np.array(spelled, dtype=object)


def _decode(lists: pa.ListArray, spelled: np.ndarray) -> pa.Array:
    """The texts of lists of piece ids, without the space that is put before each text."""
    return pa.array([None if x.values is None else b"".join(spelled[x.values.to_numpy()].tolist())[1:].decode("utf-8", "surrogatepass") for x in lists], pa.string())


def encode_texts(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text", seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the ``keep`` columns and ``pieces``, one sampled segmentation per text as a list of piece ids.

    The id and the seed decide the segmentation.  Null texts have null pieces,
    empty texts none.  Rows are independent; nothing is shuffled.  A column named
    ``pieces`` among those to keep gives way to the result.  Where the text is to
    be kept, it is returned as decoded from its pieces.
    """
    kept = [id_col, *(c for c in keep if c not in (id_col, text_col, "pieces"))]
    with_text, key = text_col in keep, unused_name(docs, "key")
    plain = docs.select(*kept, text_col).withColumn(key, F.xxhash64(F.lit(seed), F.col(id_col).cast("string")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, spelled = PieceSampler(pieces), _spelled(pieces)
        for batch in batches:
            texts, keys = batch.column(text_col), batch.column(key).to_numpy()
            for low, high in _groups(pa.compute.binary_length(texts).fill_null(0).to_pylist()):
                part = texts[low:high]
                ids, ends = sampler.sample([t or "" for t in part.to_pylist()], keys[low:high])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids, pa.int32()))
                lists = pa.compute.if_else(part.is_valid(), lists, pa.scalar(None, lists.type)) if part.null_count else lists
                yield pa.record_batch({c: batch.column(c)[low:high] for c in kept} | ({text_col: _decode(lists, spelled)} if with_text else {}) | {"pieces": lists})

    names = kept + ([text_col] if with_text else [])
    return plain.mapInArrow(run, ", ".join(f"`{c}` {plain.schema[c].dataType.simpleString()}" for c in names) + ", pieces array<int>")


def decode_pieces(encoded: DataFrame, pieces: Pieces, out: str = "text") -> DataFrame:
    """Add the text that ``pieces`` spell as the column ``out``; null stays null.  Any segmentation of a text gives that text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _spelled(pieces)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decode(batch.column("pieces"), spelled)], [*batch.schema.names, out])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, `{out}` string")


def default_model() -> str:
    """The vocabulary file of the folder in TOKENIZER_DIR."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, and the text decoded from it."""
    encoded = encode_texts(read_table(spark, folder, "documents"), load_pieces(default_model()), keep=("text",))
    return encoded.selectExpr("doc_id", "bigint(size(pieces)) as n_pieces", "pieces", "text")
