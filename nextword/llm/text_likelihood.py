"""Log-likelihood of whole texts under a recurrent language model trained on the corpus.

Words are counted over all training texts.  The most frequent ones are tokens
of the recurrent model; every other word is seen by the model as one of a few
word shapes, and its share of the shape comes from its count, plus one.  So
every word, known or not, has a probability, and they add up to one.

The model trains on all training texts: each task takes its part of them as a
stream, starting from the same parameters; the tasks' parameters are averaged,
and the next round starts from there.  Word counts are broadcast for frequent
words, whose number is bounded, and joined for the rest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm import recurrent_model as model
from nextword.llm.tables import hash_fold, read_table, written

#: Words whose counts every task holds, at most.
BROADCAST_WORDS = 500_000
#: Averaging rounds; each sees its own part of the training texts.
ROUNDS = 3
#: Tokens that a task trains on or scores at a time.
GROUP_TOKENS = 4_000_000
END = b""  # the token after the last word of a text
SHAPES = 15


def model_side(tokens: int) -> int:
    """The model knows the square of this number of words: more of them the more text it learns from."""
    return max(24, round(tokens**0.25 / 2.5))


def word_shape(word: bytes) -> int:
    """One of fifteen shapes: five endings by three lengths."""
    last = word[-1:]
    if last == b",":
        kind = 0
    elif last in (b".", b"?", b":", b";"):
        kind = 1
    elif last < b"0":
        kind = 2
    else:
        kind = 3 if max(word) > 0x7F else 4
    return 3 * kind + (len(word) > 5) + (len(word) > 9)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def out() -> pa.RecordBatch:
        found = pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "c": pa.array(counts.values(), pa.int64())})
        counts.clear()
        return found

    for batch in batches:
        for text in _texts(batch):
            counts.update(text.lower().split())
            counts[END] += 1
            if len(counts) > 1_000_000:
                yield out()
    yield out()


def _shape_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((SHAPES, 2), dtype=np.int64)
    for batch in batches:
        shapes = np.array([word_shape(w) if w else 0 for w in batch.column("word").to_pylist()], dtype=np.int64)
        counts = np.where([len(w) > 0 for w in batch.column("word").to_pylist()], batch.column("c").to_numpy(), 0)
        sums[:, 0] += np.bincount(shapes, counts, minlength=SHAPES).astype(np.int64)
        sums[:, 1] += np.bincount(shapes[counts > 0], minlength=SHAPES)
    yield pa.record_batch({"shape": pa.array(range(SHAPES), pa.int32()), "c": pa.array(sums[:, 0]), "v": pa.array(sums[:, 1])})


class _Known(dict):
    def __missing__(self, word: bytes) -> int:
        return -1


def _encode(words: list[bytes], counts: np.ndarray, shape_log: np.ndarray, grouped: int):
    """Texts as model tokens, with what the words' counts add to both likelihoods.

    ``words`` come by falling count: the first ``grouped`` ones are the model's own tokens.
    Words that are not among them are listed, to be joined with all counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(zip(words, range(len(words))))
        token = np.array([i if i < grouped else grouped + word_shape(w) for i, w in enumerate(words)] + [0], dtype=np.int32)
        logs = np.append(np.log10(counts + 1.0), 0)
        for batch in batches:
            texts = _texts(batch)
            for low in range(0, len(texts), 1000):
                flat, ends = [], []
                for text in texts[low : low + 1000]:
                    flat += text.lower().split()
                    flat.append(END)
                    ends.append(len(flat))
                at = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
                ids, log = token[at], logs[at]
                missing = np.flatnonzero(at < 0)
                ids[missing] = [grouped + word_shape(flat[i]) for i in missing.tolist()]
                ends = np.array(ends)
                starts = np.concatenate(([0], ends[:-1]))
                tail = ids >= grouped
                own = np.where(tail, log - shape_log[np.where(tail, ids - grouped, 0)], 0)
                cuts = np.searchsorted(missing, np.append(starts, len(flat)))
                rest = [list(Counter(flat[i] for i in missing[a:b].tolist()).items()) for a, b in zip(cuts[:-1], cuts[1:])]
                size = len(ends)
                yield pa.record_batch(
                    {
                        "id": batch.column("id")[low : low + size],
                        "learn": batch.column("learn")[low : low + size],
                        "tokens": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                        "n_tokens": pa.array(ends - starts),
                        "n_known": pa.array(np.add.reduceat((at >= 0).astype(np.int64), starts)),
                        "all_log": pa.array(np.add.reduceat(log, starts)),
                        "tail_log": pa.array(np.add.reduceat(own, starts)),
                        "rest": pa.array([[{"word": w, "n": n} for w, n in r] for r in rest], pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int32())]))),
                    }
                )

    return run


def _token_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Rows, tokens and text lengths of up to about GROUP_TOKENS tokens."""
    rows, parts, held = [], [], 0
    for batch in batches:
        for row, raw in zip(batch.column("row").to_pylist(), batch.column("tokens").to_pylist()):
            rows.append(row), parts.append(raw)
            held += len(raw) // 4
            if held >= GROUP_TOKENS:
                yield rows, np.frombuffer(b"".join(parts), np.int32).astype(np.int64), np.array([len(p) // 4 for p in parts])
                rows, parts, held = [], [], 0
    if rows:
        yield rows, np.frombuffer(b"".join(parts), np.int32).astype(np.int64), np.array([len(p) // 4 for p in parts])


def _train(start: np.ndarray, side: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = model.Parameters(start.copy(), side, SHAPES)
        seen = 0
        for _, tokens, _ in _token_groups(batches):
            model.train(p, tokens)
            seen += len(tokens)
        if seen:
            yield pa.record_batch({"weight": pa.array([float(seen)]), "flat": pa.array([p.flat.tobytes()], pa.binary())})

    return run


def _average(table: pa.Table) -> pa.Table:
    weights = table.column("weight").to_numpy()
    total = sum(w * np.frombuffer(f.as_py(), np.float32).astype(np.float64) for w, f in zip(weights, table.column("flat")))
    return pa.table({"weight": [float(weights.sum())], "flat": pa.array([(total / weights.sum()).astype(np.float32).tobytes()], pa.binary())})


def _train_all(encoded: DataFrame, counts: np.ndarray) -> np.ndarray:
    """Parameters after all rounds; a few hundred partial averages reach the driver at most."""
    start = model.initial(counts, SHAPES)
    flat = start.flat
    learn = encoded.where("learn").select("row", "tokens")
    for k in range(ROUNDS):
        part = learn.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == k)
        trained = part.mapInArrow(_train(flat, start.side), "weight double, flat binary")
        means = trained.groupBy(F.pmod(F.hash("flat"), F.lit(256)).alias("part")).applyInArrow(_average, "weight double, flat binary").toArrow()
        if means.num_rows:
            flat = np.frombuffer(_average(means).column("flat")[0].as_py(), np.float32)
    return flat


def _score(flat: np.ndarray, side: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = model.Parameters(flat, side, SHAPES)
        for rows, tokens, lengths in _token_groups(batches):
            yield pa.record_batch({"row": pa.array(rows, pa.int64()), "model_log": pa.array(model.score(p, tokens, lengths) / math.log(10))})

    return run


def text_likelihood(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text, under word frequencies and under the recurrent model.

    ``learn`` tells which rows to train on; null counts as false.  Texts are
    lower-cased (A-Z), cut at ASCII white space and closed by an end token; null
    and blank texts are the end token alone.

    Returns, for every row, ``id_col, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (every token by its training
    frequency, plus one) and ``score`` (the model).  Without training rows every
    word is equally unknown.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("text"))
    counts = written(rows.where("learn").select("text").mapInArrow(_count, "word binary, c bigint").groupBy("word").agg(F.sum("c").alias("c")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()

    # The lowest count, on a logarithmic scale, that leaves few enough words to broadcast.
    level = F.floor(F.log2("c") * 8)
    held, least = 0, None
    for at, n in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += n
        if held > BROADCAST_WORDS:
            break
        least = at
    frequent = counts.where(level >= (least if least is not None else 1 << 30)).toArrow()
    names, sizes = frequent.column("word").to_pylist(), frequent.column("c").to_numpy()
    order = sorted(range(len(names)), key=lambda i: (names[i] != END, -sizes[i], names[i]))  # the end token is the model's first
    names, sizes = [names[i] for i in order], sizes[order].astype(np.float64)
    if not names or names[0] != END:
        names, sizes = [END, *names], np.concatenate(([0.0], sizes))

    side = model_side(total)
    grouped = side**2
    shapes = np.zeros((SHAPES, 2))
    for shape, c, v in counts.mapInArrow(_shape_sums, "shape int, c bigint, v bigint").groupBy("shape").agg(F.sum("c"), F.sum("v")).collect():
        shapes[shape] = c, v
    for word, c in zip(names[1:grouped], sizes[1:grouped]):
        shapes[word_shape(word)] -= c, 1
    own = np.full(grouped, -0.999)  # next to no probability for places without a word
    own[: len(sizes)] = sizes[:grouped]
    start_counts = np.concatenate((own, shapes[:, 0]))

    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(
        _encode(names, sizes, np.log10(shapes.sum(axis=1) + 1), grouped),
        f"id {kind}, learn boolean, tokens binary, n_tokens bigint, n_known bigint, all_log double, tail_log double, rest array<struct<word:binary,n:int>>",
    )
    encoded = written(encoded.withColumn("row", F.monotonically_increasing_id()), "tokens")
    rare = encoded.select("row", F.inline("rest")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum("n").alias("rare_known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("rare_log"))
    scored = encoded.select("row", "tokens").mapInArrow(_score(_train_all(encoded, start_counts), side), "row bigint, model_log double")
    extra = lambda c: F.coalesce(F.col(c), F.lit(0))
    return encoded.drop("tokens", "rest").join(scored, "row").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + extra("rare_known") - (F.lit(0) if total else F.lit(1))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("all_log") + extra("rare_log") - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("model_log") + F.col("tail_log") + extra("rare_log")).alias("score"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of all documents; a seventh of them, chosen by key, is held out from training."""
    fold = hash_fold(F.col("doc_id"), 7)
    scores = text_likelihood(read_table(spark, folder, "documents"), fold != 2)
    return scores.select("doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
