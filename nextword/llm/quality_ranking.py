"""Document quality by Bradley-Terry ranking.

Labelled documents give preference pairs: a good document is preferred to a bad
one.  The Bradley-Terry model says that document i wins against j with
probability 1 / (1 + exp(s_j - s_i)); with s linear in a few text features, its
logistic loss on feature differences gives the weights.  The quantile of the
scores at the labelled share of bad documents is the threshold.

One pass over the texts computes the features, and scoring is a column
expression.  Fitting uses every labelled document and every pair of a good and a
bad one.  The pairs are never listed: documents of nearly equal score win and
lose alike, so each step sums the features by score and class, and weighs the
pairs of these sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.tables import hash_fold, read_table, text_rows, written

#: Groups of nearly equal scores for a score of 1 near the average; they get wider far from it.
GROUPS = 32
#: Score of a document right at the threshold.
THRESHOLD = 0.3

# Byte classes: 0 other, 1 lower-case letter or non-ASCII, 2 upper-case letter, 3 digit, 4 sentence mark, 5 symbol, 6 white space.
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[0x61:0x7B] = _CLASS[0x80:] = 1
_CLASS[0x41:0x5B] = 2
_CLASS[0x30:0x3A] = 3
_CLASS[list(b".,;:?'\"()-")] = 4
_CLASS[list(b"#*$%&|<>!@^~_=+\\/{}[]`")] = 5
_CLASS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 6
FEATURES = ("upper", "digits", "marks", "symbols", "spaces", "repeats", "variety", "lines", "length")


def text_features(text: str | None) -> list[float]:
    """Shares of character classes, of repeated neighbouring words, of different words and of repeated lines, and the length."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.bincount(_CLASS[raw], minlength=7) / max(1, len(raw))
    words = (text or "").split()
    lines = [x for x in (text or "").split("\n") if x.strip()]
    n = max(1, len(words))
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    variety = np.log1p(len(set(words))) / np.log1p(n)
    return [*np.sqrt(counts[[2, 3, 4, 5]]).tolist(), float(counts[6]), repeats**0.5, float(variety), (1 - len(set(lines)) / max(1, len(lines))) ** 0.5, min(1.0, len(words) / 20)]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_rows(batches, "id", "text"):
        yield pa.record_batch({"id": pa.array(ids, pa.int64()), "x": pa.array([text_features(t) for t in texts], pa.list_(pa.float64())), "blank": pa.array([not (t or "").strip() for t in texts])})


@dataclass(frozen=True)
class QualityRanking:
    """A fitted ranking: score = logistic(weights . features - threshold), moved so that the threshold scores 0.3."""

    weights: tuple[float, ...]
    threshold: float

    def score(self, features: Column) -> Column:
        s = sum((F.lit(w) * features[i] for i, w in enumerate(self.weights)), F.lit(-self.threshold + np.log(THRESHOLD / (1 - THRESHOLD))))
        return 1 / (1 + F.exp(-s))


def _score_sums(weights: np.ndarray, mean: np.ndarray, scale: np.ndarray):
    """A pass that sums the scaled features ``z`` and their products by class and group of scores: ``good, place, sums``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            z = (batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) - mean) / scale
            place = np.rint(np.arcsinh(z @ weights) * GROUPS).astype(np.int64)
            key, group = np.unique(place * 2 + batch.column("good").to_numpy(zero_copy_only=False), return_inverse=True)
            values = np.hstack([np.ones((len(z), 1)), z, (z[:, :, None] * z[:, None, :]).reshape(len(z), -1)])
            order = np.argsort(group, kind="stable")
            sums = np.add.reduceat(values[order], np.searchsorted(group[order], np.arange(len(key))))
            yield pa.record_batch({"good": pa.array(key % 2 == 1), "place": pa.array(key // 2), "sums": pa.array(sums.tolist(), pa.list_(pa.float64()))})

    return scan


def _pair_step(sums: dict[bool, np.ndarray], weights: np.ndarray, penalty: float) -> np.ndarray:
    """The Newton step of the mean logistic loss over all pairs of a good and a bad document."""
    k = len(weights)
    (n, x, xx), (m, y, yy) = ((s[:, 0], s[:, 1 : k + 1], s[:, k + 1 :]) for s in (sums[True], sums[False]))
    ahead = (x @ weights / n)[:, None] - (y @ weights / m)[None, :]
    p = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))  # probability of the wrong order
    h = p * (1 - p)
    pairs = n.sum() * m.sum()
    slope = ((p @ m) @ x - (n @ p) @ y) / pairs
    mixed = x.T @ h @ y
    curve = (((h @ m) @ xx + (n @ h) @ yy).reshape(k, k) - mixed - mixed.T) / pairs
    return np.linalg.solve(curve + penalty * np.eye(k), slope - penalty * weights)


def fit_ranking(marked: DataFrame, penalty: float = 1e-4, steps: int = 50) -> QualityRanking:
    """Weights by Newton steps on the logistic loss of all pairs in ``marked`` (``x, good``).

    Without pairs all documents are as good as the threshold.
    """
    value = lambda i: F.col("x")[i]
    n, good, *moments = marked.agg(F.count("*"), F.count_if("good"), *(f(value(i)) for f in (F.avg, F.stddev_pop) for i in range(len(FEATURES)))).first()
    if good in (0, n):
        return QualityRanking((0.0,) * len(FEATURES), -4.0 if good == n else 4.0)
    mean, scale = np.array(moments).reshape(2, -1) + [[0.0], [1e-3]]
    w = np.zeros(len(FEATURES))
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(1 + len(w) + len(w) ** 2))).alias("sums")
    for _ in range(steps):
        rows = marked.mapInArrow(_score_sums(w, mean, scale), "good boolean, place bigint, sums array<double>").groupBy("good", "place").agg(total).collect()
        step = _pair_step({c: np.array([r.sums for r in rows if r.good == c]) for c in (True, False)}, w, penalty)
        w += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 0.02:  # the next step would be smaller than the width of a group of scores
            break
    w = w / scale
    score = sum(F.lit(float(c)) * value(i) for i, c in enumerate(w))
    # The threshold lies between the last of the lowest scores that make up the bad share and the next one.
    bad = n - good
    last, following = marked.agg(F.percentile_approx(score, [(bad - 0.5) / n, (bad + 0.5) / n], 100_000)).first()[0]
    return QualityRanking(tuple(w.tolist()), last + (following - last) * good / n)


def rank_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every document: 0 to 1, higher is better, below 0.3 is rejected.

    ``labels`` (``id_col``, ``quality``) are the rows to learn from, all of
    them: 1 good, 0 bad, null ignored.  Null and blank texts have the score 0.
    Every row of ``docs`` gives one row.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    features = written(docs.mapInArrow(_features, "id bigint, x array<double>, blank boolean"), "features")
    marked = labels.where("quality is not null").select(F.col(id_col).cast("bigint").alias("id"), (F.col("quality") > 0).alias("good"))
    model = fit_ranking(written(features.where("not blank").join(marked, "id").select("x", "good"), "marked"))
    return features.select(F.col("id").alias(id_col), F.when(F.col("blank"), 0.0).otherwise(model.score(F.col("x"))).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a fifth of them, chosen by key, is held out from learning."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    scores = rank_quality(read_table(spark, folder, "documents"), labels.where(hash_fold(F.col("doc_id"), 5) != 0))
    return scores.select("doc_id", (hash_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
