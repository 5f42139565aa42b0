"""Toxicity categories predicted by a chain of linear models.

The categories are predicted one after the other.  Each model sees the text's
words and word beginnings and the probabilities of the categories before it.
In training, those probabilities come from models that did not see the row
(out-of-fold predictions), so a later model learns how far an earlier one can
be trusted (Read et al., "Classifier Chains for Multi-label Classification",
2011).

Models are fitted on a bounded sample of labelled rows, weighted so that each
combination of categories counts as often as in all labels; every text is scored
whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.tables import read_table, text_rows
from nextword.llm.words import mix, word_hashes, word_spans

#: Labelled rows used for fitting, at most, for each combination of categories.
SAMPLE_ROWS = 4_000
#: Text features of one model: those whose frequency differs most between marked and unmarked rows.
MODEL_FEATURES = 4_096
FOLDS = 4
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = _LETTERS[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32
_BEGINNING = 4  # bytes


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashes of a text's words (runs of letters) and of their first four bytes."""
    words = word_hashes(text, _LETTERS)
    if not len(words):
        return words
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass") + bytes(_BEGINNING), dtype=np.uint8)
    starts, ends = word_spans(raw, _LETTERS)
    first = np.zeros(len(starts), dtype=np.uint64)
    for k in range(_BEGINNING):
        first = first * np.uint64(256) + np.where(starts + k < ends, _LOWER[raw[starts + k]], np.uint64(0))
    both = np.sort(np.concatenate((words, mix(first + np.uint64(1 << 40)))))
    return both[np.concatenate(([True], both[1:] != both[:-1]))]


@dataclass(frozen=True)
class Link:
    """One category's model: weights of text features, of the earlier categories' probabilities, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, features: np.ndarray, earlier: np.ndarray) -> float:
        at = np.searchsorted(self.features, features)
        at = at[self.features[np.minimum(at, len(self.features) - 1)] == features] if len(self.features) else at[:0]
        z = self.weights[at].sum() + earlier @ self.earlier + self.bias
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_link(rows: list[np.ndarray], earlier: np.ndarray, marked: np.ndarray, weight: np.ndarray, steps: int = 200, penalty: float = 0.05) -> Link:
    """Logistic regression by accelerated gradient steps, scaled by feature frequency."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    names, column = np.unique(np.concatenate(rows) if rows else np.empty(0, np.uint64), return_inverse=True)
    n, hits = weight.sum(), weight[marked].sum()
    if marked.all() or not marked.any():
        return Link(names[:0], np.empty(0), np.zeros(earlier.shape[1]), float(np.log((hits + 0.5) / (n - hits + 0.5))))
    df = np.bincount(column, weight[owner], minlength=len(names))
    with_mark = np.bincount(column, (weight * marked)[owner], minlength=len(names))
    share = df / n
    gap = np.abs(with_mark / hits - (df - with_mark) / (n - hits)) / np.sqrt(share * (1 - share) * (1 / hits + 1 / (n - hits)) + 1e-9)
    chosen = np.sort(np.argsort(-np.where(np.bincount(column, minlength=len(names)) > 1, gap, 0), kind="stable")[:MODEL_FEATURES])
    place = np.full(len(names), -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[column] >= 0
    owner, column, y = owner[keep], place[column[keep]], marked.astype(float)
    wide = np.column_stack((earlier, np.ones(len(rows))))
    rate = np.concatenate((1 / (df[chosen] / 4 + penalty * n / 100), np.full(wide.shape[1], 4 / n))) / 8
    w = look = np.concatenate((np.zeros(len(chosen) + wide.shape[1] - 1), [np.log(hits / (n - hits))]))
    for step in range(steps):
        z = np.bincount(owner, look[: len(chosen)][column], minlength=len(rows)) + wide @ look[len(chosen) :]
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        slope = np.concatenate((np.bincount(column, error[owner], minlength=len(chosen)) + penalty * look[: len(chosen)], wide.T @ error))
        new = look - rate * slope
        look, w = new + step / (step + 3) * (new - w), new
    return Link(names[chosen], w[: len(chosen)], w[len(chosen) : -1], float(w[-1]))


def fit_chain(rows: list[np.ndarray], marks: np.ndarray, weight: np.ndarray, folds: int = FOLDS) -> tuple[list[Link], np.ndarray]:
    """The chain over the columns of ``marks``, and each category's threshold, best on out-of-fold predictions.

    ``weight`` is the number of labelled rows that a row stands for.
    """
    weight = weight / weight.mean()  # the penalty is meant for as many rows as there are
    earlier, chain, cuts = np.empty((len(rows), 0)), [], []
    fold = np.arange(len(rows)) % folds
    for c in range(marks.shape[1]):
        unseen = np.zeros(len(rows))
        for k in range(folds):
            learn, test = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            link = fit_link([rows[i] for i in learn], earlier[learn], marks[learn, c], weight[learn])
            unseen[test] = [link.probability(rows[i], earlier[i]) for i in test]
        chain.append(fit_link(rows, earlier, marks[:, c], weight))
        tries = np.linspace(0.1, 0.9, 17)
        marked = weight[marks[:, c]].sum()
        right = [2 * weight[marks[:, c] & (unseen >= t)].sum() / max(1, marked + weight[unseen >= t].sum()) for t in tries]
        best = np.flatnonzero(np.isclose(right, max(right)))
        cuts.append(tries[best[len(best) // 2]])
        earlier = np.column_stack((earlier, unseen))
    return chain, np.array(cuts)


def predict_toxicity(
    docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``id_col``, and for each category ``p_<category>`` and the boolean ``<category>``, for every document.

    ``labels`` holds ``id_col`` and a 0/1 column for each category, in the order
    of the chain; rows with a null category are not learned from.  At most
    ``sample_rows`` rows of each combination are used, chosen by the hash of the
    id and weighted by the combination's rows in ``labels``.  A null or empty text has no features and gets the models' base rates;
    without labels, probabilities are one half and nothing is marked.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("int").alias(c) for c in categories)).dropna()
    kinds = {tuple(r)[:-1]: r[-1] for r in known.groupBy(*categories).count().collect()}  # at most 2 ** categories rows
    picked = None
    for kind in kinds:
        one = known.where(F.lit(True) if not kind else " and ".join(f"`{c}` = {v}" for c, v in zip(categories, kind))).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
        picked = one if picked is None else picked.unionByName(one)
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (texts,) = next(text_rows(iter([batch]), "text"))
            found = [text_features(t).tobytes() for t in texts]
            yield pa.record_batch({"id": batch.column("id"), "x": pa.array(found, pa.binary())} | {c: batch.column(c) for c in categories})

    marks_schema = "".join(f", `{c}` int" for c in categories)
    kind_of_id = plain.schema["id"].dataType.simpleString()
    chain: list[Link] = []
    cuts = np.ones(len(categories))
    if picked is not None:
        sample = plain.join(F.broadcast(picked), "id").select("id", "text", *categories).mapInArrow(features, f"id {kind_of_id}, x binary{marks_schema}").toPandas()
        sample = sample.sort_values("id", kind="stable")
        if len(sample):
            marks = sample[list(categories)].to_numpy()
            weight = np.array([max(1.0, kinds[tuple(kind)] / sample_rows) for kind in marks.tolist()])
            chain, cuts = fit_chain([np.frombuffer(x, np.uint64) for x in sample["x"]], marks > 0, weight)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (texts,) = next(text_rows(iter([batch]), "text"))
            p = np.full((len(texts), len(categories)), 0.5)
            for i, text in enumerate(texts):
                found = text_features(text)
                for c, link in enumerate(chain):
                    p[i, c] = link.probability(found, p[i, :c])
            out = {"id": batch.column("id")}
            for c, name in enumerate(categories):
                out |= {f"p_{name}": pa.array(p[:, c]), name: pa.array(p[:, c] >= cuts[c])}
            yield pa.record_batch(out)

    scored = plain.mapInArrow(score, f"id {kind_of_id}" + "".join(f", `p_{c}` double, `{c}` boolean" for c in categories))
    return scored.withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Junk and toxicity of every document, in this order: toxic words stand out less in junk."""
    labels = read_table(spark, folder, "labels").selectExpr("doc_id", "int(quality = 0) as junk", "toxic")
    return predict_toxicity(read_table(spark, folder, "documents"), labels, ("junk", "toxic"))
