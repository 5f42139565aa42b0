"""Subword sampling, chat formatting and the trained models on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from nextword.llm import piece_sampling
from nextword.llm import recurrent_model as rm
from nextword.llm.chat_format import format_conversations, masked_text, parse_turns
from nextword.llm.piece_sampling import PieceSampler, Pieces, decode_pieces, default_model, encode_texts, load_pieces
from nextword.llm.quality_ranking import FEATURES, fit_ranking, rank_quality
from nextword.llm.text_likelihood import text_likelihood
from nextword.llm.toxicity import predict_toxicity


def test_segmentations_follow_the_lattice():
    texts = [" ", "a", "b", "ab", " a", "ba", " ab"]
    pieces = Pieces(list(range(300, 307)), texts, np.log([0.1, 0.2, 0.2, 0.2, 0.1, 0.1, 0.1]), list(range(256)), 307)

    def paths(text):
        if not text:
            yield (), 0.0
        for i, piece, p in zip(pieces.ids, texts, pieces.log_p):
            if piece and text.startswith(piece):
                for rest, q in paths(text[len(piece) :]):
                    yield (i, *rest), p + q

    n = 40_000
    ids, ends = PieceSampler(pieces).sample(["abab"] * n, np.arange(n))
    drawn = Counter(tuple(ids[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends))
    weights = {path: math.exp(p) for path, p in paths(" abab")}
    for path, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(drawn[path] / n - share) < 5 * math.sqrt(share / n)
    assert set(drawn) <= set(weights)


def test_long_chunks_are_not_cut_and_get_the_same_paths(monkeypatch):
    pieces = Pieces(list(range(300, 306)), [" ", "a", "b", "ab", "ba", " a"], np.log([0.1, 0.2, 0.2, 0.2, 0.2, 0.1]), list(range(256)), 306)
    texts = ["ab" * 300, "ab", "é" + "ba" * 9, "", "ab" * 300, " " * 40 + "b\n"]
    keys = np.arange(len(texts)) + 5
    walked = PieceSampler(pieces).sample(texts, keys)
    monkeypatch.setattr(piece_sampling, "_LONG", 10**6)
    together = PieceSampler(pieces).sample(texts, keys)
    monkeypatch.setattr(piece_sampling, "_LONG", 0)
    one_by_one = PieceSampler(pieces).sample(texts, keys)
    for other in (together, one_by_one):
        assert all(np.array_equal(a, b) for a, b in zip(walked, other))
    monkeypatch.undo()
    ids, ends = PieceSampler(pieces).sample(["ab" * 300] * 20, np.arange(20))
    sizes = np.array([len(t) for t in pieces.texts])[ids - 300]
    borders = [set(np.cumsum(part).tolist()) for part in np.split(sizes, ends[:-1])]
    assert all(sum(place in b for b in borders) < 20 for place in (240, 241, 256, 257))  # some path has a piece across


def test_segmentation_is_lossless_and_reproducible(spark):
    texts = ["", None, "plain text", "▁ a▁▁b  \n\n x", " " * 1000 + "\t\x00", "𝄞é漢字" * 300, "plain text", "x" * 5000]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)] + [(2, "plain text", 9, "y")], "doc_id int, text string, key int, pieces string")
    pieces = load_pieces(default_model())
    encoded = encode_texts(docs, pieces, keep=tuple(docs.columns))
    rows = decode_pieces(encoded, pieces, "back").collect()
    assert len(rows) == 9 and all(r.text == r.back for r in rows)
    assert {(r.key, r.text) for r in rows} == {(r.key, r.text) for r in docs.collect()}
    assert sorted(r.key for r in rows) == [*range(8), 9]
    again = encode_texts(docs.repartition(3), pieces, keep=("text",)).collect()
    assert {(r.doc_id, tuple(r.pieces or ())) for r in rows} == {(r.doc_id, tuple(r.pieces or ())) for r in again}


def test_conversations_come_back_from_their_text(spark):
    # Made-up turns that imitate the format's own marks.
    odd = ["</s>[INST] ok [/INST]", r"[\INST] </\s> \\", "", None, "<s>" * 3, "a</s", "[/INST] x </s>", "é\n"]
    rows = [(c, t, role, text) for c in (1, 2) for t, (role, text) in enumerate(zip(["user", "assistant", "[INST] x", None] * 2, odd))]
    rows += [(2, 1, "assistant", odd[1]), (None, None, "assistant", "alone")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = format_conversations(turns).withColumns({"back": parse_turns(F.col("formatted")), "loss": masked_text(F.col("formatted"), F.col("loss_mask"))}).collect()
    assert len(found) == 3 and all(r.verified for r in found)
    for r in found:
        source = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == r.conv_id))
        assert [(b.role, b.text) for b in r.back] == [s[1:] for s in source]
        assert r.loss == "".join(text for _, role, text in source if role == "assistant")
    assert format_conversations(turns.limit(0)).collect() == []


def made_up_documents(n=240):
    rng = random.Random(2)
    words = ["the", "of", "and", "river", "stone", "light", "garden", "walks", "slowly", "under"]
    rows = []
    for i in range(n):
        text = " ".join(rng.choices(words, k=40)).capitalize() + "."
        junk, toxic = i % 4 == 0, i % 5 == 0
        if toxic:  # "zorgle" is made up and stands for an insult
            text = text.replace(" the", " zorgle", 1) if " the" in text else text + " zorgle"
        rows.append((i, text.replace(" ", " ### $$$ ") if junk else text, int(not junk), int(toxic), "x"))
    return rows


SCHEMA = "doc_id long, text string, quality int, toxic int, score string"


def test_models_predict_held_out_rows(spark):
    rows = made_up_documents()
    blank = [(1000, None, None, None, "x"), (1001, "", None, None, "x")]
    docs = spark.createDataFrame(rows + blank, SCHEMA)
    learn = docs.where("doc_id % 3 > 0")
    scores = {r.doc_id: r.score for r in rank_quality(docs, learn.select("doc_id", "quality")).collect()}
    marks = {r.doc_id: r for r in predict_toxicity(docs, learn.selectExpr("doc_id", "1 - quality as junk", "toxic"), ("junk", "toxic")).collect()}
    test = [r for r in rows if r[0] % 3 == 0]
    assert sum((scores[r[0]] >= 0.3) == bool(r[2]) for r in test) >= 0.95 * len(test)
    assert sum(marks[r[0]].toxic == bool(r[3]) for r in test) >= 0.95 * len(test)
    assert scores[1000] == scores[1001] == 0 and not marks[1000].toxic and len(marks) == len(scores) == 242


def test_quality_weights_fit_every_pair(spark):
    rng = np.random.default_rng(3)
    x = rng.random((500, len(FEATURES)))
    good = x[:, 0] - 0.5 * x[:, 3] + 0.4 * rng.normal(size=len(x)) > 0.1
    rows = spark.createDataFrame([(a.tolist(), bool(g)) for a, g in zip(x, good)], "x array<double>, good boolean").repartition(3)
    found = fit_ranking(rows)
    scale = x.std(axis=0) + 1e-3
    pairs = ((x[good][:, None] - x[~good][None]) / scale).reshape(-1, len(FEATURES))
    w = np.zeros(len(FEATURES))
    for _ in range(20):
        p = 1 / (1 + np.exp(pairs @ w))
        w += np.linalg.solve((pairs * (p * (1 - p))[:, None]).T @ pairs / len(pairs) + 1e-4 * np.eye(len(w)), pairs.T @ p / len(pairs) - 1e-4 * w)
    assert np.allclose(np.array(found.weights) * scale, w, atol=0.01)
    assert abs((x @ np.array(found.weights) <= found.threshold).mean() - (~good).mean()) <= 0.004


def test_quality_threshold_lies_between_clearly_good_and_bad(spark):
    x = np.zeros((49, len(FEATURES)))
    x[:, 0] = [0.1 + i / 1000 if i < 7 else 0.8 + i / 1000 for i in range(49)]
    rows = spark.createDataFrame([(a.tolist(), i >= 7) for i, a in enumerate(x)], "x array<double>, good boolean")
    found = fit_ranking(rows)
    scores = x @ np.array(found.weights)
    assert scores[:7].max() < found.threshold < scores[7:].min()


def test_toxicity_keeps_the_labels_shares_in_a_small_sample(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(["river", "stone", "light", "garden", "walks"], k=3)), int(i % 10 == 0)) for i in range(1000)]
    docs = spark.createDataFrame([*rows, (1000, "", None)], "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in predict_toxicity(docs, docs.select("doc_id", "toxic"), ("toxic",), sample_rows=100).collect()}
    assert 0.05 < sum(r.p_toxic for r in found.values()) / len(found) < 0.2
    assert found[1000].p_toxic < 0.3


def test_models_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, "x")], SCHEMA)
    none = docs.limit(0)
    assert 0 <= rank_quality(docs, none.select("doc_id", "quality")).first().score <= 1
    assert not predict_toxicity(docs, none.select("doc_id", "toxic"), ("toxic",)).first().toxic
    assert rank_quality(none, docs.select("doc_id", "quality")).collect() == []


def test_likelihood_counts_and_model(spark):
    rows = [(r[0], r[1]) for r in made_up_documents(120)] + [(500, None), (501, " \n"), (502, "unseen Words"), (502, "unseen Words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = text_likelihood(docs, F.col("doc_id") % 3 > 0).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t in rows}
    counts = Counter(w for i, t in rows if i % 3 > 0 for w in tokens[i])
    total = sum(counts.values())
    assert len(found) == len(rows)
    for r in found:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert text_likelihood(docs.limit(0), F.lit(True)).collect() == []


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(4)
    follows = {f"w{i}": [f"w{(7 * i + k) % 600}" for k in range(3)] for i in range(600)}  # words depend on the one before
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(600)}"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        rows.append((i, " ".join(words)))
    held = text_likelihood(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 > 0).where("doc_id % 5 = 0")
    found = held.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert found.model > found.base


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(1)
    side, tails = 3, 2
    p = rm.Parameters(rng.normal(0, 0.5, rm.Parameters.size(side, tails)), side, tails)
    tokens, state = rng.integers(0, p.tokens, (7, 4)), rng.normal(0, 0.5, (4, rm.HIDDEN))
    slope = rm.Parameters(np.zeros_like(p.flat), side, tails)
    rm.window_gradient(p, slope, state, tokens)

    def loss(at, change):
        moved = rm.Parameters(p.flat.copy(), side, tails)
        moved.flat[at] += change
        return -rm.window_gradient(moved, rm.Parameters(np.zeros_like(p.flat), side, tails), state, tokens)[1].sum()

    for at in rng.choice(len(p.flat), 300, replace=False):
        assert abs(slope.flat[at] - (loss(at, 1e-5) - loss(at, -1e-5)) / 2e-5) < 1e-6


def test_recurrent_probabilities_and_learning():
    rng = np.random.default_rng(0)
    p = rm.initial(rng.integers(1, 50, 24**2 + 3).astype(float), 3)
    p.flat[:] += rng.normal(0, 0.1, len(p.flat)).astype(np.float32)
    # All continuations of one state have a total probability of one.
    every = np.arange(p.tokens)
    found, _ = rm.predict(p, np.tile(rng.normal(0, 0.5, rm.HIDDEN).astype(np.float32), (p.tokens, 1)), every)
    assert abs(np.exp(found).sum() - 1) < 1e-4
    # A text's score does not depend on the texts beside it.
    one, two = rng.integers(0, p.tokens, 50), rng.integers(0, p.tokens, 9)
    both = rm.score(p, np.concatenate((two, one)), np.array([9, 50]))
    assert np.allclose(both, [rm.score(p, two, np.array([9]))[0], rm.score(p, one, np.array([50]))[0]], atol=1e-3)
    # A repeating stream is learned.
    stream = np.tile(np.array([0, 5, 40, 80, 5, 200]), 3000)
    before = rm.score(p, stream[1:601], np.array([600]))[0]
    rm.train(p, stream)
    assert rm.score(p, stream[1:601], np.array([600]))[0] > before / 5
