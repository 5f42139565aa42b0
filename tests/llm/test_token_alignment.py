"""Token alignment against a brute-force version that tokenizes whole texts and compares bytes."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from nextword.llm.token_alignment import align_tokens, byte_characters, refined_ends

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="needs the vocabulary files of TOKENIZER_DIR")
ROWS = "doc_id long, text string, groups int, row string"  # the last two clash with names used inside


def tokens(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte_of = byte_characters()
    for text in texts:
        raw = (" " + (text or "")).encode()
        sides = []
        encoded = a.encode(" " + (text or ""), add_special_tokens=False).ids
        sides.append([(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in encoded])
        spelled = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        sides.append([(i, spelled(i)) for i in b.encode(text or "")])
        yield sides if text and all(b"".join(x for _, x in side) == raw for side in sides) else ([], [])


def brute_force(rows):
    found = []
    for a, b in tokens(r[1] for r in rows):
        spans, ends = [], []
        for side in (a, b):
            at, here = 0, []
            for i, raw in side:
                here.append((at, at := at + len(raw), i))
            spans.append(here), ends.append({x[1] for x in here})
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        groups, low = [], 0
        for cut in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(x[2]) for x in side if low < x[1] <= cut) for side in spans))
            low = cut
        found.append((len(a), len(b), groups, links))
    count = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return sorted(
        ((r[0], a, b, len(groups), len(links), sum(count[x] == most[x[0]] for x in links), sum(count[x] for x in links), ";".join(groups)) for r, (a, b, groups, links) in zip(rows, found)),
        key=repr,
    )


def made_up_rows():
    rng = random.Random(4)
    words = ["the", "house", "Élan", "don't", "naïve", "日本語", "𝒳", "x2", "<|endoftext|>", "<s>", "...", "können", "\n", "  ", "\t", " ", "a\nb", "100%"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(40)]
    texts += ["", None, " ", " leading", "trailing ", "holds ▁ itself", "no tokens for ▁", "🙂🙂 🙂", "the " * 500, "\x00 null"]
    return [(i, t, 1, "x") for i, t in enumerate(texts)] + [(3, "the house", 1, "x")] * 2 + [(None, "the house", 1, "x")]


@pytest.mark.parametrize("common_pairs", [10**6, 20])
def test_alignment_equals_brute_force(spark, common_pairs):
    rows = made_up_rows()
    found = align_tokens(spark.createDataFrame(rows, ROWS), *FILES, common_pairs=common_pairs)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(rows)


def test_ends_of_texts_share_no_tokens(spark):
    texts = ["r  ", "Zt \u3000", " l<", "x\n ", "\u200d'", "👩", "  한 c  ", "국", "\x0c", "the house "]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    found = align_tokens(spark.createDataFrame(rows, ROWS).coalesce(1), *FILES)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == brute_force(rows)


@pytest.mark.parametrize(
    ("spans", "sizes", "ends"),
    [
        ([(0, 1), (1, 4), (1, 4), (4, 5)], [1, 2, 1, 1], [1, 3, 4, 5]),  # two tokens share a three-byte character
        ([(0, 1), (1, 1), (1, 1), (1, 4)], [1, 1, 1, 1], [1, 2, 3, 4]),  # byte tokens whose spans are empty but for the last
    ],
)
def test_cuts_inside_characters(spans, sizes, ends):
    assert refined_ends(*np.array(spans).T, np.array(sizes)).tolist() == ends


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], ROWS), *FILES).collect() == []
