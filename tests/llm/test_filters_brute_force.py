"""Passages, quality measures and shards against plain versions on random made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

from nextword.llm.decontamination import benchmark_hits
from nextword.llm.quality_rules import document_rules
from nextword.llm.sharding import document_shards


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_passages_and_their_digests(spark, scratch_dir):
    rng = random.Random(5)
    text = lambda n: rng.choice([" ", ", ", "\n- "]).join(rng.choices(["Ab", "ab", "é1", "x", "Y"], [9, 9, 1, 1, 1], k=n))
    docs = [(i, text(rng.randrange(0, 90))) for i in range(150)] + [(900, None)]
    items = [(f"i{i}", text(rng.choice([0, 1, 3, 9, 10, 11, 30]))) for i in range(40)] + [("null", None)]
    save(spark, scratch_dir, "documents", docs, "doc_id long, text string")
    save(spark, scratch_dir, "benchmark", items, "item_id string, text string")
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
    want = {}
    for i, t in docs:
        w, hit, names = words(t), set(), set()
        for name, item in items:
            v = words(item)
            size = min(10, len(v))
            windows = {tuple(v[k : k + size]) for k in range(len(v) - size + 1)} if v else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names.add(name)
        want[i] = (len(w), len(hit), len(names), sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    found = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in benchmark_hits(spark, str(scratch_dir)).collect()}
    assert found == want


def test_quality_measures(spark, scratch_dir):
    rng = random.Random(6)
    docs = [(i, "".join(rng.choices(["a", "b", "ü#", " ", " ", "\n", "\t", "|"], k=rng.randrange(0, 120)))) for i in range(200)] + [(900, None)]
    save(spark, scratch_dir, "documents", docs, "doc_id long, text string")
    found = {r.doc_id: r for r in document_rules(spark, str(scratch_dir)).collect()}
    assert len(found) == len(docs)
    for i, t in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_shards_hold_every_row_and_the_mixture(spark, scratch_dir):
    rng = random.Random(7)
    sources = rng.choices(["a", "b", "c", None], [60, 30, 9, 1], k=2000)
    save(spark, scratch_dir, "documents", [(i, s, "é" * (i % 7)) for i, s in enumerate(sources)], "doc_id long, source string, text string")
    rows = document_shards(spark, str(scratch_dir)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2000)) and all(r["size"] == 2 * (r.doc_id % 7) + 16 for r in rows)
    for shard in range(40):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(50))
        share = Counter(r.source for r in own)
        assert all(abs(share[s] - n / 40) < 2 for s, n in Counter(sources).items())
