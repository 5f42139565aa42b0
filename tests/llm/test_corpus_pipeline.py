"""The whole pipeline and its stages on small made-up tables with repeated rows and clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nextword.llm.piece_sampling import decode_pieces, default_model, load_pieces

WORDS = "the of and river stone light garden walks slowly under a bridge with seven lamps that burn all night for every boat is to in".split()
SCHEMA = "doc_id long, text string, n_words string, kept string, document string"


def prose(rng, n=80):
    return "\n".join(" ".join(rng.choices(WORDS, k=10)).capitalize() + "." for _ in range(n // 10))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(8)
    texts = {i: prose(rng) for i in range(120)}
    for i in range(0, 120, 6):
        texts[i] = texts[i].replace(" ", " ### $$$ ")  # junk
    leaked = " ".join(rng.choices(WORDS, k=14))
    texts[7] += " " + leaked
    texts[200] = texts[8]  # an exact copy
    texts[201] = texts[9] + " Once"  # a near copy
    rows = [(i, t, f"w{i}", "no", "d") for i, t in texts.items()]
    rows += [rows[10], rows[10], (300, None, "w", "no", "d"), (301, "", "w", "no", "d")]
    out = tmp_path_factory.mktemp("pipeline")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 > 0)) for i in range(120)], "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([("item", leaked)], "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return str(out), texts


def test_clean_documents_come_out_whole_and_once(spark, folder):
    path, texts = folder
    found = corpus_pipeline.run(spark, path)
    assert found.columns == ["doc_id", "text", "n_words", "kept", "document", "pieces"]
    rows = found.collect()
    clean = [i for i in range(120) if i % 6 and i != 7]
    assert sorted(r.doc_id for r in rows) == clean
    assert all((r.text, r.n_words, r.kept, r.document) == (texts[r.doc_id], f"w{r.doc_id}", "no", "d") for r in rows)
    assert decode_pieces(found, load_pieces(default_model()), "back").where("text <> back").isEmpty()


def test_each_stage_drops_what_it_should(spark, folder):
    path, texts = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    left = {name: stage(spark, docs, path) for name, stage in corpus_pipeline.STAGES}
    dropped = lambda name: {r.doc_id for r in docs.select("doc_id").subtract(left[name].select("doc_id")).collect()}
    assert set(range(0, 120, 6)) <= dropped("quality classifier") <= {*range(0, 120, 6), 300, 301}
    assert {300, 301} <= dropped("quality rules") <= {*range(0, 120, 6), 300, 301}
    assert dropped("n-gram Jaccard join") == {200, 201}
    assert left["n-gram Jaccard join"].groupBy("doc_id").count().where("count > 1").isEmpty()
    assert dropped("benchmark decontamination") == {7}
    assert left["SentencePiece encoding"].count() == docs.count()
    assert all(d.columns == docs.columns for name, d in left.items() if name != "SentencePiece encoding")


def test_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).collect() == []
