"""From raw documents to training tokens: filter, de-duplicate, decontaminate, segment.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last one adds the token ids.  Between
stages the documents are written, so a stopped or lost stage starts from there.

Columns that the stages do not know pass through, whatever their names; only one
called ``pieces`` gives way to the token ids.  Of rows with the same id one stays.
Null and blank texts fail the quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextword.llm.decontamination import find_benchmark_passages
from nextword.llm.piece_sampling import default_model, encode_texts, load_pieces
from nextword.llm.quality_ranking import THRESHOLD, rank_quality
from nextword.llm.quality_rules import apply_quality_rules
from nextword.llm.similarity_join import similarity_components
from nextword.llm.tables import key_table, read_table, without, written


def rank_and_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its threshold."""
    scores = rank_quality(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, scores.where(F.col("score") < THRESHOLD))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    whole = docs.select("text", F.struct("*").alias("document"))  # keeps columns named like a measure
    return apply_quality_rules(whole).where("kept").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with similar five-word shingles (0.8 or more), and one row of each id."""
    groups = written(similarity_components(docs, size=5, percent=80), "similar")
    others = groups.where("component_id <> doc_id").select("doc_id")
    repeated = key_table(groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1"))
    if repeated.isEmpty():
        return without(docs, others)
    # Only rows with a repeated id are shuffled with their texts.
    again = without(docs.join(repeated, "doc_id", "left_semi"), others).dropDuplicates(["doc_id"])
    return without(docs, others.unionByName(repeated)).unionByName(again.select(docs.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, found.where("n_hit > 0"))


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a sampled segmentation of each text, as piece ids, and take the text from decoding them."""
    encoded = encode_texts(docs, load_pieces(default_model()), keep=tuple(docs.columns))
    return encoded.select(*(c for c in docs.columns if c != "pieces"), "pieces")


STAGES = [
    ("quality classifier", rank_and_filter),
    ("quality rules", apply_rules),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", decontaminate),
    ("SentencePiece encoding", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
