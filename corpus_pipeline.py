"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` with what the stage before it kept.
All stages but the last return the columns of ``docs``. Rows without an id are
never dropped, and rows that repeat an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm import exact, minhash, mixing, packing, quality
from gatehouse.llm.common import read_text_table, written


def _without(docs: DataFrame, decisions: DataFrame, dropped: str) -> DataFrame:
    return docs.join(decisions.filter(dropped).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from the labelled ones, rejects."""
    model = quality.train_quality(read_text_table(spark, sf_dir, "documents"), read_text_table(spark, sf_dir, "labels"))
    return _without(docs, quality.score_quality(docs, model), f"score < {quality.THRESHOLD}")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest id."""
    return _without(docs, exact.exact_duplicates(docs), "not kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, minhash.near_duplicates(docs), "not kept")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their shares of tokens."""
    return _without(docs, mixing.mix_sources(docs), "not kept")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in windows of 1024."""
    return packing.pack_documents(docs, packing.default_tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to the written result of the one before."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
