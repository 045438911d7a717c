"""Turn raw documents into packed training sequences.

Low-quality texts go first, then near duplicates, then passages that occur more than once; what is
left is tokenized and packed. Each stage reads what the stage before it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm import packing, quality_classifier, repeated_passages, simhash
from estatelens.session import work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet")).where(~quality_classifier.held_out())
    model = quality_classifier.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality_classifier.score(docs, model)
    return scored.where("score >= 0.3").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked: the smallest id.

    Different texts with the same id are different documents. Rows without an id can't be told apart
    and stay.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    grouped = simhash.near_duplicates(keyed.select("doc_id", "text", "_text"), words=3, max_distance=2)
    first = grouped.where("doc_id = component_id").select("doc_id", "_text").distinct()
    kept = keyed.join(first, ["doc_id", "_text"], "left_semi").dropDuplicates(["doc_id", "_text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without passages that also occur elsewhere.

    Passages count from 256 bytes on: 50 words of any language in the corpus are longer.
    """
    cleaned = repeated_passages.remove_repeats(docs, length=256)
    # A cut can fall inside a character; what is left of it is dropped.
    text = F.when(F.size("removed_spans") == 0, F.col("text")).otherwise(repeated_passages.readable("kept"))
    return cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of at most 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder, each written and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
