"""The corpus pipeline: from raw documents to packed token sequences.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read again as the next stage's documents, so a stage can be run
anew without the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules
from tarmac.sources import storage


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; labels set the thresholds."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules.without_junk(docs, labels)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each component of texts with four fifths of their five-word shingles in common."""
    return jaccard_join.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the shares of the target mix, each once at most, as copies were just removed."""
    return mixing.mix_documents(docs, mixing.MIX, {"domain": mixing.domain()}, epochs=1).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each piece of a document in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = storage.written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
