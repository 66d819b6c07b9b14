"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before it kept, as a table read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowpaw.llm.exact_dedup import drop_exact_duplicates
from snowpaw.llm.mixing import by_position, with_positions
from snowpaw.llm.near_dedup import drop_near_duplicates
from snowpaw.llm.packing import pack_sequences
from snowpaw.llm.quality_rules import keep_good
from snowpaw.llm.queries import vocabulary
from snowpaw.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity 0.8 or more."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each with its position in an order that mixes their sources."""
    return with_positions(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids in sequences of 2048; neighbours in the mixture are packed together."""
    return pack_sequences(by_position(docs), vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
