"""The operators over whole tables, as functions of (spark, folder of tables).

Vocabularies are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowpaw.llm.collocations import collocations
from snowpaw.llm.exact_dedup import exact_duplicates
from snowpaw.llm.importance import importance_sample
from snowpaw.llm.line_dedup import kept_line_digests
from snowpaw.llm.mixing import mix_sources
from snowpaw.llm.near_dedup import near_duplicates
from snowpaw.llm.packing import pack_sequences
from snowpaw.llm.quality_rules import judge
from snowpaw.llm.sharding import assign_shards
from snowpaw.llm.token_counts import count_tokens
from snowpaw.llm.token_store import stored_spans, write_token_ids
from snowpaw.llm.url_rules import UrlRule, judge_urls
from snowpaw.session import scratch_path

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)
SHARDS = 40


def vocabulary() -> str:
    """Path of the byte-level vocabulary of 50,000 pieces."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they look like those labelled as good."""
    return importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(_table(spark, folder, "documents"), vocabulary())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judge(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all token ids to ORC files, and list what the files hold."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(_table(spark, folder, "documents"), vocabulary(), path)
    return stored_spans(spark, path)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_sequences(_table(spark, folder, "documents"), vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shard_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards are balanced by bytes."""
    return assign_shards(_table(spark, folder, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 in 100 of their four-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), size=4)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order that mixes all sources by the square root of their bytes."""
    return mix_sources(_table(spark, folder, "documents"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words are most bound to each other."""
    return collocations(_table(spark, folder, "documents"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, and what is left without those that ten documents or more share."""
    return kept_line_digests(_table(spark, folder, "documents"))
