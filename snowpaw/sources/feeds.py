"""Readers for the two raw sales feeds stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snowpaw.schema import DEFAULTED_SCHEMA, NULLABLE_SCHEMA

FEED_A = "sales_feed_a"
FEED_B = "sales_feed_b"
LANDINGS = "csv_drops"
DELIVERIES = "sales_deliveries"


def table_path(source_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_nullable_feed(spark: SparkSession, path: str) -> DataFrame:
    """The nullable feed (a): any column may be NULL, money is decimal."""
    return spark.read.schema(NULLABLE_SCHEMA).parquet(path)


def read_defaulted_feed(spark: SparkSession, path: str) -> DataFrame:
    """The defaulted feed (b): '' and 0 stand for missing values, money is double."""
    return spark.read.schema(DEFAULTED_SCHEMA).parquet(path)


def read_feeds(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both raw feeds from a folder holding ``sales_feed_a`` and ``sales_feed_b``."""
    return (
        read_nullable_feed(spark, table_path(source_dir, FEED_A)),
        read_defaulted_feed(spark, table_path(source_dir, FEED_B)),
    )


def read_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed CSV files table: one row per delivered file with its whole content."""
    return spark.read.parquet(table_path(source_dir, LANDINGS))


def read_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later deliveries of the nullable source: its columns after the ``delivery_id`` a row came with."""
    schema = T.StructType([T.StructField("delivery_id", T.LongType()), *NULLABLE_SCHEMA.fields])
    return spark.read.schema(schema).parquet(table_path(source_dir, DELIVERIES))
