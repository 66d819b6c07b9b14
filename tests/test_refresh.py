"""Refreshing stored tables is all or nothing, and a table builds only what it needs."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snowpaw.operators import joins
from snowpaw.operators.joins import JoinPolicy, hot_keys
from snowpaw.plans import warehouse as W
from snowpaw.plans.queries import conformed_rows
from snowpaw.sources.feeds import read_feeds
from snowpaw.sources.tables import TableStore


def test_failed_refresh_changes_nothing(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    feed_a, feed_b = read_feeds(spark, sf0001)
    W.refresh_warehouse(store, feed_a, feed_b)
    before = {n: store.read(n).collect() for n in W.WAREHOUSE_NAMES}
    # Rows made up for the test: another pet, and a day that no calendar has.
    bad = feed_b.limit(5).withColumn("customer_pet_name", F.lit("Nobody")).withColumn("sale_date", F.lit("2/30/2021"))
    with pytest.raises(PySparkException):
        W.refresh_warehouse(store, feed_a, feed_b.unionByName(bad))
    for name, rows in before.items():
        assert store.read(name).collect() == rows, name


def test_refresh_replaces_stored_tables(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("dim_pet", spark.range(3))
    feed_a, feed_b = read_feeds(spark, sf0001)
    W.build_snowflake(store, feed_a, feed_b)
    assert "pet_key" in store.read("dim_pet").columns
    assert store.read("fact_sales").count() > 0


def test_only_needed_tables_are_built(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    W.build_tables(store, conformed_rows(spark, sf0001), ["dim_pet"])
    assert [n for n in W.WAREHOUSE_NAMES if store.exists(n)] == ["dim_pet"]
    assert W.layers(["dim_customer"]) == [["dim_pet"], ["dim_customer"]]
    assert W.layers(["report_sales_by_time"], W.SNOWFLAKE_NAMES) == [["report_sales_by_time"]]


def test_hot_keys_of_the_fact_come_from_the_merges(spark, sf0001, tmp_path, monkeypatch):
    searched = []

    def spy(counts, keys, policy):
        searched.append((tuple(keys), len(counts.inputFiles())))
        return hot_keys(counts, keys, policy)

    monkeypatch.setattr(joins, "hot_keys", spy)
    store = TableStore(spark, str(tmp_path / "store"))
    W.build_snowflake(store, *read_feeds(spark, sf0001), JoinPolicy(broadcast_bytes=0))
    by_name = [files for keys, files in searched if any(k.endswith(("_email", "_name")) for k in keys)]
    # Five lookups of the fact, and those of pets and categories; none reads the files of the feeds.
    assert by_name == [0] * 7
