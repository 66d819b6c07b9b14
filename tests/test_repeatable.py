"""A refresh is repeatable and does not depend on how the input is partitioned."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from snowpaw.operators.conform import union_sources
from snowpaw.plans import warehouse as W
from snowpaw.plans.facts import build_fact_sales
from snowpaw.sources.feeds import read_feeds
from snowpaw.sources.tables import TableStore


def _snapshot(store: TableStore) -> dict[str, list]:
    out = {}
    for name in W.WAREHOUSE_NAMES:
        df = store.read(name)
        if name == "fact_sales":
            df = df.drop("sale_key")
        out[name] = sorted((tuple(r) for r in df.collect()), key=repr)
    return out


def test_refresh_twice_on_repartitioned_input(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="repeat-", dir="/tmp"))
    feed_a, feed_b = read_feeds(spark, sf0001)
    W.refresh_warehouse(store, feed_a, feed_b)
    first = _snapshot(store)
    W.refresh_warehouse(store, feed_a.repartition(7), feed_b.repartition(3).orderBy("sale_date"))
    second = _snapshot(store)
    assert first == second
    keys = sorted(r.sale_key for r in store.read("fact_sales").collect())
    assert keys == list(range(1, len(keys) + 1))


@pytest.mark.parametrize("deal", [lambda df: df.repartition("customer_email"), lambda df: df.distinct()])
def test_fact_keys_are_dense_however_feeds_are_dealt(spark, sf0001, deal):
    store = TableStore(spark, tempfile.mkdtemp(prefix="deal-", dir="/tmp"))
    feeds = [deal(feed) for feed in read_feeds(spark, sf0001)]
    W.build_snowflake(store, *feeds)
    fact = build_fact_sales(union_sources(*feeds), W.snowflake_tables(store), key_type="bigint")
    assert dict(fact.dtypes)["sale_key"] == "bigint"
    for table in (store.read("fact_sales"), fact):
        n = table.count()
        assert n > 0
        assert tuple(table.agg(F.min("sale_key"), F.max("sale_key"), F.count_distinct("sale_key")).first()) == (1, n, n)
