"""Updating a standing warehouse gives what a full rebuild gives, but for surrogate keys."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snowpaw.operators.joins import JoinPolicy
from snowpaw.plans import dimensions as D
from snowpaw.plans import updates as U
from snowpaw.plans import warehouse as W
from snowpaw.sources.feeds import read_deliveries, read_feeds
from snowpaw.sources.tables import TableStore
from snowpaw.sources.versions import VersionedStore

from .conftest import data_dir

SPECS = {spec.key: spec for spec in D.KEYED_DIMENSIONS}


def contents(store, name):
    """Rows of a table with natural keys in place of surrogate keys."""
    df = store.read(name).drop("sale_key")
    for key in set(SPECS) & set(df.columns):
        if SPECS[key].name != name:
            dim = store.read(SPECS[key].name).select(key, F.struct(*SPECS[key].natural).alias(f"of_{key}"))
            df = df.join(dim, key, "left")
        df = df.drop(key)
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


def keys(store, spec):
    return {tuple(r)[1:]: r[0] for r in store.read(spec.name).select(spec.key, *spec.natural).collect()}


@pytest.mark.parametrize("folder, policy", [("sf0.001", JoinPolicy(broadcast_bytes=0)), ("odd", JoinPolicy())])
def test_deliveries_equal_a_rebuild(spark, tmp_path, folder, policy):
    feed_a, feed_b = read_feeds(spark, data_dir(folder))
    deliveries = read_deliveries(spark, data_dir(folder))
    store, rebuilt = VersionedStore(spark, str(tmp_path / "live")), TableStore(spark, str(tmp_path / "rebuilt"))
    U.start_warehouse(store, feed_a, feed_b, policy)
    before = {spec.name: keys(store, spec) for spec in D.KEYED_DIMENSIONS}
    assert sorted(before["dim_customer"].values()) == list(range(1, len(before["dim_customer"]) + 1))

    odd_ones = F.col("delivery_id") % 2 == 1
    for part in (deliveries.where(odd_ones), deliveries.where(~odd_ones), deliveries):  # the last is known already
        found = U.apply_deliveries(store, part, policy)
    found = {r.delivery_id: r for r in found.collect()}
    sent = {r.delivery_id: r for r in U.judge_deliveries(deliveries).collect()}
    assert {i: (r.accepted, r.row_count) for i, r in found.items()} == {i: (r.accepted, r.row_count) for i, r in sent.items()}
    assert any(r.accepted for r in found.values()) and not all(r.accepted for r in found.values())
    assert all(r.fact_rows == 0 and r.revenue is None for r in found.values() if not r.accepted)

    good = deliveries.join(spark.createDataFrame([(i,) for i, r in sent.items() if r.accepted], "delivery_id long"), "delivery_id")
    W.refresh_warehouse(rebuilt, feed_a.unionByName(good.drop("delivery_id")), feed_b, policy)
    for name in W.WAREHOUSE_NAMES:
        assert contents(store, name) == contents(rebuilt, name), name
    for spec in D.KEYED_DIMENSIONS:
        after = keys(store, spec)
        assert all(after[member] == key for member, key in before[spec.name].items() if member in after), spec.name
        assert len(set(after.values())) == len(after)
    fact = store.read("fact_sales")
    assert dict(fact.dtypes)["sale_key"] == "bigint"
    assert fact.select("sale_key").distinct().count() == fact.count()
    assert store.read(U.RAW_A).count() == good.count()


def test_members_leave_and_return_with_their_sales(spark, tmp_path):
    """A customer's merged pet is the greatest type, name and breed; no row has it until the last one."""
    feed_a, feed_b = read_feeds(spark, data_dir("sf0.001"))
    one = feed_a.where("customer_email is not null and sale_date is not null and supplier_name != ''").limit(1)
    store = VersionedStore(spark, str(tmp_path / "live"))

    def sale(pet, name, breed, price):
        # A pet made up for the test.
        return one.withColumns({"customer_pet_type": F.lit(pet), "customer_pet_name": F.lit(name), "customer_pet_breed": F.lit(breed),
                                "sale_total_price": F.lit(price).cast("decimal(10,2)")})

    def figures():
        (mart,) = store.read("report_sales_by_store").collect() or [None]
        return store.read("fact_sales").count(), mart and (mart.total_revenue, mart.order_count)

    U.start_warehouse(store, sale("cat", "Tom", "x", None), feed_b.limit(0))
    key = store.read("dim_customer").first().customer_key
    assert figures() == (1, (None, 1))
    U.apply_deliveries(store, sale("dog", "Rex", "a", "10.00").withColumn("delivery_id", F.lit(1).cast("long")))
    assert figures() == (0, None)
    assert store.read("dim_customer").count() == 0
    U.apply_deliveries(store, sale("dog", "Tom", "x", "2.50").withColumn("delivery_id", F.lit(2).cast("long")))
    assert figures() == (3, (12.5, 3))
    assert [r.customer_key for r in store.read("dim_customer").collect()] == [key]


def test_failed_update_changes_nothing(spark, sf0001, tmp_path, monkeypatch):
    feed_a, feed_b = read_feeds(spark, sf0001)
    store = VersionedStore(spark, str(tmp_path / "live"))
    U.start_warehouse(store, feed_a, feed_b)
    before = store.snapshot()
    with monkeypatch.context() as patched:
        patched.setitem(U.FROM_SUMS, "report_sales_by_time", lambda *_: spark.range(1).select(F.raise_error(F.lit("no mart"))))
        with pytest.raises(PySparkException):
            U.apply_deliveries(store, read_deliveries(spark, sf0001))
    assert (store.snapshot().version, store.snapshot().tables) == (before.version, before.tables)
    assert U.apply_deliveries(store, read_deliveries(spark, sf0001)).count() > 0
    with pytest.raises(ValueError):
        U.start_warehouse(store, feed_a, feed_b)
