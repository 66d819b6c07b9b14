"""Changes of a versioned store are seen whole or not at all."""

from __future__ import annotations

import os

import pytest

from snowpaw.plans import queries as Q
from snowpaw.plans import warehouse as W
from snowpaw.sources.versions import ConcurrentChange, VersionedStore


def ids(store, name):
    return sorted(r[0] for r in store.read(name).collect())


def test_changes_are_seen_together(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    assert not store.exists("x") and store.snapshot().version == 0
    with store.change() as change:
        change.replace("x", spark.range(3))
        change.append("y", spark.range(2))
        change.marks["batch"] = 7
        assert not store.exists("x")
        assert ids(change, "x") == [0, 1, 2]
    old = store.snapshot()
    with store.change() as change:
        change.append("x", spark.range(10, 12))
        change.replace("y", change.read("y").where("id = 1"))  # a table may be made from itself
    assert (ids(store, "x"), ids(store, "y")) == ([0, 1, 2, 10, 11], [1])
    assert (ids(old, "x"), ids(old, "y")) == ([0, 1, 2], [0, 1])  # who reads an old version can finish
    assert store.snapshot().marks == {"batch": 7}
    with pytest.raises(TypeError):
        old.replace("x", spark.range(1))


def test_failed_change_leaves_nothing(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    store.replace("x", spark.range(3))
    files = sorted(os.listdir(tmp_path / "data"))
    with pytest.raises(ZeroDivisionError), store.change() as change:
        change.replace("x", spark.range(5))
        raise ZeroDivisionError
    assert ids(store, "x") == [0, 1, 2]
    assert sorted(os.listdir(tmp_path / "data")) == files


def test_only_one_of_two_changes_is_published(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(ConcurrentChange), store.change() as slow:
        slow.replace("x", spark.range(1))
        store.replace("x", spark.range(2))
    assert ids(store, "x") == [0, 1]


def test_readers_find_tables_of_one_refresh(spark, sf0001):
    rows = Q.versioned_refresh(spark, sf0001).collect()
    by_refresh = {n: {r.name: r.total_rows for r in rows if r.refresh == n} for n in (1, 2, 3)}
    assert {r.refresh: r.succeeded for r in rows} == {1: True, 2: False, 3: True}
    assert all(set(tables) == set(W.WAREHOUSE_NAMES) for tables in by_refresh.values())
    assert by_refresh[1] == by_refresh[2] != by_refresh[3]
