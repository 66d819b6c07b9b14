"""Stored tables: sizes are measured again after a rewrite; the catalog listing is filtered
to the store's own database."""

from __future__ import annotations


def test_rewritten_table_is_measured_again(spark, tmp_path):
    from snowpaw.operators.joins import measured_size
    from snowpaw.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    store.replace("t", spark.range(5))
    assert measured_size(store.read("t"))[0] == 5
    store.replace("t", spark.range(7))
    assert measured_size(store.read("t"))[0] == 7


def test_catalog_sizes_lists_the_database(spark, tmp_path):
    from snowpaw.sources.tables import TableStore

    store = TableStore(spark, str(tmp_path / "cat"), database="sizes_check")
    store.replace("b_table", spark.range(3))
    store.replace("a_table", spark.range(4))
    other = TableStore(spark, str(tmp_path / "other"), database="sizes_other")
    other.replace("c_table", spark.range(9))
    got = [(r.name, r.total_rows) for r in store.catalog_sizes().collect()]
    assert got == [("a_table", 4), ("b_table", 3)]
