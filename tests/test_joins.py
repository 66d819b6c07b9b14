"""Lookup joins: the salted shuffle join returns exactly what a broadcast join returns, also
when one key holds a third of all rows and key parts are NULL."""

from __future__ import annotations

from pyspark.sql import functions as F

from snowpaw.operators.joins import JoinPolicy, hot_keys, key_counts, lookup_join


def _sides(spark):
    large = spark.range(6000).repartition(7).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 50 == 1, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 40).cast("string"))).alias("a"),
        F.when(F.col("id") % 3 == 0, F.lit("x")).otherwise(F.lit("y")).alias("b"),
        F.col("id").alias("v"),
    )
    small = spark.range(45).select(
        F.when(F.col("id") == 44, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), F.col("id").cast("string"))).alias("a"),
        F.when(F.col("id") == 44, F.lit("x")).otherwise(F.lit("y")).alias("b"),
        (F.col("id") * 10).alias("w"),
    )
    return large, small


def test_salted_equals_broadcast(spark):
    large, small = _sides(spark)
    for how in ("inner", "left"):
        salted = lookup_join(large, small, ["a", "b"], JoinPolicy(broadcast_bytes=0), how=how)
        plain = lookup_join(large, small, ["a", "b"], JoinPolicy(), how=how)
        assert salted.count() == plain.count()
        assert salted.exceptAll(plain.select(*salted.columns)).count() == 0


def test_hot_key_found(spark):
    large, _ = _sides(spark)
    hot = hot_keys(key_counts(large, ["a", "b"]), ["a", "b"])
    # 2,000 of 5,920 rows with a key, in parts of an eighth of them.
    assert [tuple(r) for r in hot.collect()] == [("hot", "x", 3)]


def test_measured_broadcast_is_planned(spark):
    large, small = _sides(spark)
    plan = lookup_join(large, small, ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan

