"""Dense numbering: the distributed path equals a one-task window, ids are dense and unique."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from snowpaw.operators.numbering import asc, dense_number, desc, row_ids


def _skewed(spark, n=5000, parts=13):
    # Keys with heavy repetition, NULLs and ties broken by a unique id.
    return spark.range(n).repartition(parts).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        (F.col("id") % 11).cast("double").alias("score"),
        F.col("id"),
    )


def test_distributed_matches_window(spark):
    df = _skewed(spark)
    order = [desc("score"), asc("key"), asc("id")]
    got = dense_number(df, order, "n")
    want = df.select("*", F.row_number().over(Window.orderBy(*order)).alias("n"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == df.count()


def test_row_ids_dense_and_unique(spark):
    df = _skewed(spark).union(_skewed(spark))  # every row twice
    ids = row_ids(df, "rid")
    stats = ids.agg(F.min("rid"), F.max("rid"), F.count_distinct("rid"), F.count(F.lit(1))).first()
    n = df.count()
    assert tuple(stats) == (1, n, n, n)
    assert ids.drop("rid").exceptAll(df).count() == 0


def test_empty_input(spark):
    df = _skewed(spark).where("id < 0")
    assert dense_number(df, [asc("id")], "n").count() == 0
    assert row_ids(df, "n").count() == 0
