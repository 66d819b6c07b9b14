"""Sales with all subtotals, and exact customer counts over any span of months."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.functions.money import as_double, exact_sum
from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join

LEVELS = ("year", "store_country", "product_category", "pet_type")


def sales_cube(fact: DataFrame, dims: Mapping[str, DataFrame], policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Sales, units, revenue and different customers for each subset of year, store country, product category
    and pet type; a level that is NULL stands for all its values.

    Sales are summed up by customer before the levels are combined, so a hot customer or product costs
    no more than others.
    """
    products = dims["dim_product"].select("product_key", "category_key").join(
        dims["dim_category"].select("category_key", F.col("category_name").alias("product_category")), "category_key").drop("category_key")
    lookups = {
        "date_key": dims["dim_date"].select("date_key", "year"),
        "store_key": dims["dim_store"].select("store_key", F.col("country").alias("store_country")),
        "product_key": products,
    }
    rows = fact
    for key, lookup in lookups.items():
        rows = lookup_join(rows, lookup.where(F.col(key).isNotNull()), [key], policy)
    sums = rows.groupBy(*LEVELS[:3], "customer_key").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), exact_sum(F.col("total_price")).alias("revenue"))
    pets = dims["dim_customer"].select("customer_key", "pet_key").join(dims["dim_pet"].select("pet_key", "pet_type"), "pet_key")
    return sums.join(pets.drop("pet_key"), "customer_key").cube(*LEVELS).agg(
        F.sum("sales").alias("sale_count"), F.sum("units").cast("bigint").alias("units"), as_double(F.sum("revenue")).alias("revenue"),
        F.count_distinct("customer_key").alias("customer_count"))


def monthly_customers(fact: DataFrame, dims: Mapping[str, DataFrame], policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Who bought in which country and month, as bitmaps over customer keys: store_country, month, bucket and
    customers.

    Bitmaps of any months and countries combine to exact counts with ``bitmap_or_agg`` and ``bitmap_count``,
    bucket by bucket, without the fact.
    """
    months = dims["dim_date"].where("date_key is not null").select("date_key", F.trunc("full_date", "month").alias("month"))
    rows = lookup_join(fact.select("customer_key", "date_key", "store_key"), months, ["date_key"], policy)
    rows = lookup_join(rows, dims["dim_store"].select("store_key", F.col("country").alias("store_country")), ["store_key"], policy)
    return rows.groupBy("store_country", "month", F.bitmap_bucket_number("customer_key").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_key")).alias("customers"))


def active_customers(monthly: DataFrame, spans: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Different customers per country and month with sales, over the months up to it: store_country, month,
    ``customers_<n>m`` for each span of n months, and customers_ever.

    Rows without country count all stores.  ``monthly`` is what :func:`monthly_customers` gives.
    """
    everywhere = monthly.groupBy("month", "bucket").agg(F.bitmap_or_agg("customers").alias("customers"))
    scoped = monthly.withColumn("every", F.lit(False)).unionByName(
        everywhere.select(F.lit("").alias("store_country"), "month", "bucket", "customers", F.lit(True).alias("every")))
    scope = ["every", "store_country"]
    # A bucket counts in each later month of its country, whether or not it has sales then.
    grid = scoped.select(*scope, "month").distinct().join(scoped.select(*scope, "bucket").distinct(), scope)
    number = F.year("month") * 12 + F.month("month")
    filled = grid.join(scoped, [*scope, "month", "bucket"], "left").withColumn("number", number)
    order = Window.partitionBy(*scope, "bucket").orderBy("number")
    counts = {f"customers_{n}m": order.rangeBetween(1 - n, 0) for n in spans}
    counts["customers_ever"] = order.rangeBetween(Window.unboundedPreceding, 0)
    return filled.select(*scope, "month", *[
        F.bitmap_count(F.bitmap_or_agg("customers").over(w)).alias(name) for name, w in counts.items()
    ]).groupBy(*scope, "month").agg(*[F.sum(name).alias(name) for name in counts]).select(
        F.when(~F.col("every"), F.col("store_country")).alias("store_country"), "month", *counts)
