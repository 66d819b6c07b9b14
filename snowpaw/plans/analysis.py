"""Analysis and check queries over the marts and the snowflake.

Marts hold one row per product, customer, store, supplier-category or month, so these queries
are small re-aggregations and top-k reads.  Top-k uses ``orderBy().limit()``, which Spark plans
as a per-partition top-k followed by a merge (``TakeOrderedAndProject``), never a full sort.
Ties are broken by the grouping columns so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowpaw.functions.bands import RATING_BANDS, RATING_FALLBACK, band
from snowpaw.functions.money import as_double, exact_sum
from snowpaw.operators.numbering import asc, desc


def top_by_rank(mart: DataFrame, rank: str, k: int, columns: Sequence[str]) -> DataFrame:
    """Rows with rank 1..k (all if fewer), in rank order."""
    return mart.where(F.col(rank) <= k).orderBy(rank).select(*columns)


def top_products(product_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_by_rank(
        product_mart,
        "revenue_rank",
        k,
        ["product_name", "product_category", "pet_category", "total_revenue", "total_quantity_sold"],
    )


def top_customers(customer_mart: DataFrame, k: int = 10) -> DataFrame:
    return top_by_rank(
        customer_mart,
        "purchase_rank",
        k,
        ["customer_name", "customer_country", "pet_type", "total_purchases", "order_count", "avg_check"],
    )


def top_stores(store_mart: DataFrame, k: int = 5) -> DataFrame:
    return top_by_rank(
        store_mart,
        "revenue_rank",
        k,
        ["store_name", "store_city", "store_country", "total_revenue", "avg_check"],
    )


def top_suppliers(supplier_mart: DataFrame, k: int = 5) -> DataFrame:
    return top_by_rank(
        supplier_mart,
        "revenue_rank",
        k,
        ["supplier_name", "supplier_country", "main_category", "total_revenue",
         "avg_product_price", "product_count"],
    )


def _revenue_sum(col: str) -> Column:
    return as_double(exact_sum(F.col(col)))


def revenue_by_category(product_mart: DataFrame) -> DataFrame:
    return (
        product_mart.groupBy("product_category")
        .agg(
            _revenue_sum("total_revenue").alias("category_revenue"),
            F.sum("total_quantity_sold").cast("bigint").alias("category_qty"),
        )
        .orderBy(desc("category_revenue"), asc("product_category"))
    )


def customers_by_country(customer_mart: DataFrame, k: int = 15) -> DataFrame:
    return (
        customer_mart.groupBy("customer_country")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customer_count"),
            exact_sum(F.col("total_purchases")).alias("revenue"),
        )
        .orderBy(desc("revenue"), asc("customer_country"))
        .limit(k)
        .select("customer_country", "customer_count", as_double(F.col("revenue")).alias("country_revenue"))
    )


def monthly_trend(time_mart: DataFrame) -> DataFrame:
    return time_mart.orderBy("year", "month")


def annual_revenue(time_mart: DataFrame) -> DataFrame:
    return (
        time_mart.groupBy("year")
        .agg(
            _revenue_sum("monthly_revenue").alias("annual_revenue"),
            F.sum("order_count").cast("bigint").alias("annual_orders"),
        )
        .orderBy("year")
    )


def stores_by_country(store_mart: DataFrame) -> DataFrame:
    return (
        store_mart.groupBy("store_country")
        .agg(
            _revenue_sum("total_revenue").alias("country_revenue"),
            F.count(F.lit(1)).cast("bigint").alias("store_count"),
        )
        .orderBy(desc("country_revenue"), asc("store_country"))
    )


def suppliers_by_country(supplier_mart: DataFrame) -> DataFrame:
    return (
        supplier_mart.groupBy("supplier_country")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("supplier_count"),
            _revenue_sum("total_revenue").alias("country_revenue"),
        )
        .orderBy(desc("country_revenue"), asc("supplier_country"))
    )


_RATING_TIES = ("product_name", "product_category", "product_brand", "product_reviews")


def best_rated_products(quality_mart: DataFrame, k: int = 10) -> DataFrame:
    return (
        quality_mart.orderBy(desc("product_rating"), *[asc(c) for c in _RATING_TIES])
        .limit(k)
        .select("product_name", "product_category", "product_brand", "product_rating",
                "total_sales_volume", "total_revenue")
    )


def worst_rated_products(quality_mart: DataFrame, k: int = 10) -> DataFrame:
    return (
        quality_mart.orderBy(asc("product_rating"), *[asc(c) for c in _RATING_TIES])
        .limit(k)
        .select("product_name", "product_category", "product_brand", "product_rating",
                "total_sales_volume")
    )


def sales_by_rating_band(
    quality_mart: DataFrame,
    bands: Sequence[tuple[float, str]] = RATING_BANDS,
    fallback: str = RATING_FALLBACK,
) -> DataFrame:
    return (
        quality_mart.select(
            band(F.col("product_rating"), bands, fallback).alias("rating_group"),
            "total_revenue",
            "total_sales_volume",
        )
        .groupBy("rating_group")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("product_count"),
            _revenue_sum("total_revenue").alias("group_revenue"),
            F.avg("total_sales_volume").cast("double").alias("avg_sales_volume"),
        )
        .orderBy("rating_group")
    )


def band_values(
    dim_product: DataFrame,
    bands: Sequence[tuple[float, str]] = RATING_BANDS,
    fallback: str = RATING_FALLBACK,
) -> DataFrame:
    return dim_product.select(
        "product_key", "rating", band(F.col("rating"), bands, fallback).alias("rating_group")
    )


def customer_pet_preview(dim_customer: DataFrame, dim_pet: DataFrame, k: int = 10) -> DataFrame:
    """Any k customers with their pet's type and breed (a sample, not a ranking).

    Every stored customer has a pet, so k customers give k rows.
    """
    return (
        dim_customer.limit(k).join(dim_pet, "pet_key", "inner")
        .select("first_name", "last_name", "country", "pet_type", "pet_breed")
    )


def product_category_preview(
    dim_product: DataFrame, dim_category: DataFrame, k: int = 10
) -> DataFrame:
    """Any k products with their category pair (a sample, not a ranking).

    Every stored product has a category, so k products give k rows.
    """
    return (
        dim_product.limit(k).join(dim_category, "category_key", "inner")
        .select("name", "brand", "category_name", "pet_category")
    )


def labelled_count(df: DataFrame, label: str) -> DataFrame:
    """One row: the label and the table's row count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(label).alias("source"), "row_count"
    )
