"""Queries straight over conformed sale rows, before any dimension drops rows.

These expose the warehouse's building blocks on their own: grouping with exact sums, ratio and
distinct aggregates, global ranks, a year-to-date running total, the second-level key lookup,
and the fact's key and date lookups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.functions.dates import parse_sale_date
from snowpaw.functions.money import as_double, exact_sum, ratio
from snowpaw.functions.text import full_name
from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from snowpaw.operators.merge import merge_by_max
from snowpaw.operators.numbering import asc, dense_number, desc
from snowpaw.plans.dimensions import CUSTOMER, STORE, attach_parent

PRODUCT_MERGE_OUTPUT = (
    "product_name",
    "product_brand",
    "product_category",
    "pet_category",
    "product_price",
    "product_weight",
    "product_color",
    "product_size",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
)


def group_sum_count(rows: DataFrame, key: str = "store_country") -> DataFrame:
    """Revenue, units and row count per group."""
    return rows.groupBy(key).agg(
        as_double(exact_sum(F.col("sale_total_price"))).alias("revenue"),
        F.sum("sale_quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )


def group_average_check(rows: DataFrame, key: str = "seller_country") -> DataFrame:
    """Revenue over all rows of the group, NULL-price rows included in the divisor."""
    agg = rows.groupBy(key).agg(
        exact_sum(F.col("sale_total_price")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )
    return agg.select(
        key,
        as_double(F.col("revenue")).alias("revenue"),
        "row_count",
        ratio(F.col("revenue"), F.col("row_count")).alias("avg_check"),
    )


def group_avg(rows: DataFrame, key: str = "pet_category", value: str = "product_price") -> DataFrame:
    """Mean of the non-NULL values per group, with the number of values averaged."""
    agg = rows.groupBy(key).agg(
        exact_sum(F.col(value)).alias("total"),
        F.count(F.col(value)).cast("bigint").alias("priced_rows"),
    )
    return agg.select(key, ratio(F.col("total"), F.col("priced_rows")).alias("avg_price"), "priced_rows")


def group_count_distinct(rows: DataFrame, key: str = "supplier_country") -> DataFrame:
    """Distinct (product_name, product_brand) pairs, rows and revenue per group."""
    return rows.groupBy(key).agg(
        F.count_distinct(F.struct("product_name", "product_brand")).cast("bigint").alias("product_count"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        as_double(exact_sum(F.col("sale_total_price"))).alias("revenue"),
    )


def rank_by_measure(
    rows: DataFrame, key: str = "store_country"
) -> DataFrame:
    """Groups ranked 1..N by exact revenue, descending, ties by the key."""
    agg = rows.groupBy(key).agg(exact_sum(F.col("sale_total_price")).alias("revenue"))
    ranked = dense_number(agg, [desc("revenue"), asc(key)], "revenue_rank")
    return ranked.select(key, as_double(F.col("revenue")).alias("revenue"), "revenue_rank")


def rank_by_two_measures(rows: DataFrame) -> DataFrame:
    """Products ranked by highest rating, then revenue (both descending), then name, brand."""
    agg = rows.groupBy("product_name", "product_brand").agg(
        F.max("product_rating").alias("rating"),
        exact_sum(F.col("sale_total_price")).alias("revenue"),
    )
    ranked = dense_number(
        agg,
        [desc("rating"), desc("revenue"), asc("product_name"), asc("product_brand")],
        "quality_rank",
    )
    return ranked.select(
        "product_name", "product_brand", "rating", as_double(F.col("revenue")).alias("revenue"),
        "quality_rank",
    )


def running_total(rows: DataFrame) -> DataFrame:
    """Monthly revenue of dated rows with a running total restarting each year.

    Rows shrink to one per distinct sale_date text before parsing, then to one per month, so
    the window sees twelve rows per year.
    """
    per_text = rows.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        exact_sum(F.col("sale_total_price")).alias("revenue")
    )
    day = parse_sale_date(F.col("sale_date"))
    monthly = per_text.groupBy(
        F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month")
    ).agg(F.sum("revenue").alias("revenue"))
    ytd = Window.partitionBy("year").orderBy("month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "year",
        "month",
        as_double(F.col("revenue")).alias("revenue"),
        as_double(F.sum("revenue").over(ytd)).alias("revenue_ytd"),
    )


def parse_sale_dates(rows: DataFrame) -> DataFrame:
    """Each distinct sale_date text with the date it names; bad text fails the query."""
    texts = rows.select("sale_date").distinct()
    return texts.select("sale_date", parse_sale_date(F.col("sale_date")).alias("full_date"))


def surrogate_keys(rows: DataFrame) -> DataFrame:
    """Dense numbers for every distinct customer natural key, NULL parts included."""
    keys = rows.select(
        F.col("customer_first_name").alias("first_name"),
        F.col("customer_last_name").alias("last_name"),
        F.col("customer_email").alias("email"),
    ).distinct()
    numbered = dense_number(
        keys,
        [asc("email"), asc("first_name"), asc("last_name")],
        "customer_number",
        "bigint",
    )
    return numbered.select("customer_number", "first_name", "last_name", "email")


def merged_products(rows: DataFrame) -> DataFrame:
    """One row per (product_name, product_brand), each attribute its own maximum."""
    attrs = {c: c for c in PRODUCT_MERGE_OUTPUT[2:]}
    merged = merge_by_max(rows, {"product_name": "product_name", "product_brand": "product_brand"}, attrs)
    return merged.select(*PRODUCT_MERGE_OUTPUT)


def join_subdimension(
    rows: DataFrame, dim_pet: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Merged customers with the key of their merged pet; customers with no such pet drop."""
    merged = merge_by_max(rows, CUSTOMER.natural, {
        k: v for k, v in CUSTOMER.attributes.items() if k.startswith("pet_")
    })
    return attach_parent(merged, CUSTOMER, dim_pet, policy).select(
        "first_name", "last_name", "email", "pet_key"
    )


def project_store(rows: DataFrame) -> DataFrame:
    """Each sale row projected onto the store entity's columns under the dimension's names."""
    order = ("name", "location", "city", "state", "country", "phone", "email")
    mapping = {**STORE.natural, **STORE.attributes}
    return rows.select(*[F.col(mapping[o]).alias(o) for o in order])


def join_star(fact: DataFrame, dim_store: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    store = dim_store.select("store_key", "name", "city", "state", "country")
    return lookup_join(fact, store, ["store_key"], policy).select(
        "store_key", "name", "city", "state", "country", "quantity", "total_price"
    )


def join_snowflake(
    fact: DataFrame,
    dim_product: DataFrame,
    dim_category: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    product = dim_product.select("product_key", "name", "brand", "category_key")
    category = dim_category.select("category_key", "category_name", "pet_category")
    wide = lookup_join(lookup_join(fact, product, ["product_key"], policy), category,
                       ["category_key"], policy)
    return wide.select(
        "product_key", "name", "brand", "category_name", "pet_category", "quantity", "total_price"
    )


def full_names(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select(
        "customer_key", full_name(F.col("first_name"), F.col("last_name")).alias("full_name")
    )


def mart_reconciliation(
    fact: DataFrame, marts: Mapping[str, DataFrame], revenue_columns: Mapping[str, str]
) -> DataFrame:
    """Each mart's summed revenue beside the fact's; the two must be equal.

    One row per mart plus one for the fact are stacked; the fact's total reaches every mart row
    through a window over those few rows.
    """
    parts = [
        marts[name].agg(exact_sum(F.col(col)).alias("revenue")).select(
            F.lit(name).alias("mart"), "revenue", F.lit(False).alias("is_fact")
        )
        for name, col in sorted(revenue_columns.items())
    ]
    stacked = fact.agg(exact_sum(F.col("total_price")).alias("revenue")).select(
        F.lit("fact_sales").alias("mart"), "revenue", F.lit(True).alias("is_fact")
    )
    for p in parts:
        stacked = stacked.unionByName(p)
    fact_total = F.max(F.when(F.col("is_fact"), F.col("revenue"))).over(Window.partitionBy())
    return (
        stacked.select("mart", "revenue", "is_fact", fact_total.alias("fact_revenue"))
        .where(~F.col("is_fact"))
        .select(
            "mart",
            as_double(F.col("revenue")).alias("mart_revenue"),
            as_double(F.col("fact_revenue")).alias("fact_revenue"),
        )
        .orderBy("mart")
    )
