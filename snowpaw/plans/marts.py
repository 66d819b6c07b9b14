"""The six report marts over the stored snowflake.

The fact is first summed up by surrogate key (map-side partial aggregation, so hot products or
customers cost one partial row per task).  Each mart then joins these much smaller sums to its
dimensions, regroups by the reported attributes, and numbers the rows.  Sums can also be stored and
kept current, so that a mart needs no fact at all.  Money is summed exactly (see
:mod:`snowpaw.functions.money`) and ranked on the exact sum.

An aggregate by key holds each key once, so its join to that key's dimension is a plain one.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.functions.money import as_double, exact, exact_sum, ratio
from snowpaw.functions.text import full_name
from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from snowpaw.operators.numbering import asc, dense_number, desc

MART_NAMES = (
    "report_product_quality",
    "report_sales_by_customer",
    "report_sales_by_product",
    "report_sales_by_store",
    "report_sales_by_supplier",
    "report_sales_by_time",
)

# The revenue column of each mart, used to reconcile marts with the fact.
MART_REVENUE = {
    "report_product_quality": "total_revenue",
    "report_sales_by_customer": "total_purchases",
    "report_sales_by_product": "total_revenue",
    "report_sales_by_store": "total_revenue",
    "report_sales_by_supplier": "total_revenue",
    "report_sales_by_time": "monthly_revenue",
}


# The surrogate keys that each mart's sums are kept by.
MART_KEYS = {
    "report_product_quality": ("product_key",),
    "report_sales_by_customer": ("customer_key",),
    "report_sales_by_product": ("product_key",),
    "report_sales_by_store": ("store_key",),
    "report_sales_by_supplier": ("supplier_key", "product_key"),
    "report_sales_by_time": ("date_key",),
}


def sales_sums(fact: DataFrame, *keys: str) -> DataFrame:
    """Revenue (exact), units and row count per surrogate key."""
    return fact.groupBy(*keys).agg(
        exact_sum(F.col("total_price")).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("rows"),
    )


def _regroup(df: DataFrame, groups: list[str]) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
        F.sum("rows").alias("rows"),
    )


def _products(
    sums: DataFrame, dims: Mapping[str, DataFrame], policy: JoinPolicy
) -> DataFrame:
    product = dims["dim_product"].select(
        "product_key", "name", "brand", "rating", "reviews", "category_key"
    )
    category = dims["dim_category"].select("category_key", "category_name", "pet_category")
    joined = sums.join(product, "product_key")
    return lookup_join(joined, category, ["category_key"], policy, derived=True)


def report_sales_by_product(
    sums: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    groups = ["name", "category_name", "pet_category", "brand", "rating", "reviews"]
    agg = _regroup(_products(sums, dims, policy), groups)
    ranked = dense_number(
        agg,
        [desc("revenue"), asc("name"), asc("category_name"), asc("pet_category"), asc("brand"),
         asc("rating"), asc("reviews")],
        "revenue_rank",
    )
    return ranked.select(
        F.col("name").alias("product_name"),
        F.col("category_name").alias("product_category"),
        "pet_category",
        F.col("brand").alias("product_brand"),
        as_double(F.col("revenue")).alias("total_revenue"),
        F.col("units").cast("bigint").alias("total_quantity_sold"),
        F.col("rating").cast("double").alias("avg_rating"),
        F.col("reviews").cast("int").alias("total_reviews"),
        "revenue_rank",
    )


def report_product_quality(
    sums: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    groups = ["name", "category_name", "brand", "rating", "reviews"]
    agg = _regroup(_products(sums, dims, policy), groups)
    ranked = dense_number(
        agg,
        [desc("rating"), desc("revenue"), asc("name"), asc("category_name"), asc("brand"),
         asc("reviews")],
        "quality_rank",
    )
    return ranked.select(
        F.col("name").alias("product_name"),
        F.col("category_name").alias("product_category"),
        F.col("brand").alias("product_brand"),
        F.col("rating").cast("double").alias("product_rating"),
        F.col("reviews").cast("int").alias("product_reviews"),
        F.col("units").cast("bigint").alias("total_sales_volume"),
        as_double(F.col("revenue")).alias("total_revenue"),
        "quality_rank",
    )


def report_sales_by_customer(
    sums: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    customer = dims["dim_customer"].select(
        "customer_key", "first_name", "last_name", "email", "country", "pet_key"
    )
    pet = dims["dim_pet"].select("pet_key", "pet_type")
    joined = lookup_join(
        sums.join(customer, "customer_key"), pet, ["pet_key"], policy, derived=True
    )
    groups = ["first_name", "last_name", "email", "country", "pet_type"]
    agg = _regroup(joined, groups)
    ranked = dense_number(
        agg, [desc("revenue")] + [asc(c) for c in groups], "purchase_rank"
    )
    return ranked.select(
        full_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
        F.col("email").alias("customer_email"),
        F.col("country").alias("customer_country"),
        "pet_type",
        as_double(F.col("revenue")).alias("total_purchases"),
        F.col("rows").cast("bigint").alias("order_count"),
        ratio(F.col("revenue"), F.col("rows")).alias("avg_check"),
        "purchase_rank",
    )


def report_sales_by_time(
    sums: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Monthly revenue with a year-to-date running total.

    The sums have one row per day before the calendar join and one per month after it, so the
    running-total window sees a few rows per year.
    """
    calendar = dims["dim_date"].select("date_key", "year", "month", "quarter")
    monthly = _regroup(sums.join(calendar, "date_key"), ["year", "month", "quarter"])
    ytd = Window.partitionBy("year").orderBy("month").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "year",
        "month",
        "quarter",
        as_double(F.col("revenue")).alias("monthly_revenue"),
        F.col("rows").cast("bigint").alias("order_count"),
        ratio(F.col("revenue"), F.col("rows")).alias("avg_order_size"),
        as_double(F.sum("revenue").over(ytd)).alias("cumulative_revenue_ytd"),
    )


def report_sales_by_store(
    sums: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    store = dims["dim_store"].select("store_key", "name", "city", "state", "country")
    groups = ["name", "city", "state", "country"]
    agg = _regroup(sums.join(store, "store_key"), groups)
    ranked = dense_number(
        agg, [desc("revenue")] + [asc(c) for c in groups], "revenue_rank"
    )
    return ranked.select(
        F.col("name").alias("store_name"),
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        F.col("country").alias("store_country"),
        as_double(F.col("revenue")).alias("total_revenue"),
        F.col("rows").cast("bigint").alias("order_count"),
        ratio(F.col("revenue"), F.col("rows")).alias("avg_check"),
        "revenue_rank",
    )


def _reported_as(dim: DataFrame, key: str) -> DataFrame:
    """Each key of a dimension with the smallest key of all members that equal it in the other columns."""
    alike = Window.partitionBy(*[c for c in dim.columns if c != key])
    return dim.select(key, F.min(key).over(alike).alias(f"reported_{key}"))


def report_sales_by_supplier(
    sums: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Revenue, row-weighted mean product price and distinct products per supplier name,
    supplier country and category sold.

    Counting distinct products shuffles about as many sums as there are pairs of supplier and product.
    They carry the smallest key of the suppliers, and of the categories, that are reported as one; the
    texts are looked up for the reported rows only.
    """
    supplier = dims["dim_supplier"].select("supplier_key", "name", "country")
    product = dims["dim_product"].select("product_key", "price", "category_key")
    category = dims["dim_category"].select("category_key", "category_name")
    joined = lookup_join(sums, _reported_as(supplier, "supplier_key"), ["supplier_key"], policy, derived=True)
    joined = lookup_join(joined, product, ["product_key"], policy, derived=True)
    joined = lookup_join(joined, _reported_as(category, "category_key"), ["category_key"], policy, derived=True)
    priced_rows = F.when(F.col("price").isNotNull(), F.col("rows"))
    agg = joined.groupBy(
        F.col("reported_supplier_key").alias("supplier_key"), F.col("reported_category_key").alias("category_key")
    ).agg(
        F.sum("revenue").alias("revenue"),
        F.sum(exact(F.col("price")) * F.col("rows")).alias("price_total"),
        F.sum(priced_rows).alias("priced_rows"),
        F.count_distinct("product_key").alias("product_count"),
    )
    named = lookup_join(agg.join(supplier, "supplier_key"), category, ["category_key"], policy, derived=True)
    ranked = dense_number(
        named.drop("supplier_key", "category_key"),
        [desc("revenue"), asc("name"), asc("country"), asc("category_name")],
        "revenue_rank",
    )
    return ranked.select(
        F.col("name").alias("supplier_name"),
        F.col("country").alias("supplier_country"),
        F.col("category_name").alias("main_category"),
        as_double(F.col("revenue")).alias("total_revenue"),
        ratio(F.col("price_total"), F.col("priced_rows")).alias("avg_product_price"),
        F.col("product_count").cast("bigint").alias("product_count"),
        "revenue_rank",
    )


# The dimensions that each mart reads besides the fact.
MART_DIMENSIONS = {
    "report_product_quality": ("dim_product", "dim_category"),
    "report_sales_by_customer": ("dim_customer", "dim_pet"),
    "report_sales_by_product": ("dim_product", "dim_category"),
    "report_sales_by_store": ("dim_store",),
    "report_sales_by_supplier": ("dim_supplier", "dim_product", "dim_category"),
    "report_sales_by_time": ("dim_date",),
}

FROM_SUMS = {
    "report_product_quality": report_product_quality,
    "report_sales_by_customer": report_sales_by_customer,
    "report_sales_by_product": report_sales_by_product,
    "report_sales_by_store": report_sales_by_store,
    "report_sales_by_supplier": report_sales_by_supplier,
    "report_sales_by_time": report_sales_by_time,
}


def _from_fact(name: str):
    def build(fact: DataFrame, dims: Mapping[str, DataFrame], policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
        return FROM_SUMS[name](sales_sums(fact, *MART_KEYS[name]), dims, policy)

    return build


BUILDERS = {name: _from_fact(name) for name in FROM_SUMS}
