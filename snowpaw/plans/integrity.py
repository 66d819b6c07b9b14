"""Integrity of the stored snowflake: dense unique surrogate keys and resolving foreign keys.

One row per keyed dimension: its row count, distinct keys, smallest and largest key, whether the
keys are exactly 1..N, and how many fact rows (for the fact's foreign keys) or dimension rows (for
the second-level keys of customer and product) point at no row of it.

Foreign keys are checked from the referencing table pre-aggregated by key (one row per distinct
key with its row count, combined on the map side), so a key carried by a third of all fact rows
costs one row in the anti-join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (dimension, key, referencing table) for every foreign key of the snowflake.
REFERENCES = (
    ("dim_category", "category_key", "dim_product"),
    ("dim_customer", "customer_key", "fact_sales"),
    ("dim_date", "date_key", "fact_sales"),
    ("dim_pet", "pet_key", "dim_customer"),
    ("dim_product", "product_key", "fact_sales"),
    ("dim_seller", "seller_key", "fact_sales"),
    ("dim_store", "store_key", "fact_sales"),
    ("dim_supplier", "supplier_key", "fact_sales"),
)


def _orphans(referencing: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    used = referencing.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    missing = used.join(dim.select(key), key, "left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"))


def _null(dtype: str):
    return F.lit(None).cast(dtype)


def dimension_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key statistics and orphan counts per dimension, merged by table name (no joins)."""
    parts = []
    for dim_name, key, ref_name in REFERENCES:
        dim = tables[dim_name]
        parts.append(
            dim.agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.count_distinct(F.col(key)).cast("bigint").alias("distinct_keys"),
                F.min(key).cast("int").alias("min_key"),
                F.max(key).cast("int").alias("max_key"),
            ).select(F.lit(dim_name).alias("table_name"), "row_count", "distinct_keys",
                     "min_key", "max_key", _null("bigint").alias("orphan_rows"))
        )
        parts.append(
            _orphans(tables[ref_name], dim, key).select(
                F.lit(dim_name).alias("table_name"), _null("bigint").alias("row_count"),
                _null("bigint").alias("distinct_keys"), _null("int").alias("min_key"),
                _null("int").alias("max_key"), "orphan_rows",
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    merged = stacked.groupBy("table_name").agg(
        *[F.max(c).alias(c) for c in ("row_count", "distinct_keys", "min_key", "max_key", "orphan_rows")]
    )
    keys = {d: (k, r) for d, k, r in REFERENCES}
    key_col = F.create_map(*[x for d, (k, _) in keys.items() for x in (F.lit(d), F.lit(k))])
    ref_col = F.create_map(*[x for d, (_, r) in keys.items() for x in (F.lit(d), F.lit(r))])
    out = merged.select(
        "table_name",
        key_col[F.col("table_name")].alias("key"),
        "row_count",
        "distinct_keys",
        "min_key",
        "max_key",
        ref_col[F.col("table_name")].alias("referenced_by"),
        "orphan_rows",
    )
    # dim_date is keyed by the date itself (yyyymmdd), so density applies to the others only.
    dense = (F.col("table_name") == "dim_date") | (
        (F.col("row_count") == F.col("distinct_keys"))
        & ((F.col("row_count") == 0) | ((F.col("min_key") == 1) & (F.col("max_key") == F.col("row_count"))))
    )
    return out.withColumn("keys_dense", dense).orderBy("table_name")
