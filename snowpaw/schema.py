"""Declared schemas of the raw feeds and of the conformed sales rows.

Nothing is ever inferred: both feeds carry the same 50 columns in the same order, differing only
in the types of the four money-like columns and in how a missing value is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 raw columns in delivery order, with their type in the nullable feed (a).
# Feed b is identical except that the four decimal columns are doubles.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.IntegerType()),
    ("customer_first_name", T.StringType()),
    ("customer_last_name", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("customer_email", T.StringType()),
    ("customer_country", T.StringType()),
    ("customer_postal_code", T.StringType()),
    ("customer_pet_type", T.StringType()),
    ("customer_pet_name", T.StringType()),
    ("customer_pet_breed", T.StringType()),
    ("seller_first_name", T.StringType()),
    ("seller_last_name", T.StringType()),
    ("seller_email", T.StringType()),
    ("seller_country", T.StringType()),
    ("seller_postal_code", T.StringType()),
    ("product_name", T.StringType()),
    ("product_category", T.StringType()),
    ("product_price", T.DecimalType(10, 2)),
    ("product_quantity", T.IntegerType()),
    ("sale_date", T.StringType()),
    ("sale_customer_id", T.IntegerType()),
    ("sale_seller_id", T.IntegerType()),
    ("sale_product_id", T.IntegerType()),
    ("sale_quantity", T.IntegerType()),
    ("sale_total_price", T.DecimalType(10, 2)),
    ("store_name", T.StringType()),
    ("store_location", T.StringType()),
    ("store_city", T.StringType()),
    ("store_state", T.StringType()),
    ("store_country", T.StringType()),
    ("store_phone", T.StringType()),
    ("store_email", T.StringType()),
    ("pet_category", T.StringType()),
    ("product_weight", T.DecimalType(10, 2)),
    ("product_color", T.StringType()),
    ("product_size", T.StringType()),
    ("product_brand", T.StringType()),
    ("product_material", T.StringType()),
    ("product_description", T.StringType()),
    ("product_rating", T.DecimalType(3, 1)),
    ("product_reviews", T.IntegerType()),
    ("product_release_date", T.StringType()),
    ("product_expiry_date", T.StringType()),
    ("supplier_name", T.StringType()),
    ("supplier_contact", T.StringType()),
    ("supplier_email", T.StringType()),
    ("supplier_phone", T.StringType()),
    ("supplier_address", T.StringType()),
    ("supplier_city", T.StringType()),
    ("supplier_country", T.StringType()),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]

NULLABLE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

DEFAULTED_SCHEMA = T.StructType(
    [
        T.StructField(n, T.DoubleType() if isinstance(t, T.DecimalType) else t, True)
        for n, t in RAW_COLUMNS
    ]
)

# Raw columns no warehouse table reads.
UNUSED_COLUMNS = ("id", "product_quantity", "sale_customer_id", "sale_seller_id", "sale_product_id")

# The 45 columns of a conformed sale row, in raw order.
CONFORMED_NAMES: list[str] = [n for n in RAW_NAMES if n not in UNUSED_COLUMNS]

# Text columns of the nullable feed whose NULL is kept: natural-key parts and the sale date.
KEEP_NULL_TEXT = (
    "customer_first_name",
    "customer_last_name",
    "customer_email",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "sale_date",
)

TEXT_NAMES: list[str] = [n for n, t in RAW_COLUMNS if isinstance(t, T.StringType)]
DECIMAL_NAMES: list[str] = [n for n, t in RAW_COLUMNS if isinstance(t, T.DecimalType)]
INTEGER_NAMES: list[str] = [n for n, t in RAW_COLUMNS if isinstance(t, T.IntegerType)]

CONFORMED_SCHEMA = T.StructType(
    [f for f in DEFAULTED_SCHEMA.fields if f.name in set(CONFORMED_NAMES)]
)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, e.g. ``'id INT, name STRING'``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
