"""The eight warehouse dimensions, declared as data and built by one builder.

A dimension is one row per natural key with a dense integer surrogate key.  Two kinds exist:

* *distinct* dimensions (pet, category): the distinct attribute tuples;
* *merged* dimensions (customer, seller, product, store, supplier): repeated records of one
  natural key collapse with each attribute's own maximum.  Customer and product then look up
  their second-level key (pet, category); members whose merged tuple is no row of that
  second-level dimension are dropped, and numbering happens after that drop.

The calendar dimension is keyed by the date itself (yyyymmdd) and has its own builder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.functions.dates import calendar_columns, parse_sale_date
from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, lookup_join
from snowpaw.operators.merge import ROW_COUNT, distinct_members, merge_by_max
from snowpaw.operators.numbering import asc, dense_number


@dataclass(frozen=True)
class Parent:
    """A second-level dimension: match ``columns`` (this dimension's merged attributes, same
    names in the parent) and take the parent's ``key``; the matched attributes are dropped."""

    table: str
    key: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class DimensionSpec:
    name: str
    key: str
    natural: dict[str, str]  # output name -> conformed column
    attributes: dict[str, str] = field(default_factory=dict)  # merged by MAX
    order: tuple[str, ...] = ()  # output names, the surrogate-key order
    output: tuple[str, ...] = ()  # output columns after the key
    parent: Parent | None = None

    @property
    def merged(self) -> bool:
        return bool(self.attributes)


PET = DimensionSpec(
    name="dim_pet",
    key="pet_key",
    natural={
        "pet_type": "customer_pet_type",
        "pet_name": "customer_pet_name",
        "pet_breed": "customer_pet_breed",
    },
    order=("pet_type", "pet_breed", "pet_name"),
    output=("pet_type", "pet_name", "pet_breed"),
)

CATEGORY = DimensionSpec(
    name="dim_category",
    key="category_key",
    natural={"category_name": "product_category", "pet_category": "pet_category"},
    order=("category_name", "pet_category"),
    output=("category_name", "pet_category"),
)

CUSTOMER = DimensionSpec(
    name="dim_customer",
    key="customer_key",
    natural={
        "first_name": "customer_first_name",
        "last_name": "customer_last_name",
        "email": "customer_email",
    },
    attributes={
        "age": "customer_age",
        "country": "customer_country",
        "postal_code": "customer_postal_code",
        "pet_type": "customer_pet_type",
        "pet_name": "customer_pet_name",
        "pet_breed": "customer_pet_breed",
    },
    order=("email", "first_name", "last_name"),
    output=("first_name", "last_name", "age", "email", "country", "postal_code", "pet_key"),
    parent=Parent("dim_pet", "pet_key", ("pet_type", "pet_name", "pet_breed")),
)

SELLER = DimensionSpec(
    name="dim_seller",
    key="seller_key",
    natural={
        "first_name": "seller_first_name",
        "last_name": "seller_last_name",
        "email": "seller_email",
    },
    attributes={"country": "seller_country", "postal_code": "seller_postal_code"},
    order=("email", "first_name", "last_name"),
    output=("first_name", "last_name", "email", "country", "postal_code"),
)

PRODUCT = DimensionSpec(
    name="dim_product",
    key="product_key",
    natural={"name": "product_name", "brand": "product_brand"},
    attributes={
        "category_name": "product_category",
        "pet_category": "pet_category",
        "price": "product_price",
        "weight": "product_weight",
        "color": "product_color",
        "size": "product_size",
        "material": "product_material",
        "description": "product_description",
        "rating": "product_rating",
        "reviews": "product_reviews",
        "release_date": "product_release_date",
        "expiry_date": "product_expiry_date",
    },
    order=("name", "brand"),
    output=(
        "name",
        "brand",
        "price",
        "weight",
        "color",
        "size",
        "material",
        "description",
        "rating",
        "reviews",
        "release_date",
        "expiry_date",
        "category_key",
    ),
    parent=Parent("dim_category", "category_key", ("category_name", "pet_category")),
)

STORE = DimensionSpec(
    name="dim_store",
    key="store_key",
    natural={"name": "store_name", "city": "store_city", "country": "store_country"},
    attributes={
        "location": "store_location",
        "state": "store_state",
        "phone": "store_phone",
        "email": "store_email",
    },
    order=("name", "city", "country"),
    output=("name", "location", "city", "state", "country", "phone", "email"),
)

SUPPLIER = DimensionSpec(
    name="dim_supplier",
    key="supplier_key",
    natural={"name": "supplier_name", "email": "supplier_email"},
    attributes={
        "contact": "supplier_contact",
        "phone": "supplier_phone",
        "address": "supplier_address",
        "city": "supplier_city",
        "country": "supplier_country",
    },
    order=("name", "email"),
    output=("name", "contact", "email", "phone", "address", "city", "country"),
)

# Dimensions keyed by a surrogate key, in build order (second-level ones first).
KEYED_DIMENSIONS: tuple[DimensionSpec, ...] = (PET, CATEGORY, CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)


def members(conformed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension's rows before numbering: distinct tuples or merged records."""
    if spec.merged:
        return merge_by_max(conformed, spec.natural, spec.attributes)
    return distinct_members(conformed, spec.natural)


def attach_parent(
    merged: DataFrame,
    spec: DimensionSpec,
    parent: DataFrame,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Swap the merged second-level tuple for the parent's key; unmatched members drop out."""
    assert spec.parent is not None
    lookup = parent.select(spec.parent.key, *spec.parent.columns)
    return lookup_join(merged, lookup, list(spec.parent.columns), policy, derived=True).drop(
        *spec.parent.columns
    )


def numbered_members(
    conformed: DataFrame,
    spec: DimensionSpec,
    parent: DataFrame | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """A keyed dimension's members with their keys; merged ones also with their ``row_count``."""
    rows = members(conformed, spec)
    if spec.parent is not None:
        if parent is None:
            raise ValueError(f"{spec.name} needs its parent {spec.parent.table}")
        rows = attach_parent(rows, spec, parent, policy)
    return dense_number(rows, [asc(c) for c in spec.order], spec.key)


def natural_counts(numbered: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Sale rows of each natural key, under the names that the key has in conformed rows."""
    return numbered.select(*[F.col(out).alias(src) for out, src in spec.natural.items()], ROW_COUNT)


def build_dimension(
    conformed: DataFrame,
    spec: DimensionSpec,
    parent: DataFrame | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build one keyed dimension from conformed sale rows."""
    return numbered_members(conformed, spec, parent, policy).select(spec.key, *spec.output)


def build_dim_date(conformed: DataFrame) -> DataFrame:
    """One row per distinct parsed sale day, keyed yyyymmdd, plus an all-NULL row for NULL text.

    Distinct texts are reduced first (a few thousand at most), so parsing and validation run
    on that small set; an unparseable text fails the job.
    """
    texts = conformed.select("sale_date").distinct()
    days = texts.select(parse_sale_date(F.col("sale_date")).alias("d")).distinct()
    return days.select(*calendar_columns(F.col("d")))
