"""The sales fact and the accounting of the sale rows it drops.

Every conformed sale row whose five natural keys and parsed sale date all resolve becomes one
fact row; repeats are kept.  Lookups go to the stored dimensions with plain equality, so a NULL
key part matches nothing while '' matches ''.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.functions.dates import sale_date_texts
from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy, fingerprint, fits_broadcast, key_counts, lookup_join
from snowpaw.operators.merge import ROW_COUNT
from snowpaw.operators.numbering import row_ids
from snowpaw.plans.dimensions import CUSTOMER, PRODUCT, SELLER, STORE, SUPPLIER, DimensionSpec

# Fact lookups in the order used to name the first failing match.
LOOKUPS: tuple[tuple[str, DimensionSpec], ...] = (
    ("customer", CUSTOMER),
    ("seller", SELLER),
    ("product", PRODUCT),
    ("store", STORE),
    ("supplier", SUPPLIER),
)

FACT_COLUMNS = (
    "sale_key",
    "customer_key",
    "seller_key",
    "product_key",
    "store_key",
    "supplier_key",
    "date_key",
    "quantity",
    "total_price",
)


def _natural_lookup(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The dimension as (conformed natural-key columns..., surrogate key)."""
    return dim.select(*[F.col(out).alias(src) for out, src in spec.natural.items()], spec.key)


def date_lookup(dim_date: DataFrame) -> DataFrame:
    """Each way to write a calendar day as a sale date, with the day's key.

    Joining sale rows on the text gives the same rows as joining on the parsed date, without
    parsing any.  A day has four spellings at most.
    """
    return dim_date.select(F.explode(sale_date_texts(F.col("full_date"))).alias("sale_date"), "date_key")


def join_key_lookup(
    conformed: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
    how: str = "inner",
    keep: tuple[str, ...] = ("sale_date", "sale_quantity", "sale_total_price"),
    counts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Resolve each sale row's five natural keys to surrogate keys (no date match).

    ``counts`` may give, by dimension, the sale rows of each natural key.  Where a dimension is too
    large to broadcast, this saves counting the sale rows to find its hot keys.

    Sale rows are shuffled once for each dimension that is too large, so they are made narrow first:
    the other dimensions are looked up before, and fingerprints stand for the remaining keys' texts.
    """
    natural_cols = [c for _, spec in LOOKUPS for c in spec.natural.values()]
    rows = conformed.select(*natural_cols, *keep)
    large = []
    for _, spec in LOOKUPS:
        keys, lookup = list(spec.natural.values()), _natural_lookup(dims[spec.name], spec)
        if fits_broadcast(lookup, policy):
            rows = lookup_join(rows, lookup, keys, policy, how=how, fits=True).drop(*keys)
        else:
            mark = fingerprint(keys).alias(f"__{keys[0]}")
            small = lookup.select(mark, spec.key)
            large.append((not fits_broadcast(small, policy), spec, keys, mark, small))
    texts = {k for _, _, keys, _, _ in large for k in keys}
    rows = rows.select(*[c for c in rows.columns if c not in texts], *[mark for _, _, _, mark, _ in large])
    for shuffled, spec, keys, mark, small in sorted(large, key=lambda found: found[0]):
        # Counted on the sale rows before the chain, not on the joins so far.
        known = (counts or {}).get(spec.name, key_counts(conformed, keys)).select(mark, ROW_COUNT)
        name = f"__{keys[0]}"
        rows = lookup_join(rows, small, [name], policy, how=how, counts=known, fits=not shuffled).drop(name)
    return rows.select(*[spec.key for _, spec in LOOKUPS], *keep)


def join_parsed_date(
    conformed: DataFrame, dim_date: DataFrame, policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Attach date_key by the parsed sale date; rows with a NULL sale_date drop out."""
    return lookup_join(conformed, date_lookup(dim_date), ["sale_date"], policy)


def unnumbered_fact(
    conformed: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
    counts: Mapping[str, DataFrame] | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Fact rows with all keys and measures but no sale_key, and with ``extra`` columns of the rows.

    Sale rows get their day first if the calendar can be broadcast: its key is narrower than the date's
    text, which they would carry through the shuffles of the other lookups.
    """
    keep = ("sale_quantity", "sale_total_price", *extra)
    dates = date_lookup(dims["dim_date"])
    if fits_broadcast(dates, policy):
        dated = lookup_join(conformed, dates, ["sale_date"], policy, fits=True)
        found = join_key_lookup(dated, dims, policy, keep=("date_key", *keep), counts=counts)
    else:
        keyed = join_key_lookup(conformed, dims, policy, keep=("sale_date", *keep), counts=counts)
        found = lookup_join(keyed, dates, ["sale_date"], policy, derived=True, fits=False)
    return found.select(
        *[spec.key for _, spec in LOOKUPS],
        "date_key",
        F.col("sale_quantity").alias("quantity"),
        F.col("sale_total_price").alias("total_price"),
        *extra,
    )


def build_fact_sales(
    conformed: DataFrame,
    dims: Mapping[str, DataFrame],
    policy: JoinPolicy = DEFAULT_POLICY,
    key_type: str = "int",
    counts: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The sales fact with a dense sale_key 1..N in an open order.

    The joined rows are stored once and numbered from there.  A fact of more than 2,147,483,647
    rows needs ``key_type="bigint"``.
    """
    fact = unnumbered_fact(conformed, dims, policy, counts)
    return row_ids(fact, "sale_key", key_type).select(*FACT_COLUMNS)


def fact_row_losses(
    conformed: DataFrame, dims: Mapping[str, DataFrame], policy: JoinPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count lost sale rows by the first lookup they fail: customer, seller, product, store,
    supplier, then date."""
    resolved = join_key_lookup(conformed, dims, policy, how="left", keep=("sale_date",))
    dated = lookup_join(
        resolved, date_lookup(dims["dim_date"]), ["sale_date"], policy, how="left", derived=True
    )
    reason = None
    for label, spec in LOOKUPS:
        cond = F.col(spec.key).isNull()
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    reason = reason.when(F.col("date_key").isNull(), F.lit("date"))
    return (
        dated.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
