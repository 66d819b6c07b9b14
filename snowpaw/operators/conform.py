"""Conforming the two raw feeds to one typed layout.

The nullable feed (a) gets its defaults applied once: NULL text becomes '' except in the
customer and seller natural-key parts and the sale date, and NULL review counts become 0.  Its
decimals become doubles.  The defaulted feed (b) already has that shape.  Both are then stacked
by column name.  Every function here is a pure projection, so Catalyst prunes unused columns
down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.functions.dates import parse_sale_date
from snowpaw.schema import (
    CONFORMED_NAMES,
    DECIMAL_NAMES,
    KEEP_NULL_TEXT,
    RAW_NAMES,
    TEXT_NAMES,
)

ZERO_FILLED_INTEGERS = ("product_reviews",)


def fill_defaults(feed_a: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The nullable feed with its defaults applied; all 50 columns keep their types.

    ``extra`` columns follow as they are.
    """
    cols = []
    for name in RAW_NAMES:
        c = F.col(name)
        if name in TEXT_NAMES and name not in KEEP_NULL_TEXT:
            c = F.coalesce(c, F.lit(""))
        elif name in ZERO_FILLED_INTEGERS:
            c = F.coalesce(c, F.lit(0))
        cols.append(c.alias(name))
    return feed_a.select(*cols, *extra)


def cast_types(feed_a: DataFrame) -> DataFrame:
    """id, the four decimals as doubles, and sale_date parsed to a date (bad text fails)."""
    return feed_a.select(
        "id",
        *[F.col(n).cast("double").alias(n) for n in DECIMAL_NAMES],
        parse_sale_date(F.col("sale_date")).alias("sale_date"),
    )


def conform_nullable(feed_a: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Feed a as conformed rows: defaults applied, decimals as double, 45 columns and ``extra`` ones."""
    filled = fill_defaults(feed_a, extra)
    return filled.select(
        *[
            F.col(n).cast("double").alias(n) if n in DECIMAL_NAMES else F.col(n)
            for n in CONFORMED_NAMES
        ],
        *extra,
    )


def conform_defaulted(feed_b: DataFrame) -> DataFrame:
    """Feed b as conformed rows: taken as it is, 45 columns."""
    return feed_b.select(
        *[
            F.col(n).cast("double").alias(n) if n in DECIMAL_NAMES else F.col(n)
            for n in CONFORMED_NAMES
        ]
    )


def union_sources(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Conformed rows of both feeds stacked, repeats kept (UNION ALL)."""
    return conform_nullable(feed_a).unionByName(conform_defaulted(feed_b))


def union_distinct(conformed: DataFrame) -> DataFrame:
    """Conformed rows with repeated rows removed; NULL equals NULL for this purpose."""
    return conformed.distinct()


def project_entity(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select an entity's columns under new names, values unchanged."""
    return rows.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
