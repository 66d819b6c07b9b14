"""Collapsing repeated entity records to one row per natural key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_COUNT = "row_count"


def distinct_members(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Distinct tuples of the given source columns, renamed (output name -> source column)."""
    return rows.select(*[F.col(src).alias(dst) for dst, src in columns.items()]).distinct()


def _unsigned_zero(name: str, kind: T.DataType) -> Column:
    """The column with -0.0 as 0.0: the two are equal, so the larger would depend on the rows' order."""
    return F.col(name) + F.lit(0.0) if isinstance(kind, T.DoubleType) else F.col(name)


def merge_by_max(
    rows: DataFrame, keys: Mapping[str, str], attributes: Mapping[str, str]
) -> DataFrame:
    """One row per natural key: each attribute's own maximum, and ``row_count``, the key's rows.

    ``keys`` and ``attributes`` map output names to source columns.  NULL key parts group
    together like a value.  Numbers ignore NULL; strings compare by code point (binary
    collation), so a merged row may match no input row.

    Records of equal key and texts are reduced first, by a hash aggregate: it counts them and keeps
    the largest of their numbers, which it cannot do for texts.  Numbers such as prices and ratings
    change from sale to sale, texts seldom do, so few records are left to shuffle.  They spread a
    key over all tasks.  Each task then takes its own maxima per key, and only those meet by key, so
    a key with a third of all rows reaches its last task as one row for each earlier task.
    """
    names = {f"__{dst}": src for dst, src in attributes.items()}
    kinds = {c: rows.select(src).schema[0].dataType for c, src in names.items()}
    numbers = [c for c, kind in kinds.items() if isinstance(kind, T.NumericType)]
    records = rows.groupBy(
        *[F.col(src).alias(dst) for dst, src in keys.items()],
        *[F.col(src).alias(c) for c, src in names.items() if c not in numbers],
    ).agg(F.count(F.lit(1)).alias(ROW_COUNT), *[F.max(_unsigned_zero(names[c], kinds[c])).alias(c) for c in numbers])
    merged = records.groupBy(*keys).agg(
        *[F.max(f"__{dst}").alias(dst) for dst in attributes], F.sum(ROW_COUNT).alias(ROW_COUNT)
    )
    # Always true.  It keeps the counts in the plan when a caller drops them: without them the
    # optimizer would fold both steps into one, which sorts every row.
    return merged.where(F.col(ROW_COUNT) > 0)
