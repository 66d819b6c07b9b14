"""Counts of missing values per column, to watch the conventions of raw sources drift."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _counts(name: str, kind: T.DataType):
    """(column_name, null_count, empty_count, zero_count) of one column, as an aggregate."""
    c = F.col(f"`{name}`")
    text = isinstance(kind, T.StringType)
    number = isinstance(kind, T.NumericType)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count_if(c.isNull()).alias("null_count"),
        (F.count_if(c == "") if text else F.lit(0).cast("long")).alias("empty_count"),
        (F.count_if(c == 0) if number else F.lit(0).cast("long")).alias("zero_count"),
    )


def source_profile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per source and column: row_count, null_count, empty_count and zero_count.

    A text counts as empty when it is exactly '', a number as zero when it equals 0.  Each source
    is read once; empty sources have rows of zeros.
    """
    profiles = [
        rows.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.array(*[_counts(f.name, f.dataType) for f in rows.schema.fields]).alias("counts"),
        ).select(F.lit(source).alias("source"), "row_count", F.explode("counts").alias("c"))
        for source, rows in sources.items()
    ]
    return reduce(DataFrame.unionByName, profiles).select(
        "source", "c.column_name", "row_count", "c.null_count", "c.empty_count", "c.zero_count"
    )
