"""Row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (plain equality: NULL matches nothing).

    On a Parquet scan the comparison is pushed down to the reader.
    """
    return df.where(F.col(column) == F.lit(value))
