"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First name, one space and last name, untrimmed; NULL when either part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL, since ``concat_ws`` would skip it.
    """
    return F.concat(first, F.lit(" "), last)
