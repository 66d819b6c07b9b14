"""Exact money arithmetic.

Money arrives as double (or decimal that is conformed to double).  Summing doubles makes the
low bits depend on row order, which changes ranks between equal revenues, so sums run over a
decimal with a fixed scale and are turned back into double only at the end.  Casting a double
to decimal goes through its shortest decimal text, so ``12.345`` stays exactly ``12.345``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places kept in exact sums; the defaulted feed may carry three.
MONEY_SCALE = 6
MONEY_PRECISION = 38


def money_type(scale: int = MONEY_SCALE) -> str:
    return f"decimal({MONEY_PRECISION},{scale})"


def exact(col: Column, scale: int = MONEY_SCALE) -> Column:
    """A double money column as an exact decimal."""
    return col.cast(money_type(scale))


def exact_sum(col: Column, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of a double money column; NULLs skipped, NULL when all are NULL."""
    return F.sum(exact(col, scale))


def as_double(col: Column) -> Column:
    return col.cast("double")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double (NULL when the numerator is NULL)."""
    return numerator.cast("double") / denominator.cast("double")
