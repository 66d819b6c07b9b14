"""Banding a numeric column into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default rating bands, highest first: (lower bound, label); values equal to a bound go to
# that band.  Anything below the last bound, NULL included, gets RATING_FALLBACK.
RATING_BANDS: tuple[tuple[float, str], ...] = (
    (4.0, "Высокий (4-5)"),
    (3.0, "Средний (3-4)"),
    (2.0, "Низкий (2-3)"),
)
RATING_FALLBACK = "Очень низкий (<2)"


def band(
    value: Column,
    bands: Sequence[tuple[float, str]] = RATING_BANDS,
    fallback: str = RATING_FALLBACK,
) -> Column:
    """Label of the first band (in the given descending order) whose bound ``value`` reaches."""
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))
