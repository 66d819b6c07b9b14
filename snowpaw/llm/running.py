"""Running totals over all rows of a table without bringing them into one task.

Rows are dealt into range partitions, whose totals (one row each) give every partition its start;
windows then run inside partitions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.session import checkpoint_root

_PART = "__part"
_BEFORE = "__before"


def running_total(df: DataFrame, order: Sequence[str], **totals: Column) -> DataFrame:
    """Append, for each named value, its sum over all earlier rows in ascending ``order``.

    ``order`` should tell rows apart; rows that it cannot tell apart follow each other in an open
    order.  The rows are checkpointed once, as range bounds are sampled and could differ if a
    lost executor's work ran again.
    """
    checkpoint_root(df.sparkSession)
    names = list(totals)
    columns = df.columns
    staged = (
        df.select("*", *[F.coalesce(v.cast("long"), F.lit(0)).alias(f"__{n}") for n, v in totals.items()])
        .repartitionByRange(*order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint()
    )
    # One row for each partition.
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = staged.groupBy(_PART).agg(*[F.sum(f"__{n}").alias(f"__{n}") for n in names]).select(
        _PART, *[F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"{_BEFORE}_{n}") for n in names]
    )
    inside = Window.partitionBy(_PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.select("*", *[F.coalesce(F.sum(f"__{n}").over(inside), F.lit(0)).alias(n) for n in names])
        .join(F.broadcast(starts), _PART)
        .select(*columns, *[(F.col(n) + F.col(f"{_BEFORE}_{n}")).alias(n) for n in names])
    )
