"""Dense row numbering (1..N) without funnelling rows through one task.

A window ``row_number()`` with no partitioning sends every row to a single task, which does not
survive a fact-sized or even a customer-sized input.  Instead:

1. sort globally (``orderBy`` plans a range-partitioned shuffle plus a per-partition sort), or
   keep the input's own partitions when the order is left open;
2. ``checkpoint()`` the result to the shared checkpoint folder, which fixes which rows land in
   which partition even if an executor is lost and work is recomputed (range bounds are
   sampled, and a shuffle's row order may change on recomputation);
3. count rows per partition (one tiny row per partition after map-side aggregation), turn the
   counts into running offsets, and broadcast that table, whose size is bounded by the number
   of partitions;
4. each row's number is its partition's offset plus its position inside the partition, taken
   from ``monotonically_increasing_id`` (partition index in the upper bits, position below).

Every input is numbered this way, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.session import checkpoint_root

_PID = "__snowpaw_pid"
_POS = "__snowpaw_pos"
_OFFSET = "__snowpaw_offset"
_COUNT = "__snowpaw_count"
_POSITION_BITS = 33


def _number_partitions(staged: DataFrame, name: str, dtype: str) -> DataFrame:
    cols = staged.columns
    pid = F.spark_partition_id()
    tagged = staged.select(
        *cols,
        pid.alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POSITION_BITS)).alias(
            _POS
        ),
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per partition: the running total of earlier partitions' rows.
    offsets = counts.select(
        _PID,
        (F.sum(_COUNT).over(Window.orderBy(_PID)) - F.col(_COUNT)).alias(_OFFSET),
    )
    return tagged.join(F.broadcast(offsets), _PID, "inner").select(
        *cols, (F.col(_OFFSET) + F.col(_POS) + F.lit(1)).cast(dtype).alias(name)
    )


def dense_number(df: DataFrame, order: Sequence[Column], name: str, dtype: str = "int") -> DataFrame:
    """Append ``name`` numbering the rows 1..N in the given total order.

    The order must be total (no ties) for the numbers to be reproducible; callers pass every
    grouping column as a tie-breaker.
    """
    checkpoint_root(df.sparkSession)
    return _number_partitions(df.orderBy(*order).checkpoint(eager=True), name, dtype)


def row_ids(df: DataFrame, name: str, dtype: str = "long") -> DataFrame:
    """Append ``name`` numbering the rows 1..N in an open order; repeated rows get distinct ids.

    The rows are stored first: counting and numbering then see the same partitions, even where
    running ``df`` again would deal its rows differently.
    """
    checkpoint_root(df.sparkSession)
    return _number_partitions(df.checkpoint(eager=True), name, dtype)


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()
