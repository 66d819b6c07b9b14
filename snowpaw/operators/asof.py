"""As-of joins: what held at the time of each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str, values: Sequence[str],
) -> DataFrame:
    """``events`` with the ``values`` of their key's latest version that began by then, NULL if none had.

    Events and versions are sorted together once for each key, so nothing is compared by range.  One
    task sees all events of a key: sum them up by key and time first where a key can have very many.
    A key has one version at most that begins at a time; ``values`` must not be columns of ``events``.
    """
    event, version = F.struct(*events.columns), F.struct(*values)
    both = events.select(*keys, F.col(at).alias("__at"), event.alias("__event")).unionByName(
        versions.select(*keys, F.col(since).alias("__at"), version.alias("__version")), allowMissingColumns=True)
    # At the same time, the version comes first.
    order = Window.partitionBy(*keys).orderBy("__at", F.col("__event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("__version", F.last("__version", ignorenulls=True).over(order)).where("__event is not null").select(
        "__event.*", *[f"__version.{v}" for v in values])
