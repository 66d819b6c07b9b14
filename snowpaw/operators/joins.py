"""Equi-joins of a large table to a lookup table, safe against skew and unbounded broadcasts.

The sales rows are skewed: one product may hold a third of all rows, and a few customers,
sellers, stores and suppliers recur in a large share of them.  A plain shuffle join sends every
row of a hot key to one task.  Two strategies avoid that:

* **broadcast**, only when the lookup side has been *measured* (its row count and the exact
  bytes of its text columns, from one aggregate) and fits under the session's
  ``spark.sql.autoBroadcastJoinThreshold``;
* otherwise a **salted shuffle join**: each key that holds more than a fair share of a partition
  is spread over as many sub-keys as it holds fair shares, and replicated on the lookup side.

Rows that hold each key once need neither: they take a plain join.

All joins are equi-joins with plain ``=``: a NULL key part matches nothing, and Catalyst filters
such rows out of inner joins before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snowpaw.operators.merge import ROW_COUNT
from snowpaw.session import checkpoint_root

_SALT = "__snowpaw_salt"
_SALTS = "__snowpaw_salts"

# In-memory bytes per row and per value, on top of the measured text bytes.
_ROW_BYTES = 16
_VALUE_BYTES = 8


@dataclass(frozen=True)
class JoinPolicy:
    """Limits for choosing a join strategy.

    ``broadcast_bytes`` None means: use the session's ``spark.sql.autoBroadcastJoinThreshold``.
    ``hot_share``: a key holding more than this share of a partition's fair load is salted, into
    parts of that size.
    """

    broadcast_bytes: int | None = None
    broadcast_rows: int = 5_000_000
    hot_share: float = 1.0


DEFAULT_POLICY = JoinPolicy()


def _broadcast_limit(df: DataFrame, policy: JoinPolicy) -> int:
    if policy.broadcast_bytes is not None:
        return policy.broadcast_bytes
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of a DataFrame from one aggregate.

    Bytes are the exact UTF-8 length of every text value plus a fixed width for every value and
    row.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    text_bytes = [F.coalesce(F.sum(F.octet_length(F.col(c))), F.lit(0)) for c in text]
    rows, size = df.agg(F.count(F.lit(1)), sum(text_bytes, F.lit(0)).cast("long")).first()
    return rows, rows * (_ROW_BYTES + _VALUE_BYTES * len(df.columns)) + size


def fits_broadcast(small: DataFrame, policy: JoinPolicy = DEFAULT_POLICY) -> bool:
    """Measure the lookup side and say whether it may be broadcast.

    The count runs over the (usually stored) lookup table; it is the size check that makes a
    broadcast safe as the data grows.
    """
    limit = _broadcast_limit(small, policy)
    if limit <= 0:
        return False
    rows, size = measured_size(small)
    return rows <= policy.broadcast_rows and size <= limit


def fingerprint(keys: Sequence[str]) -> Column:
    """16 bytes of SHA-256 that stand for a key of several texts; NULL if any of them is NULL.

    Each text follows its length, so different keys never give the same input.
    """
    parts = [part for k in keys for part in (F.length(k).cast("string"), F.lit(":"), F.col(k))]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key, NULLs left out; combined on the map side, so a hot key costs little."""
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    return rows.where(known).groupBy(*keys).agg(F.count(F.lit(1)).alias(ROW_COUNT))


def hot_keys(counts: DataFrame, keys: Sequence[str], policy: JoinPolicy = DEFAULT_POLICY) -> DataFrame:
    """Keys holding more rows than a fair share of one shuffle partition, with their salts.

    ``counts`` has one row for each key, with its ``row_count``.  At most ``partitions /
    hot_share`` keys can pass the bar, so the list is small by construction; it is fetched and
    turned into a literal table, which keeps the plan of ``counts`` out of the join.
    """
    spark = counts.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    total = counts.agg(F.sum(ROW_COUNT)).first()[0] or 0
    bar = max(total * policy.hot_share / partitions, 1.0)
    hot = counts.where(F.col(ROW_COUNT) > F.lit(bar)).select(
        *keys, F.ceil(F.col(ROW_COUNT) / F.lit(bar)).cast("int").alias(_SALTS)
    )
    return spark.createDataFrame(hot.collect(), hot.schema)


def salted_join(
    large: DataFrame, small: DataFrame, keys: Sequence[str], hot: DataFrame, how: str = "inner"
) -> DataFrame:
    """Equi-join (inner or left) that spreads the hot keys of ``large`` over many tasks.

    Every salt value of a hot key has one replica of its lookup row, so each large row still
    meets its lookup row exactly once, whichever salt it draws.  Salting a key that is not hot
    any more, as an earlier join dropped its rows, costs only replicas.
    """
    keys = list(keys)
    salts = F.coalesce(F.col(_SALTS), F.lit(1))
    # The hot-key list is bounded by the shuffle partition count, so it is broadcast.
    drawn = F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), salts)
    big = large.join(F.broadcast(hot), keys, "left").withColumn(_SALT, drawn.cast("int")).drop(_SALTS)
    lookup = small.join(F.broadcast(hot), keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salts - 1))
    ).drop(_SALTS)
    return big.join(lookup, keys + [_SALT], how).drop(_SALT)


def lookup_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    policy: JoinPolicy = DEFAULT_POLICY,
    how: str = "inner",
    counts: DataFrame | None = None,
    derived: bool = False,
    fits: bool | None = None,
) -> DataFrame:
    """Equi-join of a large table to a lookup table on ``keys`` (plain equality).

    ``how`` is ``inner`` or ``left``; the lookup side must be unique on ``keys``.  Broadcasts
    the lookup side only after measuring it; otherwise salts hot keys.  These come from ``counts``
    (``row_count`` per key) when given, else from counting ``large``.  ``derived`` says that
    ``large`` is costly to compute: it is then stored before it is counted.  ``fits`` is what
    :func:`fits_broadcast` said of ``small``, if it was asked already.
    """
    if fits_broadcast(small, policy) if fits is None else fits:
        return large.join(F.broadcast(small), list(keys), how)
    if counts is None:
        if derived:
            checkpoint_root(large.sparkSession)
            large = large.checkpoint()
        counts = key_counts(large, keys)
    return salted_join(large, small, keys, hot_keys(counts, keys, policy), how)
