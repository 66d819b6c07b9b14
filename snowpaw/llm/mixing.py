"""Mixing sources to target weights, as a proportionally fair schedule.

Each source is cut into blocks of equal bytes.  If all sources flowed at once, each in proportion
to its weight until it ends, block k of a source would flow during a certain time: this gives the
block's release time and deadline.  At each turn, the released block with the earliest deadline
goes next.  As the flows add up to one block a turn, every deadline is met, so at any time each
source is less than one block away from its target.  When a source ends, the others go on in
proportion to their weights.

Times are kept as blocks per weight, in which they are the same whichever other sources have ended.
The driver takes one short step for each block, not for each row, and stores the turns as it goes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowpaw.llm.running import running_total
from snowpaw.session import scratch_path

BLOCK_BYTES = 1 << 16
CHUNK = 1 << 20  # turns that the driver holds at a time
POSITION = "mix_position"
TURNS = "begin long, block long, turn long"  # a source is known by where its bytes begin


def schedule(blocks: Sequence[int], weights: Sequence[float], chunk: int = CHUNK) -> Iterator[tuple[list[int], list[int]]]:
    """Which source goes at each turn and with which of its blocks, in lists of ``chunk`` turns."""
    counts, shares = np.asarray(blocks, np.int64), np.asarray(weights, float)
    ends = counts / shares
    order = np.argsort(ends, kind="stable")
    # Blocks that have flowed when each source ends: those of ended sources, and the others' parts.
    lasting = np.append(np.cumsum(shares[order][::-1])[::-1][1:], 0.0)
    times = np.append(0.0, ends[order])
    flowed = np.append(0.0, np.cumsum(counts[order]) + ends[order] * lasting)

    counts, shares = counts.tolist(), shares.tolist()
    ready = [(1 / w, s, 0) for s, w in enumerate(shares)]  # by deadline
    heapq.heapify(ready)
    later: list[tuple[float, int, int]] = []  # by release time
    total = sum(counts)
    for first in range(0, total, chunk):
        turns = np.arange(first + 1, min(first + chunk, total) + 1)
        sources, numbers = [], []
        # The margin keeps rounding from releasing a block one turn early.
        for now in (np.interp(turns, flowed, times) * (1 - 1e-12)).tolist():
            while later and (later[0][0] < now or not ready):
                _, s, k = heapq.heappop(later)
                heapq.heappush(ready, ((k + 1) / shares[s], s, k))
            _, s, k = heapq.heappop(ready)
            sources.append(s)
            numbers.append(k)
            if k + 1 < counts[s]:
                heapq.heappush(later, ((k + 1) / shares[s], s, k + 1))
        yield sources, numbers


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_bytes: int = BLOCK_BYTES, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Per row: id, source, block (its number in the source), turn and position (0, 1, ...).

    Reading in order of ``position`` meets the sources in proportion to ``weights``, for as long
    as they last; every row comes once.  Without weights, a source weighs as much as the square
    root of its bytes, which lets small sources count for more.  With weights, each source must
    have one above 0; null is a source too.  Inside a source, rows come in an order given by a
    hash of id and ``seed``.  There may be any number of sources; the driver holds a few numbers
    for each.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col, F.lit(seed)).alias("mixed"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"))
    rows = running_total(rows, ["source", "mixed", "id"], before=F.col("size"))
    path = scratch_path(spark, "mixed-sources")
    rows.groupBy("source").agg(F.min("before").alias("begin"), F.max("before").alias("end"), F.sum("size").alias("size")).write.parquet(path)
    stored = spark.read.parquet(path)  # files tell Spark its size, and so how to join it
    sources = stored.select("begin", "end", "size", *["source"] * (weights is not None)).orderBy("begin").toArrow()
    begins, ends, sizes = (sources[c].to_numpy() for c in ("begin", "end", "size"))
    shares = np.sqrt(sizes) if weights is None else np.array([weights[s] for s in sources["source"].to_pylist()], float)
    if not (shares > 0).all():
        raise ValueError("each source needs a weight above 0")

    path = scratch_path(spark, "mixed-turns")
    spark.createDataFrame([], TURNS).write.parquet(path)
    first = 0
    for owners, numbers in schedule((ends - begins) // block_bytes + 1, shares):
        turns = pa.table({"begin": begins[owners], "block": pa.array(numbers, pa.int64()), "turn": np.arange(first, first + len(owners))})
        spark.createDataFrame(turns, TURNS).write.mode("append").parquet(path)
        first += len(owners)
    names = stored.select(F.col("source").alias("name"), "begin")
    placed = (
        rows.join(names, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("block", F.floor((F.col("before") - F.col("begin")) / block_bytes))
        .join(spark.read.schema(TURNS).parquet(path), ["begin", "block"])
        .select("id", "source", "block", "mixed", "turn")
    )
    return running_total(placed, ["turn", "mixed", "id"], position=F.lit(1)).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "block", "turn", "position")


def with_positions(docs: DataFrame, weights: Mapping[str | None, float] | None = None, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` with their place in the mixture as ``mix_position``, in no order of their own.

    Rows that repeat an id share the smallest place among them; rows of a null id have none.  A column
    that has this name already is replaced.
    """
    docs = docs.drop(POSITION)
    path = scratch_path(docs.sparkSession, "mixed-order")
    mix_sources(docs, weights, id_col=id_col, **options).groupBy(id_col).agg(F.min("position").alias(POSITION)).write.parquet(path)
    order = docs.sparkSession.read.parquet(path)  # files tell Spark its size, and so how to join it
    return docs.join(order, id_col, "left").select(*[docs[c] for c in docs.columns], POSITION)


def by_position(docs: DataFrame) -> DataFrame:
    """Rows of :func:`with_positions` in mixed order, from the first partition to the last.

    Spark deals out stored files by their size, so the order has to be made anew after reading.
    """
    return docs.repartitionByRange(POSITION).sortWithinPartitions(POSITION)


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in mixed order: files written from it hold the mixture from first to last.

    Rows that repeat an id stand together; rows of a null id come first.  A column named ``mix_position``
    gets the new positions.
    """
    return by_position(with_positions(docs, weights, id_col, **options)).select(*docs.columns)
