"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Shards own arcs of a ring through many virtual nodes, and a document's id gives its place on the
ring.  No shard takes more than its share and a small slack: what comes to a full shard goes on
clockwise to the next one with room.  So shards are balanced whatever the sizes are, and another
shard, or changed documents, move little more than they must.

The ring is cut into a fixed number of cells.  Only their byte totals come to the driver, where
overflow is decided; rows then find their shard by cell and by the bytes before them in it.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snowpaw.session import checkpoint_root

CELL_BITS = 14
VIRTUAL_NODES = 100
SLACK = 0.0002


def ring(shards: int, nodes: int = VIRTUAL_NODES, bits: int = CELL_BITS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    places = []
    for shard in range(shards):
        for k in range(nodes):
            place = int.from_bytes(hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest(), "big")
            places.append((place, shard))
    return [(place >> (64 - bits), shard) for place, shard in sorted(places)]


def share_out(totals: dict[int, int], nodes: list[tuple[int, int]], shards: int, slack: float) -> list[tuple[int, int, int, int]]:
    """Give each cell's bytes to shards: (cell, first byte, byte after the last, shard)."""
    limit = int(sum(totals.values()) * (1 + slack) / shards) + 1
    room = [limit] * shards
    following = list(range(1, len(nodes))) + [0]  # skips nodes of full shards
    parts = []
    for cell in sorted(totals):
        at, done = bisect_left(nodes, (cell, -1)) % len(nodes), 0
        while done < totals[cell]:
            passed = []
            while not room[nodes[at][1]]:
                passed.append(at)
                at = following[at]
            for p in passed:
                following[p] = at
            shard = nodes[at][1]
            take = min(room[shard], totals[cell] - done)
            parts.append((cell, done, done + take, shard))
            room[shard] -= take
            done += take
    return parts


def assign_shards(docs: DataFrame, shards: int, slack: float = SLACK, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, size (UTF-8 bytes of the text plus 16), text_crc32, shard and slot.

    Slots number a shard's rows from 0 without gaps.  A shard's bytes exceed the mean by at most
    ``slack`` and the documents at its edges.  Null texts count as empty.  Ids tell rows apart;
    rows that repeat an id, or have none, lie side by side on the ring.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    inside = Window.partitionBy("cell").orderBy("place", "id", "text_crc32", "size")
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(id_col).alias("place"),
    ).withColumn("cell", F.shiftrightunsigned("place", 64 - CELL_BITS)).select(
        "*", (F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before"),
        F.row_number().over(inside).alias("nth"),
    ).checkpoint()
    totals = {r.cell: r.size for r in rows.groupBy("cell").agg(F.sum("size").alias("size")).collect()}  # at most 2 ** CELL_BITS rows
    parts = share_out(totals, ring(shards), shards, slack)
    # Bounded by the cells and shards, so it may be broadcast.
    table = spark.createDataFrame(parts, "cell long, low long, high long, shard int")
    placed = rows.join(F.broadcast(table), "cell").where("before >= low and before < high")
    counts = placed.groupBy("shard", "cell", "low").agg(F.count(F.lit(1)).alias("n"), F.min("nth").alias("first"))
    earlier = Window.partitionBy("shard").orderBy("cell", "low").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("cell", "low", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    return placed.join(F.broadcast(counts), ["cell", "low"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("begin") + F.col("nth") - F.col("first")).alias("slot"))
