"""Token ids in ORC files, sorted by document id.

ORC stores integers with run-length encoding, splits files into stripes that are read in parallel,
and keeps minima, maxima and Bloom filters of the ids, so a search for a few documents skips all
other stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snowpaw.llm.token_ids import chunk_ids

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
ROWS = 256


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_ids(path)
        end = end_id.to_bytes(4, "little")
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                ids = [encoder.encode(t.as_py()) + end for t in batch.column(2)]
                sizes = np.array([len(i) // 4 for i in ids], np.int64)
                bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds), values)],
                    ["part", "doc_id", "n_tokens", "ids"])

    return run


def write_token_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's token ids, ``end_id`` last, to ORC files in ascending id order.

    File k holds smaller ids than file k + 1; ``part`` in each row is k.  Null texts are empty and
    have the end id only.  Rows of a null id come first; rows that repeat an id stay side by side.
    """
    (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(_encode(tokenizer, end_id), f"part int, doc_id {docs.schema[id_col].dataType.simpleString()}, n_tokens long, ids array<int>")
        .write.options(**ORC_OPTIONS).orc(path)
    )


def read_token_ids(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Stored documents, all or those of the given ids; the search is pushed to the files."""
    rows = spark.read.orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(list(doc_ids)))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        bounds = ids.offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(ids.values.to_numpy())).cast("B")
        found = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())], ["part", "doc_id", "n_tokens", "ids_crc32"])


def stored_spans(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document, from the files: doc_id, start (ids of all earlier documents),
    n_tokens and ids_crc32 (over its ids as little-endian unsigned 32-bit integers)."""
    rows = read_token_ids(spark, path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.select("part", "doc_id", "n_tokens", "ids").mapInArrow(_digest, f"part int, doc_id {kind}, n_tokens long, ids_crc32 long")
        .withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("first") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
