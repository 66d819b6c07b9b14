"""Continuous ingest of landed CSV files into the raw tables with Structured Streaming.

Landing layout: ``<landing>/source=<a|b>/file_id=<id>/<file>.csv``; each file is one delivery
and its ``file_id`` is unique per landing (a repeated delivery gets a new id).

The stream is Spark's file source over the landing folder, read with the same positional CSV
options as the batch loader.  The file source records in its checkpoint which files each
micro-batch took, so a restart resumes after the last committed batch, never retakes a
committed file, and replays an uncommitted batch with exactly the same files.  Each
micro-batch is parsed with the batch loader's rules and written with ``foreachBatch`` into
folders named after the batch id, replacing any earlier attempt of the same batch; the replay
of a batch therefore overwrites, never duplicates.  A per-file ledger (file_id, source,
row_count) is written the same way.

Files may land late and out of order, so a file's age never excludes it.  A file outside the
layout (another source, no file id) fails its batch before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy
from snowpaw.session import gather_listings
from snowpaw.sources.csv_landing import (
    CSV_OPTIONS,
    FILE,
    POSITIONAL_SCHEMA,
    bind_defaulted,
    bind_nullable,
    records_per_file,
    with_positions,
)

BATCH = "batch"
RAW_A = "raw_sales_a"
RAW_B = "raw_sales_b"
LEDGER = "ingest_ledger"

# Spark's file source skips files this much older than the newest one; its default is a week.
MAX_FILE_AGE = "100000d"

# A batch costs some seconds however little it holds, so its size is a volume, not a number of files.
BATCH_BYTES = 512 << 20


def _source():
    return F.regexp_extract(F.col(FILE), r"/source=([ab])/", 1)


def _file_id():
    return F.regexp_extract(F.col(FILE), r"/file_id=([0-9]+)/", 1).cast("bigint")


class IngestTarget:
    """Folders of the raw tables and the ledger, partitioned by micro-batch id."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def batch_path(self, name: str, batch_id: int) -> str:
        return f"{self.path(name)}/{BATCH}={batch_id}"

    def read(self, spark: SparkSession, name: str, schema=None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path(name)).drop(BATCH)


def _write_batch(target: IngestTarget, policy: JoinPolicy):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch's records feed three writes; keep them parsed once.  A lost cached block is
        # recomputed from the same files in the same order, so positions stay the same.
        records = with_positions(batch).withColumn("__source", _source()).persist()
        try:
            rows_a = bind_nullable(records.where(F.col("__source") == "a").drop("__source"), policy)
            rows_b = bind_defaulted(records.where(F.col("__source") == "b").drop("__source"), policy)
            ledger = records_per_file(records).select(
                _file_id().alias("file_id"), _source().alias("source"), "row_count", FILE
            )
            stray = ledger.where("source = '' or file_id is null").select(FILE).first()
            if stray:
                raise ValueError(f"not in a folder source=<a|b>/file_id=<number>: {stray[0]}")
            ledger = ledger.drop(FILE)
            # Overwriting the batch's own folders makes a replayed batch idempotent.
            rows_a.drop(FILE).write.mode("overwrite").parquet(target.batch_path(RAW_A, batch_id))
            rows_b.drop(FILE).write.mode("overwrite").parquet(target.batch_path(RAW_B, batch_id))
            ledger.write.mode("overwrite").parquet(target.batch_path(LEDGER, batch_id))
        finally:
            records.unpersist()

    return write


def start_ingest(
    spark: SparkSession,
    landing: str,
    target: IngestTarget,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
    available_now: bool = True,
    processing_time: str | None = None,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are in.

    A batch takes files of ``max_bytes_per_trigger`` together, or ``max_files_per_trigger`` files when given.
    """
    gather_listings(spark)
    reader = spark.readStream.schema(POSITIONAL_SCHEMA).options(**CSV_OPTIONS).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    stream = reader.csv(landing).select("*", F.col("_metadata.file_path").alias(FILE))
    writer = (
        stream.writeStream.foreachBatch(_write_batch(target, policy))
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_files(spark: SparkSession, target: IngestTarget) -> DataFrame:
    """One row per ingested file: file_id, source and the records appended from it.

    Rows are not merged, so a file taken twice would show up twice.
    """
    return target.read(
        spark, LEDGER, "file_id bigint, source string, row_count bigint, batch bigint"
    ).orderBy("file_id")
