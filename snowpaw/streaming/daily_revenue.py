"""Revenue per sale day, kept current while CSV files land.

Landing layout: ``<landing>/source=<a|b>/file_id=<id>/file_name=<name as delivered>/<file>``.

The stream is one of whole files.  Each micro-batch leaves out files that came before, however long ago:
a file is known by its source, name and content, not by its id.  Only new files are parsed.  Their sums
are added to those of all earlier files, and published together with the list of files and the number
of the batch.  A batch that failed halfway therefore left nothing, and one that runs again after it was
published is recognised, so any stop or restart gives the same figures.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snowpaw.functions.dates import parse_sale_date
from snowpaw.functions.money import as_double, exact_sum
from snowpaw.operators.conform import union_sources
from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy
from snowpaw.session import gather_listings
from snowpaw.sources.csv_landing import read_defaulted_csv, read_nullable_csv
from snowpaw.sources.versions import VersionedStore
from snowpaw.streaming.ingest import MAX_FILE_AGE

DAILY = "daily_revenue"
FILES = "files_taken"
IDENTITY = ["source", "file_name", "digest"]
WHOLE_FILES = "path string, modificationTime timestamp, length long, content binary"


def _literal(path: str) -> str:
    """A path whose brackets and stars stand for themselves."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def _take(store: VersionedStore, stream: str, policy: JoinPolicy):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = store.spark
        known = store.snapshot()
        if known.marks.get(stream, -1) >= batch_id:
            return
        arrived = batch.groupBy(*IDENTITY).agg(F.min("path").alias("path"))
        if known.exists(FILES):
            arrived = arrived.join(known.read(FILES).select(*IDENTITY), IDENTITY, "left_anti")
        files = arrived.collect()  # at most as many as a batch may take
        stray = [f.path for f in files if f.source not in ("a", "b") or not f.file_name]
        if stray:
            raise ValueError(f"not in a folder source=<a|b>/file_id=<id>/file_name=<name>: {stray[0]}")
        with store.change() as change:
            change.marks[stream] = batch_id
            if files:
                change.append(FILES, spark.createDataFrame(files, arrived.schema))
                paths_a, paths_b = ([_literal(f.path) for f in files if f.source == s] for s in "ab")
                rows = union_sources(read_nullable_csv(spark, paths_a), read_defaulted_csv(spark, paths_b, policy))
                days = rows.where("sale_date is not null").groupBy(parse_sale_date(F.col("sale_date")).alias("sale_day")).agg(
                    F.count(F.lit(1)).alias("sale_count"), exact_sum(F.col("sale_total_price")).alias("revenue"))
                if change.exists(DAILY):
                    days = days.unionByName(change.read(DAILY)).groupBy("sale_day").agg(
                        F.sum("sale_count").alias("sale_count"), F.sum("revenue").alias("revenue"))
                change.replace(DAILY, days.select("sale_day", "sale_count", F.col("revenue").cast("decimal(38,6)").alias("revenue")))

    return write


def start_daily_revenue(
    spark: SparkSession, landing: str, store: VersionedStore, checkpoint_location: str, max_files_per_trigger: int = 1000,
    available_now: bool = True, processing_time: str | None = None, policy: JoinPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Start keeping the figures in ``store``; with ``available_now``, stop once the landed files are in.

    A sale date or an amount that can't be read fails the batch.  A new checkpoint location reads all
    landed files again, which changes no figure.
    """
    gather_listings(spark)
    files = spark.readStream.format("binaryFile").schema(WHOLE_FILES).options(
        recursiveFileLookup="true", maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=max_files_per_trigger).load(landing)
    part = {name: F.regexp_extract("path", f"/{name}=([^/]*)/", 1).alias(name) for name in ("source", "file_name")}
    writer = (
        files.select("path", *part.values(), F.sha2("content", 256).alias("digest"))
        .writeStream.foreachBatch(_take(store, f"batch of {checkpoint_location}", policy))
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_revenue(store: VersionedStore) -> DataFrame:
    """(sale_day, sale_count, revenue) over all files so far; records without sale date are left out."""
    return store.read(DAILY).select("sale_day", "sale_count", as_double(F.col("revenue")).alias("revenue"))
