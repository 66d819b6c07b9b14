"""Batch loading of landed CSV files into the raw tables, and the whole load-then-refresh run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snowpaw.operators.joins import DEFAULT_POLICY, JoinPolicy
from snowpaw.plans.warehouse import refresh_warehouse
from snowpaw.schema import RAW_NAMES
from snowpaw.session import scratch_path
from snowpaw.sources.csv_landing import FILE, read_defaulted_csv, read_nullable_csv
from snowpaw.sources.csv_quarantine import FAULT, RAW, RECORD, TEXTS, checked_rows, parse_records
from snowpaw.sources.tables import TableStore
from snowpaw.sources.versions import VersionedStore

RAW_A = "raw_sales_a"
RAW_B = "raw_sales_b"
QUARANTINE = "quarantine"


def _row_count(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]


def load_sources(
    spark: SparkSession,
    store: TableStore,
    paths_a: Sequence[str],
    paths_b: Sequence[str],
    append: bool = False,
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Load nullable-source files into raw table a and defaulted-source files into raw table b.

    Earlier contents are replaced unless ``append`` is set.  Returns one row per source ('a',
    'b') with the number of data records loaded by this run.  A record that does not fit the
    schema fails the load.
    """
    counts = []
    for label, name, batch in (
        ("a", RAW_A, read_nullable_csv(spark, paths_a)),
        ("b", RAW_B, read_defaulted_csv(spark, paths_b, policy)),
    ):
        before = _row_count(store.read(name)) if append and store.exists(name) else 0
        stored = store.append(name, batch) if append else store.replace(name, batch)
        counts.append((label, _row_count(stored) - before))
    return spark.createDataFrame(counts, "source string, row_count bigint")


def load_with_quarantine(
    store: VersionedStore, paths_a: Sequence[str], paths_b: Sequence[str], policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add the records that fit to the two raw tables and set the others aside in ``quarantine``.

    Files lie in folders ``file_id=<id>``.  A record in quarantine has its file_id, source, number in the
    file, reason and fields as text.  All three tables change together, or none does.  Returns, per
    file, header-only ones included: file_id, source, loaded_count and rejected_count.
    """
    spark = store.spark
    file_id = F.regexp_extract(FILE, r"/file_id=([0-9]+)/", 1).cast("bigint").alias("file_id")
    counts = []
    with store.change() as change:
        for source, name, paths in (("a", RAW_A, paths_a), ("b", RAW_B, paths_b)):
            records = parse_records(spark, paths)
            path = scratch_path(spark, "checked-records")
            checked_rows(records, source == "b", policy).write.parquet(path)
            rows = spark.read.parquet(path)
            change.append(name, rows.where(F.col(FAULT).isNull()).select(*RAW_NAMES))
            change.append(QUARANTINE, rows.where(F.col(FAULT).isNotNull()).select(
                file_id, F.lit(source).alias("source"), RECORD, F.col(FAULT).alias("reason"), TEXTS, RAW))
            # A file's header is a record as well, so files without data count 0.
            none = F.lit(0).cast("bigint")
            files = records.select(file_id, none.alias("loaded"), none.alias("rejected")).distinct()
            fits = F.col(FAULT).isNull().cast("bigint")
            counts.append(rows.select(file_id, fits.alias("loaded"), (1 - fits).alias("rejected")).unionByName(files).groupBy("file_id").agg(
                F.lit(source).alias("source"), F.sum("loaded").alias("loaded_count"), F.sum("rejected").alias("rejected_count")))
    return counts[0].unionByName(counts[1])


def load_and_refresh(
    spark: SparkSession,
    store: TableStore,
    paths_a: Sequence[str],
    paths_b: Sequence[str],
    policy: JoinPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Replace both raw tables from the landed files, then rebuild all fifteen warehouse tables
    from them; returns every warehouse table's size.  A rerun gives the same tables."""
    load_sources(spark, store, paths_a, paths_b, append=False, policy=policy)
    return refresh_warehouse(store, store.read(RAW_A), store.read(RAW_B), policy)
