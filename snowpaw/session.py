"""Shared folders for checkpoints and scratch data.

Jobs that cut lineage (dense numbering, staged landings) write to the shared folder named by
``spark.checkpoint.dir``, so that a lost executor never loses work that later stages rely on.
A machine-local temporary folder would not survive that on a cluster, so none is used here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LISTING_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session and register it with the context."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def gather_listings(spark: SparkSession) -> None:
    """Let the session list many folders in a few tasks per core, unless it sets a number of its own.

    By default Spark takes one task for each folder, up to 10,000, and every task reports to the driver.
    Landed files lie in a folder each and are listed several times, so these reports outgrow the files.
    """
    if LISTING_CONF not in spark.conf.getAll:
        spark.conf.set(LISTING_CONF, str(max(32, 4 * spark.sparkContext.defaultParallelism)))


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of ``BATCH_BYTES``, unless it sets a size of its own.

    By default a batch is 10,000 rows, however long.  Spark and the Python worker hold several batches of
    each running task at once, outside the heap, so long texts would take an executor's memory.
    """
    if BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


_MADE: set[str] = set()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for this run's staged data."""
    path = f"{checkpoint_root(spark)}/snowpaw-{label}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def drop_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`scratch_path` named in this run; any other path is refused."""
    if path not in _MADE:
        raise ValueError(f"{path} is no scratch folder of this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _MADE.remove(path)
