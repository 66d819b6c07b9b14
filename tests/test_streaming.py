"""Stream ingest takes every landed file exactly once across stops and restarts.

The landed files are made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from snowpaw.schema import RAW_NAMES
from snowpaw.streaming.ingest import LEDGER, RAW_A, RAW_B, IngestTarget, ingested_files, start_ingest

HEADER = ",".join(RAW_NAMES)


def _record(i: int) -> str:
    vals = {n: str(i) for n in RAW_NAMES}
    vals.update(sale_date="1/2/2021", product_price="1.50", sale_total_price="3.00",
                product_weight="1.00", product_rating="4.0", customer_first_name=f"c{i}")
    return ",".join(vals[n] for n in RAW_NAMES)


def _land(root: str, source: str, file_id: int, records: int) -> None:
    folder = os.path.join(root, f"source={source}", f"file_id={file_id}")
    os.makedirs(folder)
    body = "\n".join([HEADER] + [_record(file_id * 100 + i) for i in range(records)]) + "\n"
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(body)


def test_exactly_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing, checkpoint = os.path.join(base, "landing"), os.path.join(base, "ckpt")
    target = IngestTarget(os.path.join(base, "raw"))
    _land(landing, "a", 1, 3)
    _land(landing, "b", 2, 2)
    start_ingest(spark, landing, target, checkpoint, max_files_per_trigger=1).awaitTermination()
    # Restart with nothing new: nothing is taken again.
    start_ingest(spark, landing, target, checkpoint).awaitTermination()
    _land(landing, "a", 3, 0)  # header only
    _land(landing, "a", 4, 5)
    start_ingest(spark, landing, target, checkpoint).awaitTermination()
    files = [(r.file_id, r.source, r.row_count) for r in ingested_files(spark, target).collect()]
    assert files == [(1, "a", 3), (2, "b", 2), (3, "a", 0), (4, "a", 5)]
    assert target.read(spark, RAW_A).count() == 8
    assert target.read(spark, RAW_B).count() == 2


def test_replayed_batch_does_not_duplicate(spark):
    base = tempfile.mkdtemp(prefix="stream-replay-", dir="/tmp")
    landing, checkpoint = os.path.join(base, "landing"), os.path.join(base, "ckpt")
    target = IngestTarget(os.path.join(base, "raw"))
    _land(landing, "a", 7, 4)
    _land(landing, "b", 8, 1)
    start_ingest(spark, landing, target, checkpoint).awaitTermination()
    # Simulate a crash after the batch wrote its output but before it was committed.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    start_ingest(spark, landing, target, checkpoint).awaitTermination()
    files = [(r.file_id, r.row_count) for r in ingested_files(spark, target).collect()]
    assert files == [(7, 4), (8, 1)]
    assert target.read(spark, RAW_A).count() == 4


def test_late_files_are_taken(spark):
    base = tempfile.mkdtemp(prefix="stream-late-", dir="/tmp")
    landing, checkpoint = os.path.join(base, "landing"), os.path.join(base, "ckpt")
    target = IngestTarget(os.path.join(base, "raw"))
    _land(landing, "a", 1, 3)
    start_ingest(spark, landing, target, checkpoint).awaitTermination()
    _land(landing, "a", 2, 4)
    late = os.path.join(landing, "source=a", "file_id=2", "part.csv")
    os.utime(late, (1_000_000_000, 1_000_000_000))  # years before the first file
    start_ingest(spark, landing, target, checkpoint).awaitTermination()
    assert [r.file_id for r in ingested_files(spark, target).collect()] == [1, 2]
    assert target.read(spark, RAW_A).count() == 7


def test_unknown_source_fails(spark):
    base = tempfile.mkdtemp(prefix="stream-stray-", dir="/tmp")
    landing, checkpoint = os.path.join(base, "landing"), os.path.join(base, "ckpt")
    _land(landing, "c", 1, 5)
    with pytest.raises(StreamingQueryException, match="source=c"):
        start_ingest(spark, landing, IngestTarget(os.path.join(base, "raw")), checkpoint).awaitTermination()


def test_batches_follow_the_volume_of_files(spark):
    base = tempfile.mkdtemp(prefix="stream-volume-", dir="/tmp")
    landing = os.path.join(base, "landing")
    for i in range(1, 5):
        _land(landing, "ab"[i % 2], i, i)
    for name, limit, batches in (("whole", {}, 1), ("single", {"max_bytes_per_trigger": 1}, 4)):
        target = IngestTarget(os.path.join(base, name))
        start_ingest(spark, landing, target, os.path.join(base, f"{name}-ckpt"), **limit).awaitTermination()
        assert len([n for n in os.listdir(target.path(LEDGER)) if n.startswith("batch=")]) == batches
        assert [(r.file_id, r.row_count) for r in ingested_files(spark, target).collect()] == [(i, i) for i in range(1, 5)]
        assert target.read(spark, RAW_A).count() == 6
        assert target.read(spark, RAW_B).count() == 4
