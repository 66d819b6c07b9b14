"""Daily figures are the same for any arrival order, stops, restarts and repeated files."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from snowpaw.schema import RAW_NAMES
from snowpaw.sources.versions import VersionedStore
from snowpaw.streaming import daily_revenue as live

# Files made up for the test: source, name as delivered, and (sale_date, sale_total_price) of each record.
FILES = [
    ("a", "one [1].csv", [("1/2/2021", "10.005"), ("01/02/2021", ""), ("", "5")]),
    ("b", "one [1].csv", [("1/2/2021", "0.125"), ("3/4/1999", "")]),
    ("a", "none.csv", []),
    ("a", "two.csv", [("12/31/2020", ""), ("12/31/2020", "")]),
    ("a", "one [1].csv", [("1/2/2021", "10.005"), ("01/02/2021", ""), ("", "5")]),  # delivered again
    ("a", "renamed.csv", [("12/31/2020", ""), ("12/31/2020", "")]),  # another name: other sales
]
WANT = {"2021-01-02": (3, 10.135), "1999-03-04": (1, 0.0), "2020-12-31": (4, None)}


def land(landing, file_id, source, name, records):
    folder = landing / f"source={source}" / f"file_id={file_id}" / f"file_name={name}"
    folder.mkdir(parents=True)
    rows = [",".join(RAW_NAMES)]
    rows += [",".join({"sale_date": day, "sale_total_price": price}.get(c, "") for c in RAW_NAMES) for day, price in records]
    (folder / "data.csv").write_text("\n".join(rows))


def figures(store):
    return {str(r.sale_day): (r.sale_count, r.revenue) for r in live.daily_revenue(store).collect()}


@pytest.mark.parametrize("waves", [[[0, 1, 2, 3, 4, 5]], [[5, 4], [3, 2, 1], [0]]])
def test_any_arrival_order(spark, tmp_path, waves):
    store = VersionedStore(spark, str(tmp_path / "store"))
    (tmp_path / "landing").mkdir()

    def run(checkpoint="checkpoint"):
        live.start_daily_revenue(spark, str(tmp_path / "landing"), store, str(tmp_path / checkpoint), 2).awaitTermination()

    for wave in waves:
        for i in wave:
            land(tmp_path / "landing", i, *FILES[i])
        run()
    assert figures(store) == WANT
    run()
    run("another checkpoint")  # reads every file again
    assert figures(store) == WANT


def test_a_batch_that_fails_or_runs_again(spark, tmp_path, monkeypatch):
    store = VersionedStore(spark, str(tmp_path / "store"))
    for i, file in enumerate(FILES):
        land(tmp_path / "landing", i, *file)

    def run():
        live.start_daily_revenue(spark, str(tmp_path / "landing"), store, str(tmp_path / "checkpoint")).awaitTermination()

    take = live._take

    def failing(at_start):
        def wrapped(*args):
            write = take(*args)

            def batch(df, number):
                if not at_start:
                    write(df, number)
                raise RuntimeError("stopped")

            return batch

        return wrapped

    for at_start in (True, False):  # before anything was published, and just after
        with monkeypatch.context() as patched:
            patched.setattr(live, "_take", failing(at_start))
            with pytest.raises(StreamingQueryException):
                run()
        assert store.exists(live.DAILY) != at_start
    run()
    assert figures(store) == WANT


def test_listing_many_folders_takes_few_tasks(spark, tmp_path):
    for i in range(70):
        land(tmp_path / "landing", i, "a", f"{i}.csv", [("1/2/2021", "1.5")])
    store = VersionedStore(spark, str(tmp_path / "store"))
    query = live.start_daily_revenue(spark, str(tmp_path / "landing"), store, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert figures(store) == {"2021-01-02": (70, 105.0)}
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < 70
