"""Column profiles of raw sources, on made-up rows."""

from __future__ import annotations

from snowpaw.plans.profile import source_profile


def test_counts_missing_values(spark):
    rows = spark.createDataFrame([("", 0, 1.5), (" ", None, 0.0), (None, 3, 0.0), ("0", 0, None)], "t string, i int, d double")
    got = {(r.source, r.column_name): tuple(r)[2:] for r in source_profile({"x": rows, "none": rows.where("false")}).collect()}
    assert got == {
        ("x", "t"): (4, 1, 1, 0), ("x", "i"): (4, 1, 0, 2), ("x", "d"): (4, 1, 0, 2),
        ("none", "t"): (0, 0, 0, 0), ("none", "i"): (0, 0, 0, 0), ("none", "d"): (0, 0, 0, 0),
    }
