"""Sale rows find the same dimension keys however large the dimensions are, and are shuffled without texts."""

from __future__ import annotations

import pytest

from snowpaw.operators.joins import JoinPolicy
from snowpaw.plans.facts import LOOKUPS, join_key_lookup

NATURAL = [c for _, spec in LOOKUPS for c in spec.natural.values()]
# Members that differ only in where one text ends and the next begins, and one of empty texts.
MEMBERS = [("ab", "c", "d"), ("a", "bc", "d"), ("", "", "")]


def tables(spark):
    dims = {}
    for _, spec in LOOKUPS:
        rows = [(i, *member[: len(spec.natural)]) for i, member in enumerate(MEMBERS, 1)]
        dims[spec.name] = spark.createDataFrame(rows, [spec.key, *spec.natural])
    return dims


def sales(spark):
    widths = [len(spec.natural) for _, spec in LOOKUPS]
    rows = [[text for i, width in enumerate(widths) for text in MEMBERS[(n + i * (n % 2)) % 3][:width]] for n in range(12)]
    rows += [[None, *rows[0][1:]], [*rows[1][:-1], None], ["unknown", *rows[2][1:]]]
    return spark.createDataFrame([(*row, n) for n, row in enumerate(rows)], ", ".join(f"{c} string" for c in NATURAL) + ", n long")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimensions_give_the_same_keys(spark, how):
    found = {
        size: join_key_lookup(sales(spark), tables(spark), JoinPolicy(broadcast_bytes=size), how=how, keep=("n",))
        for size in (0, 190, 10**6)  # all dimensions too large; some only with their texts; none
    }
    want = sorted(found[10**6].collect(), key=lambda r: r.n)
    assert len(want) == (12 if how == "inner" else 15)
    for size in (0, 190):
        assert sorted(found[size].collect(), key=lambda r: r.n) == want
