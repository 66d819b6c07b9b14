"""Records that do not fit are set aside with a reason; the rest of their file loads."""

from __future__ import annotations

import pytest

from snowpaw.plans.loading import QUARANTINE, RAW_A, RAW_B, load_with_quarantine
from snowpaw.schema import RAW_NAMES
from snowpaw.sources.csv_landing import read_defaulted_csv, read_nullable_csv
from snowpaw.sources.versions import VersionedStore

# Records made up for the test: values of a few columns, the others are empty, and the expected fault.
CASES = [
    ({}, {}, None, None),
    ({"id": "+12", "customer_age": "-3", "product_price": "7", "sale_total_price": "1.005"}, {}, None, None),
    ({"customer_email": '"a ""b"", c\nd"', "sale_date": "never"}, {}, None, None),
    ({"customer_age": "forty"}, {}, "customer_age is no int: 'forty'", None),
    ({"customer_age": "4.0"}, {}, "customer_age is no int: '4.0'", None),
    ({"customer_age": " 4"}, {}, "customer_age is no int: ' 4'", None),
    ({"sale_quantity": "2147483648"}, {}, "sale_quantity is no int: '2147483648'", None),
    ({"product_price": "1e3"}, {}, "product_price is no", None),
    ({"product_price": "99999999.994"}, {}, None, None),
    ({"product_price": "99999999.995"}, {}, "product_price is no decimal(10,2): '99999999.995'", "a"),
    ({"product_reviews": '""'}, {}, "product_reviews is no int: ''", "a"),
    ({}, {"drop": 1}, "not 50 fields", None),
    ({}, {"add": 1}, "not 50 fields", None),
]


def line(values, order, drop=0, add=0):
    fields = [values.get(name, "") for name in order] + ["x"] * add
    return ",".join(fields[: len(fields) - drop])


def land(root, source, file_id, order, cases):
    folder = root / f"source={source}" / f"file_id={file_id}"
    folder.mkdir(parents=True)
    (folder / "sales [1].csv").write_text("\n".join([",".join(order), *[line(v, order, **kw) for v, kw in cases]]), encoding="utf-8")


@pytest.mark.parametrize("source", ["a", "b"])
def test_faulty_records_are_set_aside(spark, tmp_path, source):
    order = RAW_NAMES if source == "a" else RAW_NAMES[::-1]
    cases = [(v, kw) for v, kw, _, _ in CASES]
    faults = [fault if only in (None, source) else None for _, _, fault, only in CASES]
    landing = tmp_path / "landing"
    land(landing, source, 7, order, cases)
    land(landing, source, 8, order, [])
    land(landing, source, 9, order, [c for c, fault in zip(cases, faults) if not fault])
    store = VersionedStore(spark, str(tmp_path / "store"))
    paths = {s: [f"{landing}/source={s}"] if s == source else [] for s in "ab"}

    counts = {r.file_id: tuple(r)[1:] for r in load_with_quarantine(store, paths["a"], paths["b"]).collect()}
    bad = [f for f in faults if f]
    good = len(CASES) - len(bad)
    assert counts == {7: (source, good, len(bad)), 8: (source, 0, 0), 9: (source, good, 0)}
    aside = store.read(QUARANTINE).orderBy("record").collect()
    assert [(r.file_id, r.source, r.record) for r in aside] == [(7, source, i + 1) for i, f in enumerate(faults) if f]
    assert all(r.reason.startswith(fault) for r, fault in zip(aside, bad))
    assert all((r.raw_text is None) == (r.reason != "not 50 fields") for r in aside)

    # What fits is what the strict loader reads from files without faults.
    strict = (read_nullable_csv if source == "a" else read_defaulted_csv)(spark, [f"{landing}/source={source}/file_id=9"])
    rows = store.read(RAW_A if source == "a" else RAW_B)
    assert rows.columns == RAW_NAMES
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, strict.collect() * 2))
    assert store.read(RAW_B if source == "a" else RAW_A).count() == 0


def test_nothing_landed(spark, tmp_path):
    assert load_with_quarantine(VersionedStore(spark, str(tmp_path)), [], []).count() == 0
