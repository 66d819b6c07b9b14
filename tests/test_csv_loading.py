"""CSV loading of landed files: NULL versus '', quoting, rounding, header binding by name,
and an exact round trip of random text.

All file contents below are made up for the test.
"""

from __future__ import annotations

import csv
import io
import os
import tempfile
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from snowpaw.schema import RAW_NAMES
from snowpaw.sources.csv_landing import read_defaulted_csv, read_nullable_csv

BASE = {n: "1" for n in RAW_NAMES}
BASE.update(sale_date="1/2/2021", product_price="2.50", sale_total_price="5.00",
            product_weight="1.00", product_rating="4.0", customer_first_name="Ann")


def _line(values: dict, order=RAW_NAMES, raw: dict | None = None) -> str:
    """One CSV record; ``raw`` gives fields written verbatim (e.g. unquoted empty)."""
    out = []
    for n in order:
        if raw and n in raw:
            out.append(raw[n])
        else:
            buf = io.StringIO()
            csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow([values[n]])
            out.append(buf.getvalue())
    return ",".join(out)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="csv-", dir="/tmp")


def test_nullable_source(spark, folder):
    row = dict(BASE, product_description='has, comma and "quotes"\nand a newline',
               product_price="1.005", product_rating="2.25", customer_last_name="Łukasz 美咲")
    text = ",".join(RAW_NAMES) + "\n" + _line(
        row, raw={"customer_first_name": "", "customer_country": '""'})
    _write(folder, "a1.csv", text)  # no newline after the last record
    _write(folder, "a2.csv", ",".join(RAW_NAMES) + "\n")  # header only
    got = read_nullable_csv(spark, [folder]).collect()
    assert len(got) == 1
    r = got[0]
    assert r.customer_first_name is None
    assert r.customer_country == ""
    assert r.product_description == 'has, comma and "quotes"\nand a newline'
    assert r.product_price == Decimal("1.01")
    assert r.product_rating == Decimal("2.3")
    assert r.customer_last_name == "Łukasz 美咲"
    assert r.sale_total_price == Decimal("5.00")


def test_defaulted_source_binds_by_header(spark, folder):
    order = list(reversed(RAW_NAMES))
    row = dict(BASE, product_price="12.345", customer_email="X@Example.COM ")
    text = ",".join(order) + "\n" + _line(
        row, order, raw={"customer_country": "", "store_state": '""', "customer_age": ""}) + "\n"
    _write(folder, "b1.csv", text)
    text2 = ",".join(RAW_NAMES) + "\n" + _line(dict(BASE, customer_first_name="Bo")) + "\n"
    _write(folder, "b2.csv", text2)
    got = {r.customer_first_name: r for r in read_defaulted_csv(spark, [folder]).collect()}
    assert set(got) == {"Ann", "Bo"}
    r = got["Ann"]
    assert r.customer_country == "" and r.store_state == "" and r.customer_age == 0
    assert r.product_price == 12.345
    assert r.customer_email == "X@Example.COM "
    assert r.sale_date == "1/2/2021"


def test_bad_field_fails(spark, folder):
    text = ",".join(RAW_NAMES) + "\n" + _line(dict(BASE, customer_age="old")) + "\n"
    _write(folder, "bad.csv", text)
    with pytest.raises(PySparkException):
        read_nullable_csv(spark, [folder]).collect()


def test_short_record_fails(spark, folder):
    fields = _line(BASE).split(",")
    text = ",".join(RAW_NAMES) + "\n" + ",".join(fields[:-1]) + "\n"
    _write(folder, "short.csv", text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_nullable_csv(spark, [folder]).collect()


# Random text for the round trip: commas, quotes, line breaks, blanks and non-ASCII letters.
_TEXT = st.text(
    alphabet=st.sampled_from(list('ab ,"\n\r\'éЖ美;#') + ["\t"]), min_size=0, max_size=12
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(_TEXT, _TEXT, st.integers(-5, 10**6), st.floats(-1e6, 1e6, allow_nan=False)),
                  min_size=1, max_size=25),
    seed=st.randoms(use_true_random=False),
)
def test_defaulted_round_trip(spark, rows, seed):
    folder = tempfile.mkdtemp(prefix="csv-prop-", dir="/tmp")
    order = list(RAW_NAMES)
    seed.shuffle(order)
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(order)
    for first, desc, age, price in rows:
        rec = dict(BASE, customer_first_name=first, product_description=desc,
                   customer_age=str(age), product_price=repr(price))
        w.writerow([rec[n] for n in order])
    _write(folder, "prop.csv", buf.getvalue())
    got = [(r.customer_first_name, r.product_description, r.customer_age, r.product_price)
           for r in read_defaulted_csv(spark, [folder]).collect()]
    assert sorted(got, key=repr) == sorted([(f, d, a, p) for f, d, a, p in rows], key=repr)


def _quoted(v):
    """NULL as an unquoted empty field, any text (even '') quoted."""
    return "" if v is None else '"' + v.replace('"', '""') + '"'


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), _TEXT), st.one_of(st.none(), _TEXT)),
                     min_size=1, max_size=25))
def test_nullable_round_trip_keeps_null_apart_from_empty(spark, rows):
    folder = tempfile.mkdtemp(prefix="csv-prop-a-", dir="/tmp")
    lines = [",".join(RAW_NAMES)]
    for last, desc in rows:
        rec = {n: _quoted(BASE[n]) for n in RAW_NAMES}
        rec.update(customer_last_name=_quoted(last), product_description=_quoted(desc))
        lines.append(",".join(rec[n] for n in RAW_NAMES))
    _write(folder, "prop.csv", "\n".join(lines))
    got = [(r.customer_last_name, r.product_description)
           for r in read_nullable_csv(spark, [folder]).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)
