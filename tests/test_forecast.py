"""Forecasts of monthly units against a plain computation, and against sales with a known course."""

from __future__ import annotations

import datetime
import math

import numpy as np

from snowpaw.plans import queries as Q
from snowpaw.plans.forecast import demand_forecast

from .conftest import data_dir

FACT = "product_key int, date_key int, quantity int"
PRODUCT = "product_key int, name string, brand string, category_key int"


def tables(spark, months, categories):
    """``months`` maps (product, months since January 2019) to the units sold then."""
    days = [(i + 1, datetime.date(2019 + i // 12, i % 12 + 1, 1 + i % 28)) for i in range(60)]
    fact = [(p, i + 1, part) for (p, i), units in months.items() for part in (units - units // 2, units // 2, None)]
    return (
        spark.createDataFrame(fact, FACT),
        spark.createDataFrame([(p, f"n{p}", None if p == 1 else "b", c) for p, c in categories.items()], PRODUCT),
        spark.createDataFrame([*days, (None, None)], "date_key int, full_date date"))


def plain(months, categories):
    last = max(i for _, i in months)
    products = sorted({p for p, _ in months})
    out, ways = {}, {}
    for known, steps in ((last - 6, 6), (last, 3)):
        fits, seen = {}, {}
        for p in products:
            first = min(i for q, i in months if q == p)
            years = max(1, (known - first + 1) // 12)
            ages = np.arange(12 * years)
            units = np.array([months.get((p, known - a), 0) for a in ages], float)
            slope, level = np.polyfit(ages // 12, units, 1) if years > 1 else (0.0, units.mean())
            line = lambda a, s=slope, l=level: np.maximum(0, l + s * (a - 5.5) / 12)
            fits[p] = units[:12].mean(), line
            for m in range(12):
                own = (known - ages) % 12 == m
                seen[p, m] = units[own].sum(), line(ages[own]).sum()
        for p in products:
            simple, line = fits[p]
            for step in range(1, steps + 1):
                m = (known + step) % 12
                peers = [seen[q, m] for q in products if categories[q] == categories[p]]
                shared = (sum(u for u, _ in peers) + 24) / (sum(e for _, e in peers) + 24)
                factor = (seen[p, m][0] + 24 * shared) / (seen[p, m][1] + 24)
                ways[p, known + step] = simple, simple * factor, float(line(-step)) * factor
    for p in products:
        missed = [sum((ways[p, i][w] - months.get((p, i), 0)) ** 2 for i in range(last - 5, last + 1)) for w in range(3)]
        for i in range(last - 5, last + 4):
            actual = months.get((p, i), 0) if i <= last else None
            out[f"n{p}", datetime.date(2019 + i // 12, i % 12 + 1, 1)] = actual, ways[p, i][0], ways[p, i][missed.index(min(missed))]
    return out


def forecast(spark, months, categories):
    rows = demand_forecast(*tables(spark, months, categories)).collect()
    found = {(r.product_name, r.month): (r.actual_units, r.simple_units, r.forecast_units) for r in rows}
    assert len(found) == len(rows)
    return found


def test_equals_plain_computation(spark):
    rng = np.random.default_rng(5)
    months = {(p, i): int(rng.poisson(3 * p * (1 + 0.6 * math.sin(i / 6 * math.pi)))) for p in range(1, 6) for i in range(50) if rng.random() < 0.8}
    months |= {(6, 49): 7, (7, 41): 3, (8, 2): 40}  # new, nearly new, and long gone
    categories = {p: p % 2 for p in range(1, 10)}  # the ninth was never sold
    got, want = forecast(spark, months, categories), plain(months, categories)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key][0] == values[0]
        np.testing.assert_allclose(got[key][1:], values[1:], rtol=1e-9, atol=1e-9)


def test_follows_trend_and_season(spark):
    course = lambda i: round((200 + 5 * i) * (1 + 0.5 * math.sin(i / 6 * math.pi)))
    got = forecast(spark, {(1, i): course(i) for i in range(54)}, {1: 1})
    for i in range(48, 57):
        _, simple, value = got["n1", datetime.date(2019 + i // 12, i % 12 + 1, 1)]
        assert abs(value - course(i)) < 0.1 * course(i)


def test_never_worse_than_simple(spark):
    for folder in ("sf0.01", "odd"):
        errors = {}
        for r in Q.demand_forecast(spark, data_dir(folder)).collect():
            assert r.forecast_units is not None and r.simple_units is not None
            if r.actual_units is not None:
                a, b = errors.get((r.product_name, r.product_brand), (0, 0))
                errors[r.product_name, r.product_brand] = (
                    a + (r.forecast_units - r.actual_units) ** 2, b + (r.simple_units - r.actual_units) ** 2)
        assert errors and all(a <= b * (1 + 1e-9) for a, b in errors.values())


def test_no_sales(spark):
    fact, products, dates = tables(spark, {(1, 1): 1}, {1: 1})
    got = demand_forecast(fact.where("false"), products, dates)
    assert got.count() == 0
    assert dict(got.dtypes) == {"product_name": "string", "product_brand": "string", "month": "date",
                                "actual_units": "bigint", "simple_units": "double", "forecast_units": "double"}
