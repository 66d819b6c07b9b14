"""Every query with a single-node DuckDB statement gives the same rows on Spark."""

from __future__ import annotations

import pytest

from snowpaw.plans import queries as Q
from snowpaw.plans.duckdb_sql import statements

from .compare import assert_same, duckdb_rows
from .conftest import data_dir

# Queries whose row order is part of the result.
ORDERED = {
    "top_products", "top_customers", "top_stores", "top_suppliers", "monthly_trend",
    "annual_revenue", "customers_by_country", "best_rated_products", "worst_rated_products",
    "sales_by_rating_band", "mart_reconciliation", "dimension_integrity",
}

NAMES = sorted(n for n in statements() if hasattr(Q, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_duckdb(spark, folder, name):
    source = data_dir(folder)
    cols, rows = duckdb_rows(source, statements()[name])
    got = getattr(Q, name)(spark, source)
    assert_same(got, cols, rows, ordered=name in ORDERED)
