"""Plan shapes: built-in expressions only, pruned scans, measured broadcasts, hash
pre-reduction before the string merge, no single-task window on the large numbering path."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from snowpaw.operators.joins import JoinPolicy
from snowpaw.operators.merge import merge_by_max
from snowpaw.operators.numbering import asc, dense_number
from snowpaw.plans import dimensions as D
from snowpaw.plans import queries as Q
from snowpaw.plans import warehouse as W
from snowpaw.plans import marts
from snowpaw.plans.facts import LOOKUPS, unnumbered_fact
from snowpaw.plans.marts import BUILDERS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return W.snowflake_tables(Q.warehouse(spark, sf001))


def test_fact_plan(spark, sf001, tables):
    fact = unnumbered_fact(Q.conformed_rows(spark, sf001), tables)
    plan = plan_of(fact)
    assert not any(node in plan for node in PYTHON_NODES)
    assert len(re.findall("BroadcastHashJoin", plan)) == 6
    assert "SortMergeJoin" not in plan
    formatted = fact._jdf.queryExecution().toString()
    assert "product_description" not in formatted.split("== Physical Plan ==")[1]


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_mart_plans_have_no_python(spark, tables, name):
    plan = plan_of(BUILDERS[name](tables["fact_sales"], tables))
    assert not any(node in plan for node in PYTHON_NODES)


def test_merge_reduces_with_a_hash_aggregate_first(spark, sf001):
    plan = plan_of(D.members(Q.conformed_rows(spark, sf001), D.PRODUCT))
    # Plans print top-down: the sort-based merge, in two steps, sits above the hash aggregate.
    assert plan.count("SortAggregate") == 2
    assert plan.rindex("SortAggregate") < plan.index("HashAggregate")
    between = plan[plan.index("SortAggregate") : plan.rindex("SortAggregate")]
    assert "hashpartitioning(name" in between


def test_merge_shuffles_one_record_for_equal_texts(spark):
    rows = spark.createDataFrame(
        [("a", "red", 1.5, 2), ("a", "red", 9.0, 1), ("a", "blue", None, 7), (None, None, -0.0, None)],
        "name string, color string, price double, reviews int",
    )
    merged = merge_by_max(rows, {"name": "name"}, {"color": "color", "price": "price", "reviews": "reviews"})
    first = plan_of(merged).split("hashpartitioning(")[-1].split(")")[0]
    assert "color" in first and "price" not in first and "reviews" not in first
    assert {str(tuple(r)) for r in merged.collect()} == {"('a', 'red', 9.0, 7, 3)", "(None, None, 0.0, None, 1)"}


def test_sale_rows_get_their_day_before_they_are_shuffled(spark):
    natural = {spec.name: spec.natural for _, spec in LOOKUPS}
    # Made up: every sale has a customer of its own, and all other texts are 'x'.
    texts = [f"'x' AS {c}" for name, cols in natural.items() if name != "dim_customer" for c in cols.values()]
    people = [f"concat('c', id) AS {c}" for c in natural["dim_customer"].values()]
    sales = spark.range(3000).selectExpr(
        *people, *texts, "if(id < 2990, '3/5/2024', NULL) AS sale_date", "1 AS sale_quantity", "2.5D AS sale_total_price"
    )
    dims = {"dim_date": spark.sql("SELECT date'2024-03-05' AS full_date, 20240305 AS date_key")}
    for _, spec in LOOKUPS:
        members, text = (3000, "concat('c', id)") if spec.name == "dim_customer" else (1, "'x'")
        dims[spec.name] = spark.range(members).selectExpr(
            f"int(id) AS {spec.key}", *[f"{text} AS {c}" for c in spec.natural]
        )
    fact = unnumbered_fact(sales, dims, JoinPolicy(broadcast_bytes=20_000))
    plan = plan_of(fact)
    # Plans print top-down: what is joined first stands last.
    assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin [sale_date")
    assert {(r.date_key, r.store_key) for r in fact.collect()} == {(20240305, 0)}
    assert fact.select("customer_key").distinct().count() == 2990


def test_supplier_sums_are_shuffled_without_texts(spark, monkeypatch):
    dims = {
        "dim_supplier": spark.createDataFrame(
            [(1, "s", "x"), (2, "s", "x"), (3, "s", None), (4, "s", None)], "supplier_key int, name string, country string"
        ),
        "dim_product": spark.createDataFrame(
            [(1, 2.0, 1), (2, 4.0, 2), (3, None, 3)], "product_key int, price double, category_key int"
        ),
        "dim_category": spark.createDataFrame(
            [(1, "toy"), (2, "toy"), (3, None)], "category_key int, category_name string"
        ),
    }
    sums = spark.createDataFrame(
        [(1, 1, 10, 1), (2, 1, 20, 3), (2, 2, 5, 4), (3, 3, 7, 1), (4, 3, 1, 1)],
        "supplier_key int, product_key int, revenue int, rows long",
    ).withColumn("revenue", F.col("revenue").cast("decimal(38,6)"))
    shuffled = []

    def number(df, *args):
        shuffled.append(plan_of(df))
        return dense_number(df, *args)

    monkeypatch.setattr(marts, "dense_number", number)
    found = marts.report_sales_by_supplier(sums, dims).collect()
    assert [tuple(r) for r in found] == [("s", "x", "toy", 35.0, 3.0, 2, 1), ("s", None, None, 8.0, None, 1, 2)]
    counted = [part.split(")")[0] for part in shuffled[0].split("hashpartitioning(")[1:] if "product_key" in part.split(")")[0]]
    assert counted and not any("name" in keys for keys in counted)


def test_large_numbering_has_no_window_over_rows(spark):
    df = spark.range(20000).repartition(9).selectExpr("id", "cast(id % 17 as string) as k")
    numbered = dense_number(df, [asc("k"), asc("id")], "n")
    plan = plan_of(numbered)
    # The only window is the one over per-partition counts, inside the broadcast side.
    assert plan.count("Window") == 1
    assert "BroadcastHashJoin" in plan
    assert sorted(r.n for r in numbered.collect()) == list(range(1, 20001))


@pytest.mark.parametrize("name", ["mart_reconciliation", "dimension_integrity", "fact_row_losses"])
def test_no_nested_loop_or_cartesian_joins(spark, sf001, name):
    plan = plan_of(getattr(Q, name)(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
