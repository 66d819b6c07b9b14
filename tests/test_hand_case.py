"""A nine-row case worked out by hand: NULL keys, merged attributes that name no pet, padded and
unpadded dates, a NULL date, a NULL price and the rating bands.

Run twice: with broadcast lookups, and with salted shuffle joins.
"""

from __future__ import annotations

import datetime
import tempfile
from decimal import Decimal

import pytest

from snowpaw.operators.joins import JoinPolicy
from snowpaw.plans import analysis
from snowpaw.plans import warehouse as W
from snowpaw.schema import DEFAULTED_SCHEMA, NULLABLE_SCHEMA, RAW_NAMES
from snowpaw.sources.tables import TableStore

BALL = ("Ball", "Acme", "Toy", "Cats")
BONE = ("Bone", "Acme", "Food", "Dogs")
CAGE = ("Cage", "Zeta", "Cage", "Birds")
ANN = ("Ann", "Lee", "a@x")
TOM = ("cat", "Tom", "Siamese")

# (source, customer, pet, product, rating, sale_date, quantity, total)
ROWS = [
    ("a", ANN, TOM, BALL, 4.5, "1/3/2021", 2, 10.0),
    ("b", ANN, TOM, BALL, 3.0, "01/03/2021", 1, 20.0),
    ("a", ("Bob", "Ray", "b@x"), ("cat", "Zed", "Manx"), BALL, 4.5, "2/1/2021", 1, 40.0),
    ("b", ("Bob", "Ray", "b@x"), ("dog", "Ace", "Pug"), BALL, 4.5, "2/1/2021", 1, 80.0),
    ("a", ("Cy", "Fox", None), (None, None, None), BALL, 4.5, "3/1/2021", 1, 160.0),
    ("b", ("Cy", "Fox", ""), ("", "", ""), BONE, 0.0, "3/1/2021", 3, 5.0),
    ("a", ANN, TOM, CAGE, None, "3/15/2021", 1, None),
    ("a", ANN, TOM, BALL, 4.5, "1/1/2022", 4, 7.0),
    ("a", ANN, TOM, BALL, 4.5, None, 1, 320.0),
]

CONSTANT = {
    "id": 1, "customer_age": 30, "customer_country": "Wonderland", "customer_postal_code": "1",
    "seller_first_name": "Sam", "seller_last_name": "Seller", "seller_email": "s@x",
    "seller_country": "Wonderland", "seller_postal_code": "2", "product_quantity": 1,
    "sale_customer_id": 1, "sale_seller_id": 1, "sale_product_id": 1, "store_name": "Shop",
    "store_location": "Main", "store_city": "Town", "store_state": "ST", "store_country": "Land",
    "store_phone": "555", "store_email": "t@x", "product_color": "Red", "product_size": "S",
    "product_material": "Wood", "product_description": "A thing", "product_reviews": 5,
    "product_release_date": "1/1/2020", "product_expiry_date": "1/1/2030",
    "supplier_name": "Supp", "supplier_contact": "Con", "supplier_email": "u@x",
    "supplier_phone": "556", "supplier_address": "1 Road", "supplier_city": "Town",
    "supplier_country": "Land",
}


def _record(row, money):
    source, cust, pet, prod, rating, date, qty, total = row
    rec = dict(CONSTANT)
    rec.update(zip(("customer_first_name", "customer_last_name", "customer_email"), cust))
    rec.update(zip(("customer_pet_type", "customer_pet_name", "customer_pet_breed"), pet))
    rec.update(zip(("product_name", "product_brand", "product_category", "pet_category"), prod))
    rec.update(product_price=money(12.5), product_weight=money(1.0),
               product_rating=None if rating is None else money(rating), sale_date=date,
               sale_quantity=qty, sale_total_price=None if total is None else money(total))
    return tuple(rec[n] for n in RAW_NAMES)


def _decimal(v):
    return Decimal(str(v))


def _feeds(spark):
    a = [_record(r, _decimal) for r in ROWS if r[0] == "a"]
    b = [_record(r, float) for r in ROWS if r[0] == "b"]
    return spark.createDataFrame(a, NULLABLE_SCHEMA), spark.createDataFrame(b, DEFAULTED_SCHEMA)


@pytest.fixture(scope="module", params=["broadcast", "salted"])
def built(spark, request):
    policy = JoinPolicy()
    if request.param == "salted":
        policy = JoinPolicy(broadcast_bytes=0, hot_share=0.5)
    store = TableStore(spark, tempfile.mkdtemp(prefix="hand-", dir="/tmp"))
    W.refresh_warehouse(store, *_feeds(spark), policy)
    return store


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dim_date(built):
    d = built.read("dim_date")
    assert d.count() == 6
    assert d.where("date_key IS NULL AND full_date IS NULL AND year IS NULL").count() == 1
    jan3 = d.where("date_key = 20210103").first()
    assert jan3.full_date == datetime.date(2021, 1, 3) and jan3.day_of_week == 7
    assert jan3.quarter == 1 and jan3.day == 3


def test_dim_pet_and_category(built):
    assert rows(built.read("dim_pet"), "pet_key", "pet_name") == [
        (1, ""), (2, "Zed"), (3, "Tom"), (4, "Ace")]
    assert rows(built.read("dim_category"), "category_key", "category_name") == [
        (1, "Cage"), (2, "Food"), (3, "Toy")]


def test_dim_customer_drops_unmatched_merge(built):
    got = rows(built.read("dim_customer"), "customer_key", "first_name", "email")
    assert got == [(1, "Cy", ""), (2, "Ann", "a@x"), (3, "Cy", None)]


def test_dim_product(built):
    got = [(r.product_key, r.name, r.rating) for r in built.read("dim_product").orderBy("product_key").collect()]
    assert got == [(1, "Ball", 4.5), (2, "Bone", 0.0), (3, "Cage", None)]


def test_fact(built):
    fact = built.read("fact_sales")
    assert fact.count() == 5
    assert sorted(r.sale_key for r in fact.collect()) == [1, 2, 3, 4, 5]
    assert fact.agg({"total_price": "sum"}).first()[0] == pytest.approx(42.0)


def test_marts(built):
    m1 = rows(built.read("report_sales_by_product"), "product_name", "total_revenue",
              "total_quantity_sold", "revenue_rank")
    assert m1 == [("Ball", 37.0, 7, 1), ("Bone", 5.0, 3, 2), ("Cage", None, 1, 3)]
    m2 = rows(built.read("report_sales_by_customer"), "customer_name", "total_purchases",
              "order_count", "avg_check", "purchase_rank")
    assert m2 == [("Ann Lee", 37.0, 4, 9.25, 1), ("Cy Fox", 5.0, 1, 5.0, 2)]
    m3 = rows(built.read("report_sales_by_time"), "year", "month", "monthly_revenue",
              "order_count", "avg_order_size", "cumulative_revenue_ytd")
    assert m3 == [(2021, 1, 30.0, 2, 15.0, 30.0), (2021, 3, 5.0, 2, 2.5, 35.0),
                  (2022, 1, 7.0, 1, 7.0, 7.0)]
    m4 = rows(built.read("report_sales_by_store"), "total_revenue", "order_count", "avg_check")
    assert m4 == [(42.0, 5, 8.4)]
    m5 = rows(built.read("report_sales_by_supplier"), "main_category", "total_revenue", "revenue_rank")
    assert sorted(m5, key=lambda r: r[2]) == [("Toy", 37.0, 1), ("Food", 5.0, 2), ("Cage", None, 3)]
    m6 = rows(built.read("report_product_quality"), "product_name", "quality_rank")
    assert m6 == [("Ball", 1), ("Bone", 2), ("Cage", 3)]


def test_rating_bands(built):
    got = rows(analysis.sales_by_rating_band(built.read("report_product_quality")),
               "rating_group", "product_count", "group_revenue", "avg_sales_volume")
    assert got == [("Высокий (4-5)", 1, 37.0, 7.0), ("Очень низкий (<2)", 2, 5.0, 2.0)]
