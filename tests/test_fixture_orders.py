"""Cleansing, star schema, reports and checks on a small hand-made dirty order set.

The 18 rows below are invented for this test; each exercises one rule or its
NULL case (copies, later versions, filters before de-duplication, unknown and
wrongly cased countries, bad quantities, a NULL price, a NULL product id, a
same-day tie and NULL transactions).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.operators import quality, reports
from orderlake.operators.cleanse import silver
from orderlake.operators.layers import layers_from_raw
from orderlake.operators.star import latest_customers, star
from orderlake.schemas import RAW_SCHEMA

AS_OF = "2024-01-31"

ROWS = [
    ("T01", "2024-01-01", 1, "Ada Moss", "US", 10, "Electronics", 2, "100.00", "Credit Card", "Delivered"),
    ("T01", "2024-01-01", 1, "Ada Moss", "US", 10, "Electronics", 2, "100.00", "Credit Card", "Delivered"),
    ("T02", "2024-01-02", 2, "Ben Ito", "UK", 20, "Clothing", 1, "30.00", "PayPal", "Processing"),
    ("T02", "2024-01-03", 2, "Ben Ito", "UK", 20, "Clothing", 1, "30.00", "PayPal", "Shipped"),
    ("T03", "2024-01-03", 3, "Cy Rao", "Germany", 30, "Books", 0, "12.50", "Credit Card", "Delivered"),
    ("T04", "2024-01-08", 4, "Di Lund", "us", 30, "Books", -3, "12.50", "Bank Transfer", "Cancelled"),
    ("T05", "2024-01-08", None, "No Id", "US", 10, "Electronics", 1, "100.00", "PayPal", "Delivered"),
    ("T06", "2024-01-05", 1, "Ada Moss", "US", 40, "Toys", 4, "5.25", "PayPal", "Shipped"),
    ("T06", "2024-02-01", 1, "Ada Moss", "US", 40, "Toys", 4, "5.25", "PayPal", "Delivered"),
    ("T07", None, 2, "Ben Ito", "UK", 20, "Clothing", 1, "30.00", "PayPal", "Delivered"),
    ("T08", "2024-01-31", 1, "Ada Moss", "Canada", 20, "Clothing", None, "30.00", "Credit Card", "Delivered"),
    ("T09", "2024-01-06", 5, 'Eve "E", Jr', "France", 10, "Electronics", 1, None, "Credit Card", "Processing"),
    ("T10", "2024-01-07", 6, "Ben Ito", "Denmark", 20, "Clothing", 10, "30.00", "Credit Card", "Delivered"),
    ("T11", "2024-01-07", 7, "Fay Orr", "Australia", None, "Toys", 2, "8.00", "PayPal", "Delivered"),
    ("T12", "2024-01-09", 2, "Ben Ito", "UK", 30, "Books", 1, "12.50", "PayPal", "Processing"),
    ("T12", "2024-01-09", 2, "Ben Ito", "UK", 30, "Books", 1, "12.50", "PayPal", "Shipped"),
    (None, "2024-01-10", 7, "Fay Orr", "Australia", 40, "Toys", 1, "5.25", "PayPal", "Shipped"),
    (None, "2024-01-11", 7, "Fay Orr", "Australia", 40, "Toys", 2, "5.25", "PayPal", "Shipped"),
]


@pytest.fixture(scope="module")
def raw(spark):
    typed = [
        (r[0], dt.date.fromisoformat(r[1]) if r[1] else None, r[2], r[3], r[4], r[5], r[6], r[7],
         Decimal(r[8]) if r[8] else None, r[9], r[10])
        for r in ROWS
    ]
    return spark.createDataFrame(typed, RAW_SCHEMA)


@pytest.fixture(scope="module")
def layers(raw):
    return layers_from_raw(raw, AS_OF)


def test_silver_survivors(layers):
    got = {r["transaction"]: r for r in layers.silver.collect()}
    assert len(got) == 11
    assert set(got) == {"T01", "T02", "T03", "T04", "T06", "T08", "T09", "T10", "T11", "T12", None}
    assert got["T02"]["order_date"] == dt.date(2024, 1, 3)
    assert got["T03"]["country"] == "unknown" and got["T03"]["quantity"] == 1
    assert got["T04"]["country"] == "unknown" and got["T04"]["quantity"] == 1
    assert got["T06"]["order_date"] == dt.date(2024, 1, 5)
    assert got["T08"]["quantity"] == 1
    assert got["T12"]["order_status"] == "Shipped"
    assert got[None]["order_date"] == dt.date(2024, 1, 11)
    assert {r["rn"] for r in got.values()} == {1}


def test_silver_ignores_order_and_partitioning(raw):
    base = sorted(map(tuple, silver(raw, AS_OF).collect()), key=repr)
    shuffled = raw.unionByName(raw).repartition(7).orderBy("price")
    assert sorted(map(tuple, silver(shuffled, AS_OF).collect()), key=repr) == base


def test_gold_sizes_and_reports(layers):
    assert layers.dim_customer.count() == 8
    assert layers.dim_customer.select("customer_id").distinct().count() == 7
    assert layers.dim_product.count() == 5
    assert layers.fct_order.count() == 11
    daily = {r["order_date"].day: r["revenue"] for r in reports.daily_revenue(layers.fct_order).collect()}
    assert daily == {1: Decimal("200.00"), 3: Decimal("42.50"), 5: Decimal("21.00"), 6: None,
                     7: Decimal("316.00"), 8: Decimal("12.50"), 9: Decimal("12.50"), 11: Decimal("10.50"),
                     31: Decimal("30.00")}
    by_country = [(r["country"], r["revenue"]) for r in reports.revenue_by_country(layers.fct_order, layers.dim_customer).collect()]
    assert by_country == [("Denmark", Decimal("300.00")), ("Canada", Decimal("251.00")), ("US", Decimal("251.00")),
                          ("UK", Decimal("42.50")), ("Australia", Decimal("26.50")), ("unknown", Decimal("25.00")),
                          ("France", None)]
    volume = [(r[0], r[1], r[2]) for r in reports.category_volume(layers.fct_order, layers.dim_product).collect()]
    assert volume == [("Books", 3, 3), ("Clothing", 3, 12), ("Electronics", 2, 3), ("Toys", 2, 6)]
    kpis = reports.sales_kpis(layers.fct_order).first()
    assert tuple(kpis) == (Decimal("645.00"), 26, 11, 5)
    weekday = [r["revenue"] for r in reports.revenue_by_weekday(layers.fct_order).collect()]
    assert weekday == [Decimal("212.50"), Decimal("12.50"), Decimal("72.50"), Decimal("10.50"), Decimal("21.00"),
                       None, Decimal("316.00")]
    top = [(r["customer_id"], r["revenue"], r["orders"]) for r in reports.top_customers(layers.fct_order, "revenue", 3).collect()]
    assert top == [("6", Decimal("300.00"), 1), ("1", Decimal("251.00"), 3), ("2", Decimal("42.50"), 2)]
    cats = [r["product_category"] for r in reports.top_categories(layers.fct_order, layers.dim_product, "revenue", 3).collect()]
    assert cats == ["Clothing", "Electronics", "Books"]


def test_quality_gate_reports_and_fails_on_country(layers):
    report = quality.quality_report(layers.fct_order, layers.dim_customer)
    rows = [(r["check_name"], r["bad_rows"], r["passed"]) for r in report.collect()]
    assert rows == [("duplicate_transaction", 0, True), ("invalid_country", 2, False), ("negative_quantity", 0, True)]
    with pytest.raises(quality.QualityGateError, match="invalid_country failed with 2") as failed:
        quality.enforce(report)
    assert len(failed.value.report) == 3


def test_star_needs_unique_dimensions(layers):
    looked_up = star(layers.fct_order, latest_customers(layers.silver), layers.latest_products)
    assert looked_up.count() == 11
    # The distinct-combination dimension repeats customer 1, so the lookup fails.
    with pytest.raises(Exception, match="dimension repeats customer_id"):
        star(layers.fct_order, layers.dim_customer, layers.latest_products).collect()
