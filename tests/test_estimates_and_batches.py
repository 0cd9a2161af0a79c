"""Approximate counts against exact ones, and arrival-time batching against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderlake.jobs import reports, streams
from tests import bruteforce as B
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_customers_per_country_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    exact = {r["country"]: r["customers"] for r in reports.customers_per_country(spark, data_dir).collect()}
    approx = {r["country"]: r["customers"] for r in reports.approx_customers_per_country(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for country, n in exact.items():
        assert abs(approx[country] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_approx_total_orders_within_five_percent(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    exact = reports.sales_kpis(spark, data_dir).first()
    approx = reports.approx_total_orders(spark, data_dir).first()
    for name in ("total_orders", "total_products"):
        assert abs(approx[name] - exact[name]) <= 0.05 * exact[name]


def test_timed_flush_lands_files_of_at_most_eight_records(spark, small_dir):
    msgs = pq.read_table(os.path.join(small_dir, "order_messages.parquet")).to_pylist()
    files = streams.batch_by_time(spark, small_dir).collect()
    assert all(1 <= f["records"] <= 8 for f in files)
    assert sum(f["records"] for f in files) == sum(1 for m in msgs if m["error"] is None and B.decode_value(m["value"])[0])


def test_demand_forecast_is_near_the_actual_weeks(spark, medium_dir):
    from datetime import date, timedelta

    forecast = {(r["product_category"], r["week_start"]): r["units"] for r in reports.category_demand_forecast(spark, medium_dir).collect()}
    actual, plain = Counter(), Counter()
    for r in reports.silver_orders(spark, medium_dir).select("product_category", "order_date", "quantity").collect():
        actual[r["product_category"], date(2024, 12, 1) + timedelta(days=(r["order_date"] - date(2024, 12, 1)).days // 7 * 7)] += r["quantity"]
        if date(2024, 11, 3) <= r["order_date"] <= date(2024, 11, 30):
            plain[r["product_category"]] += r["quantity"] / 4
    assert min(forecast.values()) >= 0
    error = sum(abs(units - actual[key]) for key, units in forecast.items())
    assert error <= 1.2 * sum(abs(plain[key[0]] - actual[key]) for key in forecast)


def test_stream_batch_metrics_account_for_every_message(spark, small_dir):
    msgs = pq.read_table(os.path.join(small_dir, "order_messages.parquet")).to_pylist()
    ok = sum(1 for m in msgs if m["error"] is None and B.decode_value(m["value"])[0])
    rows = streams.stream_batch_metrics(spark, small_dir).collect()
    assert sum(r["messages_read"] for r in rows) == len(msgs)
    assert sum(r["records_landed"] for r in rows) == ok
    assert all(r["files_written"] >= math.ceil(r["records_landed"] / 8) for r in rows)
    assert {r["destination"] for r in rows} == {"landed"}
