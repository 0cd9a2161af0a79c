"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import pytest

from orderlake.jobs import ingest, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_BATCH = [
    reports.silver_orders, reports.daily_revenue, reports.revenue_by_country, reports.star_lookup,
    reports.top_customers_per_country, reports.column_checks, reports.silver_drop_summary,
    reports.payment_method_share, ingest.decode_order_messages, ingest.load_rejects, ingest.landing_layout,
    ingest.source_field_errors, ingest.drain_source_in_slices,
]


@pytest.mark.parametrize("query", ALL_BATCH, ids=[q.__name__ for q in ALL_BATCH])
def test_no_python_in_the_plan(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_filters_reach_the_scan(spark, small_dir):
    plan = _plan(reports.daily_revenue(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id)" in plan or "IsNotNull(customer_id)" in plan
    assert "LessThanOrEqual(order_date,2024-12-31)" in plan


def test_columns_are_pruned(spark, small_dir):
    plan = _plan(reports.dq_negative_quantity(spark, small_dir))
    assert "ReadSchema: struct<quantity:int>" in plan


@pytest.mark.parametrize(
    "query", [reports.daily_revenue, reports.daily_status_mix, reports.customer_order_summary, ingest.landing_layout]
)
def test_no_single_partition_exchange(spark, small_dir, query):
    assert "SinglePartition" not in _plan(query(spark, small_dir))


def test_dedupe_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(reports.daily_revenue(spark, small_dir))
    assert "partial_max" in plan


@pytest.mark.parametrize("query", [reports.top_customers_per_country, reports.top_products_per_category])
def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_column_checks_use_one_shuffle_of_pairs(spark, small_dir):
    plan = _plan(reports.column_checks(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(column_name") == 2
    assert plan.count("FileScan parquet") == 1


def test_star_lookup_forces_no_broadcast(spark, small_dir):
    logical = reports.star_lookup(spark, small_dir)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in logical.lower()


def test_customer_names_are_joined_to_sums_not_to_orders(spark):
    from pyspark.sql import functions as F

    from orderlake.operators.reports import top_customer_names

    # Made-up orders of one guest account that has two names, one of them in two countries.
    fct = spark.range(1000).select(F.lit("1").alias("customer_id"), F.col("id").cast("string").alias("transaction"), F.lit("2.00").cast("decimal(21,2)").alias("total_amount"))
    names = spark.createDataFrame([("1", "Ann", "US"), ("1", "Ann", "UK"), ("1", "Bo", "US")], "customer_id string, customer_name string, country string")
    top = top_customer_names(fct, names)
    assert [(r["customer_name"], int(r["revenue"]), r["orders"]) for r in top.collect()] == [("Ann", 4000, 1000), ("Bo", 2000, 1000)]
    assert "transaction" not in top._jdf.queryExecution().optimizedPlan().toString()
