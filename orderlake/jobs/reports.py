"""Queries over the raw order table: layers, reports, checks and diagnostics.

Each query builds the layers it needs from ``raw_orders`` in the same plan,
so Spark prunes columns and pushes filters down to the Parquet scan.  Jobs
that publish the layers for many readers (``build_layers``) write silver once
and build gold from the written table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import customers, diagnostics, quality, reports, trends
from orderlake.operators.as_of import star_as_of
from orderlake.operators.cleanse import bronze
from orderlake.operators.layers import Layers, layers_from_raw, layers_from_silver
from orderlake.operators.star import join_customer, join_product, orders_in_country
from orderlake.plans.layers import BuiltLayers, build_layers, gate
from orderlake.schemas import DEFAULT_AS_OF
from orderlake.session import new_run_dir, use_utc
from orderlake.sources.tables import as_view, read_table

AS_OF = DEFAULT_AS_OF


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "raw_orders")


def _published(spark: SparkSession, data_dir: str, gold_tables: tuple[str, ...]) -> BuiltLayers:
    """Write silver once below the shared folder and build the named gold tables from it."""
    return build_layers(spark, raw_orders(spark, data_dir), new_run_dir(spark, "layers"), AS_OF, "v1", gold_tables)


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return layers_from_raw(raw_orders(spark, data_dir), AS_OF)


def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze: every raw row, published as the view ``bronze_orders``."""
    return as_view(bronze(raw_orders(spark, data_dir)), "bronze_orders")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver, written as a table and read back."""
    return _published(spark, data_dir, ()).silver


def fct_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact, built from written silver and published as a gold table."""
    return _published(spark, data_dir, ("fct_order",)).gold["fct_order"]


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, ("dim_customer",)).gold["dim_customer"]


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, ("dim_product",)).gold["dim_product"]


def dim_customer_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).latest_customers


def dim_product_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).latest_products


def star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layers(spark, data_dir).star


def category_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_price_bands(_layers(spark, data_dir).orders_with_category)


def join_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return join_customer(lay.fct_order, lay.dim_customer)


def join_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return join_product(lay.fct_order, lay.dim_product)


def orders_in_us_and_canada(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return orders_in_country(lay.fct_order, lay.dim_customer, ["US", "Canada"])


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(_layers(spark, data_dir).fct_order)


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return reports.revenue_by_country(lay.fct_order, lay.dim_customer)


def category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return reports.category_volume(lay.fct_order, lay.dim_product)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return reports.revenue_by_category(lay.fct_order, lay.dim_product)


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customers_per_country(_layers(spark, data_dir).dim_customer)


def approx_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_customers_per_country(_layers(spark, data_dir).silver)


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_kpis(_layers(spark, data_dir).fct_order)


def approx_total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_total_orders(_layers(spark, data_dir).fct_order)


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_share(_layers(spark, data_dir).fct_order, "payment_method")


def order_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.order_share(_layers(spark, data_dir).fct_order, "order_status")


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_weekday(_layers(spark, data_dir).fct_order)


def revenue_date_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_date_drill(_layers(spark, data_dir).fct_order)


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_status(_layers(spark, data_dir).fct_order)


def daily_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_status_mix(_layers(spark, data_dir).fct_order)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_order_summary(_layers(spark, data_dir).fct_order)


def top_customers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(_layers(spark, data_dir).fct_order, by="revenue", n=10)


def top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(_layers(spark, data_dir).fct_order, by="orders", n=10)


def top_customer_names_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return reports.top_customer_names(lay.fct_order, lay.dim_customer, n=10)


def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return reports.top_categories(lay.fct_order, lay.dim_product, by="revenue", n=3)


def top_categories_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = _layers(spark, data_dir)
    return reports.top_categories(lay.fct_order, lay.dim_product, by="quantity", n=3)


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_layers(spark, data_dir).fct_order, by="revenue", n=10)


def top_products_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products(_layers(spark, data_dir).fct_order, by="orders", n=10)


def most_common_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_common(_layers(spark, data_dir).fct_order, "order_status")


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_per_country(_layers(spark, data_dir).orders_with_customer, n=3)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_per_category(_layers(spark, data_dir).orders_with_category, n=3)


def payment_method_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_method_by_country(_layers(spark, data_dir).orders_with_customer)


def monthly_revenue_by_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_country_category(_layers(spark, data_dir).star)


def dq_duplicate_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique(raw_orders(spark, data_dir), ["transaction"])


def dq_invalid_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_allowed(_layers(spark, data_dir).dim_customer, "country", quality.ALLOWED_COUNTRIES)


def dq_negative_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_non_negative(raw_orders(spark, data_dir), "quantity")


def column_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_checks(raw_orders(spark, data_dir))


def quality_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, then run the gate on it; the report is returned (the gate would fail the run)."""
    return gate(_published(spark, data_dir, ("dim_customer", "fct_order")), fail=False)


def quality_gate_with_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the gate, tolerating up to 5% of customer rows with country 'unknown'."""
    return gate(_published(spark, data_dir, ("dim_customer", "fct_order")), fail=False, unknown_share=0.05)


def duplicate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.duplicate_keys(raw_orders(spark, data_dir), "transaction", n=10)


def loaded_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.loaded_transactions(raw_orders(spark, data_dir))


def future_dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.future_dated_orders(raw_orders(spark, data_dir), AS_OF)


def silver_drop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.silver_drop_summary(raw_orders(spark, data_dir), AS_OF)


def customer_dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.customer_dimension_conflicts(_layers(spark, data_dir).dim_customer)


def reconcile_source_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.reconcile_source_to_raw(
        read_table(spark, data_dir, "source_orders"), raw_orders(spark, data_dir)
    )


def revenue_by_latest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_latest_country(_layers(spark, data_dir).orders_with_customer)


def monthly_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_repeat_customers(_layers(spark, data_dir).fct_order)


def cancellation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.cancellation_spikes(_layers(spark, data_dir).fct_order)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per category for the four weeks after 30 November 2024, from the orders up to then."""
    as_of = "2024-11-30"
    return trends.category_demand_forecast(layers_from_raw(raw_orders(spark, data_dir), as_of).silver, as_of)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_history(_layers(spark, data_dir).silver)


def customer_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers_from_silver(_published(spark, data_dir, ()).silver)
    return customers.customer_follow_up(reports.customer_order_summary(lay.fct_order), lay.latest_customers)


def star_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the name and country that its customer had on the order date."""
    lay = layers_from_silver(_published(spark, data_dir, ()).silver)
    return star_as_of(lay.fct_order, customers.customer_history(lay.silver))
