"""Queries about customers, prices and products over time; every function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.jobs.reports import AS_OF, raw_orders
from orderlake.operators import activity, prices
from orderlake.operators.identities import customer_identities as identities_of
from orderlake.operators.layers import Layers, layers_from_raw
from orderlake.session import new_run_dir


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return layers_from_raw(raw_orders(spark, data_dir), AS_OF)


def buying_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's buying periods, split at pauses of more than 30 days."""
    return activity.buying_sessions(_layers(spark, data_dir).fct_order)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active per day, week and month, from stored daily summaries."""
    path = f"{new_run_dir(spark, 'daily-customers')}/summaries"
    activity.daily_customers(_layers(spark, data_dir).fct_order).write.parquet(path)
    return activity.active_customers(spark.read.parquet(path))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose unit price is far from the product's usual one."""
    return prices.price_outliers(_layers(spark, data_dir).fct_order)


def monthly_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price levels per category and month."""
    return prices.monthly_category_prices(_layers(spark, data_dir).orders_with_category)


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``account_id, customer_name, country`` of every customer, as of their latest order."""
    return _layers(spark, data_dir).latest_customers.select(F.col("customer_id").alias("account_id"), "customer_name", "country")


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer accounts that probably belong to one person."""
    return identities_of(customer_accounts(spark, data_dir))
