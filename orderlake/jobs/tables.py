"""Queries that write tables: layer builds, silver maintenance and bucketed gold.

Each query writes below a new folder under the session's shared checkpoint
folder and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.reports import AS_OF
from orderlake.operators.cleanse import clean_rows
from orderlake.operators.layers import layers_from_raw
from orderlake.plans.gold_layout import write_bucketed_fact
from orderlake.plans.layers import build_layers
from orderlake.plans.running_report import RunningReport, differences, figures
from orderlake.plans.upsert import change_feed, merge_silver, unseen_transactions, upsert_silver, with_same_transaction
from orderlake.session import new_run_dir, use_utc
from orderlake.sources.tables import VersionedTable, read_table


def build_layers_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "layers")
    built = build_layers(spark, read_table(use_utc(spark), data_dir, "raw_orders"), run_dir, AS_OF, "v1")
    return built.row_counts()


def incremental_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw_orders into orders_current and publish the result as a new silver version."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'silver-upsert')}/silver_orders")
    current = read_table(use_utc(spark), data_dir, "orders_current")
    merged = upsert_silver(current, read_table(use_utc(spark), data_dir, "raw_orders"), AS_OF)
    return table.publish(merged, "merged")


def insert_unseen_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append to a copy of orders_current the silver rows of unseen transactions; return those rows."""
    run_dir = new_run_dir(spark, "silver-insert")
    current = read_table(use_utc(spark), data_dir, "orders_current")
    current.write.parquet(f"{run_dir}/silver_orders")
    new_rows = unseen_transactions(
        spark.read.parquet(f"{run_dir}/silver_orders"), read_table(use_utc(spark), data_dir, "raw_orders"), AS_OF
    )
    new_rows.write.mode("overwrite").parquet(f"{run_dir}/appended")
    appended = spark.read.parquet(f"{run_dir}/appended")
    appended.write.mode("append").parquet(f"{run_dir}/silver_orders")
    return appended


def write_bucketed_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "bucketed-gold")
    fct = layers_from_raw(read_table(use_utc(spark), data_dir, "raw_orders"), AS_OF).fct_order
    return write_bucketed_fact(fct, "fct_order_bucketed", f"{run_dir}/tables", buckets=8)


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows that merging raw_orders into orders_current inserts or updates."""
    return change_feed(read_table(use_utc(spark), data_dir, "orders_current"), incremental_silver_upsert(spark, data_dir))


def restate_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily report over orders_current, bring it up to date with raw_orders, and list the days that changed.

    Only orders that the load holds are compared; the report takes their differences.
    """
    current = read_table(use_utc(spark), data_dir, "orders_current")
    report = RunningReport(spark, f"{new_run_dir(spark, 'daily-report')}/by_date", "order_date", "date")
    report.apply(figures(current, "order_date"), version=0)
    cleaned = clean_rows(read_table(spark, data_dir, "raw_orders"), AS_OF)
    old = with_same_transaction(current, cleaned)
    report.apply(differences(old, merge_silver(old, cleaned), "order_date"), version=1)
    return report.restated(1)
