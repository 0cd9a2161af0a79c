"""Keeping silver, and reports over it, current from the order topic.

Each micro-batch is decoded, validated with the loader's rules (invalid
records are quarantined with the batch id), cleaned and merged into silver by
the latest version per transaction.  Silver is one Parquet table partitioned
by a hash of the transaction, and a batch replaces only the parts that hold
its transactions.  Daily revenue and the KPIs are kept by differences
(:mod:`orderlake.plans.running_report`).

What a batch changes is written before silver is touched.  A batch that is
repeated after a stop finds it there, so no difference is lost or counted
twice, and the merge itself gives the same rows again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.cleanse import clean_rows, silver
from orderlake.plans.running_report import FIGURES, RunningReport, added_up, differences
from orderlake.plans.upsert import merge_silver, with_same_transaction
from orderlake.schemas import ORDER_FIELDS, RAW_SCHEMA
from orderlake.sources.landing import validated
from orderlake.sources.messages import decode, landing_records
from orderlake.sources.tables import path_exists

# Parts of silver: choose so many that a typical batch touches few of them, or that each has a few hundred MB.
PARTS = 64


def typed_records(decoded: DataFrame) -> DataFrame:
    """Landing records with the loader's ``reason`` and typed columns (11 fields always present)."""
    texts = landing_records(decoded).select(F.array(*ORDER_FIELDS).alias("fields"))
    return validated(texts)


def _part() -> Column:
    return F.pmod(F.hash("transaction"), F.lit(PARTS)).alias("part")


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """The streamed silver table with its ``part``; empty before the first batch."""
    path = f"{root}/silver_orders"
    schema = silver(spark.createDataFrame([], RAW_SCHEMA)).schema.add("part", "integer")
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _reports(spark: SparkSession, root: str) -> tuple[RunningReport, RunningReport]:
    return RunningReport(spark, f"{root}/by_date", "order_date", "date"), RunningReport(spark, f"{root}/by_product", "product_id", "string")


def start_silver_stream(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    as_of: str | date | None,
    *,
    interval: str | None = None,
    with_reports: bool = True,
) -> StreamingQuery:
    """Start the streaming upsert of silver (and its reports) below ``root``."""
    root = root.rstrip("/")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is decoded once and used by the rejects, the differences and the merge.
        checked = typed_records(decode(batch, keep=["value"])).persist()
        try:
            checked.where(F.col("reason").isNotNull()).select("fields", "reason").write.mode("overwrite").parquet(f"{root}/_rejects/batch_id={batch_id}")
            cleaned = clean_rows(checked.where(F.col("reason").isNull()).select(*ORDER_FIELDS), as_of)
            touched = [r.part for r in cleaned.select(_part()).distinct().collect()]
            current = read_silver(spark, root).where(F.col("part").isin(touched))
            changes = f"{root}/_changes/batch_id={batch_id}"
            if with_reports and not path_exists(spark, f"{changes}/_SUCCESS"):
                old = with_same_transaction(current, cleaned)
                differences(old, merge_silver(old, cleaned), "order_date", "product_id").write.mode("overwrite").parquet(changes)
            merged = merge_silver(current, cleaned).withColumn("part", _part())
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{root}/silver_orders")
        finally:
            checked.unpersist()
        if with_reports:
            for report in _reports(spark, root):
                report.apply(added_up(spark.read.parquet(changes), report.key), batch_id)

    writer = messages.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
    return writer.start()


def current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the stream's tables as it is now: ``silver_orders``, ``daily_revenue`` or ``sales_kpis``."""
    root = root.rstrip("/")
    if name == "silver_orders":
        return read_silver(spark, root).drop("part")
    by_date, by_product = _reports(spark, root)
    if name == "daily_revenue":
        return by_date.read().select("order_date", "revenue")
    totals = by_date.read().agg(
        F.sum("revenue").cast(FIGURES["revenue"]).alias("total_revenue"),
        F.sum("units").alias("total_quantity"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
    )
    products = by_product.read().agg(F.count(F.lit(1)).alias("total_products"))
    return totals.withColumn("total_products", products.scalar())
