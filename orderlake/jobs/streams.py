"""Queries that run the streaming jobs over the order topic and read their output back.

Each query reads the ``order_messages`` table as a stream from the earliest
message, runs until it has caught up, and returns what the stream wrote.  All
state (checkpoints, landed files, versions) goes to a new folder below the
session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.jobs.reports import AS_OF
from orderlake.plans.increment import PipelinePaths, run_increment
from orderlake.session import new_run_dir, use_utc
from orderlake.sources.tables import read_table
from orderlake.streaming import best_sellers, landing, redeliveries, silver
from orderlake.streaming.topic import subscribe_files


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribe_files(use_utc(spark), os.path.join(data_dir, "order_messages.parquet"))


def _spread(spark: SparkSession) -> int:
    # The topic table is one file, hence one input partition; spread the small files' writes.
    return spark.sparkContext.defaultParallelism


def land_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "land")
    run = landing.land(
        _topic(spark, data_dir), f"{run_dir}/landing", f"{run_dir}/_checkpoints", spread=_spread(spark)
    )
    run.await_done()
    return landing.read_landed(spark, f"{run_dir}/landing")


def resume_landing_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start landing, stop it while its first batch is being written, restart twice from the checkpoint."""
    run_dir = new_run_dir(spark, "resume")
    out, ckpt = f"{run_dir}/landing", f"{run_dir}/_checkpoints"
    first = landing.land(_topic(spark, data_dir), out, ckpt, interval="1 second", spread=_spread(spark))
    for query_checkpoint in ("landing", "quarantine"):
        landing.wait_for_planned_batch(spark, f"{ckpt}/{query_checkpoint}", 0)
    first.stop()
    for _ in range(2):
        landing.land(_topic(spark, data_dir), out, ckpt, spread=_spread(spark)).await_done()
    return landing.read_landed(spark, out)


def _fail_twice(batch_id: int, attempt: int) -> bool:
    # Failure drill: the first two attempts of every batch fail.
    return attempt < 3


def retry_failed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "retry")
    query = landing.land_with_retry(
        _topic(spark, data_dir),
        f"{run_dir}/out",
        f"{run_dir}/_checkpoint",
        attempts=3,
        fail=_fail_twice,
        spread=_spread(spark),
    )
    query.awaitTermination()
    return landing.read_retry_output(spark, f"{run_dir}/out")


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "batch-metrics")
    query = landing.land_with_retry(
        _topic(spark, data_dir), f"{run_dir}/out", f"{run_dir}/_checkpoint", spread=_spread(spark)
    )
    query.awaitTermination()
    return landing.read_batch_metrics(spark, f"{run_dir}/out")


def batch_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic with a flush every 30 seconds and files of at most 8 records; records per landed file.

    The consumer is stopped after its first flush, which takes all that is on the topic.
    """
    run_dir = new_run_dir(spark, "timed-flush")
    out = f"{run_dir}/landing"
    run = landing.land(_topic(spark, data_dir), out, f"{run_dir}/_checkpoints", interval="30 seconds", spread=_spread(spark))
    try:
        run.await_flush()
    finally:
        run.stop()
    return landing.landed_file_sizes(spark, out)


def _silver_stream(spark: SparkSession, data_dir: str) -> str:
    run_dir = new_run_dir(spark, "silver-stream")
    query = silver.start_silver_stream(_topic(spark, data_dir), f"{run_dir}/tables", f"{run_dir}/_checkpoint", AS_OF)
    query.awaitTermination()
    return f"{run_dir}/tables"


def streaming_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.current(spark, _silver_stream(spark, data_dir), "silver_orders")


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.current(spark, _silver_stream(spark, data_dir), "daily_revenue")


def streaming_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.current(spark, _silver_stream(spark, data_dir), "sales_kpis")


def land_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic; a message delivered again within 24 hours lands once."""
    run_dir = new_run_dir(spark, "land-once")
    redeliveries.land_once(_topic(spark, data_dir), run_dir, f"{run_dir}/_checkpoint").awaitTermination()
    return redeliveries.read_landed_once(spark, run_dir)


def streaming_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per UTC hour of arrival, without redeliveries."""
    run_dir = new_run_dir(spark, "hourly-sales")
    redeliveries.keep_hourly_sales(_topic(spark, data_dir), run_dir, f"{run_dir}/_checkpoint", AS_OF).awaitTermination()
    return redeliveries.hourly_report(spark, run_dir).read()


def streaming_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most ordered products of the topic, from a summary of fixed size."""
    run_dir = new_run_dir(spark, "best-sellers")
    best_sellers.keep_best_sellers(_topic(spark, data_dir), run_dir, f"{run_dir}/_checkpoint").awaitTermination()
    return best_sellers.best_sellers(spark, run_dir)


def run_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three daily increments over the source file (the last finds nothing new); the final fact."""
    paths = PipelinePaths(new_run_dir(spark, "pipeline"))
    source = read_table(use_utc(spark), data_dir, "source_orders")
    total = source.count()
    half_slices = max(1, (total // 8) // 2)
    result = None
    for max_slices in (half_slices, None, None):
        result = run_increment(
            spark,
            source,
            paths,
            AS_OF,
            slice_size=8,
            max_slices=max_slices,
            fail_on_gate=False,
            landing_spread=_spread(spark),
        )
    return result.layers.gold["fct_order"]
