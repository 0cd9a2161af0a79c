"""Queries over the ingest side: the source file, the topic and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import new_run_dir, use_utc
from orderlake.sources import backlog, landing, messages, source_file
from orderlake.sources.landed_diagnostics import replayed_files
from orderlake.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "landed_files")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "order_messages")


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(use_utc(spark), data_dir, "source_orders")


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode(_messages(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.redelivered(_messages(spark, data_dir))


def message_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.arrival_lag(_messages(spark, data_dir))


def landing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_layout(_files(spark, data_dir))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.ingest_metrics(_files(spark, data_dir))


def replayed_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return replayed_files(_files(spark, data_dir))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_rejects(_files(spark, data_dir))


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed file into a new raw table, then load again (nothing new); read it back."""
    table = landing.RawTable(spark, new_run_dir(spark, "raw-orders")).ensure()
    files = _files(spark, data_dir)
    table.load(files, only_new=True)
    table.load(files, only_new=True)
    return table.read()


def reload_all_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original loader: three runs, each appending every landed file again."""
    table = landing.RawTable(spark, new_run_dir(spark, "raw-orders-reload")).ensure()
    files = _files(spark, data_dir)
    for _ in range(3):
        table.load(files, only_new=False)
    return table.read()


def source_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_file.field_errors(_source(spark, data_dir))


def offset_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_file.offset_slice(_source(spark, data_dir), offset=16, n=8)


def drain_source_in_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All slices of 8 from offset 0, computed in one pass; the cursor log is saved."""
    run_dir = new_run_dir(spark, "drain")
    summary = source_file.slice_summary(_source(spark, data_dir), n=8)
    summary.write.parquet(f"{run_dir}/cursor_log")
    return spark.read.parquet(f"{run_dir}/cursor_log")


def publish_source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every source row in slices of 8, then rerun (nothing resent); read the topic back."""
    run_dir = new_run_dir(spark, "publish")
    cursor = source_file.Cursor(spark, f"{run_dir}/_cursor")
    source = _source(spark, data_dir)
    source_file.publish(source, f"{run_dir}/topic", cursor, n=8)
    source_file.publish(source, f"{run_dir}/topic", cursor, n=8)
    return spark.read.parquet(f"{run_dir}/topic").select("line_no", "slice_no", "value")


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.schema_drift(_messages(spark, data_dir))


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    commits, manifest = (read_table(spark, data_dir, name) for name in ("landing_commits", "load_manifest"))
    return backlog.landing_backlog(_messages(spark, data_dir), commits, _files(spark, data_dir), manifest)


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all landed records to few columnar files, then again (nothing new); the copy read back."""
    path = new_run_dir(spark, "compacted-landing")
    landing.compact(_files(spark, data_dir), path)
    return landing.compact(_files(spark, data_dir), path)
