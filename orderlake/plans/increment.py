"""One daily increment of the pipeline, end to end, in one Spark application.

publish the next source slices -> land new messages (from the landing
checkpoint) -> load new landed files into raw -> rebuild bronze, silver and
gold -> run the quality gate.  Every step keeps its own position (cursor,
stream checkpoint, loaded-file manifest), so each source row is loaded
exactly once however many increments run and however rows fall into slices
and files.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.layers import BuiltLayers, build_layers, gate
from orderlake.sources.landing import RawTable
from orderlake.sources.source_file import Cursor, publish, read_orders_csv
from orderlake.streaming.landing import land

TOPIC_SCHEMA = "line_no bigint, slice_no bigint, value string"


@dataclass(frozen=True)
class PipelinePaths:
    """Where an increment keeps its state; every path should be on shared storage."""

    root: str

    @property
    def cursor(self) -> str:
        return f"{self.root}/producer/_cursor"

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def landing_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/landing"

    @property
    def load_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/load"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_orders"

    @property
    def layers(self) -> str:
        return f"{self.root}/layers"


@dataclass
class IncrementResult:
    rows_sent: int
    next_offset: int
    messages_landed: int
    files_loaded: int
    rows_loaded: int
    rows_rejected: int
    layers: BuiltLayers
    quality: DataFrame


def ingest_increment(
    spark: SparkSession,
    source: DataFrame,
    paths: PipelinePaths,
    *,
    slice_size: int = 8,
    max_slices: int | None = 1,
    max_rows_per_file: int = 8,
    landing_spread: int | None = None,
) -> tuple[dict[str, int], dict[str, int], dict[str, int]]:
    """Publish the next slices of ``source``, land them and load them into the raw table.

    Returns the figures of the three steps: rows sent with the next cursor, messages landed, rows loaded.
    """
    sent = publish(source, paths.topic, Cursor(spark, paths.cursor), n=slice_size, max_slices=max_slices)
    messages = _topic_stream(spark, paths.topic)
    run = land(messages, paths.landing, paths.landing_checkpoint, max_rows=max_rows_per_file, spread=landing_spread)
    run.await_done()
    loaded = RawTable(spark, paths.raw).load_new(paths.landing, paths.load_checkpoint)
    return sent, run.metrics(), loaded


def load_csv(spark: SparkSession, csv_path: str, root: str, *, slices_per_run: list[int | None], landing_spread: int | None = None) -> DataFrame:
    """Run increments of 8-record slices from a producer's CSV file; the raw table they fill below ``root``.

    ``slices_per_run`` has one entry per increment: how many slices it sends, None for all that are left.
    """
    # The file can only be read in one piece: that is done once, and its records are then dealt out.
    source = read_orders_csv(spark, csv_path).repartition(spark.sparkContext.defaultParallelism).persist()
    try:
        for max_slices in slices_per_run:
            ingest_increment(spark, source, PipelinePaths(root), max_slices=max_slices, landing_spread=landing_spread)
    finally:
        source.unpersist()
    return RawTable(spark, f"{root}/raw_orders").read()


def run_increment(
    spark: SparkSession,
    source: DataFrame,
    paths: PipelinePaths,
    as_of: str | date | None,
    *,
    slice_size: int = 8,
    max_slices: int | None = 1,
    max_rows_per_file: int = 8,
    fail_on_gate: bool = True,
    landing_spread: int | None = None,
) -> IncrementResult:
    """Carry the next ``max_slices`` slices of ``source`` through the whole pipeline."""
    sent, landed, loaded = ingest_increment(
        spark, source, paths, slice_size=slice_size, max_slices=max_slices,
        max_rows_per_file=max_rows_per_file, landing_spread=landing_spread,
    )
    version = f"build-{uuid.uuid4().hex[:12]}"
    built = build_layers(spark, RawTable(spark, paths.raw).read(), paths.layers, as_of, version)
    report = gate(built, fail=fail_on_gate)
    return IncrementResult(
        rows_sent=sent["rows_sent"],
        next_offset=sent["next_offset"],
        messages_landed=landed["messages_read"],
        files_loaded=loaded["files"],
        rows_loaded=loaded["rows"],
        rows_rejected=loaded["rejected"],
        layers=built,
        quality=report,
    )


def _topic_stream(spark: SparkSession, topic: str) -> DataFrame:
    stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(topic)
    return stream.select("value", F.lit(None).cast("string").alias("error"))
