"""Landing the order topic as headed CSV batch files.

:func:`land` is the standard path.  An entry that is written last makes each
micro-batch visible to readers only once it is complete, and the checkpoint makes a
restarted query resume at the last committed batch, so stops and crashes neither lose
nor double records.  Records are written under ``year=/month=/day=`` folders of the UTC
write time, at most ``max_rows`` records per file.

:func:`land_with_retry` is the path for sinks that fail: each batch is
written by ``foreachBatch`` into its own folder (an idempotent replacement per
batch id), tried up to ``attempts`` times, and dead-lettered instead of
dropped when every attempt fails.  The checkpoint only moves on after the
batch is landed or dead-lettered.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderlake.schemas import ORDER_FIELDS, WIRE_SCHEMA
from orderlake.sources.batch_files import BatchFiles
from orderlake.sources.messages import decode, landing_records, not_objects
from orderlake.sources.tables import hadoop_fs, path_exists

def _trigger(writer, interval: str | None):
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def write_date_folder(now: datetime) -> str:
    """``year=/month=/day=`` of a UTC time."""
    return f"year={now.year}/month={now.month:02d}/day={now.day:02d}"


@dataclass
class LandingRun:
    """The queries of one landing run and where they write."""

    spark: SparkSession
    landing_path: str
    quarantine_path: str
    queries: list[StreamingQuery] = field(default_factory=list)
    landed: dict[int, int] = field(default_factory=dict)

    def await_done(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def metrics(self) -> dict[str, int]:
        """Messages read, over the recent batches that Spark keeps progress of, and records landed."""
        progress = self.queries[0].recentProgress or []
        read = sum(p.get("numInputRows", 0) for p in progress)
        return {"messages_read": int(read), "records_landed": sum(self.landed.values())}

    def await_flush(self, timeout_s: float | None = None) -> None:
        """Block until every query has finished a batch since it started, or has failed.

        A large batch takes as long as it takes; only ``timeout_s`` sets a limit.
        """
        started = time.monotonic()
        while any(q.isActive and not q.recentProgress for q in self.queries):
            if timeout_s is not None and time.monotonic() > started + timeout_s:
                raise TimeoutError(f"no batch was landed within {timeout_s} s")
            time.sleep(0.1)
        for q in self.queries:
            if q.exception():
                raise q.exception()


def land(
    messages: DataFrame,
    landing_path: str,
    checkpoint: str,
    *,
    max_rows: int = 8,
    interval: str | None = None,
    spread: int | None = None,
) -> LandingRun:
    """Start landing a message stream; returns the running queries.

    Messages with a broker error are skipped.  Bodies that are not JSON
    objects go to ``<landing_path>/_quarantine`` (a second query with its own
    checkpoint) with their original text.  With ``interval`` the queries run
    on a processing-time trigger (flush every interval, files of at most
    ``max_rows``); without it they drain what is available and stop.

    A source with few partitions (one topic partition, one exported file)
    decodes and writes a whole batch in one task.  ``spread`` deals each batch
    round-robin over that many tasks first: one shuffle of the batch,
    worth it when files are small and many.
    """
    spark = messages.sparkSession
    landed, files = {}, BatchFiles(spark, landing_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if files.has(batch_id):
            return
        # Dealt out before they are decoded: that is most of the work.
        good = landing_records(decode(batch.repartition(spread) if spread else batch, keep=[]))
        folder = write_date_folder(datetime.now(timezone.utc))
        try:
            landed[batch_id] = files.write(good, batch_id, folder, max_rows)["records"]
        except Exception as failure:
            # A stopped query ends here too. Spark searches the error's text for the cause and fails on a long one.
            raise RuntimeError(str(failure)[:500]) from None

    land_query = _trigger(
        messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{checkpoint}/landing"), interval
    ).start()
    quarantine_path = f"{landing_path.rstrip('/')}/_quarantine"
    bad = not_objects(messages.repartition(spread) if spread else messages).withColumn("quarantined_at", F.current_timestamp())
    quarantine_query = _trigger(
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append"),
        interval,
    ).start(quarantine_path)
    return LandingRun(spark, landing_path, quarantine_path, [land_query, quarantine_query], landed)


def wait_for_planned_batch(spark: SparkSession, checkpoint: str, batch_id: int, timeout_s: float = 120.0) -> None:
    """Block until the query with this checkpoint has logged the offsets of ``batch_id``.

    From then on the batch is being written; stopping the query there is the
    interesting case for recovery (a batch planned but not committed).
    """
    path = f"{checkpoint.rstrip('/')}/offsets/{batch_id}"
    deadline = time.monotonic() + timeout_s
    fs, jpath, _ = hadoop_fs(spark, path)
    while not fs.exists(jpath):
        if time.monotonic() > deadline:
            raise TimeoutError(f"batch {batch_id} was not planned within {timeout_s} s")
        time.sleep(0.05)


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    """The landed records read back (only committed batches), as text fields."""
    return BatchFiles(spark, landing_path).read().select(*ORDER_FIELDS)


def landed_file_sizes(spark: SparkSession, landing_path: str) -> DataFrame:
    """Records in each committed landed file: ``file_name, records``."""
    return BatchFiles(spark, landing_path).read().groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))


def land_with_retry(
    messages: DataFrame,
    root: str,
    checkpoint: str,
    *,
    attempts: int = 3,
    max_rows: int = 8,
    fail: Callable[[int, int], bool] | None = None,
    interval: str | None = None,
    backoff_seconds: float = 0.0,
    spread: int | None = None,
) -> StreamingQuery:
    """Land each micro-batch with up to ``attempts`` tries, dead-lettering on the last failure.

    Batch ``b`` is written to ``<root>/landed/batch_id=b`` or, after
    ``attempts`` failures in a row, to ``<root>/dead_letter/batch_id=b``; both
    writes replace what that batch had there, so a batch replayed after a crash is
    written again rather than twice.  Last, the batch's counts and its destination go to
    ``<root>/_metrics/batch_id=b``: that entry commits the batch, and readers
    take a batch only from the destination it names.  ``fail(batch_id, attempt)`` may return
    true to make an attempt fail (failure injection for drills and tests).
    ``spread`` is as in :func:`land`.
    """
    root = root.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Only a repeated write decodes anew: keeping the decoded batch would cost every batch more.
        records = landing_records(decode(batch.repartition(spread) if spread else batch, keep=[]))
        destination = None
        for attempt in range(1, attempts + 1):
            try:
                if fail is not None and fail(batch_id, attempt):
                    raise OSError(f"injected failure of batch {batch_id}, attempt {attempt}")
                written = BatchFiles(spark, f"{root}/landed").write(records, batch_id, f"batch_id={batch_id}", max_rows, folder_per_task=True)
                destination = "landed"
                break
            except Exception:
                if attempt == attempts:
                    break
                if backoff_seconds:
                    time.sleep(backoff_seconds * attempt)
        if destination is None:
            written = BatchFiles(spark, f"{root}/dead_letter").write(records, batch_id, f"batch_id={batch_id}")
            destination = "dead_letter"
        metrics = spark.createDataFrame(
            [(int(batch_id), int(batch.count()), written["records"], written["files"], destination)],
            "batch_id long, messages_read long, records_landed long, files_written long, destination string",
        )
        metrics.write.mode("overwrite").parquet(f"{root}/_metrics/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval).start()


def read_retry_output(spark: SparkSession, root: str) -> DataFrame:
    """Landed and dead-lettered records with their destination, each batch from the one it was committed to."""
    root = root.rstrip("/")
    out = spark.createDataFrame([], T.StructType([T.StructField("destination", T.StringType())] + WIRE_SCHEMA.fields))
    for destination in ("landed", "dead_letter"):
        path = f"{root}/{destination}"
        if path_exists(spark, path):
            committed = read_batch_metrics(spark, root).where(F.col("destination") == destination).select("batch_id")
            records = BatchFiles(spark, path).read().join(committed, "batch_id", "left_semi")
            out = out.unionByName(records.select(F.lit(destination).alias("destination"), *ORDER_FIELDS))
    return out


def read_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per committed batch: messages read, records landed, files written and the destination."""
    return spark.read.parquet(f"{root.rstrip('/')}/_metrics")
