"""Landing the order topic without redelivered messages, and sales per hour of arrival.

A message with the same body as one that landed in the 24 hours before it is a
redelivery.  Micro-batches may bring the copies in any order, so what landed
is worked out again from the times of all recent copies: that gives the same result as
reading every message in the order in which the broker received it.  An earlier copy that
is read late never takes a landing away; it can only add one or move it to an earlier time.

Only the times of recent copies are kept, beside a digest of the body.  They are
forgotten once 24 hours have passed that a late message could still reach.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.cleanse import clean_rows
from orderlake.plans.running_report import RunningReport, added_up, figures
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.batch_files import BatchFiles
from orderlake.sources.landing import validated
from orderlake.sources.messages import decode, landing_records, not_objects
from orderlake.sources.tables import hadoop_fs, path_exists

WINDOW = "interval 24 hours"


def landing_times(times: Column) -> Column:
    """Of all ``times`` at which a body arrived, those at which it lands: none landed in the 24 hours before."""

    def next_time(landed: Column, time: Column) -> Column:
        last = F.get(landed, F.size(landed) - 1)
        return F.when(last.isNull() | (time > last + F.expr(WINDOW)), F.concat(landed, F.array(time))).otherwise(landed)

    return F.aggregate(F.array_sort(times), F.array().cast("array<timestamp>"), next_time)


class Deliveries:
    """What earlier micro-batches of one stream received, kept below ``root`` for as long as it matters.

    ``late_by`` is how much later than newer messages a message may be read and still be
    compared exactly.  One that is later lands too, even if a forgotten copy did.
    """

    def __init__(self, spark: SparkSession, root: str, late_by: str = "1 day"):
        self.spark, self.root, self.late_by = spark, root.rstrip("/"), F.expr(f"interval {late_by}")
        self.own: list[str] = []

    def _recent(self, batch_id: int) -> DataFrame:
        path = f"{self.root}/batch_id={batch_id}"
        if batch_id < 0 or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "body binary, times array<timestamp>")
        return self.spark.read.schema("body binary, times array<timestamp>").parquet(path)

    def take(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """``value, landed, withdrawn`` for each body in ``messages`` (``value``, ``broker_ts``).

        ``landed`` has the times at which it now lands, ``withdrawn`` those at which it
        landed before but would not have, had the messages come in order.  The first are never fewer.
        A batch that is repeated after a stop gives the same result.
        """
        arrived = messages.groupBy("value").agg(F.collect_set("broker_ts").alias("new")).withColumn("body", F.unhex(F.sha2("value", 256)))
        both = arrived.join(self._recent(batch_id - 1), "body", "full")
        nothing = F.array().cast("array<timestamp>")
        all_times = F.array_union(F.coalesce("times", nothing), F.coalesce("new", nothing))
        path = f"{self.root}/_work/batch_id={batch_id}"
        # Written once: the result, the next state and its horizon all come from these rows.
        both.select("value", "body", all_times.alias("times"), landing_times(F.coalesce("times", nothing)).alias("before"),
                    landing_times(all_times).alias("after")).write.mode("overwrite").parquet(path)
        known = self.spark.read.parquet(path)
        horizon = known.agg(F.max(F.array_max("times")) - self.late_by).first()[0]
        settled = F.filter("after", lambda t: (t <= F.lit(horizon)) & (t + F.expr(WINDOW) >= F.lit(horizon)))
        last = F.slice(settled, F.greatest(F.size(settled), F.lit(1)), 1)
        kept = known.select("body", F.concat(last, F.filter("times", lambda t: t > F.lit(horizon))).alias("times"))
        kept.where(F.size("times") > 0).write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
        self._forget(path, f"{self.root}/batch_id={batch_id}")
        return known.where(F.col("value").isNotNull()).select(
            "value", F.array_except("after", "before").alias("landed"), F.array_except("before", "after").alias("withdrawn"))

    def _forget(self, *written: str) -> None:
        """Remove what this object wrote for batches before the last one."""
        self.own += written
        while len(self.own) > 4:
            fs, path, _ = hadoop_fs(self.spark, self.own.pop(0))
            fs.delete(path, True)


def _start(messages: DataFrame, write_batch, checkpoint: str, interval: str | None) -> StreamingQuery:
    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)).start()


def land_once(messages: DataFrame, root: str, checkpoint: str, *, max_rows: int = 8, interval: str | None = None, late_by: str = "1 day") -> StreamingQuery:
    """Land the records of ``messages`` as headed CSV files, without redeliveries.

    Each micro-batch has its own folder below ``<root>/landed``; a repeated batch replaces it, and
    the checkpoint moves on only after it is written.  Messages with a broker error are skipped, and
    bodies that are not JSON objects go to ``<root>/quarantine``.
    """
    root = root.rstrip("/")
    deliveries = Deliveries(messages.sparkSession, f"{root}/_recent", late_by)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        taken = deliveries.take(batch.where("error is null and value is not null"), batch_id)
        copies = F.size("landed") - F.size("withdrawn")
        bodies = taken.where(copies > 0).select(F.explode(F.array_repeat("value", copies)).alias("value"), F.lit(None).cast("string").alias("error"))
        records = landing_records(decode(bodies, keep=[]))
        BatchFiles(batch.sparkSession, f"{root}/landed").write(records, batch_id, f"batch_id={batch_id}", max_rows)
        not_objects(batch).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")

    return _start(messages, write_batch, checkpoint, interval)


def read_landed_once(spark: SparkSession, root: str) -> DataFrame:
    """The records that :func:`land_once` landed, as text fields."""
    return BatchFiles(spark, f"{root.rstrip('/')}/landed").read().select(*ORDER_FIELDS)


def hourly_report(spark: SparkSession, root: str) -> RunningReport:
    return RunningReport(spark, f"{root.rstrip('/')}/hourly_sales", "hour", "timestamp")


def keep_hourly_sales(
    messages: DataFrame, root: str, checkpoint: str, as_of: str | date | None, *, interval: str | None = None, late_by: str = "1 day"
) -> StreamingQuery:
    """Keep orders, units and revenue per UTC hour of arrival current in :func:`hourly_report`.

    Redeliveries do not count, nor do records that the loader or silver would drop.  A message
    counts in its hour however late it is read: the hour's figures are changed then.
    """
    root = root.rstrip("/")
    spark = messages.sparkSession
    deliveries, report = Deliveries(spark, f"{root}/_recent", late_by), hourly_report(spark, root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        taken = deliveries.take(batch.where("error is null and value is not null"), batch_id)
        changes = []
        for column, times in (("landed", 1), ("withdrawn", -1)):
            moved = taken.select("value", F.lit(None).cast("string").alias("error"), F.explode(column).alias("broker_ts"))
            decoded = decode(moved, keep=["broker_ts"])
            fields = F.array(*[F.when(F.col(c) != "", F.col(c)) for c in ORDER_FIELDS]).alias("fields")
            typed = validated(decoded.where("ok").select("broker_ts", fields)).where("reason is null")
            cleaned = clean_rows(typed, as_of, keep=["broker_ts"]).withColumn("hour", F.date_trunc("hour", "broker_ts"))
            changes.append(figures(cleaned, "hour", times=times))
        report.apply(added_up(changes[0].unionByName(changes[1]), "hour"), batch_id)

    return _start(messages, write_batch, checkpoint, interval)
