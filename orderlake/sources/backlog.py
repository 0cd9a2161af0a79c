"""What is still waiting between the order topic and the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets handled together: a partition of the topic is cut into ranges of this many.
OFFSETS_PER_RANGE = 1_000_000


def messages_not_landed(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Ordinary messages whose offset lies in no committed range of their topic partition.

    Ranges and messages are laid out together by offset: a message is landed
    if the greatest end of all ranges that start before it is not behind it.
    This takes one shuffle however the ranges overlap, and no join.
    """
    block = F.floor(F.col("at") / OFFSETS_PER_RANGE)
    waiting = messages.where(F.col("error").isNull()).select(
        "topic_partition", F.col("partition_offset").alias("at"), F.lit(None).cast("bigint").alias("until"), "broker_ts"
    ).withColumn("block", block)
    first, last = (F.floor(F.col(c) / OFFSETS_PER_RANGE) for c in ("first_offset", "last_offset"))
    ranges = commits.where(F.col("committed_at").isNotNull() & (F.col("first_offset") <= F.col("last_offset"))).select(
        "topic_partition",
        F.col("first_offset").alias("at"),
        F.col("last_offset").alias("until"),
        F.lit(None).cast("timestamp").alias("broker_ts"),
        F.explode(F.sequence(first, last)).alias("block"),
    )
    so_far = Window.partitionBy("topic_partition", "block").orderBy("at", F.col("until").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = waiting.unionByName(ranges).withColumn("reached", F.max("until").over(so_far))
    return placed.where(F.col("until").isNull() & ~F.coalesce(F.col("reached") >= F.col("at"), F.lit(False))).select(
        "topic_partition", F.col("at").alias("partition_offset"), "broker_ts"
    )


def files_not_loaded(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed files without a committed entry in the load manifest."""
    return files.select("file_key", "written_at").join(manifest.where(F.col("loaded_at").isNotNull()), "file_key", "left_anti")


def landing_backlog(messages: DataFrame, commits: DataFrame, files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Messages not landed and files not loaded, per UTC day; days without any are absent."""
    waiting = messages_not_landed(messages, commits).select(F.to_date("broker_ts").alias("day"), F.lit(1).alias("m"), F.lit(0).alias("f"))
    unloaded = files_not_loaded(files, manifest).select(F.to_date("written_at").alias("day"), F.lit(0).alias("m"), F.lit(1).alias("f"))
    return waiting.unionByName(unloaded).groupBy("day").agg(F.sum("m").alias("messages"), F.sum("f").alias("files"))
