"""Reading the order topic as a stream.

Two transports share one message shape (``value`` as text, ``error``, and
whatever position columns the transport has): a Kafka topic, and a folder of
Parquet message files (a topic export, or the producer's offline topic).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import hadoop_fs

# Columns of the order topic as exported to Parquet.
MESSAGE_SCHEMA = (
    "msg_id bigint, topic_partition int, partition_offset bigint, broker_ts timestamp, value string, error string"
)


def subscribe_files(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the message files of a folder, oldest first.

    ``path`` may also name one file; its folder is then watched for that file
    name only.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath, _ = hadoop_fs(spark, path)
    if not fs.getFileStatus(jpath).isDirectory():
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def subscribe_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic from the committed position, or the earliest on first use."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("partition_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
        F.lit(None).cast("string").alias("error"),
    )
