"""The producer's source: reading the order file, incremental slices and publishing.

The source is read with every field as text.  The incremental extract takes
rows in ``line_no`` order, ``n`` at a time after a saved cursor; the cursor
counts the rows already sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.jsontext import encode_order
from orderlake.functions.rules import rule_for
from orderlake.operators.sequence import with_position
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.tables import path_exists, read_text_file, write_text_file


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV order file with every field as text (Python's CSV dialect) and its ``line_no``.

    Fields are found by their names in the header.  Quoted fields may hold line
    breaks, so the file is read in one piece (``multiLine``), and its records
    are numbered in file order.  Spaces are kept.  A missing file is an error.
    """
    rows = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return rows.select(F.monotonically_increasing_id().alias("line_no"), *ORDER_FIELDS)


def offset_slice(source: DataFrame, offset: int, n: int, order_by: str = "line_no") -> DataFrame:
    """Rows at positions ``offset+1 .. offset+n`` by ``order_by``, with the advanced cursor.

    Positions are computed distributed (:func:`with_position`), so a large
    offset costs no more than a small one.  ``next_offset`` is ``offset`` plus
    the rows taken, the same on every row (a window over at most ``n`` rows).
    """
    taken = with_position(source, order_by).where(
        (F.col("position") > offset) & (F.col("position") <= offset + n)
    )
    next_offset = F.lit(offset) + F.count(F.lit(1)).over(Window.partitionBy())
    return taken.select(order_by, next_offset.cast("bigint").alias("next_offset"), *ORDER_FIELDS)


def slices(source: DataFrame, n: int, start: int = 0, after_line_no: int | None = None) -> DataFrame:
    """Rows not sent yet, with their ``position`` in the whole source and ``slice_no``.

    ``start`` rows were sent before.  With ``after_line_no`` (the last line
    sent) the unsent rows are found with a range filter that reaches the
    Parquet scan, and only they are numbered; otherwise every row is numbered
    and the first ``start`` are skipped.
    """
    if after_line_no is not None:
        remaining = source.where(F.col("line_no") > after_line_no)
        ranked = with_position(remaining, "line_no").withColumn("position", F.col("position") + start)
    else:
        ranked = with_position(source, "line_no").where(F.col("position") > start)
    return ranked.withColumn("slice_no", F.floor((F.col("position") - 1) / n).cast("bigint"))


def slice_summary(source: DataFrame, n: int) -> DataFrame:
    """One row per non-empty slice of a drain from offset 0: rows, line range and cursor after it."""
    return (
        slices(source, n)
        .groupBy("slice_no")
        .agg(
            F.count(F.lit(1)).cast("int").alias("rows"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.max("position").alias("next_offset"),
        )
    )


def field_errors(source: DataFrame) -> DataFrame:
    """Per text column: empty cells, and other cells that the typed load would reject."""
    aggs = []
    for name in ORDER_FIELDS:
        c = F.col(name)
        empty = c.isNull() | (c == "")
        aggs.append(F.count_if(empty).alias(f"{name}__empty"))
        aggs.append(F.count_if(~empty & ~rule_for(name)(c)).alias(f"{name}__bad"))
    figures = source.agg(*aggs)
    return figures.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col(f"{name}__empty").cast("bigint").alias("empty_values"),
                        F.col(f"{name}__bad").cast("bigint").alias("bad_values"),
                    )
                    for name in ORDER_FIELDS
                ]
            )
        ).alias("c")
    ).select("c.*")


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send ``value`` messages to a Kafka topic without a key (needs Spark's Kafka package)."""
    (
        messages.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


class Cursor:
    """The producer's saved cursor: rows already sent and the last ``line_no`` sent.

    Kept as a small text file on shared storage, replaced atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def get(self) -> tuple[int, int | None]:
        text = read_text_file(self.spark, self.path)
        if not text:
            return 0, None
        sent, _, last = text.strip().partition(" ")
        return int(sent), (int(last) if last else None)

    def set(self, sent: int, last_line_no: int | None) -> None:
        write_text_file(self.spark, self.path, f"{sent} {'' if last_line_no is None else last_line_no}".strip())


def sent_so_far(spark: SparkSession, topic_path: str, cursor: Cursor) -> tuple[int, int | None]:
    """Rows sent and the last line sent: the cursor, and what the topic holds beyond it."""
    start, last_line = cursor.get()
    if not path_exists(spark, topic_path):
        return start, last_line
    topic = spark.read.schema("line_no bigint").parquet(topic_path)
    beyond = topic if last_line is None else topic.where(F.col("line_no") > last_line)
    more = beyond.agg(F.count("line_no").alias("n"), F.max("line_no").alias("last")).first()
    return start + more.n, last_line if more.last is None else more.last


def publish(
    source: DataFrame,
    topic_path: str,
    cursor: Cursor,
    n: int = 8,
    max_slices: int | None = None,
) -> dict[str, int]:
    """Send the next slices of ``source`` to the topic folder as JSON messages.

    Rows after the saved cursor are numbered, cut into slices of ``n`` and
    written as one append (``max_slices`` limits how many slices a run sends,
    e.g. 1 for one slice a day).  The append is committed as a whole; only
    then does the cursor move.  A run that stopped in between is noticed by the
    lines on the topic, so a rerun resends nothing.  Messages carry no key.
    """
    start, last_line = sent_so_far(source.sparkSession, topic_path, cursor)
    rows = slices(source, n, start, after_line_no=last_line)
    if max_slices is not None:
        rows = rows.where(F.col("position") <= start + n * max_slices)
    messages = rows.select(
        "line_no",
        "slice_no",
        F.col("position"),
        encode_order().alias("value"),
    ).persist()
    try:
        stats = messages.agg(
            F.count(F.lit(1)).alias("sent"), F.max("position").alias("last"), F.max("line_no").alias("last_line")
        ).first()
        messages.drop("position").write.mode("append").parquet(topic_path)
    finally:
        messages.unpersist()
    sent = int(stats["sent"])
    if sent:
        cursor.set(int(stats["last"]), int(stats["last_line"]))
        return {"rows_sent": sent, "next_offset": int(stats["last"])}
    return {"rows_sent": 0, "next_offset": start}
