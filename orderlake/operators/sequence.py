"""Positions in a total order, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the value ranges that rows are numbered in; as values are unique, also the most rows of one range.
RANGE = 250_000


def with_position(df: DataFrame, order_col: str, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row by ``order_col`` (a unique integer, not NULL).

    A row's range follows from its value alone, so counting and numbering agree
    whatever way Spark plans them.  Rows are counted per range, the running
    total of those counts gives each range's starting offset, and rows are then
    numbered within their range.
    """
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / RANGE))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(order_col)
    return (
        ranged.join(offsets, "_range")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_range", "_offset")
    )
