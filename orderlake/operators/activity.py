"""When customers buy: buying periods, and active customers from daily summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Size of a day's summary as a power of two: 16 KB, with a standard error below 1 %.
SUMMARY_BITS = 14
PERIODS = {"daily": 1, "weekly": 7, "monthly": 30}


def buying_sessions(fct: DataFrame, longest_pause: int = 30) -> DataFrame:
    """One row per customer and buying period; a pause of more than ``longest_pause`` days ends one.

    Orders are added up per customer and day first, so a customer with very many
    orders has no more rows to put in order than there are days.
    """
    days = fct.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("total_amount").cast("decimal(31,2)").alias("revenue"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    pause = F.datediff("order_date", F.lag("order_date").over(by_date))
    numbered = days.withColumn("_starts", F.coalesce((pause > longest_pause).cast("int"), F.lit(1))).withColumn("_session", F.sum("_starts").over(by_date))
    sessions = numbered.groupBy("customer_id", "_session").agg(
        F.min("order_date").alias("session_start"),
        F.max("order_date").alias("session_end"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
    )
    last_end = F.lag("session_end").over(Window.partitionBy("customer_id").orderBy("_session"))
    return sessions.withColumn("pause_days", F.datediff("session_start", last_end)).drop("_session")


def daily_customers(fct: DataFrame) -> DataFrame:
    """``order_date, customers``: a summary of each day's customers that can be merged with others."""
    return fct.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", SUMMARY_BITS).alias("customers"))


def _estimate(summaries: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(summaries)), F.lit(0)).cast("long")


def distinct_customers(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """About how many customers bought from ``first`` to ``last``, from :func:`daily_customers` alone."""
    inside = summaries.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return inside.agg(_estimate(F.col("customers")).alias("customers"))


def active_customers(summaries: DataFrame) -> DataFrame:
    """``day, daily, weekly, monthly``: about how many customers bought in the 1, 7 and 30 days up to each day.

    Every day from the first to the last one in ``summaries`` has a row.
    """
    ends = summaries.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(PERIODS.values()) - 1))).alias("age")
    counted = summaries.select("order_date", "customers", ages).select(F.date_add("order_date", F.col("age")).alias("day"), "age", "customers")
    estimates = counted.groupBy("day").agg(*[_estimate(F.when(F.col("age") < days, F.col("customers"))).alias(name) for name, days in PERIODS.items()])
    return calendar.join(estimates, "day", "left").select("day", *[F.coalesce(name, F.lit(0)).alias(name) for name in PERIODS])
