"""Orders over time: unusual days and expected demand."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASELINE_DAYS = 7
# Weeks a forecast looks back, and what a week weighs against the one after it.
HISTORY_WEEKS = 12
WEEK_WEIGHT = 0.9


def cancellation_spikes(fct: DataFrame) -> DataFrame:
    """Per day the share of cancelled orders, that of the 7 days before, and whether it more than doubled.

    Each day's counts are also added to the days that follow it, which takes
    one small aggregation and no ordering of all days in one task.
    """
    daily = fct.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_status") == "Cancelled").alias("c")
    )
    ahead = daily.select("n", "c", "order_date", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))).alias("k"))
    own, before = F.col("k") == 0, F.col("k") > 0
    days = (
        ahead.groupBy(F.date_add("order_date", F.col("k")).alias("order_date"))
        .agg(
            F.sum(F.when(own, F.col("n"))).alias("orders"),
            F.sum(F.when(own, F.col("c"))).alias("cancelled"),
            F.sum(F.when(before, F.col("n"))).alias("n"),
            F.sum(F.when(before, F.col("c"))).alias("c"),
        )
        .where(F.col("orders").isNotNull())
    )
    # Compared as products, so that no quotient is rounded.
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("orders", "cancelled", "n", "c")}
    spike = exact["cancelled"] * exact["n"] > exact["c"] * exact["orders"] * 2
    return days.select(
        "order_date",
        "orders",
        "cancelled",
        (F.col("cancelled") / F.col("orders")).alias("share"),
        (F.col("c") / F.col("n")).alias("baseline_share"),
        F.coalesce(spike, F.lit(False)).alias("spike"),
    )


def category_demand_forecast(silver: DataFrame, as_of: str | date, weeks: int = 4) -> DataFrame:
    """Expected units per category for each of the ``weeks`` weeks after ``as_of``.

    The forecast is the mean of the category's last 12 weeks, or of the weeks
    since its first order if those are fewer; a week weighs nine tenths of
    the one after it.  A category without orders in these weeks gets 0.
    """
    last = date.fromisoformat(str(as_of))
    age = F.floor(F.datediff(F.lit(last), F.col("order_date")) / 7)
    recent = F.sum(F.when(age < HISTORY_WEEKS, F.col("quantity") * F.pow(F.lit(WEEK_WEIGHT), age)))
    per_category = silver.groupBy("product_category").agg(
        F.coalesce(recent, F.lit(0.0)).alias("_units"), F.least(F.max(age) + 1, F.lit(HISTORY_WEEKS)).alias("_weeks")
    )
    weight = (1 - F.pow(F.lit(WEEK_WEIGHT), F.col("_weeks"))) / (1 - WEEK_WEIGHT)
    starts = F.array(*[F.lit(last + timedelta(days=1 + 7 * w)) for w in range(weeks)])
    return per_category.select("product_category", F.explode(starts).alias("week_start"), (F.col("_units") / weight).alias("units"))
