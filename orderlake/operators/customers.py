"""Customers over time, and customers worth contacting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_history(silver: DataFrame) -> DataFrame:
    """One row per customer and period of an unchanged name and country.

    The description of a day is that of the order with the greatest
    transaction (NULL last).  ``valid_to`` is the start of the customer's next
    period, NULL for the current one.  Orders are reduced to one row per
    customer and day before the shuffle, so a customer with very many orders has
    at most as many rows as there are days.
    """
    description = F.struct("customer_name", "country")
    latest_first = F.struct(F.col("transaction").isNotNull(), F.col("transaction"))
    days = silver.groupBy("customer_id", "order_date").agg(F.max(F.struct(latest_first, description.alias("d")))["d"].alias("d"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    starts = days.withColumn("_before", F.lag("d").over(by_date)).where(~F.col("d").eqNullSafe(F.col("_before")))
    return starts.withColumn("valid_to", F.lead("order_date").over(by_date)).select(
        "customer_id",
        "d.customer_name",
        "d.country",
        F.col("order_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_follow_up(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Frequent buyers who spend little (``upsell``) and big spenders with one order (``churn_risk``).

    ``summary`` has ``orders`` and ``revenue`` per customer, ``customers`` one
    name per customer.  Both figures are compared with their means over all
    customers, as exact products rather than rounded quotients.  A customer
    without revenue (NULL) is in neither group.
    """
    totals = summary.agg(
        F.struct(
            F.count(F.lit(1)).alias("customers"),
            F.sum("orders").alias("orders"),
            F.count("revenue").alias("spenders"),
            F.sum("revenue").alias("revenue"),
        )
    ).scalar()
    long = "decimal(19,0)"
    orders_above = F.col("orders").cast(long) * F.col("t.customers").cast(long) > F.col("t.orders").cast("decimal(38,0)")
    revenue_side = F.signum(F.col("revenue") * F.col("t.spenders").cast("decimal(12,0)") - F.col("t.revenue"))
    reason = F.when(orders_above & (revenue_side < 0), "upsell").when((F.col("orders") == 1) & (revenue_side > 0), "churn_risk")
    chosen = summary.withColumn("t", totals).withColumn("reason", reason).where(F.col("reason").isNotNull())
    return chosen.join(customers.select("customer_id", "customer_name"), "customer_id", "left").select(
        "customer_id", "customer_name", "reason", "orders", "revenue"
    )
