"""Unusual prices, and how price levels move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_outliers(fct: DataFrame, factor: int = 3) -> DataFrame:
    """Fact rows with a price of 0 or less, or more than ``factor`` times above or below the product's usual one.

    The usual price is the exact median of a product's prices above 0.  It is taken over cents,
    counted per price before the shuffle, so a very popular product costs one entry per price.
    """
    cents = (F.col("price") * 100).cast("long")
    priced = fct.where((F.col("price") > 0) & F.col("product_id").isNotNull())
    # The mean of two whole numbers of cents has at most half a cent.
    median = (F.percentile(cents, F.lit(0.5)) * 10).cast("decimal(13,0)") / 1000
    usual = priced.groupBy("product_id").agg(median.cast("decimal(11,3)").alias("usual_price"))
    price = F.col("price")
    odd = (price <= 0) | (price * factor < F.col("usual_price")) | (price > F.col("usual_price") * factor)
    return fct.join(usual, "product_id", "left").where(odd).select("transaction", "order_date", "product_id", "price", "usual_price", "total_amount")


def monthly_category_prices(star: DataFrame) -> DataFrame:
    """Low, median and high price (10, 50 and 90 percent) per category and month, each a price that occurs.

    Prices are summarised per task and the summaries merged; shares are right within a tenth of a percent.
    """
    points = F.percentile_approx("price", [0.1, 0.5, 0.9], 10_000)
    months = star.where("price is not null").groupBy("product_category", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), points.alias("_at"))
    return months.select("product_category", "month", "orders", *[F.col("_at")[i].alias(name) for i, name in enumerate(("low_price", "median_price", "high_price"))])
