"""Sales reports over the star schema.

Every report is a grouped aggregate that Spark evaluates with partial
(map-side) aggregation, so the shuffle carries one row per group and map task
whatever the skew of the data.  Top-k reports sort only the aggregated rows
(``TakeOrderedAndProject`` for a global top-k, ``WindowGroupLimit`` for top-k
per group).  Money stays in exact decimal; shares are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.measures import (
    approx_distinct_count_with_null,
    order_rows,
    total_orders,
    total_products,
    total_quantity,
    total_revenue,
)
from orderlake.operators.star import join_customer, join_product


def weekday_name(col: str | Column) -> Column:
    """Full English weekday name of a date, e.g. ``Monday``."""
    return F.date_format(col, "EEEE")


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column.

    ``limit`` after ``orderBy`` becomes a top-k; the rank is then numbered on
    those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked_per_group(df: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """Ranks 1..n within each ``group`` value (NULL being a group)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def _share_of_total(df: DataFrame, measure: str) -> Column:
    """``measure`` divided by its sum over all rows of ``df`` (a scalar subquery)."""
    total = df.agg(F.sum(measure)).scalar()
    return (F.col(measure) / total).cast("double")


def price_band(price: Column) -> Column:
    """The band of a unit price, e.g. ``10-49.99``; NULL for a NULL price."""
    band = F.when(price < 0, "negative")
    for limit, name in ((10, "0-9.99"), (50, "10-49.99"), (100, "50-99.99"), (500, "100-499.99")):
        band = band.when(price < limit, name)
    return band.when(price >= 500, "500+")


def category_price_bands(star: DataFrame) -> DataFrame:
    """Units and revenue per product category and unit-price band."""
    return star.groupBy("product_category", price_band(F.col("price")).alias("price_band")).agg(
        total_quantity().alias("units"), total_revenue().alias("revenue")
    )


def daily_revenue(fct: DataFrame) -> DataFrame:
    """Revenue per order date, ascending; days without orders are absent."""
    return fct.groupBy("order_date").agg(total_revenue().alias("revenue")).orderBy("order_date")


def revenue_by_country(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per customer country over the fanning-out customer join."""
    joined = join_customer(fct, customers)
    return (
        joined.groupBy("country")
        .agg(total_revenue().alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_last())
    )


def category_volume(fct: DataFrame, products: DataFrame) -> DataFrame:
    """Joined rows and units per product category."""
    joined = join_product(fct, products)
    return (
        joined.groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("order_count"), total_quantity().alias("units"))
        .orderBy(F.col("order_count").desc(), F.col("product_category").asc_nulls_last())
    )


def revenue_by_category(fct: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category over the product join."""
    return join_product(fct, products).groupBy("product_category").agg(total_revenue().alias("revenue"))


def customers_per_country(customers: DataFrame) -> DataFrame:
    """Distinct non-NULL customer ids per country of the customer dimension."""
    return customers.groupBy("country").agg(F.count_distinct("customer_id").alias("customers"))


def approx_customers_per_country(customers: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country (exact set of countries).

    ``customers`` may repeat customers, so silver serves as well as the dimension.
    """
    return customers.groupBy("country").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def sales_kpis(fct: DataFrame) -> DataFrame:
    """Total revenue, units, distinct orders and distinct products in one row."""
    return fct.agg(
        total_revenue().alias("total_revenue"),
        total_quantity().alias("total_quantity"),
        order_rows().alias("total_orders"),
        total_products().alias("total_products"),
    )


def approx_total_orders(fct: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Orders and an estimate of the distinct products (NULL counting once), in one pass without a shuffle by value."""
    return fct.agg(
        order_rows().alias("total_orders"),
        approx_distinct_count_with_null("product_id", rsd).alias("total_products"),
    )


def order_share(fct: DataFrame, column: str) -> DataFrame:
    """Distinct orders and share of all orders per value of ``column``."""
    grouped = fct.groupBy(column).agg(order_rows().alias("orders"))
    return grouped.withColumn("share", _share_of_total(grouped, "orders"))


def revenue_by_weekday(fct: DataFrame) -> DataFrame:
    """Revenue per full weekday name, Monday first."""
    return (
        fct.groupBy(F.weekday("order_date").alias("_wd"), weekday_name("order_date").alias("day_of_week"))
        .agg(total_revenue().alias("revenue"))
        .orderBy("_wd")
        .select("day_of_week", "revenue")
    )


def revenue_date_drill(fct: DataFrame) -> DataFrame:
    """Revenue rolled up year -> month -> weekday name, with subtotals and a grand total.

    ``level`` is the grouping id: 0 for (year, month, day), 1 for month
    subtotals, 3 for year subtotals and 7 for the grand total.
    """
    return (
        fct.select(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            weekday_name("order_date").alias("day_of_week"),
            "total_amount",
        )
        .rollup("year", "month", "day_of_week")
        .agg(F.grouping_id().cast("int").alias("level"), total_revenue().alias("revenue"))
        .select("year", "month", "day_of_week", "level", "revenue")
    )


def revenue_by_status(fct: DataFrame) -> DataFrame:
    """Revenue and distinct orders per order status."""
    return fct.groupBy("order_status").agg(total_revenue().alias("revenue"), order_rows().alias("orders"))


def daily_status_mix(fct: DataFrame) -> DataFrame:
    """Distinct orders and revenue per (order date, status)."""
    return fct.groupBy("order_date", "order_status").agg(
        order_rows().alias("orders"), total_revenue().alias("revenue")
    )


def customer_order_summary(fct: DataFrame) -> DataFrame:
    """Lifetime figures per customer."""
    return fct.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        order_rows().alias("orders"),
        total_quantity().alias("units"),
        total_revenue().alias("revenue"),
    )


def top_customers(fct: DataFrame, by: str = "revenue", n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue or most orders."""
    grouped = fct.groupBy("customer_id").agg(total_revenue().alias("revenue"), order_rows().alias("orders"))
    if by == "revenue":
        order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
        cols = ["rank", "customer_id", "revenue", "orders"]
    elif by == "orders":
        order = [F.col("orders").desc(), F.col("customer_id").asc_nulls_last()]
        cols = ["rank", "customer_id", "orders", "revenue"]
    else:
        raise ValueError(f"unknown ranking {by!r}")
    return _ranked(grouped, order, n).select(*cols)


def top_customer_names(fct: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customer names with the highest revenue, namesakes merged.

    The fact, with its one row per transaction, is summed up per customer before names are joined,
    so a customer with very many orders or names never meets them all in one task.
    """
    spent = fct.groupBy("customer_id").agg(total_revenue().alias("revenue"), order_rows().alias("orders"))
    # A fact row counts once per dimension row in the revenue, and once per name in the orders.
    names = customers.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("copies"))
    revenue = F.sum(F.col("revenue") * F.col("copies")).cast("decimal(31,2)")
    grouped = spent.join(names, "customer_id").groupBy("customer_name").agg(revenue.alias("revenue"), F.sum("orders").alias("orders"))
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_name").asc_nulls_last()]
    return _ranked(grouped, order, n).select("rank", "customer_name", "revenue", "orders")


def top_categories(fct: DataFrame, products: DataFrame, by: str = "revenue", n: int = 3) -> DataFrame:
    """The ``n`` product categories with the highest revenue or most units."""
    joined = join_product(fct, products)
    grouped = joined.groupBy("product_category").agg(total_revenue().alias("revenue"), total_quantity().alias("units"))
    if by == "revenue":
        order = [F.col("revenue").desc_nulls_last(), F.col("product_category").asc_nulls_last()]
        cols = ["rank", "product_category", "revenue", "units"]
    elif by == "quantity":
        order = [F.col("units").desc_nulls_last(), F.col("product_category").asc_nulls_last()]
        cols = ["rank", "product_category", "units", "revenue"]
    else:
        raise ValueError(f"unknown ranking {by!r}")
    return _ranked(grouped, order, n).select(*cols)


def top_products(fct: DataFrame, by: str = "revenue", n: int = 10) -> DataFrame:
    """The ``n`` products (NULL being a product) with the highest revenue or most orders."""
    if by == "revenue":
        grouped = fct.groupBy("product_id").agg(total_revenue().alias("revenue"))
        order = [F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
        cols = ["rank", "product_id", "revenue"]
    elif by == "orders":
        grouped = fct.groupBy("product_id").agg(order_rows().alias("orders"))
        order = [F.col("orders").desc(), F.col("product_id").asc_nulls_last()]
        cols = ["rank", "product_id", "orders"]
    else:
        raise ValueError(f"unknown ranking {by!r}")
    return _ranked(grouped, order, n).select(*cols)


def most_common(fct: DataFrame, column: str) -> DataFrame:
    """The value of ``column`` held by the most distinct orders; ties to the smallest, NULL last."""
    grouped = fct.groupBy(column).agg(order_rows().alias("orders"))
    return grouped.orderBy(F.col("orders").desc(), F.col(column).asc_nulls_last()).limit(1)


def top_customers_per_country(star_rows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers within each country."""
    grouped = star_rows.groupBy("country", "customer_id").agg(
        total_revenue().alias("revenue"), order_rows().alias("orders")
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    return _ranked_per_group(grouped, "country", order, n).select("country", "rank", "customer_id", "revenue", "orders")


def top_products_per_category(star_rows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most ordered products within each category (NULL product ids left out)."""
    grouped = (
        star_rows.where(F.col("product_id").isNotNull())
        .groupBy("product_category", "product_id")
        .agg(order_rows().alias("orders"), total_revenue().alias("revenue"))
    )
    order = [F.col("orders").desc(), F.col("product_id").asc_nulls_last()]
    return _ranked_per_group(grouped, "product_category", order, n).select(
        "product_category", "rank", "product_id", "orders", "revenue"
    )


def payment_method_by_country(star_rows: DataFrame) -> DataFrame:
    """Distinct orders per (country, payment method) and their share within the country."""
    grouped = star_rows.groupBy("country", "payment_method").agg(order_rows().alias("orders"))
    country_total = F.sum("orders").over(Window.partitionBy("country"))
    return grouped.withColumn("share", (F.col("orders") / country_total).cast("double"))


def monthly_revenue_by_country_category(star_rows: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per (month, country, category)."""
    return star_rows.groupBy(
        F.trunc("order_date", "month").alias("month"), "country", "product_category"
    ).agg(total_revenue().alias("revenue"), order_rows().alias("orders"), total_quantity().alias("units"))


def revenue_by_latest_country(star_rows: DataFrame) -> DataFrame:
    """Revenue and distinct orders per country, each order counted once under its customer's latest country."""
    return (
        star_rows.groupBy("country")
        .agg(total_revenue().alias("revenue"), order_rows().alias("orders"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_last())
    )


def monthly_repeat_customers(fct: DataFrame) -> DataFrame:
    """Per month: ordering customers, those with two or more orders, and their share."""
    per_customer = fct.groupBy(F.trunc("order_date", "month").alias("month"), "customer_id").agg(
        order_rows().alias("_orders")
    )
    return (
        per_customer.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("_orders") >= 2).alias("repeat_customers"),
        )
        .withColumn("repeat_share", (F.col("repeat_customers") / F.col("customers")).cast("double"))
        .orderBy("month")
    )
