"""The dashboard's measures as reusable aggregate Columns.

Revenue includes every order status; cancelled orders are not filtered out.
The distinct counts of the order and product KPIs count a missing value (NULL)
as one value of its own, as a dashboard's distinct count of a blank does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_count_with_null(col: str | Column) -> Column:
    """Exact number of distinct values of ``col``, NULL counting as one value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def approx_distinct_count_with_null(col: str | Column, rsd: float = 0.02) -> Column:
    """HyperLogLog++ estimate of the distinct values of ``col``, NULL counting once."""
    c = F.col(col) if isinstance(col, str) else col
    return F.approx_count_distinct(c, rsd) + F.max(F.when(c.isNull(), 1).otherwise(0))


def total_revenue() -> Column:
    """Exact sum of ``total_amount``; NULL totals are ignored."""
    return F.sum("total_amount")


def total_quantity() -> Column:
    """Units sold."""
    return F.sum("quantity").cast("bigint")


def total_orders() -> Column:
    """Distinct transactions, NULL counting as one."""
    return distinct_count_with_null("transaction")


def order_rows() -> Column:
    """Orders among rows of the fact, or of a many-to-one join on it: it has one row per transaction, NULL included."""
    return F.count(F.lit(1))


def total_products() -> Column:
    """Distinct products, NULL counting as one."""
    return distinct_count_with_null("product_id")
