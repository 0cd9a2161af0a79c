"""Bronze to silver: filters, repairs and the latest version of each order.

Silver keeps one row per transaction.  Rows without a customer or with a
missing or future order date are dropped first, so an older valid version of
an order beats a newer one that is dropped.  The surviving row of each
transaction is the one with the latest order date; ties are broken on the
other cleaned columns in schema order, each compared descending with NULLs
last, so the choice is total and does not depend on partitioning or arrival
order.  All NULL transactions form one group.

The choice is made with ``max(struct(...))`` in a hash-partitioned aggregate:
Spark combines map-side, so exact copies and superseded versions are reduced
before the shuffle and a hot key (the NULL transaction, a bulk customer)
costs no more than one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import ALLOWED_COUNTRIES, ORDER_FIELDS, SILVER_COLUMNS, UNKNOWN_COUNTRY


def _as_of_col(as_of: str | date | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("date")


def bronze(raw: DataFrame) -> DataFrame:
    """Every raw row and column, unchanged (duplicates included)."""
    return raw.select(*ORDER_FIELDS)


def drop_null_customer(df: DataFrame) -> DataFrame:
    """Drop orders with no customer id."""
    return df.where(F.col("customer_id").isNotNull())


def drop_future_orders(df: DataFrame, as_of: str | date | Column | None = None) -> DataFrame:
    """Keep orders dated up to and including ``as_of`` (default: today); drops NULL dates."""
    return df.where(F.col("order_date").cast("date") <= _as_of_col(as_of))


def cast_order_date(df: DataFrame) -> DataFrame:
    return df.withColumn("order_date", F.col("order_date").cast("date"))


def cast_ids(df: DataFrame) -> DataFrame:
    """Customer and product ids become plain decimal text; NULL stays NULL."""
    return df.withColumn("customer_id", F.col("customer_id").cast("string")).withColumn(
        "product_id", F.col("product_id").cast("string")
    )


def standardize_country(df: DataFrame, allowed: list[str] = ALLOWED_COUNTRIES) -> DataFrame:
    """Keep an exactly matching allowed country; anything else, NULL included, is 'unknown'."""
    c = F.col("country")
    return df.withColumn("country", F.when(c.isin(allowed), c).otherwise(F.lit(UNKNOWN_COUNTRY)))


def repair_quantity(df: DataFrame) -> DataFrame:
    """Keep positive quantities; zero, negative and NULL become 1."""
    q = F.col("quantity")
    return df.withColumn("quantity", F.when(q > 0, q).otherwise(F.lit(1)))


def clean_rows(raw: DataFrame, as_of: str | date | Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Filter and repair raw rows, one output row per kept input row; further columns of ``keep`` are carried along."""
    kept = drop_future_orders(drop_null_customer(raw), as_of)
    return (
        kept.transform(cast_order_date)
        .transform(cast_ids)
        .transform(standardize_country)
        .transform(repair_quantity)
        .select(*ORDER_FIELDS, *keep)
    )


def latest_per_key(df: DataFrame, key: str, order_by: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the greatest by ``order_by`` (each descending, NULLs last).

    ``order_by`` must make rows of a key distinct for the choice to be
    deterministic; equal rows are copies and collapse.  Columns of ``keep``
    (default: all of ``order_by``) are returned beside the key.
    """
    keep = keep if keep is not None else order_by
    fields = list(dict.fromkeys(order_by + [c for c in keep if c not in order_by]))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def dedupe_latest(cleaned: DataFrame) -> DataFrame:
    """Latest version of each transaction among cleaned rows, with ``rn`` = 1."""
    others = [c for c in ORDER_FIELDS if c != "transaction"]
    return (
        latest_per_key(cleaned, "transaction", others)
        .withColumn("rn", F.lit(1).cast("int"))
        .select(*SILVER_COLUMNS)
    )


def silver(raw: DataFrame, as_of: str | date | Column | None = None) -> DataFrame:
    """Silver orders: clean the raw rows, then keep the latest version per transaction."""
    return dedupe_latest(clean_rows(raw, as_of))
