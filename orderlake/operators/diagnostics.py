"""Diagnostics over the raw table and the layers: repeats, drops and conflicts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.measures import distinct_count_with_null
from orderlake.operators.cleanse import _as_of_col
from orderlake.schemas import ALLOWED_COUNTRIES, ORDER_FIELDS


def duplicate_keys(df: DataFrame, key: str = "transaction", n: int = 10) -> DataFrame:
    """Up to ``n`` key values (NULL last) that occur in more than one row, with their counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.col(key).asc_nulls_last())
        .limit(n)
    )


def loaded_transactions(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL transactions in the raw table (recovers the producer's cursor)."""
    return raw.agg(F.count_distinct("transaction").alias("n"))


def future_dated_orders(raw: DataFrame, as_of: str | date | Column | None = None) -> DataFrame:
    """Raw rows with a customer whose order date is after ``as_of``; held back, not lost."""
    return raw.where(F.col("customer_id").isNotNull() & (F.col("order_date") > _as_of_col(as_of))).select(
        *ORDER_FIELDS
    )


def silver_drop_summary(raw: DataFrame, as_of: str | date | Column | None = None) -> DataFrame:
    """How many raw rows each silver rule drops, repairs or supersedes.

    One pass over the raw table: the reasons are conditional counts, and the
    superseded rows are the kept rows minus the distinct kept transactions
    (NULL counting as one), which is exactly what de-duplication removes.
    """
    cust = F.col("customer_id").isNotNull()
    d = F.col("order_date")
    limit = _as_of_col(as_of)
    kept = cust & d.isNotNull() & (d <= limit)
    kept_transaction = F.when(kept, F.col("transaction"))
    figures = raw.agg(
        F.count_if(~cust).alias("null_customer"),
        F.count_if(cust & d.isNull()).alias("null_date"),
        F.count_if(cust & (d > limit)).alias("future_date"),
        F.count_if(kept & ~F.coalesce(F.col("country").isin(ALLOWED_COUNTRIES), F.lit(False))).alias(
            "country_repaired"
        ),
        F.count_if(kept & ~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("quantity_repaired"),
        F.count_if(kept).alias("_kept"),
        F.count_distinct(kept_transaction).alias("_kept_keys"),
        F.max(F.when(kept & F.col("transaction").isNull(), 1).otherwise(0)).alias("_kept_null_key"),
    ).withColumn("superseded", F.col("_kept") - F.col("_kept_keys") - F.col("_kept_null_key"))
    reasons = ["null_customer", "null_date", "future_date", "country_repaired", "quantity_repaired", "superseded"]
    return figures.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).cast("bigint").alias("rows")) for r in reasons])
        ).alias("r")
    ).select("r.reason", "r.rows")


def customer_dimension_conflicts(customers: DataFrame) -> DataFrame:
    """Customer ids with more than one dimension row, and how their rows differ."""
    return (
        customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            distinct_count_with_null("customer_name").alias("names"),
            distinct_count_with_null("country").alias("countries"),
        )
        .where(F.col("versions") > 1)
    )


def reconcile_source_to_raw(source: DataFrame, raw: DataFrame) -> DataFrame:
    """Source rows whose transaction text never reached the raw table."""
    loaded = raw.where(F.col("transaction").isNotNull()).select("transaction")
    candidates = source.where(F.col("transaction").isNotNull() & (F.col("transaction") != ""))
    return candidates.join(loaded, "transaction", "left_anti").select("line_no", "transaction")
