"""Incremental silver: merging new raw rows into an existing silver table.

The merge is the silver rule applied to the union of the existing silver row
of each transaction and the new cleaned rows.  Because the rule picks a
maximum under a total order, merging is idempotent and independent of batch
boundaries: replaying a batch after a crash cannot change the result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.cleanse import clean_rows, dedupe_latest, silver
from orderlake.schemas import ORDER_FIELDS, SILVER_COLUMNS


def merge_silver(current: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Latest version per transaction among current silver rows and new cleaned rows."""
    return dedupe_latest(current.select(*ORDER_FIELDS).unionByName(cleaned.select(*ORDER_FIELDS)))


def upsert_silver(current: DataFrame, raw: DataFrame, as_of: str | date | None) -> DataFrame:
    """Existing silver with new raw rows merged in (filtered and cleaned first)."""
    return merge_silver(current, clean_rows(raw, as_of))


def with_same_transaction(current: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The rows of ``current`` whose transaction occurs in ``cleaned`` (NULL matching NULL)."""
    wanted = cleaned.select(F.col("transaction").alias("_wanted")).distinct()
    return current.join(wanted, F.col("transaction").eqNullSafe(F.col("_wanted")), "left_semi")


def unseen_transactions(current: DataFrame, raw: DataFrame, as_of: str | date | None) -> DataFrame:
    """Silver rows of ``raw`` whose transaction ``current`` does not hold (NULL matching NULL)."""
    candidates = silver(raw, as_of)
    seen = current.select("transaction").distinct()
    return candidates.join(seen, candidates["transaction"].eqNullSafe(seen["transaction"]), "left_anti").select(
        *SILVER_COLUMNS
    )


def change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (``insert``) or holds with other values (``update``).

    Both have one row per transaction, NULL being one.  ``changed_columns``
    names the columns of an update that differ, NULL being equal to NULL.
    """
    old = before.select(F.struct(*ORDER_FIELDS).alias("old"))
    both = after.select(*ORDER_FIELDS).join(old, F.col("transaction").eqNullSafe(F.col("old.transaction")), "left")
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in ORDER_FIELDS]))
    new = F.col("old").isNull()
    compared = both.select(
        F.when(new, "insert").otherwise("update").alias("change"), F.when(~new, differing).alias("changed_columns"), *ORDER_FIELDS
    )
    return compared.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))
