"""Joining rows with the description that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.schemas import FACT_COLUMNS


def join_as_of(rows: DataFrame, history: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """``rows`` with those ``columns`` of ``history`` that were valid at ``at``; NULL where none was.

    ``history`` has periods per ``key`` that do not overlap: from ``valid_from`` up to,
    but not including, ``valid_to`` (NULL: no end).

    The moments that rows ask for and the starts of periods are put in one line per key,
    and each moment takes the last period before it.  Only distinct moments take part, so a key with
    very many rows costs one per moment; its rows are then joined by key and moment,
    which spreads them over tasks.
    """
    period = F.struct(F.col("valid_to").alias("valid_to"), *columns)
    moments = rows.select(key, at).distinct().withColumn("_period", F.lit(None).cast(history.select(period.alias("p")).schema["p"].dataType))
    starts = history.select(key, F.col("valid_from").alias(at), period.alias("_period"))
    # Rows of the same moment share a frame, so a period counts from its first moment on.
    so_far = Window.partitionBy(key).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    line = moments.withColumn("_asked", F.lit(True)).unionByName(starts.withColumn("_asked", F.lit(False)))
    found = line.withColumn("_period", F.last("_period", ignorenulls=True).over(so_far)).where("_asked")
    valid = F.col("_period.valid_to").isNull() | (F.col(at) < F.col("_period.valid_to"))
    answers = found.select(F.col(key).alias("_key"), F.col(at).alias("_at"), *[F.when(valid, F.col(f"_period.{c}")).alias(f"_{c}") for c in columns])
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(at).eqNullSafe(F.col("_at"))
    return rows.join(answers, same, "left").select(*rows.columns, *[F.col(f"_{c}").alias(c) for c in columns])


def star_as_of(fct: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the name and country that its customer had on the order date."""
    return join_as_of(fct.select(*FACT_COLUMNS), history, "customer_id", "order_date", ["customer_name", "country"])
