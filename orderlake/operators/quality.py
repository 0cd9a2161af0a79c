"""Data-quality checks and the gate that stops a run on the first failure.

Each check returns a one-row DataFrame with ``bad_rows``.  The report is the
union of the checks; only that tiny report is ever brought to the driver, by
:func:`enforce`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import ALLOWED_COUNTRIES, ORDER_FIELDS, ORDER_STATUSES, PAYMENT_METHODS, UNKNOWN_COUNTRY

# Accepted values of the columns that have a fixed list.
ACCEPTED_VALUES = {
    "country": ALLOWED_COUNTRIES,
    "order_status": ORDER_STATUSES,
    "payment_method": PAYMENT_METHODS,
}

REPORT_SCHEMA = "check_name string, bad_rows bigint, passed boolean"


class QualityGateError(ValueError):
    """Raised when a quality check finds bad rows; ``report`` holds the rows of all checks."""

    def __init__(self, message: str, report: list[tuple[str, int, bool]]):
        super().__init__(message)
        self.report = report


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number of key values (NULL being a value) that occur in more than one row."""
    return df.groupBy(*keys).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("bad_rows"))


def check_allowed(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose ``column`` is not exactly one of ``values``; NULL is not counted."""
    return df.agg(F.count_if(~F.col(column).isin(values)).alias("bad_rows"))


def check_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is below zero; zero and NULL pass."""
    return df.agg(F.count_if(F.col(column) < 0).alias("bad_rows"))


def _named(check: DataFrame, name: str) -> DataFrame:
    return check.select(
        F.lit(name).alias("check_name"),
        F.col("bad_rows").cast("bigint").alias("bad_rows"),
        (F.col("bad_rows") == 0).alias("passed"),
    )


def quality_report(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """The three gold checks, in the order the gate applies them."""
    checks = [
        _named(check_unique(fct, ["transaction"]), "duplicate_transaction"),
        _named(check_allowed(customers, "country", ALLOWED_COUNTRIES), "invalid_country"),
        _named(check_non_negative(fct, "quantity"), "negative_quantity"),
    ]
    return reduce(DataFrame.unionByName, checks)


def quality_report_with_threshold(fct: DataFrame, customers: DataFrame, threshold: float = 0.05) -> DataFrame:
    """The gold checks, tolerating up to ``threshold`` of dimension rows with country 'unknown'.

    ``bad_rows`` is as in :func:`quality_report`; the country check passes when
    no row holds another unlisted country and the 'unknown' rows are at most
    ``threshold`` times all dimension rows.
    """
    c = F.col("country")
    country = customers.agg(
        F.count_if(~c.isin(ALLOWED_COUNTRIES)).cast("bigint").alias("bad_rows"),
        F.count_if(~c.isin(ALLOWED_COUNTRIES + [UNKNOWN_COUNTRY])).alias("_other"),
        F.count_if(c == UNKNOWN_COUNTRY).alias("_unknown"),
        F.count(F.lit(1)).alias("_all"),
    ).select(
        F.lit("invalid_country").alias("check_name"),
        "bad_rows",
        ((F.col("_other") == 0) & (F.col("_unknown") <= F.lit(threshold) * F.col("_all"))).alias("passed"),
    )
    checks = [
        _named(check_unique(fct, ["transaction"]), "duplicate_transaction"),
        country,
        _named(check_non_negative(fct, "quantity"), "negative_quantity"),
    ]
    return reduce(DataFrame.unionByName, checks)


def enforce(report: DataFrame) -> list[tuple[str, int, bool]]:
    """Collect the (three-row) report and raise on the first failing check, in order."""
    rows = [(r["check_name"], r["bad_rows"], r["passed"]) for r in report.collect()]
    for name, bad, passed in rows:
        if not passed:
            raise QualityGateError(f"quality check {name} failed with {bad} bad rows", rows)
    return rows


def column_checks(raw: DataFrame) -> DataFrame:
    """Not-null, unique and accepted-value checks for every order column.

    All 11 columns are checked in one shuffle: each row is unpivoted into
    (column_name, value) pairs, counted per pair with map-side combining, and
    the per-column figures are derived from those counts.
    """
    pairs = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in ORDER_FIELDS
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    accepted_bad = F.lit(None).cast("bigint")
    for column, values in ACCEPTED_VALUES.items():
        accepted_bad = F.when(
            F.col("column_name") == column,
            F.sum(F.when(v.isNotNull() & ~v.isin(values), F.col("n")).otherwise(0)),
        ).otherwise(accepted_bad)
    per_column = counts.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("not_null"),
        F.count_if(v.isNotNull() & (F.col("n") > 1)).cast("bigint").alias("unique"),
        accepted_bad.cast("bigint").alias("accepted"),
    )
    checks = per_column.select(
        "column_name",
        F.explode(
            F.array(
                *[F.struct(F.lit(k).alias("check"), F.col(k).alias("bad_rows")) for k in ("not_null", "unique", "accepted")]
            )
        ).alias("c"),
    )
    return checks.select(
        "column_name",
        F.col("c.check").alias("check"),
        F.col("c.bad_rows").alias("bad_rows"),
        (F.col("c.bad_rows") == 0).alias("passed"),
    )
