"""Rebuilding bronze, silver and gold, then gating them.

Silver is written once and gold is built from the written silver, so the
de-duplication shuffle runs once however many gold tables read it.  Each
table is a :class:`~orderlake.sources.tables.VersionedTable`: a new version is
written in full and becomes current only after the write succeeded, so
readers never see a half-built table and a failure leaves the previous
version in place.  Layers are built in order and the first failure stops the
build.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import quality
from orderlake.operators.cleanse import bronze, silver
from orderlake.operators.star import dim_customer, dim_product, fct_order
from orderlake.sources.tables import VersionedTable, as_view

GOLD_TABLES = ("dim_customer", "dim_product", "fct_order")


@dataclass
class BuiltLayers:
    bronze: DataFrame | None
    silver: DataFrame
    gold: dict[str, DataFrame]

    def row_counts(self) -> DataFrame:
        spark = self.silver.sparkSession
        rows = [("silver_orders", self.silver.count())]
        if self.bronze is not None:
            rows.insert(0, ("bronze_orders", self.bronze.count()))
        rows += [(name, df.count()) for name, df in self.gold.items()]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_layers(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    as_of: str | date | None,
    version: str,
    gold_tables: tuple[str, ...] = GOLD_TABLES,
) -> BuiltLayers:
    """Publish bronze as a view over ``raw``, write silver, then build gold from it.

    ``gold_tables`` limits the gold tables rebuilt (all three by default).
    """
    bronze_view = as_view(bronze(raw), "bronze_orders")
    silver_table = VersionedTable(spark, f"{root}/silver_orders").publish(silver(bronze_view, as_of), version)
    builders = {"dim_customer": dim_customer, "dim_product": dim_product, "fct_order": fct_order}
    gold = {}
    for name in gold_tables:
        gold[name] = VersionedTable(spark, f"{root}/{name}").publish(builders[name](silver_table), version)
    return BuiltLayers(bronze_view, silver_table, gold)


def open_layers(spark: SparkSession, root: str) -> BuiltLayers:
    """The current versions of silver and gold written by :func:`build_layers` under ``root``."""
    current = {}
    for name in ("silver_orders",) + GOLD_TABLES:
        table = VersionedTable(spark, f"{root}/{name}").read()
        if table is None:
            raise FileNotFoundError(f"no published version of {name} under {root}")
        current[name] = table
    return BuiltLayers(
        bronze=None,
        silver=current["silver_orders"],
        gold={name: current[name] for name in GOLD_TABLES},
    )


def gate(layers: BuiltLayers, fail: bool = True, unknown_share: float | None = None) -> DataFrame:
    """Run the three checks on the written gold; raise on the first failure when ``fail``.

    The report is computed once and returned; when the gate raises, the error
    carries it as ``report``.  ``unknown_share`` tolerates that share of customer
    rows with country 'unknown'.
    """
    fct, customers = layers.gold["fct_order"], layers.gold["dim_customer"]
    if unknown_share is None:
        report = quality.quality_report(fct, customers)
    else:
        report = quality.quality_report_with_threshold(fct, customers, unknown_share)
    rows = [tuple(r) for r in report.collect()]
    report = layers.silver.sparkSession.createDataFrame(rows, quality.REPORT_SCHEMA)
    if fail:
        quality.enforce(report)
    return report
