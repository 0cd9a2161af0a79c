"""Sales reports kept current by differences.

A change to silver takes back what the old version of an order added to its
key (a date, a product, an hour) and adds what the new version does.  So a
report never reads silver again: its cost follows the change, not the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.cleanse import latest_per_key
from orderlake.sources.tables import read_text_file, write_text_file

# What a report holds per key; ``priced`` counts the orders that have a price.
FIGURES = {"orders": "long", "units": "long", "revenue": "decimal(31,2)", "priced": "long"}
# One version in so many holds every key, so that reading opens few versions.
WHOLE_EVERY = 32


def figures(orders: DataFrame, *keys: str, times: int = 1) -> DataFrame:
    """What ``orders`` (``quantity``, ``price``) add to each combination of ``keys``, ``times`` over."""
    amounts = {
        "orders": F.lit(1),
        "units": F.col("quantity"),
        "revenue": F.coalesce(F.col("quantity") * F.col("price"), F.lit(0)),
        "priced": F.col("price").isNotNull().cast("int"),
    }
    rows = orders.select(*keys, *[(amounts[f] * times).cast(kind).alias(f) for f, kind in FIGURES.items()])
    return added_up(rows, *keys)


def added_up(rows: DataFrame, *keys: str) -> DataFrame:
    """The sum of figures per combination of ``keys``."""
    return rows.groupBy(*keys).agg(*[F.sum(f).cast(kind).alias(f) for f, kind in FIGURES.items()])


def differences(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """How figures per key change when the orders ``before`` are replaced by those ``after``."""
    summed = added_up(figures(before, *keys, times=-1).unionByName(figures(after, *keys)), *keys)
    return summed.where(reduce(lambda a, b: a | b, [F.col(f) != 0 for f in FIGURES]))


class RunningReport:
    """Figures per ``key``, as versions below one folder; each holds only the keys that it changes.

    A version counts once the ``_CURRENT`` pointer names it, so readers see all of a change
    or nothing of it.  Applying the same version again replaces it.  Versions are numbered
    from 0 without gaps; one in ``WHOLE_EVERY`` holds every key.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, kind: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.schema = T.StructType().add(key, kind)
        for figure, figure_kind in FIGURES.items():
            self.schema.add(figure, figure_kind)

    def version(self) -> int | None:
        text = read_text_file(self.spark, f"{self.root}/_CURRENT")
        return None if text is None else int(text)

    def at(self, version: int | None) -> DataFrame:
        """Every key with its figures as of ``version``; keys without orders may be among them."""
        if version is None or version < 0:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.root}/version={v}" for v in range(version - version % WHOLE_EVERY, version + 1)]
        stored = T.StructType(self.schema.fields).add("version", "integer")
        rows = self.spark.read.schema(stored).option("basePath", self.root).parquet(*folders)
        return latest_per_key(rows, self.key, ["version", *FIGURES], keep=list(FIGURES))

    def apply(self, changes: DataFrame, version: int) -> None:
        """Add ``changes`` (``key`` and figures) to the version before, and make the result current."""
        before = self.at(version - 1)
        if version % WHOLE_EVERY:
            before = before.join(changes.select(F.col(self.key).alias("_key")), F.col(self.key).eqNullSafe(F.col("_key")), "left_semi")
        rows = added_up(before.unionByName(changes.select(*before.columns)), self.key)
        if not version % WHOLE_EVERY:
            rows = rows.where("orders <> 0")
        rows.write.mode("overwrite").parquet(f"{self.root}/version={version}")
        write_text_file(self.spark, f"{self.root}/_CURRENT", str(version))

    def read(self) -> DataFrame:
        """The current report: keys with orders; ``revenue`` is NULL if none of them has a price."""
        return shown(self.at(self.version())).where("orders <> 0").select(self.key, "orders", "units", "revenue")

    def restated(self, version: int) -> DataFrame:
        """Keys whose shown figures ``version`` changed, with each figure before and after."""
        names = ("orders", "units", "revenue")
        old, new = (shown(self.at(v)).select(F.col(self.key).alias(f"_{side}"), *[F.col(n).alias(f"{n}_{side}") for n in names])
                    for v, side in ((version - 1, "before"), (version, "after")))
        both = old.join(new, F.col("_before").eqNullSafe(F.col("_after")), "full")
        counts = [F.coalesce(f"{n}_{side}", F.lit(0)).cast("long").alias(f"{n}_{side}") for n in names[:2] for side in ("before", "after")]
        rows = both.select(F.coalesce("_after", "_before").alias(self.key), *counts, "revenue_before", "revenue_after")
        return rows.where(reduce(lambda a, b: a | b, [~F.col(f"{n}_before").eqNullSafe(F.col(f"{n}_after")) for n in names]))


def shown(report: DataFrame) -> DataFrame:
    """``report`` with revenue only where an order has a price."""
    return report.withColumn("revenue", F.when(F.col("priced") != 0, F.col("revenue")))
