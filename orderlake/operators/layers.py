"""The bronze, silver and gold layers computed from a raw table, as one bundle."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from orderlake.operators.cleanse import bronze, silver
from orderlake.operators.star import (
    dim_customer,
    dim_product,
    fct_order,
    latest_customers,
    latest_products,
    star,
    with_category,
    with_customer,
)


@dataclass(frozen=True)
class Layers:
    """Lazily defined layers over one raw table and run date."""

    bronze: DataFrame | None
    silver: DataFrame

    @property
    def fct_order(self) -> DataFrame:
        return fct_order(self.silver)

    @property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.silver)

    @property
    def dim_product(self) -> DataFrame:
        return dim_product(self.silver)

    @property
    def latest_customers(self) -> DataFrame:
        return latest_customers(self.silver)

    @property
    def latest_products(self) -> DataFrame:
        return latest_products(self.silver)

    @property
    def orders_with_customer(self) -> DataFrame:
        return with_customer(self.fct_order, self.latest_customers)

    @property
    def orders_with_category(self) -> DataFrame:
        return with_category(self.fct_order, self.latest_products)

    @property
    def star(self) -> DataFrame:
        return star(self.fct_order, self.latest_customers, self.latest_products)


def layers_from_raw(raw: DataFrame, as_of: str | date | None) -> Layers:
    """Define bronze and silver (and through them gold) over ``raw``."""
    return Layers(bronze=bronze(raw), silver=silver(raw, as_of))


def layers_from_silver(silver_rows: DataFrame) -> Layers:
    """Gold over an existing silver table (bronze is not needed)."""
    return Layers(bronze=None, silver=silver_rows)
