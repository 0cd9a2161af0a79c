"""Gold: the star schema (order fact, customer and product dimensions) and its joins.

The dimensions follow the pipeline's original definition: distinct
combinations of id and description, so an id with two names or countries
has two rows.  Reports that join them fan out accordingly.  The dashboard's
many-to-one model needs one description per id; :func:`latest_customers` and
:func:`latest_products` provide that, and :func:`star` checks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import FACT_COLUMNS
from orderlake.operators.cleanse import latest_per_key


def with_total_amount(df: DataFrame) -> DataFrame:
    """Line total = quantity x unit price, exact in decimal; NULL price gives NULL."""
    return df.withColumn("total_amount", F.col("quantity") * F.col("price"))


def fct_order(silver: DataFrame) -> DataFrame:
    """One fact row per silver order.

    Silver is unique on transaction, so a DISTINCT here could never remove a
    row; it is left out to spare an aggregation.
    """
    return with_total_amount(silver).select(*FACT_COLUMNS)


def dim_customer(silver: DataFrame) -> DataFrame:
    """Distinct (customer_id, customer_name, country); not unique on customer_id."""
    return silver.select("customer_id", "customer_name", "country").distinct()


def dim_product(silver: DataFrame) -> DataFrame:
    """Distinct (product_id, product_category); not unique on product_id."""
    return silver.select("product_id", "product_category").distinct()


def _latest_description(silver: DataFrame, key: str, columns: list[str]) -> DataFrame:
    # Latest order date wins; on a tie the greater transaction, a NULL one last.
    return latest_per_key(
        silver.where(F.col(key).isNotNull()),
        key,
        ["order_date", "transaction"] + columns,
        keep=columns + ["order_date"],
    ).withColumnRenamed("order_date", "last_order_date")


def latest_customers(silver: DataFrame) -> DataFrame:
    """One row per customer with the name and country of its latest order."""
    return _latest_description(silver, "customer_id", ["customer_name", "country"])


def latest_products(silver: DataFrame) -> DataFrame:
    """One row per non-NULL product with the category of its latest order."""
    return _latest_description(silver, "product_id", ["product_category"])


def require_unique(dim: DataFrame, key: str) -> DataFrame:
    """``dim`` unchanged, failing at run time if ``key`` repeats.

    The check is part of the plan (an aggregate by key feeding ``raise_error``)
    rather than a separate job, so it costs one pass over the dimension.
    """
    others = [c for c in dim.columns if c != key]
    counted = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in others])
    checked_key = F.when(
        F.col("_rows") > 1,
        F.raise_error(F.concat(F.lit(f"dimension repeats {key} "), F.col(key).cast("string"))),
    ).otherwise(F.col(key))
    return counted.select(checked_key.alias(key), *others)


def join_customer(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join on customer_id; a fact row appears once per dimension row of its id."""
    return fct.join(dim, "customer_id", "inner").select(
        "transaction", "customer_id", "total_amount", "customer_name", "country"
    )


def join_product(fct: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join on product_id; NULL ids match nothing."""
    return fct.join(dim, "product_id", "inner").select(
        "transaction", "product_id", "quantity", "total_amount", "product_category"
    )


def with_customer(fct: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact row with its customer's name and country; fails if a customer id repeats."""
    cust = require_unique(customers.select("customer_id", "customer_name", "country"), "customer_id")
    return fct.join(cust, "customer_id", "left")


def with_category(fct: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact row with its product's category; fails if a product id repeats."""
    prod = require_unique(products.select("product_id", "product_category"), "product_id")
    return fct.join(prod, "product_id", "left")


def star(fct: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact row with one customer and one product description (many-to-one).

    Both dimensions must be unique on their id; the join fails otherwise.
    Unmatched or NULL ids get NULL descriptions; the row count equals the fact's.
    Join strategy is left to Spark: the dimensions grow with the data, so no
    broadcast is forced and AQE may choose one at run time when they are small.
    """
    return with_category(with_customer(fct, customers), products).select(
        *FACT_COLUMNS, "customer_name", "country", "product_category"
    )


def orders_in_country(fct: DataFrame, dim: DataFrame, countries: list[str]) -> DataFrame:
    """Fact rows, once each, whose customer has a dimension row in ``countries``."""
    chosen = dim.where(F.col("country").isin(countries)).select("customer_id")
    return fct.join(chosen, "customer_id", "left_semi").select(*FACT_COLUMNS)
