"""Gold stored for its readers: the fact bucketed by customer and sorted by date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.sources.tables import replace_table


def write_bucketed_fact(fct: DataFrame, name: str, path: str, buckets: int = 64) -> DataFrame:
    """Write the order fact as a catalog table bucketed by customer_id, sorted by order_date.

    Joins to customer data on customer_id then need no shuffle of the fact,
    date filters skip row groups through Parquet statistics, and the files
    are zstd-compressed.  The table is replaced only after the new one is
    fully written.  ``buckets`` should grow with the data (e.g. so that a
    bucket file is a few hundred MB).
    """
    return replace_table(fct, name, bucket_by=(buckets, "customer_id"), sort_by=["order_date"], path=path)
