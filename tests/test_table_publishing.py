"""Publishing tables: failed builds keep the previous version; bucketed gold has its layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.jobs import tables
from orderlake.sources.tables import VersionedTable


def test_failed_build_keeps_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.publish(spark.range(3), "v1")
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("build failed"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        table.publish(failing, "v2")
    assert table.current_version() == "v1"
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 2]


def test_bucketed_fact_layout(spark, small_dir):
    tables.write_bucketed_gold(spark, small_dir)
    detail = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED fct_order_bucketed").collect()}
    assert "customer_id" in detail["Bucket Columns"]
    assert "order_date" in detail["Sort Columns"]
    assert detail["Provider"] == "parquet"
    # Grouping by customer_id uses the buckets: the fact is not shuffled.
    plan = spark.table("fct_order_bucketed").groupBy("customer_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(customer_id" not in plan


def test_external_table_is_repointed_in_place(spark, tmp_path):
    from orderlake.sources.tables import replace_table

    first = spark.range(3).withColumnRenamed("id", "customer_id")
    replace_table(first, "swap_probe", bucket_by=(2, "customer_id"), path=str(tmp_path))
    second = spark.range(10, 15).withColumnRenamed("id", "customer_id")
    out = replace_table(second, "swap_probe", bucket_by=(2, "customer_id"), path=str(tmp_path))
    assert sorted(r["customer_id"] for r in out.collect()) == [10, 11, 12, 13, 14]
    detail = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE TABLE EXTENDED swap_probe").collect()}
    assert "customer_id" in detail["Bucket Columns"]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("swap_probe__build")]
