"""Settings that Spark's Python workers need for whole texts."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


# Rows that workers take at a time: texts can be long.
BATCH_ROWS = 1000


def share_package(spark: SparkSession) -> SparkSession:
    """Pass texts in small batches, and have Python workers look for this package where the driver found it.

    Needed where workers start in another folder than the driver.  On a cluster
    whose nodes do not share that folder, install the package or pass it with
    ``--py-files``; the extra entry then does no harm.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(":")
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = ":".join([root, *filter(None, paths)])
    return spark
