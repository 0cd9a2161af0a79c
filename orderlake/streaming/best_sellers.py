"""The most ordered products of the topic, from a summary of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.landing import validated
from orderlake.sources.messages import decode, landing_records
from orderlake.sources.tables import read_text_file, write_text_file

# Products that the summary follows; an estimate is off by less than a 4,000th of all orders.
TRACKED = 10_000


def keep_best_sellers(messages: DataFrame, root: str, checkpoint: str, *, interval: str | None = None) -> StreamingQuery:
    """Keep a frequent-items summary of the products in ``messages`` current below ``root``.

    Counted are the records that the loader accepts and that name a product, redeliveries included.  Each
    micro-batch is summarised on the executors and merged into the summary before it; a batch that
    is repeated after a stop replaces its own summary.
    """
    root = root.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fields = landing_records(decode(batch, keep=[])).select(F.array(*ORDER_FIELDS).alias("fields"))
        products = validated(fields).where("reason is null and product_id is not null").select("product_id")
        # Without a row there is no summary to merge.
        new = products.groupBy().agg(F.expr(f"approx_top_k_accumulate(product_id, {TRACKED})").alias("summary"), F.count(F.lit(1)).alias("orders"))
        if batch_id > 0:
            new = new.unionByName(spark.read.parquet(f"{root}/batch_id={batch_id - 1}"))
        merged = new.where("orders > 0").groupBy().agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"), F.sum("orders").alias("orders"))
        merged.where("orders > 0").write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")
        write_text_file(spark, f"{root}/_CURRENT", str(batch_id))

    writer = messages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)).start()


def best_sellers(spark: SparkSession, root: str, most: int = 1000) -> DataFrame:
    """``product_id, orders``: up to ``most`` products with about how many orders each has.

    Every product with more than one in ``most`` orders is among them.
    """
    batch_id = read_text_file(spark, f"{root.rstrip('/')}/_CURRENT")
    if batch_id is None:
        return spark.createDataFrame([], "product_id int, orders long")
    summary = spark.read.parquet(f"{root.rstrip('/')}/batch_id={batch_id}")
    listed = summary.select(F.inline(F.expr(f"approx_top_k_estimate(summary, {most})")))
    return listed.toDF("product_id", "orders")
