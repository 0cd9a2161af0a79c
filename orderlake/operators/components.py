"""Connected components of a link table, as DataFrame rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import new_run_dir


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe from lost executors."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _to_least(links: DataFrame, upwards: bool) -> DataFrame:
    """One star round: each node's neighbours are linked to the least node of its neighbourhood.

    ``upwards``: greater neighbours move to it; else lesser ones, and the node itself.
    """
    if upwards:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = both.join(least, "a")
    if upwards:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(least.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``); ``root`` is the least node reachable.

    Nodes are whole numbers or texts.  Alternating star rounds turn each component into a star around
    its least node; their number grows with the logarithm of the longest path.  Links of
    a node to itself and null ends are left out.
    """
    state = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == seen:
            break
        seen = mark
        state = kept(_to_least(_to_least(state, upwards=True), upwards=False), "links")
    return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(state.select("b", "b").distinct())
