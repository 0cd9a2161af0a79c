"""Sharding by weighted rendezvous hashing, with gapless slots inside each shard.

Every shard draws a number for a key from a hash of both; the key goes to the
shard with the best draw.  A shard's draws do not depend on the other shards,
so adding one moves only the keys that it wins, and removing one moves only its
own keys.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Rows that one slot bucket should hold at most, on average.
BUCKET_ROWS = 50_000
# Slot buckets of a shard for small inputs, as a power of two.
LEAST_BITS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of ``key``; a share of keys in proportion to ``weights``.

    A uniform draw u of a shard of weight w scores -ln(u) / w, and the least
    score wins.  Rows with equal keys share a shard; so do all null keys.
    A weight of zero closes a shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be zero or more, and one above zero")

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 1.0) / float(2**53 + 1)
        return F.struct((-F.log(draw) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[score(i, w) for i, w in enumerate(weights) if w > 0]))["shard"]


def with_slots(rows: DataFrame, shard: str, identity: Sequence[str]) -> DataFrame:
    """``rows`` with ``slot``: gapless numbers from 0 inside each shard, in a fixed pseudo-random order.

    The order is that of a hash of the ``identity`` columns.  Its leading bits
    deal each shard to buckets; a running sum over bucket counts gives each
    bucket its first slot, and rows are numbered inside their bucket.  The
    number of bits changes no slot.
    """
    n = rows.count()
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, n / BUCKET_ROWS))))
    hashed = rows.withColumn("_order", F.xxhash64(*identity)).withColumn("_bucket", F.shiftrightunsigned("_order", 64 - bits))
    # Unsigned order inside a bucket: the bits below the bucket's.
    hashed = hashed.withColumn("_order", F.shiftrightunsigned(F.shiftleft("_order", bits), bits))
    counts = hashed.groupBy(shard, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(shard, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(shard, "_bucket").orderBy("_order", *identity)
    numbered = hashed.withColumn("_row", F.row_number().over(inside))
    return numbered.join(firsts, [shard, "_bucket"]).withColumn("slot", F.col("_first") + F.col("_row") - 1).drop("_order", "_bucket", "_row", "_first")


def write_shards(rows: DataFrame, path: str, shard: str = "shard") -> None:
    """Write each shard as a folder ``<shard>=N`` of Parquet files below ``path``."""
    rows.write.partitionBy(shard).parquet(path)
