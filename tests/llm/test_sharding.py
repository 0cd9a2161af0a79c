"""Shards are even and stable, and slots are gapless."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm import sharding


def test_a_new_shard_takes_rows_only_into_itself(spark):
    df = spark.range(20_000).select(
        sharding.rendezvous_shard(F.col("id"), [1.0] * 8).alias("old"), sharding.rendezvous_shard(F.col("id"), [1.0] * 9).alias("new"))
    moves = Counter((r.old, r.new) for r in df.collect() if r.old != r.new)
    assert {new for _, new in moves} == {8}
    assert abs(sum(moves.values()) / 20_000 - 1 / 9) < 0.01


def test_shares_follow_the_weights(spark):
    weights = [1.0, 2.0, 0.0, 5.0]
    shares = Counter(r[0] for r in spark.range(40_000).select(sharding.rendezvous_shard(F.col("id"), weights)).collect())
    for shard, weight in enumerate(weights):
        assert abs(shares[shard] / 40_000 - weight / 8) < 0.01
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.col("id"), [0.0])


def test_slots_are_gapless_with_null_and_repeated_keys(spark, monkeypatch):
    rows = [(None, i) for i in range(200)] + [(7, i) for i in range(300)] + [(i, 0) for i in range(500)] + [(9, 9)] * 50
    df = spark.createDataFrame(rows, "k long, v long").withColumn("shard", sharding.rendezvous_shard(F.col("k"), [1.0] * 4))
    slots = {}
    for bits in (2, 8):  # the number of buckets changes no slot
        monkeypatch.setattr(sharding, "LEAST_BITS", bits)
        got = sharding.with_slots(df, "shard", ["k", "v"]).select("shard", "slot", "k", "v").collect()
        slots[bits] = sorted(got, key=lambda r: r[:2])
        for shard in range(4):
            mine = [r.slot for r in slots[bits] if r.shard == shard]
            assert mine == list(range(len(mine)))
    assert slots[2] == slots[8]
    assert len({r.shard for r in slots[2] if r.k is None}) == 1


def test_an_empty_table_has_no_slots(spark):
    df = spark.createDataFrame([], "k long, shard int")
    assert sharding.with_slots(df, "shard", ["k"]).count() == 0
