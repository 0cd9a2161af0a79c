"""Ranked search equals scoring every document in plain Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import jobs, k2_treap

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def brute(documents: list[tuple], items: dict, k: int) -> list[tuple]:
    docs = [(i, terms(t)) for i, t in documents]
    held, length = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, c in docs:
            score = 0
            for term, times in terms(text).items():
                if c[term]:
                    m = 100 - 25 + 25 * c.total() * held // length
                    weight = math.floor(1000 * math.log((2 * held + 2) / (2 * df[term] + 1)))
                    score += times * weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_all_rows_of_the_odd_tables(spark, odd_dir):
    documents = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()
    items = dict(spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet")).select("item_id", "text").collect())
    assert sorted(map(tuple, jobs.best_documents(spark, odd_dir).collect())) == brute(documents, items, 20)


@pytest.mark.parametrize(("grid", "ranges", "item_bytes"), [(8192, 128, 4 << 20), (64, 4, 40)])
def test_small_grids_ties_and_odd_rows(spark, monkeypatch, grid, ranges, item_bytes):
    monkeypatch.setattr(k2_treap, "GRID_DOCUMENTS", grid)
    monkeypatch.setattr(k2_treap, "RANGES", ranges)
    monkeypatch.setattr(k2_treap, "ITEM_BYTES", item_bytes)
    rng = random.Random(grid)
    words = ["alpha", "Beta", "beta", "γάμμα", "δ1", "x", "yy", "zzz", "日本", "the"]
    documents = [(rng.randrange(10**12), " ,\t".join(rng.choices(words, range(10, 0, -1), k=rng.randrange(12)))) for _ in range(400)]
    # Copies tie; one text is long, some hold no term, and two have no id.
    documents += [(i, "Beta the zzz") for i in range(300, 0, -1)] + [(5000, "zzz " * 30_000), (5001, None), (5002, ""), (5003, "-- !"), (None, "zzz"), (None, None)]
    items = {1: "zzz the BETA beta", 2: "γάμμα 日本", 3: "nowhere", 4: None, 5: "", None: "alpha"}
    df = spark.createDataFrame(documents, "doc_id long, text string").withColumn("n", F.lit(1)).withColumn("item_id", F.lit("clash")).repartition(5)
    wanted = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string").withColumn("doc_id", F.lit(0))
    got = k2_treap.rank_documents(df, wanted, 7).collect()
    assert sorted(map(tuple, got), key=lambda row: (row[0] is None, row)) == [r for i in items for r in brute(documents, {i: items[i]}, 7)]


def test_no_documents_and_no_items(spark):
    documents, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert k2_treap.rank_documents(documents.limit(0), items, 3).count() == 0
    assert k2_treap.rank_documents(documents, items.limit(0), 3).count() == 0


def test_ranges_that_cannot_win_stay_closed(monkeypatch):
    impacts = np.random.default_rng(1).integers(1, 100, 4096)
    impacts[1000] = 10_000
    grid = k2_treap.K2Treap(np.zeros(4096, np.int64), np.arange(4096), impacts)
    opened = []
    monkeypatch.setattr(k2_treap, "_BEFORE", Counted(k2_treap._BEFORE, opened))
    found, scores = grid.top(np.zeros(1, np.int64), np.ones(1, np.int64), k=1, least=1, ranges=1)
    assert (found.tolist(), scores.tolist()) == ([1000], [10_000])
    # Both halves of each range on the way down to the winner, out of 4,096 documents.
    assert len(opened) == 2 * 12


class Counted:
    """A table that notes each look-up."""

    def __init__(self, table: np.ndarray, looked_up: list) -> None:
        self.table, self.looked_up = table, looked_up

    def __getitem__(self, place):
        self.looked_up.append(place)
        return self.table[place]
