"""Exact search equals a comparison of every query with every row."""

from __future__ import annotations

import math
import random

import pytest

from orderlake.llm import voronoi


def brute(rows: list[tuple[int, list[float]]], k: int, queries: set[int]) -> list[tuple[int, int, int, int]]:
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if q in queries:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 40])
def test_top_k_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(voronoi, "BLOCK_ROWS", block)
    monkeypatch.setattr(voronoi, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(voronoi, "PIVOTS", 12)
    rng = random.Random(block)
    rows = []
    for i in range(500):  # clusters, many equal vectors, nulls and numbers that are not finite
        centre = random.Random(i % 7).choices([-1.0, -0.2, 0.4, 1.0], k=6)
        rows.append((i, centre if i % 3 == 0 else [c + rng.gauss(0, 0.1) for c in centre]))
    rows += [(500, None), (501, [None] * 6), (502, [math.nan] * 6), (503, [math.inf] * 6), (504, [0.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = voronoi.quantised(df, "vec_id", "embedding")
    got = voronoi.top_k(vectors.where("id % 25 = 0"), vectors, 5)
    assert sorted(map(tuple, got.collect())) == brute(rows, 5, set(range(0, 505, 25)))


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [0.5])], "vec_id long, embedding array<float>")
    vectors = voronoi.quantised(df, "vec_id", "embedding")
    assert sorted(map(tuple, voronoi.top_k(vectors, vectors, 5).collect())) == [(1, 1, 2, 32768), (2, 1, 1, 32768)]
    none = vectors.limit(0)
    assert voronoi.top_k(none, none, 5).count() == 0
