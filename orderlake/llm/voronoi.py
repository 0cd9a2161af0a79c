"""Exact top-k search by inner product with a Voronoi partition of the vectors.

Pivots, a bounded sample of the data, split the vectors into cells.  Of each
cell only its size and radius are kept.  For a query q, a cell with pivot p and
radius r holds products between q.p - |q| r and q.p + |q| r.  The lower bounds
show which product the k-th best reaches at least; a query is sent only to
cells whose upper bound reaches it.  Cells are solved in blocks of bounded
size, and the blocks' best are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.operators.components import kept

PIVOTS = 64
# Vectors and queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 4096
# Products up to this size are exact in double precision.
EXACT = 2**53


def quantised(vectors: DataFrame, key: str, vector: str, scale: int = 256) -> DataFrame:
    """``id, v`` with each component x as floor(scale * x); rows without a finite number in every place are left out."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(usable).select(F.col(key).cast("long").alias("id"), whole.alias("v"))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors."""
    if np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * max(1, queries.shape[1]) < EXACT:
        return (queries @ data.T).astype(np.int64)
    return (queries.astype(object) @ data.astype(object).T).astype(np.int64)


def top_k(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` rows of ``data`` with the greatest inner product.

    Both inputs have ``id`` (long) and ``v`` (whole numbers as ``array<double>``).
    A query is not compared with rows of its own id.  Ties go to the smaller
    id.  Rows whose vector has another length than most data have no result.
    """
    data = kept(data, "vectors")
    spark = data.sparkSession
    schema = "query_id long, rank int, id long, score long"
    width = data.agg(F.mode(F.size("v"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    data = data.where(F.size("v") == width)
    queries = queries.where(F.size("v") == width)
    # Ordered by a hash of the id: a sample that does not depend on how the rows are stored.
    pivots = np.array([r.v for r in data.orderBy(F.xxhash64("id"), "id").select("v").distinct().limit(PIVOTS).collect()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"], width)
            squares = (v**2).sum(1)[:, None] - 2 * v @ pivots.T + (pivots**2).sum(1)
            cell = squares.argmin(1)
            radius = np.linalg.norm(v - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(radius)], names=[*batch.schema.names, "cell", "radius"])

    assigned = kept(data.mapInArrow(assign, "id long, v array<double>, cell int, radius double"), "cells")
    summary = {r.cell: (r.n, r.radius) for r in assigned.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("radius")).collect()}
    cells = np.array(sorted(summary))
    sizes, radii = (np.array([summary[c][i] for c in cells]) for i in (0, 1))
    blocks = np.ceil(sizes / BLOCK_ROWS).astype(int)
    lanes = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            q = _matrix(batch["v"], width)
            # A mixed id, so that regular ids spread over the lanes.
            lane = (batch["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            near, spread = q @ pivots[cells].T, np.linalg.norm(q, axis=1)[:, None] * radii
            low, high = near - spread, near + spread
            order = np.argsort(-low, axis=1)
            # One row more than k, as the query's own may be among them.
            enough = np.cumsum(sizes[order], axis=1) >= k + 1
            last = np.where(enough.any(1), enough.argmax(1), len(cells) - 1)
            reach = np.where(enough.any(1), np.take_along_axis(low, order, 1)[np.arange(len(q)), last], -np.inf)
            # A rounding error must not shut out a cell.
            row, at = np.nonzero(high >= (reach - 1e-6 * (1 + np.abs(reach)))[:, None])
            copies = blocks[at]
            row, at = np.repeat(row, copies), np.repeat(at, copies)
            block = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row)), batch["v"].take(pa.array(row)), pa.array(cells[at].astype(np.int32)), pa.array(block.astype(np.int32)), pa.array((lane[row] % lanes).astype(np.int32))],
                names=["id", "v", "cell", "block", "lane"],
            )

    routed = queries.select("id", "v").mapInArrow(route, "id long, v array<double>, cell int, block int, lane int")
    per_cell = F.create_map(*[F.lit(int(x)) for pair in zip(cells, blocks) for x in pair])
    dealt = assigned.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), per_cell[F.col("cell")]).cast("int"))
    dealt = dealt.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))

    def solve(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if ours.num_rows and theirs.num_rows:
            ids, query_ids = theirs["id"].to_numpy(), ours["id"].to_numpy()
            data = _matrix(theirs["v"], width)
            # Few queries at a time bound the table of products.
            for first in range(0, len(query_ids), 256):
                some = query_ids[first : first + 256]
                for query, scores in zip(some, _products(_matrix(ours["v"].slice(first, 256), width), data)):
                    other = np.flatnonzero(ids != query)
                    if len(other) > k:
                        least = np.partition(scores[other], -k)[-k]
                        other = other[scores[other] >= least]
                    best = other[np.lexsort((ids[other], -scores[other]))[:k]]
                    found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate([f[i] for f in found]) if found else np.array([], dtype=np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    unit = ["cell", "block", "lane"]
    partial = routed.groupBy(*unit).cogroup(dealt.select("id", "v", *unit).groupBy(*unit)).applyInArrow(solve, "query_id long, id long, score long")
    ranked = partial.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
