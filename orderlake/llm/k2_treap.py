"""Ranked search for texts over a grid of terms and documents.

The grid holds the impact of each term on each document.  It is stored as a
quadtree without empty cells, in which each cell knows the greatest impact below
it.  An item descends along the rows of all its terms at once: the sum of their
cells' maxima bounds the score of a whole range of documents, so the best ranges
are opened first, and those that cannot reach the ``k`` best are never opened.

Each task builds grids for its own documents, one at a time, and keeps only the
best of each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.operators.components import kept
from orderlake.llm.words import BLOCK_BYTES, byte_set, split_words, text_blocks

# Documents of one grid, and ranges that are opened at a time.
GRID_DOCUMENTS, RANGES = 8192, 128
# Item texts that are searched for in one pass over the documents, in bytes.
ITEM_BYTES = 4 << 20
# Terms are runs of ASCII letters, digits and all other characters beyond ASCII.
NOT_IN_TERMS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
# Which child of a cell a quarter is, for each set of children that exist.
_BEFORE = np.array([[bin(have & ((1 << quarter) - 1)).count("1") for quarter in range(4)] for have in range(16)], np.int32)


class K2Treap:
    """Cells of all levels in one array, from the root down; the children of a cell follow each other."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        """A grid with ``impacts`` (above zero) at different places."""
        self.height = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        code = np.zeros(len(rows), np.int64)
        for bit in range(self.height):
            code |= ((rows >> bit & 1) << 1 | (columns >> bit & 1)) << 2 * bit
        order = np.argsort(code)
        code, best = code[order], impacts[order]
        levels = [(np.zeros(len(code), np.uint8), np.zeros(len(code), np.int32), best)]
        for _ in range(self.height):
            first = np.flatnonzero(np.diff(code >> 2, prepend=-1))
            have = np.bitwise_or.reduceat(np.left_shift(1, code & 3).astype(np.uint8), first) if len(code) else np.zeros(0, np.uint8)
            best = np.maximum.reduceat(best, first) if len(code) else best
            code = (code >> 2)[first]
            levels.append((have, first.astype(np.int32), best))
        levels.reverse()
        sizes = np.cumsum([len(best) for _, _, best in levels])
        self.have = np.concatenate([have for have, _, _ in levels])
        self.first = np.concatenate([first + start for (_, first, _), start in zip(levels, sizes)])
        # The last place stands for cells that do not exist.
        self.best = np.append(np.concatenate([best for _, _, best in levels]), 0)

    def top(self, terms: np.ndarray, times: np.ndarray, k: int, least: int, ranges: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``k`` best columns for rows ``terms``, each counted ``times``.

        Scores below ``least`` are left out; of equal scores the lesser columns win.
        ``ranges`` are opened at a time.
        """
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if len(self.best) == 1:
            return columns, scores
        # Ranges still to open: first column, level, bound and one cell per term.
        start, level, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), self.best[:1] * times.sum()
        cells = np.zeros((1, len(terms)), np.int32)
        while len(start):
            chosen = np.lexsort((start, -bound))
            now, later = chosen[:ranges], chosen[ranges:]
            down = self.height - 1 - level[now]
            quarter = (terms[None, :] >> down[:, None] & 1) * 2
            inner = cells[now]
            have, first = self.have[inner], self.first[inner]
            opened = []
            for side in (0, 1):
                there = (inner >= 0) & (have >> (quarter + side) & 1).astype(bool)
                below = np.where(there, first + _BEFORE[have, quarter + side], -1)
                opened.append((start[now] + (side << down), level[now] + 1, self.best[below] @ times, below))
            start, level, bound, cells = (np.concatenate([old[later], *new]) for old, new in zip((start, level, bound, cells), zip(*opened)))
            leaf = (level == self.height) & (bound > 0)
            columns, scores = np.append(columns, start[leaf]), np.append(scores, bound[leaf])
            kept_best = np.lexsort((columns, -scores))[:k]
            columns, scores = columns[kept_best], scores[kept_best]
            open_ = (level < self.height) & (bound > 0) & (bound >= least)
            if len(scores) == k:
                open_ &= (bound > scores[-1]) | ((bound == scores[-1]) & (start < columns[-1]))
            start, level, bound, cells = start[open_], level[open_], bound[open_], cells[open_]
        enough = scores >= least
        return columns[enough], scores[enough]


def _item_terms(items: pa.Table) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """All different terms of the items, and for each item the numbers of its terms and how often it holds them."""
    found = split_words(items["text"], NOT_IN_TERMS)
    encoded = found.words.dictionary_encode()
    numbers = encoded.indices.to_numpy()
    ends = np.searchsorted(found.text, np.arange(items.num_rows + 1))
    return encoded.dictionary, [np.unique(numbers[a:b], return_counts=True) for a, b in zip(ends, ends[1:])]


def _postings(documents: DataFrame, terms: pa.Array) -> DataFrame:
    """``doc_id, n, term, tf``: each document's length in terms, and its counts of ``terms`` by their number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in text_blocks(batches, "text", BLOCK_BYTES):
            found = split_words(table["text"], NOT_IN_TERMS)
            encoded = found.words.dictionary_encode()
            number = pc.fill_null(pc.index_in(encoded.dictionary, terms), -1).to_numpy(zero_copy_only=False)[encoded.indices.to_numpy()]
            known = number >= 0
            place, tf = np.unique(found.text[known] * len(terms) + number[known], return_counts=True)
            ends = np.searchsorted(place, np.arange(table.num_rows + 1) * len(terms)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (place % max(1, len(terms)), tf)]
            n = np.bincount(found.text, minlength=table.num_rows).astype(np.int64)
            yield from pa.table({"doc_id": table["doc_id"], "n": n, "term": lists[0], "tf": lists[1]}).to_batches()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n long, term array<int>, tf array<int>")


def _search(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, doc_id, score`` of the ``k`` best documents of each task for each of ``items``, which fit one pass."""
    wanted = items.select("item_id", F.col("text").cast("binary").alias("text")).toArrow()
    terms, rows = _item_terms(wanted)
    postings = kept(_postings(documents, terms), "postings")
    held, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, df in postings.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1)))
    ids = wanted["item_id"].combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(rows)
        for table in _tables(batches, GRID_DOCUMENTS):
            table = table.sort_by("doc_id")
            lists = table["term"].combine_chunks()
            column = np.repeat(np.arange(table.num_rows), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            term, tf = lists.flatten().to_numpy(), table["tf"].combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = 75 + 25 * table["n"].to_numpy() * held // length
            impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[column]))
            some = impact > 0
            grid = K2Treap(term[some].astype(np.int64), column[some], impact[some])
            names = table["doc_id"].to_numpy()
            for i, (own, times) in enumerate(rows):
                docs, scores = best[i]
                found, values = grid.top(own, times, k, int(scores[-1]) if len(scores) == k else 1, RANGES)
                docs, scores = np.append(docs, names[found]), np.append(scores, values)
                order = np.lexsort((docs, -scores))[:k]
                best[i] = docs[order], scores[order]
        item = np.repeat(np.arange(len(rows)), [len(docs) for docs, _ in best])
        if len(item):
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), *(pa.array(np.concatenate(x)) for x in zip(*best))], names=["item_id", "doc_id", "score"])

    kind = items.schema["item_id"].dataType.simpleString()
    return postings.where("doc_id is not null and size(term) > 0").mapInArrow(search, f"item_id {kind}, doc_id long, score long")


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of at most ``rows``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            if waiting and sum(b.num_rows for b in waiting) + part.num_rows > rows:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(part)
    if waiting:
        yield pa.Table.from_batches(waiting)


def rank_documents(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each of ``items`` the ``k`` documents that match its text best.

    ``documents`` has ``doc_id`` (whole number) and ``text``, ``items`` has ``item_id`` and ``text``.
    A term counts more the fewer documents hold it, less in long documents, and ever
    less the more often one document repeats it.  All of this is whole-number
    arithmetic but for the logarithm of a term's rarity, so results do not depend on
    how documents are dealt to tasks.  Only scores above zero are ranked; ties go
    to the lesser ``doc_id``.

    Null and empty texts match nothing.  Repeated item rows count once, and other texts
    with the same ``item_id`` are joined to one item.  Repeated documents are ranked each;
    documents without ``doc_id`` count in the statistics but are not ranked.  Without documents
    or items there is no result.  Any number of items is taken, in passes of about
    ``ITEM_BYTES`` of their text.
    """
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    passes = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES))
    merged = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    parts = [merged.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i) for i in range(passes)]
    found = reduce(DataFrame.unionAll, [_search(documents, part, k) for part in parts])
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
