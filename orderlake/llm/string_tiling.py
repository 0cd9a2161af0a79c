"""Benchmark passages in documents, by greedy string tiling.

A document and a benchmark item that share a run of ``LEAST_MATCH`` words share
a seed.  Joined pairs are tiled: the longest common run of unmarked words is
marked on both sides, again and again, down to the least length; running
Karp-Rabin hashes find the runs.  As tiles may come in any order, a passage
whose sentences were rearranged is still covered.  A document is contaminated
by an item if its tiles cover at least a given share of the item's words.
Scripts without spaces count by character.  Very short items are not searched for,
as everyday phrases would match them (:func:`searchable`).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderlake.operators.components import kept

# Words of a seed and of the shortest tile.
LEAST_MATCH = 5
# Words that an item needs to be searched for, and the characters that count as many in scripts without spaces.
LEAST_WORDS, LEAST_CHARACTERS = 8, 13
# Share of an item's words that marks a document as contaminated.
COVERAGE = 0.5
# An odd base, so that powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
# The filter of seeds has this many bits, whatever the benchmark's size.
FILTER_BITS = 24
PAGE = 32768
# Letters of ASCII in lower case and digits stay, other ASCII parts words; bytes of other characters stay.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Scripts without spaces between words: Thai to Burmese, Khmer, Tai scripts, kana, and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def word_hashes(text: str | None) -> np.ndarray:
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


class RunningHashes:
    """Karp-Rabin hashes of all runs of any length in a sequence of words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)])
        self.shift = powers(pow(BASE, -1, 2**64), len(words) + 1)

    def of_length(self, n: int) -> np.ndarray:
        if len(self.words) < n:
            return np.zeros(0, np.uint64)
        return (self.sums[n:] - self.sums[:-n]) * self.shift[: len(self.words) - n + 1]


def free_runs(marked: np.ndarray, n: int) -> np.ndarray:
    """Where runs of ``n`` unmarked words start."""
    before = np.concatenate([[0], np.cumsum(marked)])
    return np.flatnonzero(before[n:] == before[:-n]) if len(marked) >= n else np.zeros(0, np.int64)


def tiles(document: np.ndarray, item: np.ndarray, least: int = LEAST_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(start in document, start in item, length)`` of two word sequences, longest first."""
    ours, theirs = RunningHashes(document), RunningHashes(item)
    marked = np.zeros(len(document), bool), np.zeros(len(item), bool)
    out: list[tuple[int, int, int]] = []

    def runs(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where unmarked runs start on both sides, with their hashes; in the document only those that the item has."""
        at, to = free_runs(marked[0], n), free_runs(marked[1], n)
        own, other = ours.of_length(n)[at], theirs.of_length(n)[to]
        hit = np.isin(own, other)
        return at[hit], own[hit], to, other

    longest = min(len(document), len(item))
    while longest >= least:
        # The longest match: if runs of n words match, so do shorter ones.
        low, high = least - 1, longest
        while low < high:
            n = (low + high + 1) // 2
            low, high = (n, high) if len(runs(n)[0]) else (low, n - 1)
        if low < least:
            break
        longest = low
        at, own, to, other = runs(longest)
        places: dict[int, list[int]] = {}
        for h, t in zip(other.tolist(), to.tolist()):
            places.setdefault(h, []).append(t)
        for a, h in zip(at.tolist(), own.tolist()):
            if places[h] and not marked[0][a : a + longest].any():
                # Places that a tile has taken since never come free again.
                places[h] = [t for t in places[h] if not marked[1][t : t + longest].any()]
                t = next((t for t in places[h] if (document[a : a + longest] == item[t : t + longest]).all()), None)
                if t is not None:
                    marked[0][a : a + longest] = marked[1][t : t + longest] = True
                    out.append((a, t, longest))
        longest -= 1
    return out


def seeds_of(text: Column) -> Column:
    """A struct of a text column's number of ``words``, its distinct ``seeds``, and how many ``times`` each occurs."""

    @F.arrow_udf("words long, seeds array<long>, times array<long>")
    def run(texts: pa.Array) -> pa.Array:
        words = [word_hashes(t.as_py()) for t in texts]
        found = [np.unique(RunningHashes(w).of_length(LEAST_MATCH), return_counts=True) for w in words]
        parts = [pa.array([len(w) for w in words], pa.int64()), *(pa.array([f[i].view(np.int64) for f in found], pa.list_(pa.int64())) for i in (0, 1))]
        return pa.StructArray.from_arrays(parts, names=["words", "seeds", "times"])

    return run(text)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit table with two bits for each seed, built on the executors; its size is fixed."""
    bits = F.explode(F.array(*[F.shiftrightunsigned(F.shiftleft("seed", skip), 64 - FILTER_BITS) for skip in (0, FILTER_BITS)]))
    pages = seeds.select(bits.alias("bit")).groupBy(F.expr(f"bit div {PAGE}").alias("page")).agg(F.bitmap_construct_agg(F.expr(f"bit % {PAGE}")).alias("bits"))
    table = np.zeros((2**FILTER_BITS // PAGE, PAGE // 8), np.uint8)
    for row in pages.collect():
        table[row.page] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def passes(table: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    out = np.ones(len(seeds), bool)
    for skip in (0, FILTER_BITS):
        bit = (seeds << np.uint64(skip)) >> np.uint64(64 - FILTER_BITS)
        out &= (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return out


def searchable(item: Column, words: Column) -> Column:
    """Whether an item of so many ``words`` is long enough to be told from everyday phrases."""
    characters = F.regexp_count(item, F.lit(UNSPACED.pattern))
    return (words - characters) * LEAST_CHARACTERS + characters * LEAST_WORDS >= LEAST_WORDS * LEAST_CHARACTERS


def contaminated(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                 item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """``key, item_id, coverage, n_tiles, longest, text_hash``: a row for each document and item it gives away.

    ``text_hash`` is ``xxhash64`` of the document's text.  Null and empty texts
    give nothing away; repeated rows are reported as often as they occur.  Items shorter than
    :func:`searchable` says are left out.  Without documents or items there is no result.
    """
    items = benchmark.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("item")).where("item is not null").distinct()
    split = items.select("item_id", "item", F.xxhash64("item").alias("hash"), seeds_of(F.col("item")).alias("of")).select("item_id", "item", "hash", "of.*")
    split = kept(split.where(searchable(F.col("item"), F.col("words"))), "benchmark-seeds")
    seeds = split.select("item_id", "hash", F.explode(F.arrays_zip("seeds", "times")).alias("of")).select("item_id", "hash", F.col("of.seeds").alias("seed"), "of.times")
    table = seed_filter(seeds.select("seed"))

    @F.arrow_udf("array<long>")
    def hits(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            found = RunningHashes(word_hashes(t.as_py())).of_length(LEAST_MATCH)
            out.append(np.unique(found[passes(table, found)]).view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("seeds", hits(F.col("text")))
    near = kept(rows.where(F.size("seeds") > 0).withColumn("row", F.monotonically_increasing_id()), "seeded-documents")
    # Each place of a shared seed in the item accounts for at most LEAST_MATCH words of tiles; half of that leaves room for rounding.
    shared = near.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed")
    pairs = shared.groupBy("row", F.col("item_id").alias("item_of"), F.col("hash").alias("hash_of")).agg(F.sum("times").alias("n"))
    texts = split.select("item_id", "item", "hash", (F.col("words") * coverage / (2 * LEAST_MATCH)).alias("least"))
    matched = pairs.join(texts, F.expr("item_of <=> item_id and hash_of = hash")).where("n >= least").select("row", "item_id", "item")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for document, item in zip(batch["text"], batch["item"]):
                wanted = word_hashes(item.as_py())
                lengths = [n for _, _, n in tiles(word_hashes(document.as_py()), wanted)]
                found.append((sum(lengths) / len(wanted), len(lengths), max(lengths, default=0)))
            share, n, longest = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["item_id"], pa.array(share, pa.float64()), pa.array(n, pa.int32()), pa.array(longest, pa.int32()), batch["text_hash"]],
                names=["key", "item_id", "coverage", "n_tiles", "longest", "text_hash"],
            )

    pairs = matched.join(near.select("row", "key", "text"), "row").select("key", "text", "item_id", "item", F.xxhash64("text").alias("text_hash"))
    kinds = dict(pairs.dtypes)
    found = pairs.mapInArrow(tile, f"key {kinds['key']}, item_id {kinds['item_id']}, coverage double, n_tiles int, longest int, text_hash long")
    return found.where(F.col("coverage") >= coverage).withColumnRenamed("key", key)


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``documents`` without those that give a benchmark item away (``options`` as for ``contaminated``)."""
    text = options.get("text", "text")
    leaks = contaminated(documents, benchmark, **options).select(F.col("text_hash").alias("_leak")).distinct()
    return documents.join(leaks, F.xxhash64(documents[text]) == F.col("_leak"), "left_anti")
