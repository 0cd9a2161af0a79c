"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted as stripes.  The stripe of a prefix maps each word that
follows it to the number of times it does; that of a single word also holds how often
the word occurs at all.  Workers build stripes for the texts they read, and the stripes
are merged element by element, so that a very long one is spread over tasks.
The merged stripes give everything else: an entry is the count of an extension and the
total of the longer prefix that it makes, and the greatest entry around a phrase tells
whether a longer phrase stands for it.

Most phrases are rare, and their stripes would be larger than the texts.  A phrase
can't be more frequent than its parts, so frequent phrases are found first, one
length after another, by hashes alone.  A bit table of fixed size tells the workers
which ones they are.  It can let a rare phrase through, which its count then removes,
but it never loses one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.llm.words import BLOCK_BYTES, byte_set, split_words, text_blocks
from orderlake.operators.components import kept

LONGEST = 4
# A bit table has two to the power of this many bits (16 MB).
TABLE_BITS = 27
# So many leading bits of a phrase's hash are counted, which is more than the table holds.
# Phrases that share them are counted together, which at worst lets a rare one through.
# The first of these bits are a range of hashes; the other 24 are packed, three bytes for each phrase.
COUNTED_BITS, PACKED_BITS = 38, 24
# Phrases that a worker gathers before it counts them and passes the counts on.
COUNTED_AT_ONCE = 1_500_000
BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
SEPARATORS = BREAKS | byte_set(b" \t")
UNKNOWN_LANGUAGE = "und"


class _Block(NamedTuple):
    """The words of some texts as numbers, with what is needed to follow phrases."""

    names: pa.Array  # different words
    langs: pa.Array  # different languages
    word: np.ndarray
    lang: np.ndarray
    piece: np.ndarray
    word_hash: np.ndarray
    lang_hash: np.ndarray

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``length`` words start, and their hashes."""
        starts = np.flatnonzero(self.piece[: len(self.piece) - length + 1] == self.piece[length - 1 :])
        mixed = self.lang_hash[starts]
        for i in range(length):
            mixed = (mixed ^ self.word_hash[starts + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed = mixed ^ (mixed >> np.uint64(32))
        return starts, mixed

    def frequent(self, length: int, table: np.ndarray, bits: int) -> np.ndarray:
        """For each word whether a phrase of ``length`` words that ``table`` knows starts there."""
        starts, hashes = self.phrases(length)
        bit = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        known = np.zeros(len(self.word) + 1, bool)
        known[starts] = table[bit >> 3] >> (bit & 7) & 1 == 1
        return known


def _hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))


def _blocks(batches: Iterator[pa.RecordBatch], at_most: int) -> Iterator[_Block]:
    for table in text_blocks(batches, "text", at_most):
        found = split_words(table["text"], SEPARATORS, BREAKS)
        if len(found.words):
            words, langs = found.words.dictionary_encode(), table["lang"].combine_chunks().dictionary_encode()
            word, lang = words.indices.to_numpy(), langs.indices.to_numpy()[found.text]
            yield _Block(words.dictionary, langs.dictionary, word, lang, found.piece, _hashes(words.dictionary)[word], _hashes(langs.dictionary)[lang])


def _packed(hashes: np.ndarray) -> pa.RecordBatch:
    """``range, rest``: sorted hashes of ``COUNTED_BITS`` bits, a row for each range."""
    ranges, starts = np.unique(hashes >> np.uint64(PACKED_BITS), return_index=True)
    ends = (np.append(starts, len(hashes)) * 3).astype(np.int32)
    rest = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3].tobytes()
    packed = pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(ends), pa.py_buffer(rest)])
    return pa.RecordBatch.from_arrays([pa.array(ranges.astype(np.int32)), packed], names=["range", "rest"])


def _unpacked(batch: pa.RecordBatch) -> np.ndarray:
    """The hashes of :func:`_packed`."""
    sizes = pc.binary_length(batch["rest"]).to_numpy() // 3
    rest = np.frombuffer(b"".join(batch["rest"].to_pylist()), np.uint8).reshape(-1, 3)
    hashes = np.zeros((len(rest), 8), np.uint8)
    hashes[:, :3] = rest
    return hashes.view("<u8").ravel() | np.repeat(batch["range"].to_numpy().astype(np.uint64) << np.uint64(PACKED_BITS), sizes)


def _frequent_phrases(texts: DataFrame, lengths: tuple[int, ...], shorter: np.ndarray | None, least: int) -> np.ndarray:
    """The bit table of phrases of ``lengths`` words that occur ``least`` times, together with those in ``shorter``.

    Where ``shorter`` is given, only phrases are counted whose parts of one word less are both in it.
    """
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def counted(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        values, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
        waiting.clear()
        # Each hash is repeated as often as it occurred, but never more than it takes to be frequent.
        yield from pa.Table.from_batches([_packed(np.repeat(values, np.minimum(times, least)))]).to_batches(10_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for block in _blocks(batches, BLOCK_BYTES):
            for length in lengths:
                starts, hashes = block.phrases(length)
                if known.value is not None:
                    parts = block.frequent(length - 1, known.value, TABLE_BITS)
                    hashes = hashes[parts[starts] & parts[starts + 1]]
                waiting.append(hashes >> np.uint64(64 - COUNTED_BITS))
            if sum(map(len, waiting)) >= COUNTED_AT_ONCE:
                yield from counted(waiting)
        yield from counted(waiting)

    def frequent(hashes: np.ndarray) -> pa.RecordBatch:
        values, times = np.unique(hashes, return_counts=True)
        bits = np.unique(values[times >= least] >> np.uint64(COUNTED_BITS - TABLE_BITS))
        return pa.RecordBatch.from_arrays([pa.array(bits.astype(np.int64))], names=["bit"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranges come in order, so all but the last one of a batch are complete.
        begun = np.zeros(0, np.uint64)
        for batch in batches:
            if batch.num_rows:
                hashes = np.concatenate([begun, _unpacked(batch)])
                last = hashes >> np.uint64(PACKED_BITS) == batch["range"][-1].as_py()
                begun = hashes[last]
                yield frequent(hashes[~last])
        yield frequent(begun)

    packed = texts.mapInArrow(count, "range int, rest binary")
    bits = packed.repartition("range").sortWithinPartitions("range").mapInArrow(add_up, "bit long")
    one = F.expr("shiftleft(1L, cast(bit % 64 as int))")
    filled = bits.groupBy(F.shiftright("bit", 6).alias("place")).agg(F.bit_or(one).alias("bits")).toArrow()
    table = np.zeros(2**TABLE_BITS // 64, np.int64) if shorter is None else shorter.view(np.int64).copy()
    table[filled["place"].to_numpy()] |= filled["bits"].to_numpy()
    return table.view(np.uint8)


def _stripes_of(block: _Block, length: int, prefixes: np.ndarray, extended: np.ndarray) -> pa.Table:
    """Stripes of the prefixes of ``length`` words that start where ``prefixes`` says, with next words where ``extended`` does.

    Only single words carry a total: that of a longer prefix is an entry of a shorter one.
    """
    starts = np.flatnonzero(prefixes)
    distinct = len(block.names) + 1
    prefix = block.lang[starts].astype(np.int64)
    for i in range(length):
        prefix = pd.factorize(prefix * distinct + block.word[starts + i])[0]
    totals, total_at, total_counts = np.unique(prefix, return_index=True, return_counts=True)
    goes_on = extended[starts]
    after = block.word[starts[goes_on] + length]
    entries, counts = np.unique(prefix[goes_on] * distinct + after, return_counts=True)
    # In each stripe the total comes first, without a word.
    counted = len(totals) if length == 1 else 0
    owner = np.concatenate([totals[:counted], entries // distinct])
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(len(totals) + 1)).astype(np.int32)
    following = np.concatenate([np.zeros(counted, np.int64), entries % distinct])[order]
    first = starts[total_at]
    words = [block.names.take(pa.array(block.word[first + i])) for i in range(length)]
    return pa.table({
        "lang": block.langs.take(pa.array(block.lang[first])),
        "prefix": pc.binary_join_element_wise(*words, b" "),
        "next": pa.ListArray.from_arrays(ends, block.names.take(pa.array(following, mask=order < counted))),
        "count": pa.ListArray.from_arrays(ends, pa.array(np.append(total_counts[:counted], counts)[order].astype(np.int64))),
    })


def _stripes(texts: DataFrame, frequent: np.ndarray, least: int) -> DataFrame:
    """``lang, prefix, next, count`` of phrases that occur ``least`` times; ``next`` is null for the total of a single word.

    The total of the empty prefix is the number of words.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, BLOCK_BYTES):
            seen, sizes = np.unique(block.lang, return_counts=True)
            one_each = np.arange(len(seen) + 1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                block.langs.take(pa.array(seen)), pa.array([b""] * len(seen), pa.binary()),
                pa.ListArray.from_arrays(one_each, pa.nulls(len(seen), pa.binary())), pa.ListArray.from_arrays(one_each, pa.array(sizes.astype(np.int64))),
            ], names=["lang", "prefix", "next", "count"])
            starts = [block.frequent(length, known.value, TABLE_BITS) for length in range(1, LONGEST + 1)]
            for length in range(1, LONGEST):
                # Longer prefixes matter only where they go on.
                prefixes = starts[0] if length == 1 else starts[length]
                yield from _stripes_of(block, length, prefixes, starts[length]).to_batches(10_000)

    partial = texts.mapInArrow(build, "lang binary, prefix binary, next array<binary>, count array<long>")
    entries = partial.select("lang", "prefix", F.explode(F.arrays_zip("next", "count")).alias("e")).select("lang", "prefix", "e.next", "e.count")
    merged = entries.groupBy("lang", "prefix", "next").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return merged.select(*[F.col(c).cast("string").alias(c) for c in ("lang", "prefix", "next")], "count")


def _words(count: str) -> Column:
    """The first words of ``phrase``, as many as the expression ``count`` says; if it is negative, the last ones."""
    return F.expr(f"substring_index(phrase, ' ', {count})")


def _with_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r`` and ``score`` of the cut that scores lowest, the earliest of equals."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("*", _words("k").alias("left"), _words("k - words").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # Whole-number division of decimals: the product may need more than 64 bits.
    score = F.expr("(2000000BD * a) div (cast(l as decimal(20,0)) + r)").cast("long")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, least: int = 30, first: int = 2000, stands_for: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the strongest phrases of two to four words in each language.

    ``documents`` has ``text`` and ``lang`` (null: ``und``).  Phrases do not cross the
    punctuation ``.,;:!?`` or line ends; A-Z count as a-z.  ``a`` is how often a phrase occurs,
    overlaps included, and at least ``least``; ``l`` and ``r`` are the counts of its two parts where
    they hold together least, and ``score`` is 1,000,000 if those occur nowhere else.
    ``n`` is the number of words in the language.  A phrase gives way to a longer one around it
    that has at least ``stands_for`` percent of its count.

    Null and empty texts hold no words.  Repeated rows count each time.  Ties go to the more
    frequent phrase, then to the first in byte order.  Without documents there is no result.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).cast("binary").alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    # Most words are frequent and would rule out few pairs, so both are counted at once.
    frequent = _frequent_phrases(texts, (1, 2), None, least)
    for length in range(3, LONGEST + 1):
        frequent = _frequent_phrases(texts, (length,), frequent, least)
    stripes = kept(_stripes(texts, frequent, least), "stripes")
    totals = stripes.where("next is null").select("lang", F.col("prefix").alias("phrase"), "count")
    extensions = stripes.where("next is not null").select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), F.col("count").alias("a"))
    phrases = extensions.withColumn("words", F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1)
    longer = phrases.where("words > 2")
    inside = longer.select("lang", _words("words - 1").alias("phrase"), "a").unionAll(
        longer.select("lang", _words("1 - words").alias("phrase"), "a"))
    around = inside.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    own = phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * stands_for))
    scored = _with_cuts(own.drop("around"), totals.unionAll(phrases.select("lang", "phrase", "a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)
    sizes = totals.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
