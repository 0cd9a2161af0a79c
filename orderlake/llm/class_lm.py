"""Text scores from a class-based bigram model.

Exchange clustering puts words into classes so that a word's class is well
predicted by the class before it.  A word's probability is that of its class
after the last word's class, times its own within the class.

Every word of the training texts is clustered by the company it keeps.  The
most frequent ones, the core, are exchanged among classes until none moves.
All others then go, in two rounds, to the class that makes their neighbours
likeliest: first frequent words, beside the core, then the rest, beside all
frequent words.  A word's counts with its neighbours' classes stay in Spark.
Counts and classes of frequent words, a bounded table, travel to the texts;
for the rest, the texts' words are joined with them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.operators.components import kept

# The token after each text's last word; no word holds white space.
END = b"\n"
# Words exchanged one by one, and classes.
CORE_WORDS, CLASSES = 1000, 96
# Words whose counts travel to the texts.
FREQUENT_WORDS = 100_000
SWEEPS = 8
# Words counted by a task before it hands on its sums.
TASK_WORDS = 400_000
# Tokens whose neighbours are counted together.
BLOCK_TOKENS = 1_000_000
# Added to every word's count; a word never seen has this alone.
ADDED = 0.5


def words_of(text: bytes | None) -> list[bytes]:
    """Runs without ASCII white space, in ASCII lower case."""
    return (text or b"").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column ``text`` (binary) of all rows, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
                counts[END] += 1
                if len(counts) > TASK_WORDS:
                    yield flushed()
        yield flushed()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def class_pairs(pairs: np.ndarray, of: np.ndarray, classes: int) -> np.ndarray:
    """Counts of adjacent classes from those of adjacent types."""
    member = np.eye(classes)[of]
    return member.T @ pairs @ member


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each type, from counts of adjacent types (``pairs[first, second]``).

    Types start out dealt by frequency.  Each in turn moves to the class that
    raises the likelihood of the class bigrams most, until a sweep moves none.
    """
    n = len(pairs)
    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    of = np.empty(n, np.int64)
    of[order] = np.arange(n) % classes

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    table = class_pairs(pairs, of, classes)
    each = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in order:
            after, before, own = np.bincount(of, pairs[w], classes), np.bincount(of, pairs[:, w], classes), pairs[w, w]
            if not after.any() and not before.any():
                continue
            old = of[w]
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            now = f(table)
            both = table.diagonal() + after + before + own
            gain = (f(table + after) - now).sum(1) + (f(table + before[:, None]) - now).sum(0)
            gain += f(both) + now.diagonal() - f(table.diagonal() + after) - f(table.diagonal() + before)
            for sums, more in ((table.sum(1), after.sum() + own), (table.sum(0), before.sum() + own)):
                gain -= f(sums + more) - f(sums)
            new = int(each[gain >= gain.max() - 1e-9][0]) if gain[old] < gain.max() - 1e-6 else old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            of[w], moved = new, moved + (new != old)
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """What scoring needs, in bounded tables, and the other words' classes as a table in Spark; all logarithms are decimal."""

    index: dict[bytes, int]  # frequent words, the end of a text first
    counts: np.ndarray  # their counts
    classes: np.ndarray  # their classes; -1: none yet
    follow: np.ndarray  # log-probability of a class after another
    inside: np.ndarray  # log of the total that a class's words share
    rare: DataFrame | None  # hash, n, class of all other words
    tokens: int
    log_total: float

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the tables; -1 for words that are not frequent."""
        return np.fromiter((self.index.get(w, -1) for w in words), np.int64, len(words))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Spark's ``xxhash64`` of each word."""
    return np.fromiter((xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)).view(np.int64)


def _core_pairs(texts: DataFrame, model: ClassModel, size: int) -> np.ndarray:
    """Counts of adjacent words among the first ``size`` over all texts; every text begins after an end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int64)
        for batch in batches:
            # Ends of neighbouring texts fall together: one end stands between two texts.
            words = [END]
            for text in batch["text"]:
                words += words_of(text.as_py())
                words.append(END)
            at = model.places(words)
            at[at >= size] = -1
            both = (at[:-1] >= 0) & (at[1:] >= 0)
            pairs, n = np.unique(at[:-1][both] * size + at[1:][both], return_counts=True)
            table[pairs] += n
        pair = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(table[pair])], names=["pair", "n"])

    found = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(size, size)


def _neighbours(texts: DataFrame, model: ClassModel, rare: bool) -> DataFrame:
    """``hash, slot, n``: how often each word without a class stands beside each class.

    A slot is the class before the word, or ``CLASSES`` plus the class after it.
    Words that have a class are counted under its number in place of a hash.
    Words that are not frequent take part if ``rare`` is set.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = word_hashes(list(model.index))
        words = [END]

        def counted() -> pa.RecordBatch:
            at = model.places(words)
            classes = np.where(at < 0, -1, model.classes[at])
            keys = np.where(classes < 0, frequent[at], classes)
            if rare:
                keys[at < 0] = word_hashes([words[i] for i in np.flatnonzero(at < 0)])
            used = rare | (at >= 0)
            before, after = used[1:] & (classes[:-1] >= 0), used[:-1] & (classes[1:] >= 0)
            # Pairs of two classes are counted once, from the first word.
            before &= classes[1:] < 0
            names, numbers = np.unique(np.concatenate([keys[1:][before], keys[:-1][after]]), return_inverse=True)
            slots = np.concatenate([classes[:-1][before], classes[1:][after] + CLASSES])
            codes, n = np.unique(numbers * (2 * CLASSES) + slots, return_counts=True)
            words[:] = [END]
            columns = [pa.array(names[codes // (2 * CLASSES)], pa.int64()), pa.array(codes % (2 * CLASSES), pa.int32()), pa.array(n, pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["hash", "slot", "n"])

        for batch in batches:
            for text in batch["text"]:
                words += words_of(text.as_py())
                words.append(END)
                if len(words) > BLOCK_TOKENS:
                    yield counted()
        yield counted()

    return texts.select("text").mapInArrow(count, "hash long, slot int, n long").groupBy("hash", "slot").agg(F.sum("n").alias("n"))


def _placed(neighbours: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``hash, beside, class`` of the words in ``neighbours``, and the counts of adjacent classes.

    A word goes to the class that raises the likelihood of the class bigrams
    most.  As it is small beside a class, the gain is linear in its counts.
    """
    table = np.zeros((CLASSES, CLASSES))
    for r in neighbours.where(F.col("hash").between(0, CLASSES - 1)).collect():
        table[r.hash, r.slot - CLASSES] = r.n
    smooth = table + (table.sum(1, keepdims=True) + 1) * (table.sum(0) + 1) / (table.sum() + CLASSES) / 10
    gain = np.concatenate([np.log(smooth / smooth.sum(0)), np.log(smooth / smooth.sum(1, keepdims=True)).T])

    @F.arrow_udf("int")
    def best(beside: pa.Array) -> pa.Array:
        rows = np.repeat(np.arange(len(beside)), beside.value_lengths().to_numpy())
        pairs = beside.flatten()
        counts = np.zeros((len(beside), 2 * CLASSES))
        counts[rows, pairs.field("slot").to_numpy()] = pairs.field("n").to_numpy()
        return pa.array((counts @ gain).argmax(1), pa.int32())

    words = neighbours.where(~F.col("hash").between(0, CLASSES - 1)).groupBy("hash").agg(F.collect_list(F.struct("slot", "n")).alias("beside"))
    return words.withColumn("class", best("beside")), table


def fit(texts: DataFrame, counts: DataFrame) -> ClassModel:
    """The model of ``texts`` (column ``text``, binary) with their ``word_counts``."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The least count for which no more than FREQUENT_WORDS words are as frequent.
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.min("n").alias("least"), F.count("*").alias("words")).orderBy(F.desc("step")).collect()
    least, words = math.inf, 0
    for step in steps:
        words += step.words
        if words > FREQUENT_WORDS:
            break
        least = step.least
    # The end of a text is always known.
    is_frequent = (F.col("n") >= F.lit(float(least))) | (F.col("word") == F.lit(END))
    found = counts.where(is_frequent).toArrow()
    frequent = sorted(zip(found["n"].to_pylist(), found["word"].to_pylist()), key=lambda x: (x[1] != END, -x[0], x[1])) or [(0, END)]
    index = {w: i for i, (_, w) in enumerate(frequent)}
    n = np.array([n for n, _ in frequent], np.float64)
    model = ClassModel(index, n, np.full(len(n), -1), np.zeros(0), np.zeros(0), None, int(totals[0]), math.log10(totals[0] + ADDED * (totals[1] + 1)))

    core = min(CORE_WORDS, len(n))
    model.classes[:core] = exchange_clusters(_core_pairs(texts, model, core), CLASSES)
    placed = _placed(kept(_neighbours(texts, model, rare=False), "frequent-neighbours"))[0].select("hash", "class").toArrow()
    class_of = dict(zip(placed["hash"].to_pylist(), placed["class"].to_pylist()))
    for i, h in enumerate(word_hashes(list(index)[core:]).tolist(), core):
        # Words that never stand beside the core go where the end of a text is.
        model.classes[i] = class_of.get(h, model.classes[0])

    placed, table = _placed(kept(_neighbours(texts, model, rare=True), "rare-neighbours"))
    placed = kept(placed, "rare-classes")
    for r in placed.select("class", F.inline("beside")).groupBy("class", "slot").agg(F.sum("n").alias("n")).collect():
        table[(r.slot, r["class"]) if r.slot < CLASSES else (r["class"], r.slot - CLASSES)] += r.n
    others = counts.where(~is_frequent).select(F.xxhash64("word").alias("hash"), "n")
    # Words that only stand beside other rare ones have no counts to go by.
    model.rare = kept(others.join(placed.select("hash", "class"), "hash", "left").fillna(int(model.classes[0]), "class"), "rare-words")
    sizes = np.bincount(model.classes, n + ADDED, CLASSES)
    for r in model.rare.groupBy("class").agg(F.sum(F.col("n") + ADDED).alias("size")).collect():
        sizes[r["class"]] += r["size"]
    model.inside = np.log10(np.maximum(sizes, ADDED))
    single = (table.sum(0) + ADDED) / (table.sum() + ADDED * CLASSES)
    # The more classes have followed one, the more of its chances go by single classes.
    kinds = (table > 0).sum(1, keepdims=True) + 1
    model.follow = np.log10((table + kinds * single) / (table.sum(1, keepdims=True) + kinds))
    return model


def score(documents: DataFrame, model: ClassModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_tokens, n_known, base_score, score`` for every row of ``documents``.

    ``score`` is the model's log10-probability of the text and its end;
    ``base_score`` that of a unigram model with the same counts.  A word never
    seen has its unigram probability, and the next word follows the class
    before it.  Null texts count as empty; repeated rows are scored each.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    never = math.log10(ADDED) - model.log_total
    frequent = replace(model, rare=None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(frequent.counts + ADDED)
        for batch in batches:
            out = []
            for value in batch["text"]:
                words = [*words_of(value.as_py()), END]
                at = frequent.places(words)
                known = at[at >= 0]
                classes = np.where(at < 0, 255, frequent.classes[at]).astype(np.uint8)
                gaps = np.flatnonzero(at < 0)
                rare = [{"at": i, "hash": h} for i, h in zip(gaps.tolist(), word_hashes([words[i] for i in gaps]).tolist())]
                out.append((int((frequent.counts[known] > 0).sum()), logs[known].sum(), classes.tobytes(), rare))
            seen, logged, classes, rare = zip(*out) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(seen, pa.int64()), pa.array(logged, pa.float64()), pa.array(classes, pa.binary()), pa.array(rare, pa.list_(pa.struct({"at": pa.int32(), "hash": pa.int64()})))],
                names=["key", "seen", "logged", "classes", "rare"],
            )

    @F.arrow_udf("struct<base: double, score: double>")
    def total(classes: pa.Array, logged: pa.Array, found: pa.Array) -> pa.Array:
        base, scores = [], []
        for sequence, logs, words in zip(classes, logged, found):
            of = np.frombuffer(sequence.as_py(), np.uint8).copy()
            if words.is_valid:
                of[words.values.field("at").to_numpy()] = words.values.field("class").to_numpy()
            known = of[of != 255]
            unseen = (len(of) - len(known)) * never
            base.append(logs.as_py() - len(known) * frequent.log_total + unseen)
            before = np.concatenate([frequent.classes[:1], known[:-1]])
            scores.append(logs.as_py() + (frequent.follow[before, known] - frequent.inside[known]).sum() + unseen)
        return pa.StructArray.from_arrays([pa.array(base, pa.float64()), pa.array(scores, pa.float64())], ["base", "score"])

    schema = f"key {dict(rows.dtypes)['key']}, seen long, logged double, classes binary, rare array<struct<at: int, hash: long>>"
    parts = kept(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scored-parts")
    joined = parts.select("row", F.inline("rare")).join(model.rare, "hash")
    rare = joined.groupBy("row").agg(F.collect_list(F.struct("at", "class")).alias("found"), F.sum(F.log10(F.col("n") + ADDED)).alias("more"), F.count("*").alias("also"))
    whole = parts.drop("rare").join(rare, "row", "left")
    scored = whole.withColumn("total", total("classes", F.col("logged") + F.coalesce("more", F.lit(0.0)), "found"))
    return scored.select(
        F.col("key").alias(key), F.length("classes").cast("long").alias("n_tokens"), (F.col("seen") + F.coalesce("also", F.lit(0))).alias("n_known"),
        F.col("total.base").alias("base_score"), F.col("total.score").alias("score"))
