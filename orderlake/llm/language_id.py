"""Language identification with interpolated Kneser-Ney character models.

One table holds the character n-grams of all languages as sorted integer
hashes, with one log-probability per language beside each.  A text is scored
with one binary search per character; where an n-gram is unknown, the context's
back-off weight and the next shorter n-gram stand in.  The language with the
least cross-entropy per character wins.  A text is rejected if its
cross-entropy lies further above its language's usual value than that of nearly
all calibration texts, with a margin.  Odd texts among them, even very long
ones, move neither value.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
# Documents of each language that a model is fitted on; of these, one in eight calibrates the rejection.
DOCUMENTS_PER_LANGUAGE = 800
CALIBRATE_ONE_IN = 8
# A text is rejected beyond this many times the deviation that this share of calibration texts keeps; the others may be noise.
MARGIN, REGULAR = 8.0, 0.9
# The score is the chance of the language given a passage of this many characters.
PASSAGE = 20
# Chance deviations shrink with the root of the length up to here; beyond, texts differ by subject and not by chance.
SETTLED = 500
UNKNOWN = "und"
SLICE_CHARS = 1_000_000
CODE_BITS = np.uint64(16)


@functools.cache
def letter_codes() -> np.ndarray:
    """A 16-bit code for each character: 1 for all that is no letter, else 2 or more."""
    codes = np.ones(0x110000, np.uint64)
    letters = np.fromiter((c for c in range(0x110000) if chr(c).isalpha()), np.int64)
    codes[letters] = letters % 65_521 + 2
    return codes


def characters(text: str | None) -> np.ndarray:
    """Codes of a text in lower case, with one sign for each run of other characters, and one at both ends."""
    codes = letter_codes()[np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), "<u4")]
    return codes[np.concatenate([[True], (codes[1:] != 1) | (codes[:-1] != 1)])]


def ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` characters that end at each place from the ``n``-th on."""
    out = codes[n - 1 :].copy()
    for back in range(1, n):
        out |= codes[n - 1 - back : len(codes) - back] << (CODE_BITS * np.uint64(back))
    return out


def deviation(entropy: np.ndarray, usual: float, n: np.ndarray) -> np.ndarray:
    """How far a text of ``n`` characters lies above the usual cross-entropy, by its expected spread."""
    return (entropy - usual) * np.sqrt(np.minimum(n, SETTLED))


@dataclass
class LanguageModels:
    """Sorted n-gram hashes by order, with log-probabilities and back-off weights (natural logarithms) by language."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)
    usual: np.ndarray | None = None
    limit: np.ndarray | None = None

    @classmethod
    def fitted(cls, languages: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
        """From each language's n-grams of the highest order with their counts."""
        model = cls(languages)
        by_order: list[dict[str, tuple[np.ndarray, np.ndarray]]] = [counts]
        for n in range(ORDER - 1, 0, -1):
            # A lower order counts in how many different contexts its n-grams continue.
            mask = np.uint64((1 << (16 * n)) - 1)
            by_order.insert(0, {k: np.unique(keys & mask, return_counts=True) for k, (keys, _) in by_order[0].items()})
        below = np.full((1, len(languages)), 1 / 65_536)
        for n, grams in enumerate(by_order, 1):
            keys = np.unique(np.concatenate([k for k, _ in grams.values()]))
            heads = np.unique(keys >> CODE_BITS)
            shorter = np.searchsorted(model.keys[-1], keys & np.uint64((1 << (16 * (n - 1))) - 1)) if n > 1 else np.zeros(len(keys), int)
            probability, weight = np.zeros((len(keys), len(languages))), np.ones((len(heads), len(languages)))
            for i, language in enumerate(languages):
                own, c = grams[language]
                head = np.searchsorted(heads, own >> CODE_BITS)
                total = np.bincount(head, c, len(heads))
                kinds = np.bincount(head, minlength=len(heads))
                weight[:, i] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
                probability[np.searchsorted(keys, own), i] = (c - DISCOUNT) / total[head]
            probability += weight[np.searchsorted(heads, keys >> CODE_BITS)] * below[shorter]
            below = probability
            model.keys.append(keys)
            model.logs.append(np.log(probability).astype(np.float32))
            model.contexts.append(heads)
            model.weights.append(np.log(weight).astype(np.float32))
        return model

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """By language, the log-probability of each character from the ``ORDER``-th on."""
        grams = ngrams(codes, ORDER)
        out = np.zeros((len(grams), len(self.languages)), np.float32)
        left = np.arange(len(grams))
        for n in range(ORDER, 0, -1):
            wanted = grams[left] & np.uint64((1 << (16 * n)) - 1)
            at = np.minimum(np.searchsorted(self.keys[n - 1], wanted), len(self.keys[n - 1]) - 1)
            known = self.keys[n - 1][at] == wanted
            out[left[known]] += self.logs[n - 1][at[known]]
            left, wanted = left[~known], wanted[~known]
            if not len(left):
                return out
            head = np.minimum(np.searchsorted(self.contexts[n - 1], wanted >> CODE_BITS), len(self.contexts[n - 1]) - 1)
            seen = self.contexts[n - 1][head] == wanted >> CODE_BITS
            out[left[seen]] += self.weights[n - 1][head[seen]]
        out[left] += np.float32(np.log(1 / 65_536))
        return out

    def entropies(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray | None, int]]:
        """For each text its cross-entropy per character by language and its length; none without letters."""
        for text in texts:
            codes = characters(text)
            if len(codes) < 3:
                yield None, 0
                continue
            if not self.languages:
                yield np.zeros(0), len(codes) - 1
                continue
            codes = np.concatenate([np.ones(ORDER - 1, np.uint64), codes[1:]])
            total, step = np.zeros(len(self.languages)), SLICE_CHARS
            for first in range(0, len(codes) - ORDER + 1, step):
                total += self.log_probabilities(codes[first : first + step + ORDER - 1]).sum(axis=0, dtype=np.float64)
            n = len(codes) - ORDER + 1
            yield -total / n, n

    def calibrate(self, texts: Iterable[tuple[str, str]]) -> None:
        """Set what is usual for each language, from texts of known language."""
        languages, texts = zip(*texts) if (texts := list(texts)) else ((), ())
        self.settle((language, entropy, n) for language, (entropy, n) in zip(languages, self.entropies(texts)) if entropy is not None)

    def settle(self, measured: Iterable[tuple[str, np.ndarray, int]]) -> None:
        """Set each language's usual cross-entropy and the greatest accepted deviation.

        ``measured`` has texts of known language, each with its cross-entropies and its length.
        """
        found: dict[str, list[tuple[float, int]]] = {k: [] for k in self.languages}
        for language, entropy, n in measured:
            found[language].append((entropy[self.languages.index(language)], n))
        self.usual, self.limit = np.zeros(len(self.languages)), np.full(len(self.languages), np.inf)
        for i, language in enumerate(self.languages):
            if found[language]:
                h, n = np.array(found[language]).T
                self.usual[i] = np.median(h)
                self.limit[i] = max(1.0, MARGIN * np.quantile(deviation(h, self.usual[i], n), REGULAR, method="lower"))


def _ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            codes = characters(text)
            texts.setdefault(language, []).append(ngrams(np.concatenate([np.ones(ORDER - 1, np.uint64), codes[1:]]), ORDER))
        for language, parts in texts.items():
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], names=["lang", "key", "n"])


def fit(labelled: DataFrame) -> LanguageModels:
    """Models of the languages in ``labelled`` (columns ``text`` and ``lang``; rows with a null are left out).

    A bounded sample, at most ``DOCUMENTS_PER_LANGUAGE`` whole texts chosen by a
    hash of the text, is counted on the executors.  Copies of a text count once.
    Without such rows the model knows no language: :func:`identify` then finds none and rejects
    only texts without a letter.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("h"))
    # Hashes are counted in steps that widen with their size, so no language's hashes have to meet in one task.
    steps = rows.select("lang", "h").distinct().groupBy("lang", F.floor(F.log2(F.col("h") + 1.0) * 16).alias("step"))
    last, texts = {}, Counter()
    for r in steps.agg(F.max("h").alias("h"), F.count("*").alias("n")).orderBy("step").collect():
        texts[r.lang] += r.n
        if texts[r.lang] <= DOCUMENTS_PER_LANGUAGE:
            last[r.lang] = r.h
    if not last:
        return LanguageModels([])
    limit = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])[F.col("lang")]
    chosen = rows.where(F.col("h") <= limit).dropDuplicates(["lang", "h"])
    # The last text always teaches, also where a language has no other.
    sample = chosen.select("lang", "text", ((F.pmod("h", F.lit(CALIBRATE_ONE_IN)) == 0) & (F.col("h") != limit)).alias("held"))
    counted = sample.where("not held").select("lang", "text").mapInArrow(_ngram_counts, "lang string, key long, n long")
    table = counted.groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    counts = {}
    for language, part in table.groupby("lang"):
        keys = part["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        counts[language] = keys[order], part["n"].to_numpy(np.float64)[order]
    model = LanguageModels.fitted(sorted(counts), counts)
    # Texts stay on the executors; only their figures are collected.
    held = sample.where("held").select("lang", measure(F.col("text"), model).alias("m")).where("m.n > 0")
    model.settle((r.lang, np.array(r.m.entropies), r.m.n) for r in held.collect() if r.lang in counts)
    return model


def measure(text: Column, model: LanguageModels) -> Column:
    """A struct of a text's cross-entropy in each language of ``model`` and its length ``n``; 0 without letters."""

    @F.arrow_udf("entropies array<double>, n long")
    def run(texts: pa.Array) -> pa.Array:
        rows = [{"entropies": [] if entropy is None else entropy.tolist(), "n": n} for entropy, n in model.entropies(t.as_py() for t in texts)]
        return pa.array(rows, pa.struct([("entropies", pa.list_(pa.float64())), ("n", pa.int64())]))

    return run(text)


def identify(text: Column, model: LanguageModels) -> Column:
    """A struct ``lang, score, entropy, rejected`` for a text column.

    Texts without a letter, null ones included, are ``und`` with score 0 and rejected.  If the
    model knows no language, other texts are ``und`` with score 0 too, but not rejected.
    """

    @F.arrow_udf("lang string, score double, entropy double, rejected boolean")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for entropy, n in model.entropies(t.as_py() for t in texts):
            if entropy is None:
                out.append((UNKNOWN, 0.0, None, True))
                continue
            if not len(entropy):
                out.append((UNKNOWN, 0.0, None, False))
                continue
            best = int(entropy.argmin())
            score = 1 / np.exp(-PASSAGE * (entropy - entropy[best])).sum()
            rejected = bool(deviation(entropy[best], model.usual[best], n) > model.limit[best])
            out.append((model.languages[best], float(score), float(entropy[best]), rejected))
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("entropy", pa.float64()), ("rejected", pa.bool_())])
        return pa.array([dict(zip(("lang", "score", "entropy", "rejected"), row)) for row in out], kind)

    return run(text)
