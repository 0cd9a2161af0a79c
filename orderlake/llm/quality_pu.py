"""A text quality classifier learnt from trusted positives and unlabelled text.

Good documents are trusted, while the web at large is a mixture of good and bad
whose share of good ones, the class prior, is estimated.  The classifier
minimises the non-negative unbiased risk: the loss of the positives, plus the
loss of the unlabelled texts as negatives less what the positives among them
account for, which is kept from falling below zero.  No negative labels are used.

A text is described by how often hashed pairs of bytes and hashed words occur in it,
and by how it repeats itself; no sign or word is singled out beforehand.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Trusted and unlabelled texts that the classifier is fitted on, each at most.
FIT_ROWS = 8_000
# Hashed pairs of bytes (two to the power of PAIR_BITS) and hashed words that are counted.
PAIR_BITS, WORDS = 10, 256
SHAPE = 5
WIDTH = 2**PAIR_BITS + WORDS + SHAPE
STEPS, RATE, SHRINK = 300, 0.05, 1e-3
# Weight of one standard deviation of a feature, and the least deviation assumed.
SCALE, LEAST_SPREAD = 0.45, 0.02


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and words, and how words and lines repeat; an empty text has zeros."""
    data = (text or "").encode("utf-8", "replace")
    counts = Counter(data.split())
    if not counts:
        return np.zeros(WIDTH, np.float32)
    n = counts.total()
    signs = np.frombuffer(data, np.uint8).astype(np.uint32)
    pairs = (signs[:-1] * 256 + signs[1:] + 1) * np.uint32(0x9E3779B1) >> np.uint32(32 - PAIR_BITS)
    words = np.bincount([zlib.crc32(w) % WORDS for w in counts], list(counts.values()), WORDS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    shape = [np.log(n) / 10, len(data) / n / 10, len(counts) / n, max(counts.values()) / n, len(set(lines)) / len(lines)]
    return np.concatenate([5 * np.sqrt(np.bincount(pairs, minlength=2**PAIR_BITS) / len(data)), np.sqrt(words / n), shape]).astype(np.float32)


def estimated_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The greatest share of positives that the scores allow.

    Above every score the unlabelled texts hold at least their share of the
    positives' mass.  The least ratio, with an allowance for chance, is the
    estimate.  Only scores that half of the positives reach are looked at, as
    thin ranges say little.  The model must not have seen the texts.
    """
    cuts = np.quantile(positive, np.linspace(0.05, 0.5, 18))
    p = np.array([(positive >= c).mean() for c in cuts])
    u = np.array([(unlabelled >= c).mean() for c in cuts])
    chance = np.sqrt(u * (1 - u) / len(unlabelled)) + np.sqrt(p * (1 - p) / len(positive))
    return float(np.clip(((u + chance / 2) / p).min(), 0.05, 0.99))


def risk_slope(weights: np.ndarray, p: np.ndarray, u: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    """The risk of unlabelled texts as negatives, and the direction in which to lower the whole risk.

    ``p`` and ``u`` are the rows of positive and unlabelled texts; the last weight is the bias.
    """

    def chance(rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))

    def slope(rows: np.ndarray, pull: np.ndarray) -> np.ndarray:
        return np.append(pull @ rows, pull.sum()) / len(rows)

    at_p, at_u = chance(p), chance(u)
    negative_risk = -np.log(1 - at_u + 1e-12).mean() + prior * np.log(1 - at_p + 1e-12).mean()
    as_negative = slope(u, at_u) - prior * slope(p, at_p)
    # Below zero the model has fitted the unlabelled texts too closely: that part is climbed back.
    return negative_risk, prior * slope(p, at_p - 1) + as_negative if negative_risk >= 0 else -as_negative


def trained(p: np.ndarray, u: np.ndarray, prior: float) -> np.ndarray:
    """Weights that minimise the non-negative risk with logistic loss, by ever smaller steps."""
    weights, memory = np.zeros(p.shape[1] + 1, np.float32), np.zeros(p.shape[1] + 1)
    for i in range(STEPS):
        gradient = risk_slope(weights, p, u, prior)[1]
        gradient[:-1] += SHRINK * weights[:-1]
        memory = 0.9 * memory + 0.1 * gradient**2
        weights = (weights - RATE * (1 - i / STEPS) * gradient / (np.sqrt(memory) + 1e-6)).astype(np.float32)
    return weights


@dataclass
class QualityModel:
    """Each feature's mean and spread, and the weights of the scaled features with the bias last."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float = 0.5

    def scaled(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) * (SCALE / self.spread)

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scaled(rows) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit(documents: DataFrame, trusted: DataFrame, *, key: str = "doc_id", text: str = "text") -> QualityModel:
    """A model of ``documents`` that takes those whose ``key`` is in ``trusted`` for good.

    Every document belongs to the unlabelled mixture, trusted ones included.
    Samples of at most ``FIT_ROWS`` texts, chosen by a hash of the text, are
    fitted.  Copies of a text count once.  Without a trusted text nothing is known, and the
    model gives every text a score of one half.
    """
    hashed = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text, F.lit("fit")).alias("hash"))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).astype(np.float16).tobytes() for t in texts], pa.binary())

    def sample(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        # Only hashes are joined and sorted; at most FIT_ROWS of them travel to where the texts lie.
        chosen = rows.select("hash").distinct().orderBy("hash").limit(FIT_ROWS)
        some = hashed.select("hash", "text").join(F.broadcast(chosen), "hash", "left_semi").select("hash", packed(F.col("text")).alias("x"))
        found = some.dropDuplicates(["hash"]).orderBy("hash").toArrow()
        rows = np.frombuffer(b"".join(found["x"].to_pylist()), np.float16).reshape(-1, WIDTH)
        return rows.astype(np.float32), found["hash"].to_numpy() % 2 == 0

    keys = trusted.select(F.col(key).alias("key"))
    positive, even_p = sample(hashed.select("key", "hash").join(keys, "key", "left_semi"))
    if not len(positive):
        return QualityModel(np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32), np.zeros(WIDTH + 1, np.float32))
    unlabelled, even_u = sample(hashed)
    model = QualityModel(unlabelled.mean(0), unlabelled.std(0) + np.float32(LEAST_SPREAD), np.zeros(WIDTH + 1, np.float32))
    positive, unlabelled = model.scaled(positive), model.scaled(unlabelled)
    # An even prior orders the texts; the order of the half that was not learnt from gives the prior.
    if 0 < even_p.sum() < len(even_p):
        priors = []
        for p, u in ((even_p, even_u), (~even_p, ~even_u)):
            half = trained(positive[p], unlabelled[u], 0.5)[:-1]
            priors.append(estimated_prior(positive[~p] @ half, unlabelled[~u] @ half))
        model.prior = float(np.mean(priors))
    model.weights = trained(positive, unlabelled, model.prior)
    return model


def quality(text: Column, model: QualityModel) -> Column:
    """The chance (0 to 1) that a text is good; null counts as empty."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        rows = np.array([features(t.as_py()) for t in texts], np.float32).reshape(-1, WIDTH)
        return pa.array(model.score(rows).astype(float), pa.float64())

    return run(text)
