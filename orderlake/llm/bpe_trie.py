"""Byte-pair encoding over a trie of distinct words, and decoding.

The encoding of a word is fixed by the last token of each of its prefixes: a
token ends a prefix's encoding exactly if the text before it is encoded alone
and no merge would have crossed the boundary between its last token and this
one.  New words are walked in sorted order, which is a depth-first walk of
their trie; the last tokens found for a shared prefix serve every word below
it.
"""

from __future__ import annotations

import functools
import json
import math
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.chunks import ChunkEncoder, id_lists


# Token pairs whose boundary is remembered.
MAX_PAIRS = 500_000


class TrieEncoder:
    """Encodes byte-level words with a vocabulary and its ranked merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        self.vocab, self.word_end = vocab, word_end
        self.longest = max(map(len, vocab))
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self.made_of = {vocab[a + b]: (vocab[a], vocab[b]) for a, b in merges}
        self.stays: dict[tuple[int, int], bool] = {}

    @functools.cache
    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The symbols that stand at one end of ``token`` (0: left, 1: right) while it is built,
        each with the rank of the merge that ends it."""
        out, until = [], math.inf
        while True:
            out.append((token, until))
            if token not in self.made_of:
                return out
            until = self.rank[self.made_of[token]]
            token = self.made_of[token][side]

    def boundary_stays(self, left: int, right: int) -> bool:
        """Whether no merge joins symbols of two adjacent tokens before they are complete.

        Merges run by rank and, within a rank, from the left.
        """
        rank, ours = self.rank, self.edge(right, 0)
        for a, a_until in self.edge(left, 1):
            for b, b_until in ours:
                r = rank.get((a, b))
                if r is not None and r < a_until and r <= b_until:
                    self.stays[left, right] = False
                    return False
        self.stays[left, right] = True
        return True

    def last_token(self, word: str, end: int, last: list[tuple[int, int]], suffix: str = "") -> tuple[int, int]:
        """Start and id of the last token of ``word[:end]``; ``last`` has them for shorter prefixes."""
        get, stays = self.vocab.get, self.stays
        for start in range(max(0, end - self.longest), end):
            token = get(word[start:end] + suffix)
            if token is not None:
                if start == 0:
                    return start, token
                left = last[start][1]
                known = stays.get((left, token))
                if known or known is None and self.boundary_stays(left, token):
                    return start, token
        raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")

    def encode(self, words: Iterable[str], out: dict[str, bytes]) -> None:
        """Add the encodings of byte-level words to ``out``, as little-endian unsigned 32-bit integers."""
        if len(self.stays) > MAX_PAIRS:
            self.stays.clear()
        before, last = "", [(0, -1)]
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word), len(last)) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word)):
                last.append(self.last_token(word, end, last))
            start, token = self.last_token(word, len(word), last, self.word_end)
            ids = [token]
            while start:
                start, token = last[start]
                ids.append(token)
            out[word] = array("I", ids[::-1]).tobytes()
            before = word


@functools.lru_cache(maxsize=2)
def trie_encoder(path: str) -> ChunkEncoder:
    """The encoder of a tokenizer file; one for each Python worker."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    trie = TrieEncoder(model["vocab"], [tuple(m) for m in model["merges"]], model["end_of_word_suffix"])
    pieces: dict[str, bytes] = {}
    return ChunkEncoder(path, pieces, lambda new: trie.encode(new, pieces))


@functools.lru_cache(maxsize=2)
def token_texts(path: str) -> np.ndarray:
    """Token texts by id, added tokens included."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    texts = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    out = np.full(max(texts.values()) + 1, "", dtype=object)
    out[list(texts.values())] = list(texts)
    return out


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids (``array<int>``) of a text column; a null or empty text has an empty array.

    ``tokenizer`` is the path of a word-end BPE tokenizer file that every
    executor can read.
    """

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = trie_encoder(tokenizer)
        for texts in batches:
            yield id_lists(encoder.encode(t.as_py() for t in texts))
        encoder.forget()

    return run(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids: their token texts with a space between, as the
    tokenizer file names no decoder.  Null ids give null; ids outside the vocabulary fail."""

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        texts = token_texts(tokenizer)
        return pa.array([None if x.values is None else " ".join(texts[x.values.to_numpy(zero_copy_only=False)]) for x in lists], pa.string())

    return run(ids)


def with_round_trip(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``documents`` with columns ``token_ids`` and ``decoded`` (columns of these names are replaced)."""
    encoded = documents.withColumn("token_ids", encode(F.col(text), tokenizer))
    return encoded.withColumn("decoded", decode(F.col("token_ids"), tokenizer))
