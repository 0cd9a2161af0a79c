"""Word-piece counts by linear longest match.

Greedy longest-match tokenizing restarts after each piece and so may read a
character many times.  The automaton here reads each character once.  It is a
trie of the vocabulary.  Each node also knows what to do when the next
character leads nowhere: how many pieces are then complete (its popped tokens)
and at which node the rest of the text read so far stands (its failure link).
Only the counts of popped tokens are kept, so a word's length in pieces comes
out without building any piece.
"""

from __future__ import annotations

import functools
import json
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.chunks import MAX_CHUNKS, byte_level

ROOT, NO_NODE = 0, -1
# Runs of letters, single digits and single signs are words of their own.
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*|[^\p{White_Space}]")


class PieceCounter:
    """Counts the pieces of a word under greedy longest match.

    ``initial`` pieces may start a word and ``continuing`` pieces follow
    others.  An empty initial piece stands for a word's bare start, which counts
    as a piece where no other fits.  A word that they cannot spell counts as one
    unknown piece.
    """

    def __init__(self, initial: Iterable[str], continuing: Iterable[str]):
        # The root of the initial pieces is node 0, that of continuing pieces node 1.
        self.next: list[dict[str, int]] = [{}, {}]
        complete = [False, False]
        initial = list(initial)
        for root, pieces in ((0, initial), (1, continuing)):
            for piece in pieces:
                node = root
                for c in piece:
                    if c not in self.next[node]:
                        self.next[node][c] = len(self.next)
                        self.next.append({})
                        complete.append(False)
                    node = self.next[node][c]
                complete[node] = complete[node] or bool(piece)
        self.fail = array("i", [NO_NODE]) * len(self.next)
        self.popped = array("i", [0]) * len(self.next)
        if "" in initial:
            self.fail[ROOT], self.popped[ROOT] = 1, 1
        self.link(complete)

    def link(self, complete: list[bool]) -> None:
        """Set failure links and popped counts from the roots outwards."""
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for c, node in self.next[parent].items():
                    below.append(node)
                    if complete[node]:
                        self.fail[node], self.popped[node] = 1, 1
                        continue
                    # The longest piece ends further up: pop it, then feed the rest of the path.
                    at, count = self.fail[parent], self.popped[parent]
                    while at != NO_NODE and c not in self.next[at]:
                        count += self.popped[at]
                        at = self.fail[at]
                    if at != NO_NODE:
                        self.fail[node], self.popped[node] = self.next[at][c], count
            level = below

    def count(self, word: str) -> int:
        node, total = ROOT, 0
        for c in word:
            while c not in self.next[node]:
                total += self.popped[node]
                node = self.fail[node]
                if node == NO_NODE:
                    return 1
            node = self.next[node][c]
        # What was read since the last pop ends the word.
        while node > 1:
            total += self.popped[node]
            node = self.fail[node]
        return 1 if node == NO_NODE else total


def byte_vocabulary(path: str) -> tuple[list[str], list[str]]:
    """Initial and continuing pieces of a byte-level vocabulary file, where a leading ``Ġ`` marks a word's start."""
    with open(path, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    return [t[1:] for t in vocab if t[:1] == "Ġ"], [t for t in vocab if "Ġ" not in t]


class ChunkCounts(dict):
    """Piece counts of white-space chunks; adds those not yet seen."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, chunk: str) -> int:
        n = self[chunk] = sum(self.counter.count(byte_level(w)) for w in WORDS.findall(chunk))
        return n


@functools.lru_cache(maxsize=2)
def chunk_counts(path: str) -> ChunkCounts:
    """The counts for a vocabulary file; one table for each Python worker."""
    return ChunkCounts(PieceCounter(*byte_vocabulary(path)))


def piece_count(text: Column, vocabulary: str) -> Column:
    """Number of word pieces (``long``) of a text column; null and empty texts have none.

    ``vocabulary`` is the path of a byte-level vocabulary file that every
    executor can read.
    """

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = chunk_counts(vocabulary)
        for texts in batches:
            if len(counts) > MAX_CHUNKS:
                counts.clear()
            yield pa.array([sum(map(counts.__getitem__, (t.as_py() or "").split())) for t in texts], pa.int64())
        counts.clear()

    return run(text)
