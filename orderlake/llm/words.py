"""Words of many texts at once, as arrays over one buffer instead of one Python string each."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts that a worker splits at a time, in bytes.
BLOCK_BYTES = 4 << 20

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """Every word of a column of texts, in order."""

    words: pa.Array  # binary, A-Z in lower case
    text: np.ndarray  # place of the word's text in the column
    piece: np.ndarray  # equal for words with no break between them


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, at_most: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of up to ``at_most`` bytes of text; a longer text has a table of its own."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first, before = 0, 0
        while first < batch.num_rows:
            last = max(int(np.searchsorted(ends, before + at_most - size, "right")), first + (not waiting))
            if last > first:
                waiting.append(batch.slice(first, last - first))
                size += int(ends[last - 1]) - before
                first, before = last, int(ends[last - 1])
            if first < batch.num_rows:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def byte_set(members: bytes) -> np.ndarray:
    """A table that tells for each byte whether it is one of ``members``."""
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


def split_words(texts: pa.Array | pa.ChunkedArray, separators: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Split ``texts`` (binary; null: empty) at the bytes marked in ``separators``.

    ``breaks`` marks those separators that also end a piece; every text ends one.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts, b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int32)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~separators[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    # Without separators, each word ends where the next one begins.
    letters = _LOWER[data[inside]]
    edges = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, len(letters)).astype(np.int32)
    text = np.searchsorted(offsets, at, "right") - 1
    piece = text if breaks is None else text + np.cumsum(breaks[data], dtype=np.int32)[at]
    return Words(pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(letters)]), text, piece)
