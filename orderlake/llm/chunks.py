"""Token ids of whole texts through a table of the white-space chunks already seen.

The word-end byte-pair tokenizer never joins text across white space, so a
text's ids are those of its chunks, one after the other.  Natural text repeats
most chunks; each distinct one is normalised, split into pieces and encoded
once for a task's slice of the corpus.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

# Chunks remembered by one task before it starts afresh.
MAX_CHUNKS = 400_000
# Characters of text split at a time, to bound the lists of chunks.
SLICE_CHARS = 1_000_000
# Characters that str.split() takes for white space and the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_characters() -> dict[int, str]:
    """Byte-level tokenizers' character for each byte: printable ones stand for themselves, the rest follow from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_CHARACTERS = byte_characters()


def byte_level(piece: str) -> str:
    """``piece`` with each UTF-8 byte as one character."""
    if piece.isascii() and piece.isprintable():
        return piece
    return piece.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)


def split_chunks(text: str) -> list[str]:
    if any(s in text for s in SEPARATORS):
        return [c for c in re.split("[ \t\r\n]+", text) if c]
    return text.split()


class ChunkEncoder(dict):
    """Maps chunks to their ids as little-endian unsigned 32-bit integers, adding those not yet seen.

    ``pieces`` maps byte-level pieces to ids in the same form and also adds to
    itself, or is filled ahead by ``learn`` where pieces are best encoded
    together.
    """

    def __init__(self, path: str, pieces: dict[str, bytes], learn: Callable[[set[str]], None] | None = None):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces_of = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        # Added tokens are cut out of the text before it is normalised.
        self.added = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in spec["added_tokens"]}
        self.cut = re.compile("(" + ("|".join(map(re.escape, self.added)) or "(?!)") + ")")
        self.pieces, self.learn = pieces, learn

    def normalised_pieces(self, text: str) -> list[str]:
        normal = text.lower() if text.isascii() else self.normalizer.normalize_str(text)
        if not normal.isprintable():
            # Characters newly added to Unicode: the libraries' tables may differ, and the tokenizer's own count.
            return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(normal)]
        return [byte_level(p) for p in self.pieces_of(normal)]

    def __missing__(self, chunk: str) -> bytes:
        if self.cut.search(chunk):
            parts = [self.added.get(part) or b"".join([self.pieces[p] for p in self.normalised_pieces(part)]) for part in self.cut.split(chunk)]
        else:
            parts = [self.pieces[p] for p in self.normalised_pieces(chunk)]
        ids = self[chunk] = b"".join(parts)
        return ids

    def learn_ahead(self, group: list[list[str]]) -> None:
        """Have the pieces of all new chunks of a run of texts encoded together."""
        new = set().union(*group) - self.keys()
        plain = {c: self.normalised_pieces(c) for c in new if not self.cut.search(c)}
        pieces = {p for ps in plain.values() for p in ps}
        for chunk in new - plain.keys():
            pieces.update(p for part in self.cut.split(chunk) for p in self.normalised_pieces(part))
        self.learn(pieces - self.pieces.keys())
        known = self.pieces
        self.update({c: known[ps[0]] if len(ps) == 1 else b"".join([known[p] for p in ps]) for c, ps in plain.items()})

    def forget(self) -> None:
        """Give the memory back: after a task, the worker may wait for other work."""
        self.clear()
        self.pieces.clear()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids; a null text has none."""
        for group in slices(texts):
            if len(self) > MAX_CHUNKS:
                self.forget()
            words = [split_chunks(t) if t else [] for t in group]
            if self.learn:
                self.learn_ahead(words)
            for w in words:
                yield b"".join(map(self.__getitem__, w))


def slices(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Runs of texts of about ``SLICE_CHARS`` characters (a longer text is a run of its own)."""
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text or "")
        if chars >= SLICE_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def id_lists(encoded: Iterable[bytes]) -> pa.Array:
    """Encoded texts as an Arrow array of integer lists."""
    encoded = list(encoded)
    offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


class LibraryPieces(dict):
    """Ids of byte-level pieces as the tokenizers library's model encodes them."""

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path).model

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()
        return ids


@functools.lru_cache(maxsize=2)
def library_encoder(path: str) -> ChunkEncoder:
    """An encoder whose pieces the tokenizers library encodes; one for each Python worker."""
    return ChunkEncoder(path, LibraryPieces(path))
