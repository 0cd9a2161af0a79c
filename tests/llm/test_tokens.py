"""Token ids equal the tokenizers library's; record files give them back whole."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import bpe_trie, chunks, token_records

# Made-up texts: added tokens, odd white space, case and accents, scripts, digits and control characters.
ODD_TEXTS = [
    None, "", " \n\t ", "a", "aaaaaaa aaaa", "don't I'LL we've 'S", "x<|endoftext|>y <|EndOfText|> <|startoftext|>",
    "a\x1cb\x1d c\x85d\xa0e f", "Σίσυφος ΣΑΣ İstanbul ẞ", "H̱ é ́a", "日本語 🎉👨‍👩‍👧", "1234 ½ Ⅷ ٣٤", "\x00\x01 \x7f",
    "x" * 30_000, "the end " * 30_000,
]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts() -> list[str | None]:
    rng = random.Random(3)
    return ODD_TEXTS + ["".join(rng.choices("abeth lo'nrsS.,!1é", k=60)) for _ in range(500)]


def library_ids(path: str, rows: list[str | None]) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in rows], add_special_tokens=False)]


@pytest.mark.parametrize("encoder", [bpe_trie.trie_encoder, chunks.library_encoder])
def test_encoders_match_the_library(path, encoder):
    rows = texts()
    assert chunks.id_lists(encoder(path).encode(rows)).to_pylist() == library_ids(path, rows)


def test_every_character_matches_the_library(path):
    rows = [f"a{chr(c)}1" for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for first in range(0, len(rows), 100_000):
        some = rows[first : first + 100_000]
        assert chunks.id_lists(chunks.library_encoder(path).encode(some)).to_pylist() == library_ids(path, some)


def test_a_full_chunk_table_starts_afresh(path, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_CHUNKS", 50)
    monkeypatch.setattr(chunks, "SLICE_CHARS", 100)
    rows = texts()[-200:]
    for encoder in (bpe_trie.trie_encoder.__wrapped__(path), chunks.library_encoder.__wrapped__(path)):
        assert chunks.id_lists(encoder.encode(rows)).to_pylist() == library_ids(path, rows)
        assert len(encoder) < 600


def test_round_trip_matches_the_library(spark, path):
    rows = texts()
    # A column that clashes with the result's name is replaced.
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, decoded string")
    library = Tokenizer.from_file(path)
    got = sorted(bpe_trie.with_round_trip(df, path).select("doc_id", "token_ids", "decoded").collect())
    for (_, ids, decoded), expected in zip(got, library_ids(path, rows), strict=True):
        assert ids == expected and decoded == library.decode(expected, skip_special_tokens=False)


def test_records_return_every_row_in_key_order(spark, path, tmp_path):
    rows = texts()
    keyed = [(None if i % 50 == 7 else i // 2, t) for i, t in enumerate(rows)]
    df = spark.createDataFrame(keyed, "doc_id long, text string").repartition(5)
    folder = f"file://{tmp_path}/records"
    index = token_records.with_global_start(token_records.write_token_records(df, folder, path, end_id=2, width=2))
    for order in (token_records.by_file(index, 3), index.orderBy(F.rand(1))):
        got = token_records.read_token_records(spark, folder, order).orderBy("start").collect()
        ids = {}
        for (key, _), tokens in zip(keyed, library_ids(path, rows)):
            ids.setdefault(key, []).append([*tokens, 2])
        assert [r.key for r in got] == sorted((k for k, _ in keyed), key=lambda k: (k is not None, k))
        start = 0
        for r in got:
            assert r.start == start and r.token_ids in ids[r.key] and r.n_tokens == len(r.token_ids)
            start += r.n_tokens


def test_an_empty_table_gives_no_records(spark, path, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    folder = f"file://{tmp_path}/none"
    index = token_records.with_global_start(token_records.write_token_records(df, folder, path))
    assert token_records.read_token_records(spark, folder, index).count() == 0


def test_damaged_records_are_noticed(tmp_path):
    whole = token_records.frame(b"some ids")
    for at in (0, 9, 14, len(whole) - 1):
        damaged = bytearray(whole)
        damaged[at] ^= 1
        path = tmp_path / "one.bin"
        path.write_bytes(bytes(damaged))
        with open(path, "rb") as stream, pytest.raises(token_records.CorruptRecord):
            token_records.read_frame(stream)
