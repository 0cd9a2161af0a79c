"""The rows of the corpus queries equal plain Python over the odd tables, column by column."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from orderlake.llm import jobs

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def documents():
    rows = pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"), columns=["doc_id", "text", "lang"]).to_pylist()
    return {r["doc_id"]: r for r in rows}


@pytest.fixture(scope="module")
def encoded(documents):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    ids = {k: tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for k, r in documents.items()}
    return ids, {k: tokenizer.decode(v, skip_special_tokens=False) for k, v in ids.items()}


def by_id(df) -> dict:
    rows = {r.doc_id: r for r in df.collect()}
    return rows


def fold(doc_id: int, by: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % by


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def test_token_ids_and_decoded_texts(spark, odd_dir, documents, encoded):
    ids, texts = encoded
    got = by_id(jobs.bpe_round_trip(spark, odd_dir))
    assert set(got) == set(documents)
    for k, r in got.items():
        joined = " ".join(map(str, ids[k]))
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids[k]), hashlib.sha256(joined.encode()).hexdigest(), hashlib.sha256(texts[k].encode()).hexdigest())


def test_token_records_in_order_of_documents(spark, odd_dir, documents, encoded):
    got, start = by_id(jobs.token_record_files(spark, odd_dir)), 0
    assert set(got) == set(documents)
    for k in sorted(documents):
        record = [*encoded[0][k], 2]
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(record), zlib.crc32(np.array(record, "<u4").tobytes()))
        start += len(record)


def test_shards_hold_every_document_once(spark, odd_dir, documents):
    got, slots = by_id(jobs.shard_documents(spark, odd_dir)), defaultdict(list)
    assert set(got) == set(documents)
    for k, r in got.items():
        text = (documents[k]["text"] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 8, zlib.crc32(text), "key")
        assert 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints_and_their_groups(spark, odd_dir, documents):
    prints = {}
    for k, r in documents.items():
        w = words(r["text"])
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints[k] = sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))
    first = {}
    for k in sorted(prints):
        first.setdefault(prints[k], k)
    root = dict.fromkeys(first)
    root = {p: p for p in root}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    kinds = sorted(first, key=first.get)
    for i, a in enumerate(kinds):
        for b in kinds[i + 1 :]:
            if (a ^ b).bit_count() <= 2:
                low, high = sorted((find(a), find(b)), key=first.get)
                root[high] = low
    got = by_id(jobs.near_copies(spark, odd_dir))
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {k: (f"{p:016x}", first[find(p)]) for k, p in prints.items()}


def test_counts_and_base_scores_of_the_language_model(spark, odd_dir, documents):
    end = object()
    tokens = {k: [*words(r["text"]), end] for k, r in documents.items()}
    counts = Counter(t for k, ts in tokens.items() if fold(k, 5) != 1 for t in ts)
    n, v = counts.total(), len(counts)
    got = by_id(jobs.model_scores(spark, odd_dir))
    assert set(got) == set(documents)
    for k, r in got.items():
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(k, 5) == 1, len(tokens[k]), sum(counts[t] > 0 for t in tokens[k]), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens[k]), rel=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held) > 0.2


def test_languages_and_quality_keep_their_folds(spark, odd_dir, documents):
    got = by_id(jobs.languages(spark, odd_dir))
    learned = {r["lang"] for r in documents.values()} - {None}
    assert set(got) == set(documents)
    right = []
    for k, r in got.items():
        letters = any(c.isalpha() for c in documents[k]["text"] or "")
        assert r.held_out == (fold(k, 4) == 2) and 0 <= r.score <= 1
        assert r.lang_pred in learned if letters else r.lang_pred == "und"
        if r.held_out and letters and documents[k]["lang"]:
            right.append(r.lang_pred == documents[k]["lang"])
    assert sum(right) / len(right) > 0.95
    got = by_id(jobs.text_quality(spark, odd_dir))
    assert set(got) == set(documents)
    for k, r in got.items():
        assert r.held_out == (fold(k, 5) == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)


def test_nearest_vectors(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "embeddings.parquet"), columns=["vec_id", "embedding"]).to_pylist()
    whole = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in rows if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    table, ids = np.array(list(whole.values()), np.int64), np.array(list(whole))
    expected = []
    for q in sorted(k for k in whole if k % 50 == 0):
        scores = table @ np.array(whole[q], np.int64)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        expected += [(q, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    got = jobs.nearest_vectors(spark, odd_dir).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == expected
