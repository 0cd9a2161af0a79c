"""Collocations equal a count of every phrase in plain Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import collocations, jobs

LOWER = {c: c + 32 for c in range(65, 91)}


def brute(rows: list[tuple], least: int, first: int = 2000) -> list[tuple]:
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        ranked = []
        for p, a in phrases.items():
            if p not in covered:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:first], 1)]
    return sorted(out)


def test_all_rows_of_the_odd_tables(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("text", "lang").collect()
    assert sorted(map(tuple, jobs.phrases(spark, odd_dir).collect())) == brute(rows, 30)


@pytest.mark.parametrize(("block", "bits"), [(8 << 20, 27), (500, 27), (2000, 6)])
def test_blocks_full_bit_tables_and_odd_rows(spark, monkeypatch, block, bits):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", block)
    monkeypatch.setattr(collocations, "TABLE_BITS", bits)
    rng = random.Random(block)
    vocabulary = ["a", "B", "b", "New", "York", "日本", "é", "c-d", "\x00", " "]
    rows = [(rng.choice([" ", "\t", "  "]).join(rng.choices([*vocabulary, ".", ",x", "\r"], range(13, 0, -1), k=rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(200)]
    rows += [("new york city hall", "en")] * 40 + [("b b b b b b b", "en"), (None, "en"), ("", None), (" . ", "fr"), ("a b " * 5000, "it")]
    df = spark.createDataFrame(rows, "text string, lang string").withColumn("next", F.lit(1)).withColumn("count", F.lit("clash")).repartition(4)
    got = collocations.collocations(df, least=8, first=50)
    assert sorted(map(tuple, got.collect())) == brute(rows, 8, 50)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_counted_hashes_take_three_bytes_each():
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**collocations.COUNTED_BITS, 200_000, np.uint64))
    packed = collocations._packed(hashes)
    assert np.array_equal(collocations._unpacked(packed), hashes)
    assert packed.slice(7).num_rows + 7 == packed.num_rows <= 2 ** (collocations.COUNTED_BITS - collocations.PACKED_BITS)
    assert sum(len(r.as_py()) for r in packed["rest"]) == 3 * len(hashes)
