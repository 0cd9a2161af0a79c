"""Near-copy groups equal those of comparing every pair of fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from orderlake.llm import simhash
from orderlake.operators import components


def brute_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Least key reachable from each key, by comparing all pairs."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def brute_print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("paired", [32, 1])
@pytest.mark.parametrize("distance", [1, 2])
def test_links_give_the_groups_of_all_pairs(spark, monkeypatch, distance, paired):
    monkeypatch.setattr(simhash, "PAIRED_AT_MOST", paired)  # with 1, every shared key goes through its neighbours
    rng = random.Random(distance)
    prints = []
    for _ in range(12):  # chains of fingerprints that differ in one to three bits from the one before
        at = rng.getrandbits(64)
        for _ in range(8):
            prints.append(at)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                at ^= 1 << bit
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    df = spark.createDataFrame([(s,) for s in set(signed.values())], "fp long")
    links = simhash.fingerprint_links(df, distance)
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    expected = brute_groups({s: p for p, s in signed.items()}, distance)
    for s in signed.values():
        for t in signed.values():
            assert (roots.get(s, s) == roots.get(t, t)) == (expected[s] == expected[t])


def test_odd_rows_and_one_of_each_group(spark):
    # Made-up rows: nulls, empty texts, short and long ones, exact copies, repeated rows and a clashing column.
    long = "word other more " * 9000
    rows = [(3, "A b c d"), (2, "a B c d"), (5, None), (6, ""), (7, "one two"), (8, long), (9, long), (9, long), (None, "a b c d"), (None, "nothing like it here")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, root string")
    got = simhash.near_copies(df).collect()
    prints = {(r.doc_id, r.fingerprint) for r in got}
    assert prints == {(k, f"{brute_print(t):016x}") for k, t in rows} and len(got) == len(rows)
    component = {r.doc_id: r.component_id for r in got if r.doc_id is not None}
    assert component == {3: 2, 2: 2, 5: 5, 6: 5, 7: 7, 8: 8, 9: 8}
    left = simhash.without_copies(df)
    assert left.columns == df.columns
    assert sorted((r.doc_id or 0, (r.text or "")[:5]) for r in left.collect()) == [(0, "nothi"), (2, "a B c"), (5, ""), (7, "one t"), (8, "word ")]
    assert simhash.near_copies(df.limit(0)).count() == 0
