"""Near copies by SimHash fingerprints: pigeonhole blocks, then a check of the bit distance.

Fingerprints that differ in at most d bits agree on all but d of their blocks,
so they share one of the keys made of that many blocks.  Equal fingerprints are
one node.  Fingerprints that share a key are joined and their distance checked.
A key that very many different fingerprints share is not paired up: there each
fingerprint is linked through the values one bit away from it, which two
fingerprints have in common exactly if they differ in at most two bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.operators.components import connected_components, kept

BITS, SEED = 64, 42
BLOCKS = 4
# Different fingerprints that may share a key and still be compared pair by pair.
PAIRED_AT_MOST = 32
# Hashes whose bits are counted at a time.
HASHES = 1 << 16


def text_fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer: a bit is set if over half the shingles' hashes have it.

    Words are runs without ASCII white space, in ASCII lower case.  Fewer words
    than ``shingle`` make one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    n = len(words) - size + 1
    hashes = np.fromiter((xxh64_intdigest(b" ".join(w), SEED) for w in zip(*(words[i:] for i in range(size)))), "<u8", n)
    counts = np.zeros(BITS, dtype=np.int64)
    for first in range(0, n, HASHES):
        part = hashes[first : first + HASHES]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash fingerprint (``long``) of a text column; null counts as empty."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())

    return run(text.cast("binary"))


def _block_masks(distance: int) -> list[int]:
    """Bit masks of the keys: every choice of all blocks but ``distance``."""
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [sum(1 << b for b in range(*pair)) for pair in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between different fingerprints (column ``fp``, distinct) at most ``distance`` bits apart.

    Joined by these links are exactly the fingerprints that a chain of such
    steps joins; within very full keys not every single pair is listed.
    """
    if distance not in (1, 2):
        raise ValueError("the bit distance must be 1 or 2")
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(_block_masks(distance))])
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.i", "k.key")
    shared = keyed.groupBy("i", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = kept(keyed.join(shared, ["i", "key"]), "fingerprint-keys")
    few = members.where(F.col("n") <= PAIRED_AT_MOST).select("i", "key", "fp")
    pairs = (
        few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["i", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
    )
    many = members.where(F.col("n") > PAIRED_AT_MOST).select("fp").distinct()
    bits = [1 << b if b < BITS - 1 else -(1 << b) for b in range(BITS)]
    if distance == 2:
        values = F.array(F.struct(F.lit(0).alias("bit"), F.col("fp").alias("value")), *[F.struct(F.lit(0).alias("bit"), F.col("fp").bitwiseXOR(F.lit(b)).alias("value")) for b in bits])
    else:  # one value per bit, with that bit cleared: shared exactly if no other bit differs
        values = F.array(*[F.struct(F.lit(i).alias("bit"), F.col("fp").bitwiseAND(F.lit(~b)).alias("value")) for i, b in enumerate(bits)])
    # At most 65 fingerprints lie within one bit of a value.
    near = many.select("fp", F.explode(values).alias("v")).groupBy("v").agg(F.min("fp").alias("b"), F.collect_set("fp").alias("all"))
    through = near.where(F.size("all") > 1).select(F.explode("all").alias("a"), "b").where("a <> b")
    return pairs.unionAll(through)


def grouped(documents: DataFrame, key: str, text: str, shingle: int, distance: int) -> DataFrame:
    """``key, text_hash, fp, root, component_id`` for each row; ``root`` names the group of near copies."""
    rows = kept(documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    groups = kept(rows.groupBy("fp").agg(F.min("key").alias("low")), "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups.select("fp"), distance))
    rooted = groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "low", F.coalesce("root", "fp").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return rows.join(rooted.join(ids, "root").select("fp", "root", "component_id"), "fp")


def near_copies(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``key, fingerprint, component_id`` for each row of ``documents``.

    ``component_id`` is the least key among all documents that a chain of
    fingerprints at most ``distance`` bits apart reaches, its own included.
    Null keys keep their row; a group of null keys only has a null id.
    """
    found = grouped(documents, key, text, shingle, distance)
    return found.select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_copies(documents: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``documents`` with one row of each group of near copies: that of the least key, a null key last.

    Of several texts with that key the one with the least hash stays, and of
    equal rows one.
    """
    found = grouped(documents, key, text, shingle, distance)
    order = F.struct(F.col("key").isNull(), "key", "text_hash")
    first = found.groupBy("root").agg(F.min(order).alias("first")).select("first.key", "first.text_hash")
    repeats = found.groupBy("key", "text_hash").agg(F.count("*").alias("n"))
    same = [F.col("f.key").eqNullSafe(F.col("r.key")), F.col("f.text_hash") == F.col("r.text_hash")]
    chosen = kept(first.alias("f").join(repeats.alias("r"), same).select(F.col("f.key").alias("_key"), F.col("f.text_hash").alias("_hash"), "n"), "first-of-copies")

    def rows(chosen: DataFrame) -> DataFrame:
        return documents.join(chosen, documents[key].eqNullSafe(chosen["_key"]) & (F.xxhash64(documents[text]) == chosen["_hash"]), "left_semi")

    return rows(chosen.where("n = 1")).unionAll(rows(chosen.where("n > 1")).dropDuplicates([key, text]))
