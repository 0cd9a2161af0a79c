"""CSV splitting round-trips text written by Python's csv module."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from orderlake.functions import csvtext

ALPHABET = ['a', 'Z', '0', ' ', ',', '"', '\n', '\r', 'é', 'ø', '\t', ';', "'", 'x']


def _random_field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def test_records_and_fields_round_trip(spark):
    rng = random.Random(7)
    docs, expected = [], []
    for doc_no in range(300):
        rows = [[_random_field(rng) for _ in range(rng.randint(1, 6))] for _ in range(rng.randint(1, 5))]
        # A record of a single empty field is written as a blank line; csv reads that back as no fields.
        rows = [r for r in rows if r != [""]] or [["x"]]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\n").writerows([["h"]] + rows)
        docs.append((doc_no, buf.getvalue()))
        expected.extend((doc_no, i, r) for i, r in enumerate(rows, start=1))
    df = spark.createDataFrame(docs, "doc_no int, body string")
    recs = df.select("doc_no", F.posexplode(csvtext.split_records(F.col("body"))).alias("i", "rec")).where("i > 0")
    parsed = recs.select(
        "doc_no", "i", F.transform(csvtext.split_fields(F.col("rec")), csvtext.unquote).alias("fields"),
        csvtext.is_well_formed(F.col("rec")).alias("ok"),
    ).collect()
    assert all(r["ok"] for r in parsed)
    got = sorted((r["doc_no"], r["i"], list(r["fields"])) for r in parsed)
    assert got == sorted(expected)


def test_fields_of_records_with_and_without_quotes(spark):
    records = {"": [""], "a,,é": ["a", "", "é"], ",": ["", ""], "a\r, b ": ["a\r", " b "], '"a,b","c""d",': ["a,b", 'c"d', ""], 'a"b,c': None}
    df = spark.createDataFrame([(r,) for r in records], "record string")
    got = df.select("record", csvtext.fields_of(F.col("record")), csvtext.split_records(F.concat(F.lit("h\n"), "record", F.lit("\n")))).collect()
    assert {r[0]: r[1] for r in got} == records
    assert all(r[2] == ["h", r[0]] for r in got)
