"""Message formats and the compacted landing zone against plain Python."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderlake.jobs import ingest
from orderlake.sources import landing, messages
from tests import bruteforce as B
from tests.conftest import data_root

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def _expected_types(bodies):
    found = Counter()
    for body in bodies:
        if body is None or not B.decode_value(body)[0]:
            continue
        fields = {k: TYPES[type(v)] for k, v in json.loads(body).items()}
        found.update((dict.fromkeys(B.FIELDS, "missing") | fields).items())
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_message_formats(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(data_dir, "order_messages.parquet")).to_pylist()
    got = {(r["field_name"], r["json_type"]): r["messages"] for r in ingest.message_schema_drift(spark, data_dir).collect()}
    assert got == _expected_types(r["value"] for r in rows if r["error"] is None)


def test_message_formats_of_unusual_bodies(spark):
    # Bodies made up for the test: every JSON type, a repeated name, an escaped name, no field at all.
    bodies = ['{"price": 1.50, "x": [1], "y": {"a": 1}, "z": null, "b": true}', '{"price": 1, "price": "2"}', '{"pr\\u0069ce": "3"}', "{}", "[]"]
    rows = spark.createDataFrame([(b, None) for b in bodies], "value string, error string").selectExpr("*", "timestamp'2024-01-01' as broker_ts")
    got = {(r["field_name"], r["json_type"]): r["messages"] for r in messages.schema_drift(rows).collect()}
    assert got == _expected_types(bodies)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_landing_zone_keeps_every_record_once(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    files = pq.read_table(os.path.join(data_dir, "landed_files.parquet")).to_pylist()
    expected = Counter(
        (f["file_key"], i, f["written_at"].month, f["written_at"].day, tuple(fields))
        for f in files for i, fields in enumerate(B.parse_body(f["body"]), start=1)
    )
    copy = ingest.compact_landing_zone(spark, data_dir)
    assert Counter((r["file_key"], r["record_no"], r["month"], r["day"], tuple(r["fields"])) for r in copy.collect()) == expected


def test_compacting_only_header_lines_gives_an_empty_copy(spark, tmp_path):
    # A file made up for the test.
    files = spark.createDataFrame([("a.csv", "transaction,order_date\n")], "file_key string, body string").selectExpr("*", "timestamp'2024-01-01' as written_at")
    for _ in range(2):
        assert landing.compact(files, str(tmp_path / "copy")).count() == 0
