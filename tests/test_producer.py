"""The producer side: reading the source CSV, slicing after a cursor and publishing."""

from __future__ import annotations

import csv
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlake.plans import increment
from orderlake.sources import source_file
from tests import bruteforce as B
from tests.conftest import data_root


def _source_rows():
    return pq.read_table(os.path.join(data_root(), "sf0.001", "source_orders.parquet")).to_pylist()


def test_read_orders_csv_keeps_text_verbatim(spark, tmp_path):
    # Made-up rows for the test: quotes, commas, a line break and padding inside fields.
    rows = [
        ["T1", "2024-01-01", "007", 'Eve "E", Jr', " UK ", "SKU-1", "Books", "two", "$1.00", "PayPal", "Shipped"],
        ["T2", "2024-02-30", "", "Line\nBreak", "Canada", "2", "", "3", "12,50", "", "Delivered"],
    ]
    path = tmp_path / "orders.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        writer = csv.writer(fh, lineterminator="\n")
        writer.writerow(B.FIELDS)
        writer.writerows(rows)
    got = [tuple(r) for r in source_file.read_orders_csv(spark, str(path)).drop("line_no").collect()]
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_publish_in_runs_resumes_at_the_cursor(spark, small_dir, tmp_path):
    source = spark.read.parquet(os.path.join(small_dir, "source_orders.parquet"))
    cursor = source_file.Cursor(spark, str(tmp_path / "_cursor"))
    topic = str(tmp_path / "topic")
    first = source_file.publish(source, topic, cursor, n=8, max_slices=3)
    assert first == {"rows_sent": 24, "next_offset": 24}
    second = source_file.publish(source, topic, cursor, n=8, max_slices=None)
    third = source_file.publish(source, topic, cursor, n=8, max_slices=None)
    rows = sorted(_source_rows(), key=lambda r: r["line_no"])
    assert second["rows_sent"] == len(rows) - 24
    assert third == {"rows_sent": 0, "next_offset": len(rows)}
    published = {r["line_no"]: (r["slice_no"], json.loads(r["value"])) for r in spark.read.parquet(topic).collect()}
    assert len(published) == len(rows)
    for rank, row in enumerate(rows, start=1):
        slice_no, body = published[row["line_no"]]
        assert slice_no == (rank - 1) // 8
        assert list(body) == B.FIELDS
        assert body == {f: row[f] for f in B.FIELDS}


def test_increments_parse_the_source_file_once(spark, tmp_path, monkeypatch):
    # Made-up orders for the test; 40 records are five slices.
    path = tmp_path / "orders.csv"
    path.write_text("\n".join([",".join(B.FIELDS), *[f"T{i}" + "," * 10 for i in range(40)]]) + "\n")
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        parsed.add(1)
        return text

    read = source_file.read_orders_csv
    monkeypatch.setattr(increment, "read_orders_csv", lambda s, p: read(s, p).withColumn("transaction", counted.asNondeterministic()("transaction")))
    loaded = increment.load_csv(spark, str(path), str(tmp_path / "pipeline"), slices_per_run=[2, None, None])
    assert sorted(r.transaction for r in loaded.collect()) == sorted(f"T{i}" for i in range(40))
    assert parsed.value == 40
