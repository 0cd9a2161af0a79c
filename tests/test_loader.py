"""The landed-file loader against a plain-Python CSV parser and rule check."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from orderlake.jobs import ingest
from orderlake.sources import landing
from tests import bruteforce as B
from tests.conftest import data_root


def _expected(folder: str):
    files = pq.read_table(os.path.join(data_root(), folder, "landed_files.parquet")).to_pylist()
    rows, rejects, per_day = [], [], Counter()
    for f in files:
        recs = B.parse_body(f["body"])
        per_day[f["written_at"].date()] += 0
        for i, fields in enumerate(recs, start=1):
            reason, row = B.check_record(fields)
            if reason is None:
                rows.append(row)
            else:
                rejects.append((f["file_key"], i, reason))
    return rows, rejects


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_load_and_rejects_match_python_csv(spark, folder):
    rows, rejects = _expected(folder)
    data_dir = os.path.join(data_root(), folder)
    files = spark.read.parquet(os.path.join(data_dir, "landed_files.parquet"))
    got_rows = [tuple(r) for r in landing.accepted_rows(files).collect()]
    got_rejects = [tuple(r) for r in landing.load_rejects(files).collect()]
    assert Counter(got_rows) == Counter(rows)
    assert Counter(got_rejects) == Counter(rejects)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_metrics_counts_python_records(spark, folder):
    files = pq.read_table(os.path.join(data_root(), folder, "landed_files.parquet")).to_pylist()
    expected = Counter()
    nfiles = Counter()
    for f in files:
        d = f["written_at"].astimezone(__import__("datetime").timezone.utc).date()
        expected[d] += len(B.parse_body(f["body"]))
        nfiles[d] += 1
    got = {r["write_date"]: (r["files"], r["records"]) for r in ingest.ingest_metrics(spark, os.path.join(data_root(), folder)).collect()}
    assert got == {d: (nfiles[d], expected[d]) for d in expected}


def test_load_only_new_files_and_reload_all(spark, small_dir):
    rows, _ = _expected("sf0.001")
    loaded = [tuple(r) for r in ingest.load_landed_files(spark, small_dir).collect()]
    assert Counter(loaded) == Counter(rows)
    reloaded = [tuple(r) for r in ingest.reload_all_landed_files(spark, small_dir).collect()]
    assert Counter(reloaded) == Counter({r: 3 * n for r, n in Counter(rows).items()})


def test_failed_load_leaves_raw_unchanged(spark, tmp_path):
    table = landing.RawTable(spark, str(tmp_path / "raw")).ensure()
    # A made-up landed file with one valid record.
    good = spark.createDataFrame(
        [("a.csv", "transaction,order_date,customer_id,customer_name,country,product_id,product_category,"
                   "quantity,price,payment_method,order_status\nT1,2024-01-01,1,Ann,US,2,Toys,1,1.50,PayPal,Shipped\n")],
        "file_key string, body string",
    )
    table.load(good)
    before = table.read().collect()
    # A file whose body cannot be read makes the write job fail before it commits.
    from pyspark.sql import functions as F

    broken = spark.range(1).select(
        F.lit("b.csv").alias("file_key"), F.raise_error(F.lit("unreadable file")).cast("string").alias("body")
    )
    with pytest.raises(Exception):
        table.load(broken)
    assert table.read().collect() == before
    # Loading the same file again adds nothing: it is in the manifest.
    assert table.load(good)["rows"] == 0
    assert table.read().count() == 1


def test_rows_of_an_unfinished_load_stay_invisible(spark, tmp_path):
    table = landing.RawTable(spark, str(tmp_path / "raw")).ensure()
    # Rows written by a load that stopped before its manifest entry (made-up values).
    orphan = spark.createDataFrame(
        [("T9", None, None, None, None, None, None, None, None, None, None)], landing.RAW_SCHEMA
    )
    orphan.write.parquet(f"{table.rows_path}/load_id=unfinished")
    assert table.read().count() == 0
