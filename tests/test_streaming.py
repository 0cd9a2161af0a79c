"""Streaming jobs: landing, restarts, retries, streaming silver and the daily increment.

Expected results are computed independently: message bodies are decoded with
Python's ``json`` module, records checked with the plain-Python loader rules,
and silver and gold computed by the reference SQL in DuckDB.
"""

from __future__ import annotations

import csv
import glob
import io
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from orderlake.jobs import reference_sql as S
from orderlake.jobs import streams
from orderlake.streaming import landing
from orderlake.streaming.topic import subscribe_files
from tests import bruteforce as B
from tests.conftest import assert_same_rows, data_root


def _messages(folder):
    return pq.read_table(os.path.join(data_root(), folder, "order_messages.parquet")).to_pylist()


def _landed_expected(folder):
    out = []
    for m in _messages(folder):
        if m["error"] is not None:
            continue
        ok, fields = B.decode_value(m["value"])
        if ok:
            out.append(tuple(None if v == "" else v for v in fields))
    return out


def _typed_raw(records):
    """Typed raw rows of landing records that pass the loader's rules (NULL = empty field)."""
    rows = []
    for rec in records:
        reason, row = B.check_record(["" if v is None else v for v in rec])
        if reason is None:
            rows.append(row)
    return rows


def _duck_over_raw(rows):
    schema = pa.schema([("transaction", pa.string()), ("order_date", pa.date32()), ("customer_id", pa.int32()),
                        ("customer_name", pa.string()), ("country", pa.string()), ("product_id", pa.int32()),
                        ("product_category", pa.string()), ("quantity", pa.int32()),
                        ("price", pa.decimal128(10, 2)), ("payment_method", pa.string()),
                        ("order_status", pa.string())])
    table = pa.Table.from_pylist([dict(zip(B.FIELDS, r)) for r in rows], schema=schema)
    con = duckdb.connect()
    con.register("raw_orders", table)
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_land_order_stream_lands_every_json_object_once(spark, folder):
    got = [tuple(r) for r in streams.land_order_stream(spark, os.path.join(data_root(), folder)).collect()]
    assert Counter(got) == Counter(_landed_expected(folder))


def test_landed_files_have_header_and_at_most_eight_records(spark, small_dir, tmp_path):
    out, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    topic = subscribe_files(spark, os.path.join(small_dir, "order_messages.parquet"))
    landing.land(topic, out, ckpt).await_done()
    files = glob.glob(f"{out}/year=*/month=*/day=*/*.csv")
    assert files
    total = 0
    for path in files:
        with open(path, encoding="utf-8", newline="") as fh:
            rows = list(csv.reader(io.StringIO(fh.read())))
        assert rows[0] == B.FIELDS
        assert 1 <= len(rows) - 1 <= 8
        total += len(rows) - 1
    assert total == len(_landed_expected("sf0.001"))
    # A rerun from the same checkpoint with nothing new lands nothing.
    landing.land(subscribe_files(spark, os.path.join(small_dir, "order_messages.parquet")), out, ckpt).await_done()
    assert sorted(glob.glob(f"{out}/year=*/month=*/day=*/*.csv")) == sorted(files)
    # Bodies that are not JSON objects are kept in the quarantine.
    bad = [m for m in _messages("sf0.001") if m["error"] is None and not B.decode_value(m["value"])[0]]
    assert spark.read.parquet(f"{out}/_quarantine").count() == len(bad)


def test_resume_after_stop_neither_loses_nor_doubles(spark, small_dir):
    got = [tuple(r) for r in streams.resume_landing_after_stop(spark, small_dir).collect()]
    assert Counter(got) == Counter(_landed_expected("sf0.001"))


def _write_topic_files(tmp_path, n_files):
    """Split the small message table into several files so the stream has several batches."""
    msgs = pq.read_table(os.path.join(data_root(), "sf0.001", "order_messages.parquet"))
    folder = tmp_path / "topic"
    folder.mkdir()
    step = (msgs.num_rows + n_files - 1) // n_files
    for i in range(n_files):
        pq.write_table(msgs.slice(i * step, step), folder / f"part-{i:03d}.parquet")
    return str(folder)


def test_retry_lands_or_dead_letters_whole_batches(spark, tmp_path):
    topic_dir = _write_topic_files(tmp_path, 4)
    stream = subscribe_files(spark, topic_dir, max_files_per_trigger=1)

    def fail(batch_id, attempt):
        # Failure drill: batch 1 fails every attempt, batch 2 fails once.
        return batch_id == 1 or (batch_id == 2 and attempt == 1)

    root = str(tmp_path / "out")
    landing.land_with_retry(stream, root, str(tmp_path / "ckpt"), attempts=3, fail=fail).awaitTermination()
    out = landing.read_retry_output(spark, root)
    got = Counter(tuple(r)[1:] for r in out.collect())
    assert got == Counter(_landed_expected("sf0.001"))
    metrics = {r["batch_id"]: r["destination"] for r in landing.read_batch_metrics(spark, root).collect()}
    assert metrics == {0: "landed", 1: "dead_letter", 2: "landed", 3: "landed"}
    dead = landing.read_retry_output(spark, root).where("destination = 'dead_letter'").count()
    assert dead == spark.read.parquet(f"{root}/_metrics").where("batch_id = 1").first()["records_landed"]


def test_streaming_silver_and_reports_equal_batch_silver(spark, tmp_path):
    topic_dir = _write_topic_files(tmp_path, 3)
    from orderlake.streaming import silver

    root = str(tmp_path / "tables")
    stream = subscribe_files(spark, topic_dir, max_files_per_trigger=1)
    silver.start_silver_stream(stream, root, str(tmp_path / "ckpt"), "2024-12-31").awaitTermination()
    con = _duck_over_raw(_typed_raw(_landed_expected("sf0.001")))
    for name, sql in [
        ("silver_orders", S.SILVER_ORDERS_SQL),
        ("daily_revenue", S.DAILY_REVENUE_SQL),
        ("sales_kpis", S.SALES_KPIS_SQL),
    ]:
        got = [tuple(r) for r in silver.current(spark, root, name).collect()]
        assert_same_rows(got, con.execute(sql).fetchall())
    # Restarting from the checkpoint merges nothing twice.
    before = sorted(map(tuple, silver.current(spark, root, "silver_orders").collect()), key=repr)
    stream = subscribe_files(spark, topic_dir, max_files_per_trigger=1)
    silver.start_silver_stream(stream, root, str(tmp_path / "ckpt"), "2024-12-31").awaitTermination()
    after = sorted(map(tuple, silver.current(spark, root, "silver_orders").collect()), key=repr)
    assert after == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streaming_silver_query_on_table(spark, folder):
    con = _duck_over_raw(_typed_raw(_landed_expected(folder)))
    data_dir = os.path.join(data_root(), folder)
    got = [tuple(r) for r in streams.streaming_silver_upsert(spark, data_dir).collect()]
    assert_same_rows(got, con.execute(S.SILVER_ORDERS_SQL).fetchall())
    revenue = [tuple(r) for r in streams.streaming_daily_revenue(spark, data_dir).collect()]
    assert_same_rows(revenue, con.execute(S.DAILY_REVENUE_SQL).fetchall())


def test_run_increment_loads_every_source_row_once(spark, small_dir):
    source = pq.read_table(os.path.join(small_dir, "source_orders.parquet")).to_pylist()
    records = [tuple(None if (r[f] is None or r[f] == "") else r[f] for f in B.FIELDS) for r in source]
    con = _duck_over_raw(_typed_raw(records))
    got = [tuple(r) for r in streams.run_increments(spark, small_dir).collect()]
    assert_same_rows(got, con.execute(S.FCT_ORDER_SQL).fetchall())


def test_batch_replayed_after_dead_lettering_is_in_one_place(spark, tmp_path):
    topic_dir = _write_topic_files(tmp_path, 1)
    root = str(tmp_path / "out")
    # The first run dead-letters its only batch; the second, without the first one's checkpoint, replays and lands it.
    for run, fails in enumerate((True, False)):
        stream = subscribe_files(spark, topic_dir)
        landing.land_with_retry(stream, root, str(tmp_path / f"ckpt{run}"), fail=lambda b, a: fails).awaitTermination()
    out = landing.read_retry_output(spark, root).collect()
    assert {r["destination"] for r in out} == {"landed"}
    assert Counter(tuple(r)[1:] for r in out) == Counter(_landed_expected("sf0.001"))


def test_a_load_opens_only_new_landed_files(spark, tmp_path):
    from orderlake.sources.landing import RawTable

    topic_dir, out = _write_topic_files(tmp_path, 2), str(tmp_path / "landing")
    table = RawTable(spark, str(tmp_path / "raw"))
    counts = []
    for _ in range(2):
        stream = subscribe_files(spark, topic_dir, max_files_per_trigger=1)
        run = landing.land(stream, out, str(tmp_path / "land"), interval="1 hour")
        run.await_flush()
        run.stop()
        counts.append(table.load_new(out, str(tmp_path / "load"))["files"])
        # Whatever becomes of files already loaded, the next load takes nothing from them.
        for path in glob.glob(f"{out}/year=*/month=*/day=*/*.csv"):
            with open(path, "w") as fh:
                fh.write("already loaded\n1\n")
    assert counts[0] > 0 and counts[1] > 0
    assert table.read().count() == len(_typed_raw(_landed_expected("sf0.001")))
    assert table.load_new(out, str(tmp_path / "load")) == {"files": 0, "rows": 0, "rejected": 0}


def test_a_retried_batch_is_not_copied_before_it_lands(spark, tmp_path, monkeypatch):
    copies = []
    keep = DataFrame.persist
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: copies.append(df) or keep(df, *level))
    root = str(tmp_path / "out")
    stream = subscribe_files(spark, _write_topic_files(tmp_path, 1))
    landing.land_with_retry(stream, root, str(tmp_path / "ckpt"), fail=lambda b, attempt: attempt < 3).awaitTermination()
    assert Counter(tuple(r)[1:] for r in landing.read_retry_output(spark, root).collect()) == Counter(_landed_expected("sf0.001"))
    assert not copies
