"""Landing without redeliveries gives the result of reading all messages in the order of arrival."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.jobs import streams
from orderlake.streaming import redeliveries
from orderlake.streaming.topic import subscribe_files
from tests import bruteforce as B
from tests.conftest import assert_same_rows, data_root

DAY = dt.timedelta(hours=24)
COUNTRIES = {"US", "UK", "Canada", "France", "Denmark", "Australia"}


def landed(messages: list[dict]) -> list[tuple]:
    """``(broker_ts, fields)`` of each landing, message by message in order of arrival."""
    out, last = [], {}
    for m in sorted((m for m in messages if m["error"] is None and m["value"] is not None), key=lambda m: m["broker_ts"]):
        ok, fields = B.decode_value(m["value"])
        if ok and (m["value"] not in last or m["broker_ts"] > last[m["value"]] + DAY):
            last[m["value"]] = m["broker_ts"]
            out.append((m["broker_ts"], tuple(None if v == "" else v for v in fields)))
    return out


def hourly(messages: list[dict]) -> list[tuple]:
    hours: dict = {}
    for ts, fields in landed(messages):
        reason, row = B.check_record(["" if v is None else v for v in fields])
        if reason is None and row[2] is not None and row[1] is not None and row[1] <= dt.date(2024, 12, 31):
            quantity = row[7] if row[7] is not None and row[7] > 0 else 1
            orders, units, revenue = hours.get(ts.replace(minute=0, second=0, microsecond=0), (0, 0, None))
            if row[8] is not None:
                revenue = (revenue or Decimal(0)) + quantity * row[8]
            hours[ts.replace(minute=0, second=0, microsecond=0)] = orders + 1, units + quantity, revenue
    return [(h, *figures) for h, figures in hours.items()]


def read(folder: str) -> list[dict]:
    rows = pq.read_table(os.path.join(data_root(), folder, "order_messages.parquet")).to_pylist()
    return [r | {"broker_ts": r["broker_ts"].replace(tzinfo=None)} for r in rows]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_over_the_topic(spark, folder):
    data_dir, messages = os.path.join(data_root(), folder), read(folder)
    got = streams.land_without_redeliveries(spark, data_dir).collect()
    assert Counter(map(tuple, got)) == Counter(fields for _, fields in landed(messages))
    assert_same_rows(streams.streaming_hourly_sales(spark, data_dir).collect(), hourly(messages))


def test_any_order_of_batches_gives_the_same_result(spark, tmp_path):
    # Made-up messages: chains of copies around the 24-hour limit, dealt to files in random order.
    rng = random.Random(3)
    start = dt.datetime(2024, 5, 1, 10)
    body = '{{"transaction": "T{0}", "order_date": "2024-04-30", "customer_id": "{0}", "quantity": 2, "price": "1.50"}}'
    rows = []
    for i in range(12):
        gaps = rng.choices([0, 1, 11, 12, 13, 24, 25], k=8)
        rows += [{"broker_ts": start + dt.timedelta(hours=sum(gaps[:n])), "value": body.format(i), "error": None} for n in range(1, 9)]
    rows += [{"broker_ts": start, "value": "not json", "error": None}, {"broker_ts": start, "value": None, "error": "broker down"}]
    for i, row in enumerate(rows):
        row |= {"msg_id": i, "topic_partition": 0, "partition_offset": i}
    rng.shuffle(rows)
    topic = tmp_path / "topic"
    topic.mkdir()
    schema = pa.schema([("msg_id", pa.int64()), ("topic_partition", pa.int32()), ("partition_offset", pa.int64()), ("broker_ts", pa.timestamp("us", tz="UTC")), ("value", pa.string()), ("error", pa.string())])

    def add(first: int, last: int) -> None:
        for i in range(first, last):
            pq.write_table(pa.Table.from_pylist(rows[i::5], schema=schema), topic / f"part-{i}.parquet")

    late = {"late_by": "30 days"}
    root, hours = str(tmp_path / "land"), str(tmp_path / "hours")
    for first, last in ((0, 2), (2, 5)):  # stopped in between and started again
        add(first, last)
        stream = subscribe_files(spark, str(topic), max_files_per_trigger=1)
        redeliveries.land_once(stream, root, f"{root}/_checkpoint", **late).awaitTermination()
        redeliveries.keep_hourly_sales(stream, hours, f"{hours}/_checkpoint", "2024-12-31", **late).awaitTermination()
    assert Counter(map(tuple, redeliveries.read_landed_once(spark, root).collect())) == Counter(f for _, f in landed(rows))
    assert_same_rows(redeliveries.hourly_report(spark, hours).read().collect(), hourly(rows))
    assert [r.value for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["not json"]


def test_bodies_are_forgotten_after_a_day(spark, tmp_path):
    deliveries = redeliveries.Deliveries(spark, str(tmp_path / "recent"), late_by="1 hour")
    start = dt.datetime(2024, 5, 1)
    for day in range(4):
        batch = spark.createDataFrame([(f"body {day} {i}", start + dt.timedelta(days=day, minutes=i)) for i in range(50)], "value string, broker_ts timestamp")
        assert deliveries.take(batch, day).where("size(landed) = 1").count() == 50
        # Nothing older than a day and the hour that a message may be late.
        assert deliveries._recent(day).count() <= 50 + 50
    assert sorted(p.name for p in (tmp_path / "recent").iterdir() if p.name.startswith("batch")) == ["batch_id=2", "batch_id=3"]
