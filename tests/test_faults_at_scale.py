"""Inputs larger or odder than the small tables: many rows, long text, folders of part files, stops half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.functions import csvtext, jsontext, rules
from orderlake.operators import sequence
from orderlake.sources import source_file, tables
from orderlake.streaming.topic import subscribe_files


def wire_rows(spark, n: int):
    """Made-up source rows whose line numbers have gaps."""
    fields = [F.lit("x").alias(c) for c in source_file.ORDER_FIELDS]
    return spark.range(n).select((F.col("id") * 3 + F.col("id") % 3).alias("line_no"), *fields).repartition(7)


def test_positions_hold_for_many_rows(spark, monkeypatch):
    monkeypatch.setattr(sequence, "RANGE", 1000)
    got = sequence.with_position(wire_rows(spark, 30_000), "line_no").select("line_no", "position").collect()
    assert sorted(r.position for r in got) == list(range(1, 30_001))
    assert all(r.line_no == (r.position - 1) * 3 + (r.position - 1) % 3 for r in got)


@pytest.mark.parametrize("slices", [1, 400])
def test_every_row_is_sent_once_also_after_a_stop(spark, tmp_path, slices):
    source, cursor = wire_rows(spark, 2000), source_file.Cursor(spark, str(tmp_path / "cursor"))
    topic = str(tmp_path / "topic")
    source_file.publish(source, topic, cursor, max_slices=slices // 4 or 1)
    moved, cursor.set = cursor.set, lambda *_: None  # the run stops before its cursor moves
    source_file.publish(source, topic, cursor, max_slices=slices)
    cursor.set = moved
    source_file.publish(source, topic, cursor)
    sent = spark.read.parquet(topic)
    assert sent.count() == sent.select("line_no").distinct().count() == 2000
    assert sent.where(F.col("slice_no") != F.floor(F.floor(F.col("line_no") / 3) / 8)).count() == 0


def test_long_csv_text_and_an_open_quote(spark):
    long = "y" * 1_000_000
    bodies = ["h\n" + long + ",b\nc,d\n", 'h\na,"' + long + "\nc,d\n"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    records = df.select("i", F.posexplode(csvtext.split_records(F.col("body"))).alias("at", "r")).where("at > 0")
    got = records.select("i", F.length("r").alias("n"), csvtext.is_well_formed(F.col("r")).alias("ok"), F.size(csvtext.split_fields(F.col("r"))).alias("f")).collect()
    assert sorted((r.i, r.n, r.ok) for r in got) == [(0, 3, True), (0, len(long) + 2, True), (1, len(long) + 7, False)]
    assert {r.f for r in got if r.ok} == {2}


def test_typed_text_ends_where_it_ends(spark):
    df = spark.createDataFrame([("12", "12.50", "2024-01-02"), ("12\n", "12.50\n", "2024-01-02\n"), ("7\r", "1\r", "0000-01-01")], "i string, p string, d string")
    got = df.select(rules.is_int32(df.i), rules.is_price(df.p), rules.is_calendar_date(df.d)).collect()
    assert [tuple(r) for r in got] == [(True,) * 3, (False,) * 3, (False,) * 3]


def test_message_bodies_are_one_strict_object(spark):
    bodies = {
        '{"a":"1"}{"a":"2"}': None, '{"a":"1"},{"a":"2"}': None, '{"a":NaN}': None, '{"a":01}': None, '{"a":1.}': None,
        ' {"a":1.50, "b":"x 2.50 \\" 1e5", "c":1e2,"d":true,"e":-3,"f":null}\n': {"a": "1.50", "b": 'x 2.50 " 1e5', "c": "1e2", "d": "true", "e": "-3", "f": None},
        '{"a":{"b":1}}': {"a": '{"b":1}'}, "{}": {}, "[1]": None,
    }
    df = spark.createDataFrame([(b,) for b in bodies], "value string")

    def fields(o):
        """The parsed object as one dict: nested values are taken from where they are kept as written."""
        if o.main.plain is None:
            return None
        return {k: o.nested[k] if o.nested and v and v[0] in "[{" else v for k, v in o.main.plain.items()}

    got = {r.value: fields(r.o) for r in df.select("value", jsontext.json_object(df.value).alias("o")).collect()}
    assert got == bodies


def test_a_topic_of_part_files_is_read_whole(spark, tmp_path):
    path = str(tmp_path / "order_messages.parquet")
    messages = spark.range(90).select(F.col("id").alias("msg_id"), F.lit("{}").alias("value")).repartition(3)
    messages.write.parquet(path)
    query = subscribe_files(spark, path).writeStream.format("memory").queryName("parts").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("parts").count() == 90


def test_a_stop_while_replacing_a_value_leaves_the_old_one(spark, tmp_path):
    path = str(tmp_path / "value")
    assert tables.read_text_file(spark, path) is None
    for text in ("one", "two"):
        tables.write_text_file(spark, path, text)
    (tmp_path / "_value-half").write_text("thr")  # written, never renamed
    assert tables.read_text_file(spark, path) == "two"
