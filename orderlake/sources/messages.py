"""The order topic: decoding messages and topic diagnostics.

Messages are rows with at least ``value`` (the JSON body, text or bytes) and
``error`` (the broker's error text, NULL for ordinary messages); a Kafka
source gives them after ``value`` is cast to text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.jsontext import is_json_object, is_plain_text, json_object, order_fields, quoted_order
from orderlake.functions.rules import is_calendar_date
from orderlake.schemas import ORDER_FIELDS


def decode(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Ordinary messages (error NULL) with ``ok`` and the 11 fields as text.

    ``ok`` is true when the body is a JSON object; for other bodies all 11
    fields are NULL.  Columns named in ``keep`` are carried along first.
    """
    keep = keep if keep is not None else ["msg_id"]
    value = F.col("value").cast("string")
    def record(ok: Column, fields: list[Column]) -> Column:
        return F.struct(ok.alias("ok"), *[f.alias(name) for f, name in zip(fields, ORDER_FIELDS)])

    # Most bodies have only quoted values and need no map of all their names.  Transforming and then exploding a
    # single element keeps Spark from working out the body, or a field, anew at every use.
    quoted = F.transform(F.array(quoted_order(value)), lambda o: record(o.isNotNull(), [o[name] for name in ORDER_FIELDS]))
    others = F.transform(F.array(json_object(value)), lambda o: record(o["main"]["plain"].isNotNull(), order_fields(o)))
    records = F.when(is_plain_text(value), quoted).otherwise(others)
    return messages.where(F.col("error").isNull()).select(*keep, F.inline(records))


def not_objects(messages: DataFrame) -> DataFrame:
    """``value`` of the ordinary messages whose body is not a JSON object: those that :func:`decode` finds not ``ok``."""
    return messages.where(F.col("error").isNull()).select("value").where(~is_json_object(F.col("value").cast("string")))


def landing_records(decoded: DataFrame) -> DataFrame:
    """The record a decoded message lands as: empty text becomes NULL (an empty CSV field)."""
    return decoded.where("ok").select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ORDER_FIELDS])


def redelivered(messages: DataFrame) -> DataFrame:
    """Message bodies that occur more than once, with their first and last message ids."""
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("msg_id").alias("first_msg_id"),
            F.max("msg_id").alias("last_msg_id"),
        )
        .where(F.col("copies") > 1)
    )


def arrival_lag(messages: DataFrame) -> DataFrame:
    """Message counts by days between the order date and the broker's UTC receipt date."""
    decoded = decode(messages, keep=["broker_ts"]).where("ok")
    dated = decoded.where(is_calendar_date(F.col("order_date")))
    lag = F.datediff(F.to_date("broker_ts"), F.to_date("order_date", "yyyy-MM-dd")).cast("int")
    return dated.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("messages"))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Field names and JSON types that messages carry, how often and since when.

    An order field that a message lacks counts with the type ``missing``.  Of a
    name repeated within one object the last value counts.  Counts are combined
    before the shuffle, which carries one row per name and type.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    bodies = messages.where(F.col("error").isNull() & is_json_object(F.col("value").cast("string")))
    values = bodies.select("broker_ts", F.try_parse_json("value").cast("map<string,variant>").alias("_fields"))
    carried = F.transform(
        F.map_entries("_fields"), lambda e: F.struct(e["key"].alias("field_name"), _json_type(e["value"]).alias("json_type"))
    )
    lacking = F.transform(
        F.array_except(F.array(*map(F.lit, ORDER_FIELDS)), F.map_keys("_fields")),
        lambda name: F.struct(name.alias("field_name"), F.lit("missing").alias("json_type")),
    )
    found = values.select("broker_ts", F.explode(F.concat(carried, lacking)).alias("f")).select("broker_ts", "f.*")
    return (
        found.groupBy("field_name", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen"))
        .withColumn("expected", F.col("field_name").isin(ORDER_FIELDS) & (F.col("json_type") == "string"))
    )


def _json_type(value: Column) -> Column:
    """The JSON name of a variant value's type; every kind of number is one type."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    same = name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY")
    return F.when(name == "VOID", "null").when(same, F.lower(name)).otherwise("number")
