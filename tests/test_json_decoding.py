"""Message bodies decode as with Python's ``json``, with numbers kept as they were written."""

from __future__ import annotations

import json
import random
from collections import Counter

from pyspark.sql import functions as F

from orderlake.functions.jsontext import is_plain_text, json_object, order_fields, quoted_order
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources import messages
from tests import bruteforce as B

NUMBERS = ["0", "-0", "1.50", "1e2", "-0.0", "1E+05", "12345678901234567890123", "0.10000000000000000001", "-7"]
BROKEN = ["01", "1.", ".5", "+1", "--1", "1 2", "NaN", "Infinity", "tru", "'x'", "1.5.2", "0x1", "-", "1e", "[1,]", "{1:2}", "{1.5:2}", '{"a" 1}', "[1 1]", '"a', '"\n"']


def value(rng: random.Random, depth: int = 0) -> str:
    kind = rng.randrange(9 if depth < 3 else 6)
    if kind < 2:
        return rng.choice(NUMBERS)
    if kind < 5:
        return json.dumps(rng.choice(["", "x", "1.50", "{not json", "[1.5, 2", 'say "1.50"', "\\", "é\n", ": {", "-0", "a:1.0,"]), ensure_ascii=rng.random() < 0.5)
    if kind == 5:
        return rng.choice(["true", "false", "null"])
    if kind == 6:
        return "[" + ", ".join(value(rng, depth + 1) for _ in range(rng.randrange(4))) + "]"
    return obj(rng, depth + 1, ["a", "b", "price"])


def obj(rng: random.Random, depth: int, names: list[str]) -> str:
    pad = rng.choice(["", " ", "\n\t"])
    return "{" + ("," + pad).join(f'{pad}"{rng.choice(names)}"{pad}:{pad}{value(rng, depth)}{pad}' for _ in range(rng.randrange(6))) + "}"


class Number(str):
    """A number by its text."""


def expected(body: str) -> dict | None:
    def refuse(text):
        raise ValueError(text)

    try:
        found = json.loads(body, parse_int=Number, parse_float=Number, parse_constant=refuse)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def same(got: str | None, want) -> bool:
    if isinstance(want, (dict, list)):
        return _plain(json.loads(got)) == _plain(want)
    return got == (json.dumps(want) if isinstance(want, bool) else want)


def _plain(x):
    """Nested values with numbers by value, as their text need not be kept there."""
    if isinstance(x, dict):
        return {k: _plain(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_plain(v) for v in x]
    return float(x) if isinstance(x, (Number, int, float)) and not isinstance(x, bool) else x


def test_random_bodies(spark):
    rng = random.Random(7)
    bodies = [obj(rng, 0, [*ORDER_FIELDS[:4], "price", "other"]) for _ in range(1500)]
    bodies += [f'{{"price": {b}}}' for b in BROKEN] + [*BROKEN, "[]", "{}", " {} ", "{} x", "{}{}", "", "null", '{"price": 1.50} ', '{"a": [{"b": 1.0}], "price": 2.50}']
    bodies.append('{"price": 1.50, "other": "' + "word " * 50_000 + '"}')
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, value string")
    parsed = df.select("i", F.explode(F.array(json_object(F.col("value")))).alias("o")).select("i", F.col("o.main.plain").isNotNull().alias("ok"), *order_fields(F.col("o")))
    for row in parsed.collect():
        want = expected(bodies[row.i])
        assert row.ok == (want is not None), bodies[row.i][:200]
        for name in ORDER_FIELDS:
            assert same(row[name], (want or {}).get(name)), (bodies[row.i][:200], name, row[name])


def test_a_body_is_parsed_once_per_message(spark, small_dir):
    from orderlake.jobs.ingest import message_arrival_lag

    plan = message_arrival_lag(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Once with numbers kept as written, once for nested values.
    assert plan.count("from_json") <= 2


def test_bodies_set_apart_are_those_that_do_not_decode(spark):
    # Bodies made up for the test.
    bodies = ['{"price": 1.50}', '{"price":-2,"x":[3, 4]}', '{"price":01}', '{"price":.5}', '{"price":1.}', "5", "[1]", '"a"', "{}", "", None, '{"a":1} {"b":2}', '{"a":"b, 5}']
    rows = spark.createDataFrame([(b, None) for b in bodies] + [("x", "broker error")], "value string, error string")
    apart = [r.value for r in messages.not_objects(rows).collect()]
    assert Counter(apart) == Counter(r.value for r in messages.decode(rows, keep=["value"]).where("not ok").collect())
    assert Counter(apart) == Counter(b for b in bodies if b is None or not B.decode_value(b)[0])


def test_quoted_bodies_are_read_without_a_map_of_their_names(spark):
    # Bodies made up for the test: repeated and unknown names, escapes, space, and some that are not JSON.
    quoted = ['{"price": "1.50", "price": "2"}', '{"x": "\\u00e9", "price": "a: \\"1"}', '\n{"price" :\ttrue, "country": null}\n', "{}"]
    broken = ["", "{", '{"price": tru}', '{"price": "a}', '{"price": "a"} {}', '{"price": "a"},{"price": "b"}', '["a"]', '{"x": \'a\'}', '{"x": NaN}']
    rows = spark.createDataFrame([(b,) for b in quoted + broken], "value string")
    got = {r.value: (r.plain, r.o) for r in rows.select("value", is_plain_text(F.col("value")).alias("plain"), quoted_order(F.col("value")).alias("o")).collect()}
    assert all(plain for plain, _ in got.values())
    assert [b for b in quoted + broken if got[b][1] is None] == broken
    for body in quoted:
        assert all(same(got[body][1][name], expected(body).get(name)) for name in ORDER_FIELDS)
