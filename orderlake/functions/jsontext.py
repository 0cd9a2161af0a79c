"""JSON message bodies as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import ORDER_FIELDS, WIRE_SCHEMA

# Strict JSON: neither single-quoted text nor NaN is JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
# The next number that is a value, with all that stands before it.
_NEXT_NUMBER = rf'(?s)\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=[ \t\n\r]*+[,\]}}])'
# The whole body is one object: JSON whitespace, a brace ... a brace, JSON whitespace.
_ONE_OBJECT = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*\z"
# A value that may be an object or array; in quoted text it does no harm.
_MAY_NEST = r":[ \t\n\r]*[\[{]"
# The same or a number; most bodies have only quoted values.
_MAY_BE_UNQUOTED = r":[ \t\n\r]*+[-0-9\[{]"


def _objects(value: Column, text: Column, objects: T.ArrayType, count: Column) -> Column:
    """The ``count`` objects that ``text``, made from ``value``, consists of; NULL if ``value`` is not one object."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), objects, _STRICT)
    # Inside a lambda the result can be used twice without parsing twice.
    whole = F.get(F.transform(F.array(parsed), lambda p: F.when(F.size(p) == count, p)), F.lit(0))
    # Only bodies with space around them need the pattern.
    return F.when((value.startswith("{") & value.endswith("}")) | value.rlike(_ONE_OBJECT), whole)


def _numbers_quoted(value: Column) -> Column:
    """``value`` with its numbers as strings: parsed so, a number keeps its digits as written."""
    return F.regexp_replace(value, _NEXT_NUMBER, '$1"$2"')


def is_json_object(value: Column) -> Column:
    """Whether the body is a JSON object, as :func:`json_object` sees it."""
    any_object = _objects(value, _numbers_quoted(value), _OBJECTS, F.lit(1))
    return F.when(is_plain_text(value), quoted_order(value).isNotNull()).otherwise(any_object.isNotNull())


def is_plain_text(value: Column) -> Column:
    """Whether a body has neither numbers nor nested values, so that :func:`quoted_order` can read it."""
    return ~F.coalesce(value.rlike(_MAY_BE_UNQUOTED), F.lit(False))


def quoted_order(value: Column) -> Column:
    """The 11 order fields, as :func:`order_fields` gives them, of a body with quoted values only; NULL if it is not an object.

    This takes a third of the time of :func:`json_object`, which reads any body.
    """
    return F.get(_objects(value, value, T.ArrayType(WIRE_SCHEMA), F.lit(1)), F.lit(0))


def json_object(value: Column) -> Column:
    """The body parsed as a JSON object, or NULL when it is not one.

    In ``main``, ``plain`` maps names to texts, with numbers as they were written; ``repeats`` tells
    whether it holds a name twice; ``nested`` is the same with the objects and arrays that ``plain`` does not keep as they were,
    or NULL if the body has none.  Text after the object makes the body invalid, as it does for a
    strict JSON parser.  :func:`order_fields` reads the result; keep it in a column of its
    own, as each use of this expression parses the body again.
    """
    # Both forms are parsed at once; no string can reach over the line break between them.
    may_nest = F.coalesce(value.rlike(_MAY_NEST), F.lit(False))
    as_written = F.when(may_nest, F.concat(F.lit("\n,"), value)).otherwise("")
    found = _objects(value, F.concat(_numbers_quoted(value), as_written), _OBJECTS, F.when(may_nest, 2).otherwise(1))

    def parts(p: Column) -> Column:
        plain = F.get(p, F.lit(0))
        repeats = F.size(F.array_distinct(F.map_keys(plain))) < F.size(plain)
        return F.struct(F.struct(plain.alias("plain"), repeats.alias("repeats")).alias("main"), F.get(p, F.lit(1)).alias("nested"))

    return F.get(F.transform(F.array(found), parts), F.lit(0))


def _value(obj: Column, repeats: Column, name: str) -> Column:
    """The value of ``name``; of a repeated name the last one counts."""
    found = F.filter(F.map_entries(obj), lambda e: e["key"] == name)
    return F.when(repeats, F.get(found, F.size(found) - 1)["value"]).otherwise(obj[name])


def order_fields(obj: Column) -> list[Column]:
    """The 11 order fields of a parsed object as text; missing fields are NULL, extra ones ignored.

    Strings are decoded (escapes resolved), numbers and booleans keep their JSON text, JSON
    ``null`` becomes NULL, and an object or array becomes its compact JSON text.
    """
    fields = []
    for name in ORDER_FIELDS:
        text = _value(obj["main"]["plain"], obj["main"]["repeats"], name)
        is_nested = obj["nested"].isNotNull() & text.rlike(r"^[\[{]")
        fields.append(F.when(is_nested, _value(obj["nested"], obj["main"]["repeats"], name)).otherwise(text).alias(name))
    return fields


def encode_order(*columns: str) -> Column:
    """One JSON object of the order fields; NULL cells become JSON null."""
    names = list(columns) or ORDER_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"})
