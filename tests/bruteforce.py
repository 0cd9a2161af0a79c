"""Plain-Python restatements of the loader's rules, used as independent test oracles."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
from decimal import Decimal

FIELDS = ["transaction", "order_date", "customer_id", "customer_name", "country", "product_id",
          "product_category", "quantity", "price", "payment_method", "order_status"]
LIMITS = {"transaction": 20, "order_status": 20, "customer_name": 100}


def _is_date(s: str) -> bool:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return False
    try:
        dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
        return True
    except ValueError:
        return False


def _is_int(s: str) -> bool:
    return bool(re.fullmatch(r"-?[0-9]+", s)) and -(2**31) <= int(s) < 2**31


def _is_price(s: str) -> bool:
    return bool(re.fullmatch(r"-?[0-9]{0,8}(\.[0-9]{0,2})?", s)) and bool(re.search(r"[0-9]", s))


def fits(name: str, s: str) -> bool:
    if name == "order_date":
        return _is_date(s)
    if name in ("customer_id", "product_id", "quantity"):
        return _is_int(s)
    if name == "price":
        return _is_price(s)
    return len(s.encode("utf-8")) <= LIMITS.get(name, 50)


def typed(name: str, s: str):
    if name == "order_date":
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    if name in ("customer_id", "product_id", "quantity"):
        return int(s)
    if name == "price":
        return Decimal(s if not s.endswith(".") else s + "0").quantize(Decimal("0.01"))
    return s


def check_record(fields: list[str]):
    """(reason, typed row): reason is None for a valid record."""
    if len(fields) != len(FIELDS):
        return "field_count", None
    for name, value in zip(FIELDS, fields):
        if value != "" and not fits(name, value):
            return name, None
    return None, tuple(None if v == "" else typed(n, v) for n, v in zip(FIELDS, fields))


def parse_body(body: str) -> list[list[str]]:
    """Data records of a landed file (header dropped)."""
    return list(csv.reader(io.StringIO(body, newline="")))[1:]


def decode_value(value):
    """(ok, 11 texts) as a consumer decodes a message body."""
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        return False, [None] * len(FIELDS)
    if not isinstance(obj, dict):
        return False, [None] * len(FIELDS)
    out = []
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out.append(None)
        elif isinstance(v, str):
            out.append(v)
        else:
            out.append(json.dumps(v))
    return True, out
