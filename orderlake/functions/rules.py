"""Validation rules that decide whether a text value fits the typed raw table.

Each rule takes a text Column and returns a boolean Column that is true when
the value may be loaded.  Empty values are handled by the caller (they load as
NULL); the rules apply to non-empty text exactly as it is, spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import TEXT_BYTE_LIMITS

# Shapes accepted for typed columns, up to the very end of the text; there is no year 0.
DATE_SHAPE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_SHAPE = r"^-?[0-9]+\z"
PRICE_SHAPE = r"^-?[0-9]{0,8}(\.[0-9]{0,2})?\z"
PRICE_HAS_DIGIT = r"[0-9]"

INT_COLUMNS = ("customer_id", "product_id", "quantity")


def is_calendar_date(text: Column) -> Column:
    """A real calendar date written as four, two and two digits joined by hyphens."""
    return text.rlike(DATE_SHAPE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def is_int32(text: Column) -> Column:
    """An optional minus and digits whose value fits a 32-bit integer."""
    return text.rlike(INT_SHAPE) & text.try_cast("int").isNotNull()


def is_price(text: Column) -> Column:
    """An optional minus, up to 8 digits, optionally a point and up to 2 digits."""
    return text.rlike(PRICE_SHAPE) & text.rlike(PRICE_HAS_DIGIT)


def fits_bytes(text: Column, limit: int) -> Column:
    """At most ``limit`` bytes of UTF-8."""
    return F.octet_length(text) <= F.lit(limit)


def rule_for(column: str):
    """The rule function of one order field, as a Column -> Column callable."""
    if column == "order_date":
        return is_calendar_date
    if column in INT_COLUMNS:
        return is_int32
    if column == "price":
        return is_price
    limit = TEXT_BYTE_LIMITS[column]
    return lambda text: fits_bytes(text, limit)


def typed_value(column: str, text: Column) -> Column:
    """The raw-table value of a text field that passed its rule."""
    if column == "order_date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if column in INT_COLUMNS:
        return text.try_cast("int")
    if column == "price":
        return text.try_cast("decimal(10,2)")
    return text
