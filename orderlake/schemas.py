"""Schemas and fixed value lists of the order record."""

from __future__ import annotations

from pyspark.sql import types as T

# The 11 fields of an order record, in file and table order.
ORDER_FIELDS = [
    "transaction",
    "order_date",
    "customer_id",
    "customer_name",
    "country",
    "product_id",
    "product_category",
    "quantity",
    "price",
    "payment_method",
    "order_status",
]

# Every field as text: the source file, the message body and landed CSV files.
WIRE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in ORDER_FIELDS])

# The typed raw table that loads append to.  No keys; every column nullable.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction", T.StringType(), True),
        T.StructField("order_date", T.DateType(), True),
        T.StructField("customer_id", T.IntegerType(), True),
        T.StructField("customer_name", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("product_id", T.IntegerType(), True),
        T.StructField("product_category", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("price", T.DecimalType(10, 2), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("order_status", T.StringType(), True),
    ]
)

# Column order of silver (cleaned) orders; ``rn`` is always 1.
SILVER_COLUMNS = ORDER_FIELDS + ["rn"]

# Column order of the order fact.
FACT_COLUMNS = [
    "transaction",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "price",
    "total_amount",
    "payment_method",
    "order_status",
]

# Countries kept as they are by cleansing; anything else becomes 'unknown'.
ALLOWED_COUNTRIES = ["US", "UK", "Canada", "France", "Denmark", "Australia"]
UNKNOWN_COUNTRY = "unknown"

# Accepted order statuses and payment methods for the generic column checks.
ORDER_STATUSES = ["Processing", "Shipped", "Delivered", "Cancelled"]
PAYMENT_METHODS = [
    "Credit Card",
    "PayPal",
    "Bank Transfer",
    "Debit Card",
    "Gift Card",
    "Cash on Delivery",
]

# Maximum UTF-8 byte length of each text column of the raw table.
TEXT_BYTE_LIMITS = {
    "transaction": 20,
    "customer_name": 100,
    "country": 50,
    "product_category": 50,
    "payment_method": 50,
    "order_status": 20,
}

# Default run date used when a job is not given one explicitly in tests.
DEFAULT_AS_OF = "2024-12-31"
