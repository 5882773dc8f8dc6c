"""Schemas of the sale events, the operational tables and the star schema.

Every table the library writes or reads back from CSV has an explicit
``StructType`` here, so no job ever infers types from data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Money inside the pipeline: exact, so sums do not depend on partitioning.
MONEY = DecimalType(18, 4)

# The 17 keys of a sale event, in payload order, with the column each one
# fills and the longest text the operational schema accepts for it
# (None: not a text column).
EVENT_FIELDS: list[tuple[str, str, int | None]] = [
    ("Order ID", "order_id", 20),
    ("Order Date", "order_date", None),
    ("Ship Date", "ship_date", None),
    ("Ship Mode", "ship_mode", 20),
    ("Customer ID", "customer_id", 20),
    ("Customer Name", "customer_name", 100),
    ("Segment", "segment", 50),
    ("Country", "country", 50),
    ("City", "city", 50),
    ("State", "state", 50),
    ("Postal Code", "postal_code", 10),
    ("Region", "region", 20),
    ("Product ID", "product_id", 20),
    ("Product Name", "product_name", 200),
    ("Category", "category", 50),
    ("Sub-Category", "sub_category", 50),
    ("Sales", "sales", None),
]
EVENT_KEYS = [key for key, _, _ in EVENT_FIELDS]
EVENT_COLUMNS = [column for _, column, _ in EVENT_FIELDS]
TEXT_LIMITS = {column: limit for _, column, limit in EVENT_FIELDS if limit is not None}

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
]
CUSTOMER_ATTRIBUTES = CUSTOMER_COLUMNS[1:]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category"]
PRODUCT_ATTRIBUTES = PRODUCT_COLUMNS[1:]
ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "product_id",
    "sales",
]
# The grain of an order line: one row per order, product and customer.
LINE_KEY = ["order_id", "product_id", "customer_id"]
# Arrival order of records on the topic.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
RECORD_KEY = ["topic", "partition", "offset"]


def _strings(names: list[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

CUSTOMERS = StructType(_strings(CUSTOMER_COLUMNS))
PRODUCTS = StructType(_strings(PRODUCT_COLUMNS))
ORDER_LINES = StructType(
    [
        StructField("order_id", StringType()),
        StructField("order_date", DateType()),
        StructField("ship_date", DateType()),
        StructField("ship_mode", StringType()),
        StructField("customer_id", StringType()),
        StructField("product_id", StringType()),
        StructField("sales", DoubleType()),
    ]
)

TIME_DIM = StructType(
    [
        StructField("time_key", LongType()),
        StructField("order_date", DateType()),
        StructField("year", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
    ]
)
CUSTOMERS_DIM = StructType([StructField("customer_key", LongType())] + _strings(CUSTOMER_COLUMNS))
PRODUCTS_DIM = StructType([StructField("product_key", LongType())] + _strings(PRODUCT_COLUMNS))
SALES_FACTS = StructType(
    [
        StructField("sales_key", LongType()),
        StructField("order_id", StringType()),
        StructField("time_key", LongType()),
        StructField("customer_key", LongType()),
        StructField("product_key", LongType()),
        StructField("sales", DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "sale_messages": MESSAGES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "order_lines": ORDER_LINES,
    "time_dim": TIME_DIM,
    "customers_dim": CUSTOMERS_DIM,
    "products_dim": PRODUCTS_DIM,
    "sales_facts": SALES_FACTS,
}
