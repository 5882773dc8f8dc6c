"""Folding sale events into the operational tables.

Three rules, the same in batch and in streaming:

* customers and products are insert-if-absent: the first event of an id (in
  arrival order) wins as a whole row, nulls included, and later events never
  change or fill in anything;
* an order line ``(order_id, product_id, customer_id)`` keeps the dates and
  ship mode of its first event and adds up the sales of all its events; one
  null amount makes the line's sales null for good.

Each fold is one keyed aggregation whose partial step runs before the
shuffle, so a customer holding a large share of all events costs one
partial row per input partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import checked_cast, null_if_any_null_sum
from tillroll.schemas import (
    ARRIVAL_ORDER,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    LINE_KEY,
    MONEY,
    ORDER_COLUMNS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_COLUMNS,
    RECORD_KEY,
)


def project_customers(events: DataFrame) -> DataFrame:
    """The customer fields of each event, with its record key and arrival time."""
    return events.select(*RECORD_KEY, "timestamp", *CUSTOMER_COLUMNS)


def project_products(events: DataFrame) -> DataFrame:
    """The product fields of each event, with its record key and arrival time."""
    return events.select(*RECORD_KEY, "timestamp", *PRODUCT_COLUMNS)


def project_order_lines(events: DataFrame) -> DataFrame:
    """The order-line fields of each event, with its record key and arrival time."""
    return events.select(*RECORD_KEY, "timestamp", *ORDER_COLUMNS)


def _arrival() -> Column:
    return F.struct(*ARRIVAL_ORDER)


def _first_seen(events: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    first = F.min_by(F.struct(*attributes), _arrival()).alias("_first")
    return events.groupBy(key).agg(first).select(key, *[F.col(f"_first.{a}").alias(a) for a in attributes])


def fold_customers(events: DataFrame) -> DataFrame:
    """One row per customer id with the 8 customer columns of its first event."""
    return _first_seen(project_customers(events), "customer_id", CUSTOMER_ATTRIBUTES)


def fold_products(events: DataFrame) -> DataFrame:
    """One row per product id with name, category and sub-category of its first event."""
    return _first_seen(project_products(events), "product_id", PRODUCT_ATTRIBUTES)


def _line_aggregates() -> list[Column]:
    return [
        F.min_by(F.struct("order_date", "ship_date", "ship_mode"), _arrival()).alias("_first"),
        null_if_any_null_sum("sales").alias("_sales"),
    ]


def _folded_lines(events: DataFrame) -> DataFrame:
    return project_order_lines(events).groupBy(*LINE_KEY).agg(*_line_aggregates())


def fold_order_lines(events: DataFrame) -> DataFrame:
    """One row per order line: first dates and ship mode, sales added up (null-propagating).

    A total too large for the money type stops the job instead of becoming null.
    """
    return _folded_lines(events).select(
        "order_id",
        "_first.order_date",
        "_first.ship_date",
        "_first.ship_mode",
        "customer_id",
        "product_id",
        checked_cast(F.col("_sales"), MONEY).alias("sales"),
    )


def merge_customers(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Existing customers unchanged, plus new customers with their first event's details."""
    new = fold_customers(events).join(customers.select("customer_id"), "customer_id", "left_anti")
    return customers.select(*CUSTOMER_COLUMNS).unionByName(new.select(*CUSTOMER_COLUMNS))


def merge_products(products: DataFrame, events: DataFrame) -> DataFrame:
    """Existing products unchanged, plus new products with their first event's details."""
    new = fold_products(events).join(products.select("product_id"), "product_id", "left_anti")
    return products.select(*PRODUCT_COLUMNS).unionByName(new.select(*PRODUCT_COLUMNS))


def merge_order_lines(order_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Additive upsert of events into existing lines.

    An existing line keeps its dates and ship mode; a new line takes its first
    event's. Sales are the existing amount (0 for a new line) plus every
    event's amount, null as soon as any of them is null.
    """
    folded = _folded_lines(events).select(
        *LINE_KEY,
        F.col("_first").alias("_new_first"),
        F.col("_sales").cast("double").alias("_new_sales"),
        F.lit(True).alias("_new"),
    )
    old = order_lines.select(*ORDER_COLUMNS, F.lit(True).alias("_old"))
    merged = old.join(folded, LINE_KEY, "full_outer")
    is_old = F.col("_old").isNotNull()
    is_new = F.col("_new").isNotNull()

    def keep(column: str) -> Column:
        return F.when(is_old, F.col(column)).otherwise(F.col(f"_new_first.{column}")).alias(column)

    sales = (
        F.when(is_old & is_new, F.col("sales") + F.col("_new_sales"))
        .when(is_old, F.col("sales"))
        .otherwise(F.col("_new_sales"))
    )
    return merged.select(
        "order_id",
        keep("order_date"),
        keep("ship_date"),
        keep("ship_mode"),
        "customer_id",
        "product_id",
        sales.alias("sales"),
    )


def customer_conflicts(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Events whose customer details differ from the kept customer row.

    ``changed`` names the differing attributes in column order; nulls equal
    nulls. Shows what insert-if-absent silently ignored.
    """
    kept = customers.select(*[F.col(c).alias(f"_kept_{c}") if c != "customer_id" else F.col(c) for c in CUSTOMER_COLUMNS])
    joined = events.select("topic", "partition", "offset", *CUSTOMER_COLUMNS).join(kept, "customer_id", "inner")
    flags = F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"_kept_{a}")), F.lit(a)) for a in CUSTOMER_ATTRIBUTES])
    changed = F.filter(flags, lambda name: name.isNotNull())
    return joined.select("topic", "partition", "offset", "customer_id", changed.alias("changed")).where(
        F.size("changed") > 0
    )
