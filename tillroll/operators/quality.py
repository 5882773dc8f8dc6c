"""Data-quality checks a load runs before trusting its inputs and after writing.

Plain Parquet tables enforce no primary or foreign key, so these jobs find
what a database constraint would have refused.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import as_date
from tillroll.functions.money import exact, exact_sum
from tillroll.schemas import LINE_KEY


def duplicate_keys(table_name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row, or have a null part.

    ``key_parts`` holds the parts as text (dates ``yyyy-MM-dd``), nulls kept.
    """
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return counted.where((F.col("row_count") > 1) | has_null).select(
        F.lit(table_name).alias("table_name"),
        F.array(*[F.col(k).cast("string") for k in key]).alias("key_parts"),
        "row_count",
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, label: str, keep: Sequence[str]) -> DataFrame:
    """Child rows whose non-null key matches no parent row, labelled ``label``."""
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    missing = child.where(F.col(child_key).isNotNull()).join(parents, child_key, "left_anti")
    return missing.select(*keep, F.lit(label).alias("missing"))


def orphan_order_lines(order_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose customer or product is missing; a line can be listed twice."""
    keep = ["order_id", "product_id", "customer_id"]
    return union_all(
        [
            orphans(order_lines, customers, "customer_id", "customer_id", "customer", keep),
            orphans(order_lines, products, "product_id", "product_id", "product", keep),
        ]
    )


def orphan_sales_facts(facts: DataFrame, time_dim: DataFrame, customers_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Facts whose date, customer or product key matches no dimension row."""
    return union_all(
        [
            orphans(facts, time_dim, "time_key", "time_key", "time", ["sales_key"]),
            orphans(facts, customers_dim, "customer_key", "customer_key", "customer", ["sales_key"]),
            orphans(facts, products_dim, "product_key", "product_key", "product", ["sales_key"]),
        ]
    )


def in_range(column: str, from_date, to_date):
    """Whether a date is known and within both bounds; ``None`` leaves a bound open."""
    condition = F.col(column).isNotNull()
    if from_date is not None:
        condition &= F.col(column) >= as_date(from_date)
    if to_date is not None:
        condition &= F.col(column) <= as_date(to_date)
    return condition


def reconcile_load(
    order_lines: DataFrame,
    star_rows: DataFrame,
    from_date: dt.date | str | None = None,
    to_date: dt.date | str | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compare the operational lines with the loaded facts for a date range.

    Counts source lines and loaded rows in range, lines that can never load
    (null date), source lines with no loaded row, loaded rows with no source
    line, and matched lines whose amount differs by more than ``tolerance``
    (or is null on one side only). ``None`` leaves a bound open.
    """
    source = order_lines.where(in_range("order_date", from_date, to_date)).select(
        *LINE_KEY, F.col("sales").alias("_src_sales"), F.lit(True).alias("_src")
    )
    loaded = (
        star_rows.where(in_range("order_date", from_date, to_date))
        .groupBy(*LINE_KEY)
        .agg(F.count(F.lit(1)).alias("_n_loaded"), exact_sum("sales").cast("double").alias("_ld_sales"))
    )
    both = source.join(loaded, LINE_KEY, "full_outer")
    src = F.col("_src").isNotNull()
    ld = F.col("_n_loaded").isNotNull()
    differs = (F.abs(F.col("_src_sales") - F.col("_ld_sales")) > tolerance) | (
        F.col("_src_sales").isNull() != F.col("_ld_sales").isNull()
    )
    null_dates = order_lines.where(F.col("order_date").isNull()).agg(F.count(F.lit(1))).scalar()

    def count_if(condition):
        return F.count(F.when(condition, F.lit(1)))

    counts = both.agg(
        count_if(src).alias("source_lines"),
        F.coalesce(F.sum("_n_loaded"), F.lit(0)).cast("long").alias("loaded_rows"),
        count_if(src & ~ld).alias("missing_lines"),
        F.coalesce(F.sum(F.when(~src, F.col("_n_loaded"))), F.lit(0)).cast("long").alias("extra_rows"),
        count_if(src & ld & differs).alias("sales_mismatches"),
    )
    return counts.select(
        "source_lines",
        "loaded_rows",
        null_dates.alias("null_date_lines"),
        "missing_lines",
        "extra_rows",
        "sales_mismatches",
    )


def _day_digests(rows: DataFrame, name: str) -> DataFrame:
    """Per order date, a digest of all line keys and amounts in cents, whatever the order of rows."""
    row = F.xxhash64(*LINE_KEY, F.round(exact("sales"), 2), F.col("sales").isNull())
    digest = F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")))
    return rows.where("order_date is not null").groupBy("order_date").agg(digest.alias(name))


def unreconciled_days(order_lines: DataFrame, star_rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Order dates whose facts differ from their lines, with the number of differences.

    Each side is first summed up to one digest per day. Only days with
    different digests are compared line by line, so checking a sound
    warehouse joins nothing but days. Rows that share a line's key and date
    count as one line with their total.
    """
    digests = _day_digests(order_lines, "source").join(_day_digests(star_rows, "loaded"), "order_date", "full_outer")
    # One row per day of the calendar at most.
    suspects = F.broadcast(digests.where(~F.col("source").eqNullSafe(F.col("loaded"))).select("order_date"))

    def lines(rows: DataFrame, name: str) -> DataFrame:
        total = F.struct(exact_sum("sales").cast("double").alias("sales")).alias(name)
        return rows.join(suspects, "order_date", "left_semi").groupBy("order_date", *LINE_KEY).agg(total)

    both = lines(order_lines, "source").join(lines(star_rows, "loaded"), ["order_date", *LINE_KEY], "full_outer")
    source, loaded = F.col("source.sales"), F.col("loaded.sales")
    differs = (F.abs(source - loaded) > tolerance) | (source.isNull() != loaded.isNull())
    counted = both.groupBy("order_date").agg(
        F.count_if(F.col("loaded").isNull()).alias("missing_lines"),
        F.count_if(F.col("source").isNull()).alias("extra_lines"),
        F.count_if(F.col("source").isNotNull() & F.col("loaded").isNotNull() & differs).alias("sales_mismatches"),
    )
    return counted.where("missing_lines + extra_lines + sales_mismatches > 0")


LARGEST_AMOUNT = 1e14  # money has 18 digits, 4 of them after the point


def lost_amounts(order_lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows of both tables whose ``sales`` cannot enter a total, with the reason."""
    amount = F.col("sales")
    reason = (
        F.when(amount.isNull(), "null")
        .when(F.isnan(amount), "nan")
        .when(F.abs(amount) == float("inf"), "infinite")
        .when(F.abs(amount) >= LARGEST_AMOUNT, "too_large")
    )

    def lost(rows: DataFrame, table: str, *key: str) -> DataFrame:
        parts = F.array(*[F.col(k).cast("string") for k in key])
        return rows.select(F.lit(table).alias("table_name"), parts.alias("key_parts"), reason.alias("reason")).where("reason is not null")

    return lost(order_lines, "order_lines", "order_id", "product_id", "customer_id").unionByName(lost(facts, "sales_facts", "sales_key"))
