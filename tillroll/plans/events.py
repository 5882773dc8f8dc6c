"""Batch jobs over the stored copy of the sale topic (``sale_messages``).

The same operators run inside the streaming ingest; here they run over the
whole stored history at once, e.g. to rebuild the operational tables, to
backfill, or to audit the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_date
from tillroll.operators import events as ev
from tillroll.operators import fold, history
from tillroll.operators.keys import assign_keys
from tillroll.schemas import CUSTOMER_COLUMNS, LINE_KEY, ORDER_COLUMNS
from tillroll.session import run_folder
from tillroll.sources.messages import read_messages
from tillroll.sources.snapshots import SnapshotTable
from tillroll.sources.tables import read_table, table_path


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, tables_dir)


def _events(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return ev.valid_events(ev.validate_events(_messages(spark, tables_dir)), columns)


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.valid_rows(ev.validate_events(_messages(spark, tables_dir)))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.decode_events(_messages(spark, tables_dir))


def validate_events(spark: SparkSession, tables_dir: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    return ev.validate_events(_messages(spark, tables_dir), date_format)


def event_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.event_error_summary(ev.validate_events(_messages(spark, tables_dir)))


def fold_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold.fold_customers(_rows(spark, tables_dir))


def fold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold.fold_products(_rows(spark, tables_dir))


def fold_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold.fold_order_lines(_events(spark, tables_dir, ORDER_COLUMNS))


def _merged(spark: SparkSession, tables_dir: str, name: str, merge, events: DataFrame) -> DataFrame:
    """The table after merging ``events``: a new snapshot, read back from storage."""
    table = SnapshotTable(spark, run_folder(spark, name), read_table(spark, tables_dir, name))
    table.replace(0, lambda rows: merge(rows, events))
    return table.read()


def merge_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merged(spark, tables_dir, "customers", fold.merge_customers, _rows(spark, tables_dir))


def merge_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merged(spark, tables_dir, "products", fold.merge_products, _rows(spark, tables_dir))


def merge_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _merged(spark, tables_dir, "order_lines", fold.merge_order_lines, _events(spark, tables_dir, ORDER_COLUMNS))


def customer_first_seen_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir, CUSTOMER_COLUMNS)
    kept = fold.merge_customers(read_table(spark, tables_dir, "customers"), _rows(spark, tables_dir))
    return fold.customer_conflicts(kept, events)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.customer_history(read_table(spark, tables_dir, "customers"), _rows(spark, tables_dir))


def load_customer_versions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every order line with the customer details it was sold under.

    Under ``root`` this stores the valid events, the versions as a dimension
    with keys of its own, and the facts with the keys of their versions.
    """
    root = root or run_folder(spark, "customer-versions")
    _events(spark, tables_dir, list(dict.fromkeys([*ORDER_COLUMNS, *CUSTOMER_COLUMNS]))).write.parquet(table_path(root, "events"))
    events, stored_lines = read_table(spark, root, "events"), read_table(spark, tables_dir, "order_lines")
    versions = history.customer_versions(read_table(spark, tables_dir, "customers"), events)
    assign_keys(versions, "version_key", [F.asc("customer_id"), F.asc("version")]).write.parquet(table_path(root, "customer_versions"))
    versions = read_table(spark, root, "customer_versions")
    sold_to = history.versions_sold_to(stored_lines, events, versions).join(versions.select("customer_id", "version", "version_key"), ["customer_id", "version"])
    lines = fold.merge_order_lines(stored_lines, events).join(sold_to.drop("version"), LINE_KEY, "left")
    lines.write.parquet(table_path(root, "versioned_facts"))
    details = versions.select("version_key", "version", "segment", "city", "state", "region")
    facts = read_table(spark, root, "versioned_facts").join(details, "version_key", "left")
    return facts.select(*LINE_KEY, "order_date", "version", "segment", "city", "state", "region", "sales")


def resent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.resent_sales(ev.validate_events(_messages(spark, tables_dir), keep_value=True))


def late_arrival_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order dates that received events after the day ended (UTC arrival date)."""
    events = _events(spark, tables_dir, ["order_date"]).where(F.col("order_date").isNotNull())
    arrival = utc_date(F.col("timestamp"))
    late = events.where(arrival > F.col("order_date")).select(
        "order_date", "timestamp", F.datediff(arrival, F.col("order_date")).alias("days_late")
    )
    return late.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.max("timestamp").alias("latest_arrival"),
        F.max("days_late").cast("int").alias("max_days_late"),
    )
