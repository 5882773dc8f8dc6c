"""Forgetting customers who have not ordered for years.

Personal details are stored in several places: the customers table, the
customer dimension, the event table and the quarantine of ingest, and the
customers file of every daily extract. The job writes a replacement for each
under a new folder and leaves the old ones alone: once the replacements are in
their place, whoever runs the job removes what they replaced.

Tables and events that the daily refresh keeps in its own folder are not covered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_date
from tillroll.operators.expiry import PERSONAL_COLUMNS, clear_customers, clear_messages, expired_customers
from tillroll.operators.fold import merge_order_lines
from tillroll.schemas import CUSTOMERS
from tillroll.session import run_folder
from tillroll.sources.extract import export_days, extract_path, scan_csv
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming.ingest import IngestPaths


def _cutoff(events: DataFrame, quarantine: DataFrame, years: int) -> dt.date | None:
    """The date so many years before the last message arrived; None without messages."""
    arrived = events.select("timestamp").unionByName(quarantine.select("timestamp"))
    return arrived.agg(F.add_months(utc_date(F.max("timestamp")), -12 * years)).first()[0]


def _clear_extracts(spark: SparkSession, extracts: str, target: str, expired: DataFrame) -> None:
    """Write the customers file anew for each day whose file still has details of an expired customer."""
    day = F.to_date(F.regexp_extract("_metadata.file_path", r"/(\d{4}-\d{2}-\d{2})/customers/[^/]*$", 1))
    rows = scan_csv(spark, extract_path(extracts, "*", "customers"), CUSTOMERS).select("*", day.alias("_day"))
    known = F.coalesce(*PERSONAL_COLUMNS).isNotNull()
    # At most one date per day of the calendar.
    days = [r[0] for r in rows.where(known).join(expired, "customer_id", "left_semi").select("_day").distinct().collect()]
    if days:
        export_days(clear_customers(rows.where(F.col("_day").isin(days)), expired), "_day", days, target, "customers")


def write_batches(rows: DataFrame, path: str) -> None:
    """Write records to a folder per batch; a large batch is cut by offset, so that no task gets all of it."""
    rows.repartitionByRange("batch_id", "partition", "offset").write.partitionBy("batch_id").parquet(path)


def expire_customers(spark: SparkSession, tables_dir: str, ingest: IngestPaths, extracts: str, target: str | None = None, years: int = 3) -> DataFrame:
    """Clear name and postal code of customers without an order in the last ``years``; returns the new customer dimension.

    The years count back from the last message that ``ingest`` has stored. A
    customer expires when all dated order lines, new events included, are older.
    ``target`` receives the tables ``customers`` and ``customers_dim``, the
    folders ``events`` and ``quarantine``, and under ``extracts`` the customers
    files of the days that changed.
    """
    target = target or run_folder(spark, "expiry")
    paths = IngestPaths(target)
    events, quarantine = spark.read.parquet(ingest.events), spark.read.parquet(ingest.quarantine)
    lines = merge_order_lines(read_table(spark, tables_dir, "order_lines"), events)
    expired_customers(lines, _cutoff(events, quarantine, years)).write.parquet(table_path(target, "expired_customers"))
    expired = read_table(spark, target, "expired_customers")

    for name in ("customers", "customers_dim"):
        clear_customers(read_table(spark, tables_dir, name), expired).write.parquet(table_path(target, name))
    for cleared, path in ((clear_customers(events, expired), paths.events), (clear_messages(quarantine, expired), paths.quarantine)):
        write_batches(cleared, path)
    _clear_extracts(spark, extracts, f"{target}/extracts", expired)
    return read_table(spark, target, "customers_dim")
