"""Streaming jobs over the stored copy of the sale topic.

Each job streams ``sale_messages`` from ``tables_dir`` until it has caught
up (``availableNow``), keeping its tables and checkpoint in a new folder
under the checkpoint folder, and returns the resulting table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import StreamingQueryException

from tillroll.schemas import EVENT_COLUMNS, ORDER_COLUMNS, RECORD_KEY
from tillroll.session import run_folder
from tillroll.sources.tables import Operational
from tillroll.streaming.feed_health import HealthPaths, feed_health, watch_feed
from tillroll.streaming.ingest import BadRecordError, IngestPaths, StopRequested, ingest_stream, read_batches, recover_records, stored_topic_stream
from tillroll.streaming.live import LivePaths, current_kpis, current_tables, live_kpis

EVENT_TABLE_COLUMNS = [*RECORD_KEY, "timestamp", *EVENT_COLUMNS]
QUARANTINE_COLUMNS = [*RECORD_KEY, "timestamp", "value", "error"]
CAUGHT_UP = {"availableNow": True}


def run_ingest(
    spark: SparkSession, tables_dir: str, on_error: str, paths: IngestPaths | None = None, stop_after: int | None = None, max_files: int | None = None
) -> IngestPaths:
    """Ingest everything stored so far.

    It ends early at a bad record under ``fail``, and after ``stop_after``
    micro-batches of at most ``max_files`` files.
    """
    paths = paths or IngestPaths(run_folder(spark, "ingest"))
    stream = stored_topic_stream(spark, tables_dir, max_files_per_trigger=max_files)
    query = ingest_stream(stream, paths, on_error, trigger=CAUGHT_UP, stop_after=stop_after)
    try:
        query.awaitTermination()
    except StreamingQueryException as stop:
        expected = StopRequested.__name__ in str(stop) or (on_error == "fail" and BadRecordError.__name__ in str(stop))
        if not expected:
            raise
    return paths


def ingest_sale_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_ingest(spark, tables_dir, "quarantine")
    return read_batches(spark, paths.events, EVENT_TABLE_COLUMNS)


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = run_ingest(spark, tables_dir, "quarantine")
    return read_batches(spark, paths.quarantine, QUARANTINE_COLUMNS)


def recover_quarantined_sales(spark: SparkSession, tables_dir: str, date_formats: Sequence[str] = ("yyyy-MM-dd", "M/d/yyyy")) -> DataFrame:
    """Events recovered from quarantine by also reading dates written month first."""
    paths = run_ingest(spark, tables_dir, "quarantine")
    return recover_records(spark, paths, date_formats).select(*EVENT_TABLE_COLUMNS)


def ingest_fail_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table after ingest under the fail policy stopped at the first bad record."""
    paths = run_ingest(spark, tables_dir, "fail")
    return read_batches(spark, paths.events, EVENT_TABLE_COLUMNS)


def resume_ingest(spark: SparkSession, tables_dir: str, stops: Sequence[int] = (2, 1), max_files: int | None = 1) -> DataFrame:
    """Ingest with stops after so many micro-batches each, restarting on the same checkpoint until all is read."""
    paths = IngestPaths(run_folder(spark, "ingest"))
    for stop_after in (*stops, None):
        run_ingest(spark, tables_dir, "quarantine", paths, stop_after, max_files)
    columns = [*RECORD_KEY, "timestamp", "order_id", "order_date", "customer_id", "product_id", "sales"]
    return read_batches(spark, paths.events, columns)


def _run_live(spark: SparkSession, tables_dir: str, every: str | None) -> tuple[LivePaths, Operational]:
    paths = LivePaths(run_folder(spark, "live"))
    initial = Operational.load(spark, tables_dir)
    trigger = {"processingTime": every} if every else CAUGHT_UP
    query = live_kpis(stored_topic_stream(spark, tables_dir), initial, paths, trigger=trigger)
    if every:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()
    return paths, initial


def live_daily_kpis(spark: SparkSession, tables_dir: str, every: str | None = None) -> DataFrame:
    """Figures per date once the stream has caught up.

    With ``every`` (such as ``"5 minutes"``) the stream refreshes at that
    interval until all stored messages are in, instead of without a pause.
    """
    return current_kpis(spark, *_run_live(spark, tables_dir, every))


def named_lines(tables: Operational) -> DataFrame:
    """Every order line with details of its customer and product; null where there is none."""
    # The parent tables are spread anew: a join that read them straight from the
    # merge of their rows could not split the lines of a very frequent parent.
    customers = tables.customers.select("customer_id", "customer_name", "city", "state").hint("rebalance")
    products = tables.products.select("product_id", "product_name", "category").hint("rebalance")
    joined = tables.order_lines.join(customers, "customer_id", "left").join(products, "product_id", "left")
    return joined.select(*ORDER_COLUMNS, "customer_name", "city", "state", "product_name", "category")


def sync_operational_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its customer and product, after the stream was merged into all three tables."""
    return named_lines(current_tables(spark, *_run_live(spark, tables_dir, None)))


def hourly_feed_health(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Records, faults, lost offsets and silence per topic and hour, once the stream has caught up."""
    paths = HealthPaths(run_folder(spark, "feed-health"))
    watch_feed(stored_topic_stream(spark, tables_dir, max_files_per_trigger=max_files), paths, CAUGHT_UP).awaitTermination()
    return feed_health(spark.read.parquet(paths.table("counts")), spark.read.parquet(paths.table("runs")))
