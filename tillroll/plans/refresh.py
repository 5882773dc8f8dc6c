"""The daily job as a whole: new sale events to operational tables, extracts and warehouse.

A refresh merges the events that no earlier refresh has merged, and reloads
every order date of a line that they touch. It keeps its progress under a
folder of its own: the new events are stored first, and a refresh counts as
done once all its days are loaded. One that was stopped goes on with the events
it had stored, so each is merged once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.operators import events as ev
from tillroll.operators import fold
from tillroll.operators.quality import in_range
from tillroll.operators.reports import SUMMARY_KEY, city_sketches, kpis_of_days, overall_kpis, report_summary, star_view
from tillroll.plans.warehouse import reload_days
from tillroll.schemas import EVENT_COLUMNS, LINE_KEY, RECORD_KEY
from tillroll.session import run_folder
from tillroll.sources.messages import read_messages
from tillroll.sources.snapshots import SnapshotTable
from tillroll.sources.store import DIMENSIONS, WarehouseStore
from tillroll.sources.tables import Operational, Star

REFRESHED_COLUMNS = ["order_id", "order_date", "customer_id", "product_id", "state", "category", "sales"]


SUMMARY = "order_date date, category string, segment string, region string, state string, facts long, total_sales double"
CITIES = "order_date date, cities binary"


class IncompleteLoadError(RuntimeError):
    """A reloaded day does not have as many facts as loadable order lines."""


@dataclass(frozen=True)
class Refresh:
    """Stored tables that follow the sale topic, under ``root``; extracts go to ``extracts``."""

    spark: SparkSession
    root: str
    extracts: str
    initial: Operational
    star: Star

    @property
    def warehouse(self) -> WarehouseStore:
        return WarehouseStore(self.spark, f"{self.root}/warehouse", self.star)

    def _table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{name}", getattr(self.initial, name))

    def tables(self) -> Operational:
        """The operational tables with everything merged so far."""
        return Operational(*(self._table(n).read() for n in ("customers", "products", "order_lines")))

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None  # nothing is stored there yet

    def _new_events(self, messages: DataFrame, number: int) -> DataFrame:
        """The valid events of this refresh, stored before anything else happens."""
        name = f"events/refresh={number}"
        if (kept := self._read(name)) is not None:
            return kept
        validated = messages if "error" in messages.columns else ev.validate_events(messages)
        events = ev.valid_events(validated.select(*RECORD_KEY, "timestamp", *EVENT_COLUMNS, "error"))
        if number:
            events = events.join(self._read("events").select(*RECORD_KEY), RECORD_KEY, "left_anti").select(events.columns)
        events.write.mode("overwrite").parquet(f"{self.root}/{name}")
        return self._read(name)

    def _withdrawals(self, records: DataFrame | None, number: int) -> DataFrame | None:
        """The records that this refresh withdraws and no earlier one has, stored like its events."""
        name = f"withdrawn/refresh={number}"
        if (kept := self._read(name)) is None and records is not None:
            records, earlier = records.select(*RECORD_KEY).distinct(), self._read("withdrawn")
            if earlier is not None:
                records = records.join(earlier.select(*RECORD_KEY), RECORD_KEY, "left_anti")
            records.write.mode("overwrite").parquet(f"{self.root}/{name}")
            kept = self._read(name)
        return kept

    def _counted(self, events: DataFrame) -> DataFrame:
        """Events without the withdrawn ones."""
        withdrawn = self._read("withdrawn")
        return events if withdrawn is None else events.join(withdrawn.select(*RECORD_KEY), RECORD_KEY, "left_anti")

    def _lines_of(self, keys: DataFrame, events: DataFrame) -> DataFrame:
        """The order lines with these keys, merged anew from the initial ones and ``events``."""
        initial = self.initial.order_lines.join(keys, LINE_KEY, "left_semi")
        return fold.merge_order_lines(initial, events.join(keys, LINE_KEY, "left_semi"))

    def _days_of(self, lines: DataFrame) -> set[dt.date]:
        # At most one date per day of the calendar.
        return {r[0] for r in lines.where("order_date is not null").select("order_date").distinct().collect()}

    def run(self, messages: DataFrame, then: Callable[[list[dt.date]], None] | None = None, withdrawn: DataFrame | None = None) -> list[dt.date]:
        """Merge the new events of ``messages`` and reload the days they touch; returns these days.

        ``messages`` are raw records, or those that ``validate_events`` returned.
        ``then`` is called with the days before the refresh counts as done.
        ``withdrawn`` names records that no order line counts any more, now
        or later; the days of their lines are reloaded too.
        """
        done = self._read("finished")
        number = 0 if done is None else done.agg(F.max("number")).first()[0] + 1
        days = set()
        if withdrawn is not None and any(self._read(f"{n}/refresh={number}") is not None for n in ("events", "withdrawn")):
            # A refresh that was stopped may have merged its lines already, so it ends first.
            days, number = set(self.run(messages, then)), number + 1
        removed = self._withdrawals(withdrawn, number)
        events = self._new_events(messages, number)
        corrects = removed is not None and not removed.isEmpty()
        if corrects or not events.isEmpty():
            self._table("customers").replace(number, lambda rows: fold.merge_customers(rows, events))
            self._table("products").replace(number, lambda rows: fold.merge_products(rows, events))
            keys = events.select(*LINE_KEY)
            if corrects:
                every = self._read("events")
                wrong = every.join(removed, RECORD_KEY, "left_semi").select(*LINE_KEY).distinct()
                keys = keys.union(wrong)
                days |= self._days_of(self._lines_of(wrong, every))

            def merge(rows: DataFrame) -> DataFrame:
                lines = fold.merge_order_lines(rows, self._counted(events))
                return lines.join(wrong, LINE_KEY, "left_anti").select(lines.columns).unionByName(self._lines_of(wrong, self._counted(every))) if corrects else lines

            self._table("order_lines").replace(number, merge)
            merged = self.tables()
            days |= self._days_of(merged.order_lines.join(keys.distinct(), LINE_KEY, "left_semi"))
            reload_days(self.spark, self.warehouse, merged, days, self.extracts)
            self._check(merged, sorted(days))
            if then:
                then(sorted(days))
        self.spark.createDataFrame([(number,)], "number int").coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
        return sorted(days)

    def _check(self, merged: Operational, days: list[dt.date]) -> None:
        """Compare the facts of each day with its order lines."""
        lines = merged.order_lines.where(F.col("order_date").isin(days)).join(merged.customers, "customer_id", "left_semi").join(merged.products, "product_id", "left_semi")
        loaded = self.warehouse.dated_facts_of_days(days).select(F.col("load_date").alias("order_date"), F.lit(-1).alias("n"))
        counts = lines.select("order_date", F.lit(1).alias("n")).unionByName(loaded).groupBy("order_date").agg(F.sum("n").alias("n"))
        if wrong := [str(r[0]) for r in counts.where("n != 0").collect()]:
            raise IncompleteLoadError(f"facts and order lines differ on {', '.join(sorted(wrong))}")


def _refresh(spark: SparkSession, tables_dir: str, root: str, extracts: str | None = None) -> Refresh:
    return Refresh(spark, root, extracts or f"{root}/extracts", Operational.load(spark, tables_dir), Star.load(spark, tables_dir))


def _star_of_days(warehouse: WarehouseStore, days: list[dt.date]) -> DataFrame:
    return star_view(Star(warehouse.facts_of_days(days), *(warehouse.dimension(n) for n in DIMENSIONS)))


def refresh_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None, extracts: str | None = None) -> DataFrame:
    """Bring tables and warehouse up to date with the topic; returns the reloaded facts with their names.

    With the ``root`` of an earlier call, only messages that came since then
    count; without new ones, nothing changes and no row is returned.
    """
    refresh = _refresh(spark, tables_dir, root or run_folder(spark, "refresh"), extracts)
    days = refresh.run(read_messages(spark, tables_dir))
    return _star_of_days(refresh.warehouse, days).select(*REFRESHED_COLUMNS)


@dataclass(frozen=True)
class ReportStore:
    """What is stored of each day for reports, its sums and its city sketch, under ``root``.

    Each load adds one folder per table, with the rows of all its days, and
    names these days last. From then on, they are read from that load only.
    A file per day would cost more time than the sums themselves.
    """

    spark: SparkSession
    root: str

    def _path(self, name: str) -> str:
        return f"{self.root}/report-{name}"

    def _days(self) -> DataFrame:
        return self.spark.read.schema("order_date date, load int").parquet(self._path("days"))

    def exists(self) -> bool:
        try:
            self._days()
        except AnalysisException:
            return False  # no load has ended yet
        return True

    def _current(self, name: str, schema: str) -> DataFrame:
        # At most one row per day of the calendar.
        latest = F.broadcast(self._days().groupBy("order_date").agg(F.max("load").alias("latest")))
        rows = self.spark.read.schema(f"{schema}, load int").parquet(self._path(name)).join(latest, "order_date", "left")
        return rows.where(F.col("load") == F.coalesce("latest", F.lit(0))).drop("load", "latest")

    def read(self) -> tuple[DataFrame, DataFrame]:
        """The sums and the city sketches of all days."""
        return self._current("summary", SUMMARY), self._current("cities", CITIES)

    def store(self, star_rows: DataFrame, days: list[dt.date]) -> None:
        """Replace ``days`` by what ``star_rows`` has of them; the first call stores all rows."""
        number = (self._days().agg(F.max("load")).first()[0] or 0) + 1 if self.exists() else 0
        # Stored once, so that the facts are joined to their dimensions once for both.
        rows = run_folder(self.spark, "report-rows")
        star_rows.select(*SUMMARY_KEY, "city", "sales").write.parquet(rows)
        star_rows = self.spark.read.parquet(rows)
        replaced = self.spark.createDataFrame([(d,) for d in days] if number else [], "order_date date").coalesce(1)
        for name, table in (("summary", report_summary(star_rows)), ("cities", city_sketches(star_rows)), ("days", replaced)):
            table.sortWithinPartitions("order_date").write.mode("overwrite").parquet(f"{self._path(name)}/load={number}")


def _refresh_summary(spark: SparkSession, tables_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Refresh the warehouse and what is stored of each day for reports: its sums and its city sketch.

    Both are made once from all facts. After that only reloaded days are
    replaced, so reports need not read the facts. Their total is compared with
    that of all facts.
    """
    refresh, reports = _refresh(spark, tables_dir, root), ReportStore(spark, root)
    if not reports.exists():
        reports.store(star_view(refresh.warehouse.star()), [])
    if refresh.run(read_messages(spark, tables_dir), lambda days: reports.store(_star_of_days(refresh.warehouse, days), days)):
        total = reports.read()[0].agg(F.sum("total_sales")).first()[0]
        wanted = overall_kpis(star_view(refresh.warehouse.star())).select("total_sales").first()[0]
        if abs((total or 0) - (wanted or 0)) > 0.01 + 1e-9 * abs(wanted or 0):
            raise IncompleteLoadError(f"the report summary adds up to {total}, the facts to {wanted}")
    return reports.read()


def refresh_report_summary(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the warehouse and the stored report summary; returns the summary."""
    summary, _ = _refresh_summary(spark, tables_dir, root or run_folder(spark, "refresh"))
    return summary.select(*SUMMARY_KEY, "facts", "total_sales")


def refreshed_overall_kpis(spark: SparkSession, tables_dir: str, root: str | None = None, from_date=None, to_date=None) -> DataFrame:
    """Total sales and number of cities of a range of order dates after a refresh, read from stored days only."""
    days = _refresh_summary(spark, tables_dir, root or run_folder(spark, "refresh"))
    return kpis_of_days(*(d if from_date is None and to_date is None else d.where(in_range("order_date", from_date, to_date)) for d in days))


def withdraw_resent_sales(spark: SparkSession, tables_dir: str, root: str | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """Refresh the warehouse without the extra copies of resent messages; returns the corrected order lines.

    ``withdrawn`` names other records to take back, by topic, partition and
    offset. They stay withdrawn in all later refreshes under ``root``.
    """
    refresh, messages = _refresh(spark, tables_dir, root or run_folder(spark, "refresh")), read_messages(spark, tables_dir)
    if withdrawn is None:
        # Stored, so that payloads are parsed once for the copies and the events.
        stored = run_folder(spark, "validated")
        ev.validate_events(messages, keep_value=True).withColumn("message", F.sha2("value", 256)).drop("value").write.parquet(stored)
        messages = spark.read.parquet(stored)
        withdrawn = ev.resent_copies(messages)
    refresh.run(messages, withdrawn=withdrawn)
    return refresh.tables().order_lines
