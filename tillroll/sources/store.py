"""Storage layout of the star schema.

``<root>/time_dim``, ``<root>/customers_dim`` and ``<root>/products_dim`` are
Parquet tables that only grow: a load appends the rows it adds, so existing
rows and keys never move. ``<root>/sales_facts`` is partitioned by
``load_date`` (the date of the fact's time key), so a daily load replaces
exactly one day's facts and leaves every other file alone.
``<root>/sales_facts_keys`` is a key ledger with one row per load date (its
largest ``sales_key`` and fact count), so a load finds the largest key outside
its days without scanning the whole fact table.

A store may also lie over a star schema kept elsewhere, such as one that was
never partitioned by day (``base``). It then holds only what its loads wrote:
the dimension rows they added and the days they replaced. Everything else is
read from the base, which is neither copied nor changed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from tillroll.schemas import SALES_FACTS
from tillroll.sources.tables import Star

FACT_COLUMNS = [f.name for f in SALES_FACTS.fields]
DATED_FACTS = StructType([*SALES_FACTS.fields, StructField("load_date", DateType())])
LEDGER_SCHEMA = "load_date date, max_key long, facts long"
DIMENSIONS = ("time_dim", "customers_dim", "products_dim")


def _in_days(days: list[dt.date]) -> Column:
    """Whether ``load_date`` is one of ``days``; false for an unknown date."""
    return F.coalesce(F.col("load_date").isin(days), F.lit(False))


def _by_day(facts: DataFrame) -> DataFrame:
    # Rows of a day go to few tasks, so each day folder gets few files; AQE
    # splits a day holding a large share of all facts and merges small ones.
    return facts.hint("rebalance", "load_date")


@dataclass(frozen=True)
class WarehouseStore:
    spark: SparkSession
    root: str
    base: Star | None = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _stored(self, table: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(table))
        except AnalysisException:
            return None  # nothing written yet

    def dimension(self, name: str) -> DataFrame:
        if self.base is None:
            return self.spark.read.parquet(self.path(name))
        given, added = getattr(self.base, name), self._stored(name)
        return given if added is None else given.unionByName(added)

    def facts(self) -> DataFrame:
        if self.base is None:
            return self.spark.read.parquet(self.path("sales_facts")).select(*FACT_COLUMNS)
        replaced = self._replaced_days()
        kept = self._dated_base().where(~_in_days(replaced)).select(*FACT_COLUMNS)
        return kept.unionByName(self.facts_of_days(replaced))

    def star(self) -> Star:
        return Star(self.facts(), *(self.dimension(n) for n in DIMENSIONS))

    def _dated_base(self) -> DataFrame:
        # The date dimension has one row per loaded day: bounded by the calendar.
        dates = self.base.time_dim.select("time_key", F.col("order_date").alias("load_date"))
        return self.base.facts.join(F.broadcast(dates), "time_key", "left")

    def _replaced_days(self) -> list[dt.date]:
        ledger = self.key_ledger()
        return [] if ledger is None else [r[0] for r in ledger.select("load_date").collect() if r[0] is not None]

    def dated_facts_of_days(self, days: list[dt.date]) -> DataFrame:
        """Facts of the given load dates with their ``load_date``; of stored days only the folders are read."""
        found = self.spark.createDataFrame([], DATED_FACTS)
        stored = set(days) if self.base is None else set(days) & set(self._replaced_days())
        if stored:
            root = self.path("sales_facts")
            pattern = f"{root}/load_date={{{','.join(sorted(d.isoformat() for d in stored))}}}"
            try:
                found = self.spark.read.option("basePath", root).schema(DATED_FACTS).parquet(pattern)
            except AnalysisException:
                pass  # no day of the set has a folder
        elsewhere = sorted(set(days) - stored)
        if not elsewhere:
            return found
        return found.unionByName(self._dated_base().where(_in_days(elsewhere)).select(*DATED_FACTS.names))

    def facts_of_days(self, days: list[dt.date]) -> DataFrame:
        """Facts of the given load dates."""
        return self.dated_facts_of_days(days).select(*FACT_COLUMNS)

    def append_dimension(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path(name))

    def write_dimension(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path(name))

    def write_facts(self, facts: DataFrame, time_dim: DataFrame) -> None:
        """Write a whole fact table, partitioned by the date of each time key."""
        dated = facts.join(
            F.broadcast(time_dim.select("time_key", F.col("order_date").alias("load_date"))), "time_key", "left"
        )
        _by_day(dated.select(*FACT_COLUMNS, "load_date")).write.mode("overwrite").partitionBy("load_date").parquet(
            self.path("sales_facts")
        )
        self._write_ledger(_ledger_rows(self.spark.read.parquet(self.path("sales_facts"))))

    def key_ledger(self) -> DataFrame | None:
        """Largest ``sales_key`` and fact count per stored load date; None before the first load."""
        return self._stored("sales_facts_keys")

    def largest_key_outside(self, days: list[dt.date]) -> int:
        """The largest ``sales_key`` outside ``days``, 0 if none: from the ledger and two columns of the base."""
        ledger = self.key_ledger()
        largest = [0]
        if ledger is not None:
            largest.append(ledger.where(~_in_days(days)).agg(F.max("max_key")).first()[0])
        if self.base is not None:
            elsewhere = sorted({*days, *self._replaced_days()})
            largest.append(self._dated_base().where(~_in_days(elsewhere)).agg(F.max("sales_key")).first()[0])
        return max(k or 0 for k in largest)

    def _write_ledger(self, rows: list) -> None:
        # One row per load date: bounded by the calendar, so it passes the driver.
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            self.path("sales_facts_keys")
        )

    def replace_days(self, staged: DataFrame, days: list[dt.date]) -> None:
        """Replace the facts of ``days`` with ``staged`` (which has a ``load_date``).

        Days present in ``staged`` are overwritten partition by partition in
        one job; a day that had stored facts and has none left is emptied.
        """
        new_rows = {r[0]: r for r in _ledger_rows(staged)}
        stored = self.key_ledger()
        old_rows = {r[0]: tuple(r) for r in stored.collect()} if stored is not None else {}
        # Before the facts change, the row without a date reserves the new keys:
        # if the job stops before the ledger is final, a later load may leave a
        # gap in the keys but never uses one twice.
        _, top, count = old_rows.get(None, (None, 0, 0))
        reserved = (None, max([top, *(r[1] for r in new_rows.values())]), count)
        self._write_ledger(list((old_rows | {None: reserved}).values()))
        _by_day(staged.select(*FACT_COLUMNS, "load_date")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("load_date").parquet(self.path("sales_facts"))
        for day in sorted(set(days) - set(new_rows)):
            if old_rows.get(day, (day, 0, 0))[2]:
                nothing = self.spark.createDataFrame([], SALES_FACTS)
                nothing.write.mode("overwrite").parquet(f"{self.path('sales_facts')}/load_date={day.isoformat()}")
        kept = {day: row for day, row in old_rows.items() if day not in set(days)}
        # Over a base, days left without facts are listed too: that hides the base's.
        none_left = {day: (day, 0, 0) for day in days} if self.base is not None else {}
        self._write_ledger(list((kept | none_left | new_rows).values()))


def _ledger_rows(dated_facts: DataFrame) -> list:
    counts = dated_facts.groupBy("load_date").agg(F.max("sales_key").alias("max_key"), F.count(F.lit(1)).alias("facts"))
    return [tuple(r) for r in counts.collect()]


def import_star(spark: SparkSession, star: Star, root: str) -> WarehouseStore:
    """Copy a star schema into the store layout under ``root``."""
    store = WarehouseStore(spark, root)
    for name, df in zip(DIMENSIONS, (star.time_dim, star.customers_dim, star.products_dim)):
        store.write_dimension(name, df)
    store.write_facts(star.facts, store.dimension("time_dim"))
    return store
