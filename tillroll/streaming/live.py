"""Keeping the operational tables and the daily KPIs fresh as events stream in.

The state of a table is a base and the changes of later micro-batches. A
micro-batch writes only rows of the keys it touches: the first customer,
product and order details it saw, the sales it adds, and what all that adds to
or takes from the figures of each order date. Rows of one key merge into one
whenever the table is read, in any order, and after a number of batches all
changes are merged into a new base. Rows keep when the event behind them
arrived, so the first event wins even if a later micro-batch delivers it; rows
of the initial tables are the earliest.

A batch that runs again after a failure writes the same changes in the same
place. Readers take the last batch that is complete in all tables. A date
without new events keeps its figures (the dashboard reads a missing date as 0).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tillroll.functions.money import EXACT, cents_or_zero, exact_sum, null_if_any_null_sum
from tillroll.operators.events import bad_values, quarantined_records, valid_events, validate_events
from tillroll.schemas import ARRIVAL_ORDER, CUSTOMER_COLUMNS, LINE_KEY, ORDER_COLUMNS, PRODUCT_COLUMNS, RECORD_KEY
from tillroll.sources.messages import spread
from tillroll.sources.tables import Operational
from tillroll.streaming.ingest import unseen_records

KEYS = {"customers": CUSTOMER_COLUMNS[:1], "products": PRODUCT_COLUMNS[:1], "order_lines": LINE_KEY, "daily_figures": ["order_date"]}
COLUMNS = {"customers": CUSTOMER_COLUMNS, "products": PRODUCT_COLUMNS, "order_lines": ORDER_COLUMNS}
BUCKETS = 64  # folders of a base, by a hash of the key
_INITIAL = -1
_ARRIVED = "struct<timestamp:timestamp,partition:int,offset:bigint>"


@dataclass(frozen=True)
class LivePaths:
    root: str

    def base(self, table: str, version: int) -> str:
        return f"{self.root}/state/{table}/v={version}"

    def changes(self, table: str, batch_id: int | None = None) -> str:
        return f"{self.root}/changes/{table}" + (f"/batch_id={batch_id}" if batch_id is not None else "")

    @property
    def records(self) -> str:
        return f"{self.root}/records"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def finished(self) -> str:
        return f"{self.root}/finished"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _first_row(columns: list[str]):
    # Wrapped, so that the null of an initial row counts as the earliest arrival.
    return F.min_by(F.struct(*columns, "arrived"), F.struct("arrived")).alias("first")


def _merged(table: str, rows: DataFrame) -> DataFrame:
    """One row per key from the rows of the base and of changes."""
    grouped = rows.groupBy(*KEYS[table])
    if table == "daily_figures":
        return grouped.agg(*[F.sum(c).alias(c) for c in ("total", "lines", "touched")], F.max("updated_at").alias("updated_at"))
    attributes = [c for c in COLUMNS[table] if c not in (*KEYS[table], "sales")]
    if table != "order_lines":
        return grouped.agg(_first_row(attributes)).select(*KEYS[table], "first.*")
    merged = grouped.agg(_first_row(attributes), null_if_any_null_sum("sales").cast("double").alias("sales"), F.max("touched").alias("touched"))
    return merged.select(*LINE_KEY, "first.*", "sales", "touched")


def _figures(lines: DataFrame) -> DataFrame:
    """What order lines, taken ``sign`` times, add to each date."""
    return lines.groupBy("order_date").agg(
        F.coalesce(exact_sum(F.col("sales") * F.col("sign")), F.lit(0)).cast(EXACT).alias("total"),
        F.sum("sign").cast("long").alias("lines"),
        F.sum(F.col("touched").cast("int") * F.col("sign")).cast("long").alias("touched"),
        F.current_timestamp().alias("updated_at"),
    )


@dataclass
class LiveState:
    """The stored tables, and the folders that this run of the stream has written."""

    spark: SparkSession
    paths: LivePaths
    initial: Operational | None = None
    written: dict[str, int] = field(default_factory=dict)

    def finished(self, before: int | None = None) -> tuple[int, int]:
        """The last complete batch (of those before a batch) and the base to start from."""
        try:
            done = self.spark.read.parquet(self.paths.finished)
        except AnalysisException:
            return _INITIAL, _INITIAL  # no batch has finished yet
        last = (done if before is None else done.where(F.col("version") < before)).agg(F.max(F.struct("version", "base"))).first()[0]
        return (last[0], last[1]) if last else (_INITIAL, _INITIAL)

    def _first(self, table: str) -> DataFrame:
        if table == "daily_figures":
            return _figures(self.initial.order_lines.withColumns({"sign": F.lit(1), "touched": F.lit(False)}))
        rows = getattr(self.initial, table).select(*COLUMNS[table], F.lit(None).cast(_ARRIVED).alias("arrived"))
        return rows.withColumn("touched", F.lit(False)) if table == "order_lines" else rows

    def rows(self, table: str, upto: int, base: int, keys: DataFrame | None = None) -> DataFrame:
        """Rows of the base and of changes up to a batch, not merged; with ``keys``, only theirs."""
        if base == _INITIAL:
            found = self._first(table)
        else:
            found = self.spark.read.parquet(self.paths.base(table, base))
            if keys is not None:
                # At most BUCKETS numbers; other folders of the base are not read.
                touched = [r[0] for r in keys.select(_bucket(table)).distinct().collect()]
                found = found.where(F.col("bucket").isin(touched))
            found = found.drop("bucket")
        if upto > base:
            changes = self.spark.read.parquet(self.paths.changes(table))
            found = found.unionByName(changes.where(F.col("batch_id").between(base + 1, upto)).drop("batch_id"))
        return found if keys is None else found.join(keys, KEYS[table], "left_semi")

    def read(self, table: str) -> DataFrame:
        """The table as of the last complete batch."""
        return _merged(table, self.rows(table, *self.finished()))

    def write(self, df: DataFrame, path: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
        self.written[path] = batch_id

    def compact(self, batch_id: int, base: int) -> None:
        """Merge all changes up to a batch into a new base."""
        for table in KEYS:
            merged = _merged(table, self.rows(table, batch_id, base)).withColumn("bucket", _bucket(table))
            path = self.paths.base(table, batch_id)
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
            self.written[path] = batch_id

    def remove_before(self, base: int) -> None:
        """Remove what this run of the stream wrote before a base that readers may still start from."""
        for path in [p for p, batch in self.written.items() if batch < base or batch == base and "/changes/" in p]:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            del self.written[path]


def _bucket(table: str):
    return F.pmod(F.xxhash64(*KEYS[table]), F.lit(BUCKETS)).cast("int").alias("bucket")


def merge_batch(batch: DataFrame, batch_id: int, state: LiveState, compact_after: int = 20) -> None:
    """Store the changes that one micro-batch makes to all tables; now and then, merge them into a new base."""
    spark, paths = batch.sparkSession, state.paths
    validated = bad_values(validate_events(spread(batch), keep_value=True)).persist()
    # Records merged by earlier batches are left out, so none counts twice.
    events = unseen_records(valid_events(validated.drop("value")), paths.records, batch_id)
    events = events.withColumn("arrived", F.struct(*ARRIVAL_ORDER)).persist()
    try:
        events.select(*RECORD_KEY).write.mode("overwrite").parquet(f"{paths.records}/batch_id={batch_id}")
        bad = unseen_records(quarantined_records(validated), paths.quarantine, batch_id)
        bad.write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
        last, base = state.finished(batch_id)
        for table in ("customers", "products", "order_lines"):
            rows = events.select(*COLUMNS[table], "arrived")
            rows = rows.withColumn("touched", F.lit(True)) if table == "order_lines" else rows
            state.write(_merged(table, rows), paths.changes(table, batch_id), batch_id)

        changed = spark.read.parquet(paths.changes("order_lines", batch_id))
        before = _merged("order_lines", state.rows("order_lines", last, base, changed.select(*LINE_KEY))).persist()
        after = _merged("order_lines", before.unionByName(changed))
        moved = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
        state.write(_figures(moved), paths.changes("daily_figures", batch_id), batch_id)
        before.unpersist()

        compacted = batch_id - base >= compact_after
        if compacted:
            state.compact(batch_id, base)
        done = spark.createDataFrame([(batch_id, batch_id if compacted else base)], "version int, base int").coalesce(1)
        done.write.mode("overwrite").parquet(f"{paths.finished}/batch_id={batch_id}")
        if compacted:
            # Readers may still be at the base before this one.
            state.remove_before(base)
    finally:
        events.unpersist()
        validated.unpersist()


def current_tables(spark: SparkSession, paths: LivePaths, initial: Operational) -> Operational:
    """The operational tables as of the last batch that is complete in all of them."""
    state = LiveState(spark, paths, initial)
    return Operational(*(state.read(table).select(*columns) for table, columns in COLUMNS.items()))


def live_kpis(
    messages: DataFrame, initial: Operational, paths: LivePaths, every: str = "5 minutes", trigger: dict | None = None, compact_after: int = 20
) -> StreamingQuery:
    """Start the stream that keeps the tables and per-date KPIs fresh, every ``every``."""
    state = LiveState(messages.sparkSession, paths, initial)

    def run(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, state, compact_after)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"processingTime": every})).start()


def current_kpis(spark: SparkSession, paths: LivePaths, initial: Operational) -> DataFrame:
    """The latest figures of every date that an event's order line has."""
    figures = LiveState(spark, paths, initial).read("daily_figures").where("order_date is not null and touched > 0")
    return figures.select("order_date", cents_or_zero("total").alias("total_sales"), F.col("lines").alias("total_orders"), "updated_at")
