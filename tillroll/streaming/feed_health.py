"""Hourly figures of the sale topic, kept current while it streams in.

A micro-batch stores two small tables of what it adds: counts per hour, and
the runs of neighbouring offsets that it brought. Counts add up. Runs of
different micro-batches never overlap, so laid side by side they show which
offsets are missing, in whatever order the records were read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.events import validate_events
from tillroll.schemas import RECORD_KEY
from tillroll.sources.messages import spread
from tillroll.streaming.ingest import unseen_records

_RUN = 1 << 20  # runs end at multiples of this offset, so that no task sorts a whole topic partition


@dataclass(frozen=True)
class HealthPaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def offset_runs(records: DataFrame) -> DataFrame:
    """Runs of neighbouring offsets: ``first`` and ``last`` offset, and the hour of the first."""
    block = F.floor(F.col("offset") / _RUN)
    by_offset = Window.partitionBy("topic", "partition", block).orderBy("offset")
    begins = F.coalesce(F.col("offset") - F.lag("offset").over(by_offset) > 1, F.lit(True))
    marked = records.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(by_offset))
    runs = marked.groupBy("topic", "partition", block.alias("block"), "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.min_by("hour", "offset").alias("hour")
    )
    return runs.drop("block", "run")


def measure_batch(batch: DataFrame, batch_id: int, paths: HealthPaths) -> None:
    """Store what one micro-batch adds to the figures; running it again stores the same."""
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    rows = validate_events(spread(batch)).select(*RECORD_KEY, hour, F.col("error").isNotNull().alias("bad")).persist()

    def store(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").parquet(f"{paths.table(name)}/batch_id={batch_id}")

    try:
        store(unseen_records(rows.distinct(), paths.table("records"), batch_id), "records")
        new = batch.sparkSession.read.schema(rows.schema).parquet(f"{paths.table('records')}/batch_id={batch_id}")
        counted = rows.select("topic", "hour", F.lit(1).alias("rows"), F.lit(0).alias("records"), F.lit(0).alias("bad"))
        counted = counted.unionByName(new.select("topic", "hour", F.lit(0).alias("rows"), F.lit(1).alias("records"), F.col("bad").cast("int").alias("bad")))
        store(counted.groupBy("topic", "hour").agg(*[F.sum(c).alias(c) for c in ("rows", "records", "bad")]), "counts")
        store(offset_runs(new), "runs")
    finally:
        rows.unpersist()


def watch_feed(messages: DataFrame, paths: HealthPaths, trigger: dict | None = None) -> StreamingQuery:
    """Start the stream that keeps the figures; restarting on the same paths resumes it."""
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: measure_batch(batch, batch_id, paths))
    return writer.option("checkpointLocation", paths.checkpoint).trigger(**(trigger or {"processingTime": "1 minute"})).start()


def feed_health(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per topic and hour with records, from the stored counts and runs.

    An offset that is absent below a record counts in the hour of that record,
    and an hour without records in the next one that has some.
    """
    before = F.lag("last").over(Window.partitionBy("topic", "partition").orderBy("first"))
    gaps = runs.select("topic", "hour", (F.col("first") - before - 1).alias("missing")).groupBy("topic", "hour").agg(F.sum("missing").alias("missing"))
    hours = counts.groupBy("topic", "hour").agg(*[F.sum(c).alias(c) for c in ("rows", "records", "bad")])
    last_hour = F.lag("hour").over(Window.partitionBy("topic").orderBy("hour"))
    silent = (F.unix_timestamp("hour") - F.unix_timestamp(last_hour)) / 3600 - 1
    return hours.join(gaps, ["topic", "hour"], "left").select(
        "topic",
        "hour",
        "records",
        F.col("bad").alias("bad_records"),
        (F.col("rows") - F.col("records")).alias("repeated_rows"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing_offsets"),
        F.coalesce(silent, F.lit(0)).cast("long").alias("silent_hours"),
    )
