"""Streaming ingest of sale messages into a file-backed event table.

Each micro-batch is decoded and validated; copies of a record delivered
twice are collapsed; valid events are appended to the event table and, under
the ``quarantine`` policy, bad records to a quarantine table. Under the
``fail`` policy the first bad record (in arrival order) stops the stream:
the events before it in that batch are written, nothing after it.

Every micro-batch writes its own folder, ``<table>/batch_id=<n>``, and
replaces it when the batch is replayed after a failure. With the progress
kept in the checkpoint, each record is written exactly once, however the
stream is stopped and restarted. No watermark is used: events are accepted
however late their order date is.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tillroll.operators.events import bad_values, quarantined_records, valid_events, validate_events
from tillroll.schemas import ARRIVAL_ORDER, RECORD_KEY
from tillroll.sources.messages import read_message_stream, spread
from tillroll.sources.tables import table_path

POLICIES = ("fail", "quarantine")
BATCH_BYTES = 64 << 30  # of stored messages, in one micro-batch
RECOVERED = -1  # the batch number of events recovered from quarantine


class BadRecordError(RuntimeError):
    """Raised to stop ingest under the ``fail`` policy."""


class StopRequested(RuntimeError):
    """Raised to end a stream after the number of micro-batches that was asked for."""


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest pipeline keeps its tables and its progress."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def stored_topic_stream(spark: SparkSession, tables_dir: str, name: str = "sale_messages", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored copy of the topic read as a stream of message records.

    A table stored as a folder of files streams file by file; a table
    stored as one file streams from its folder, filtered to that file. A
    micro-batch takes at most ``max_files_per_trigger`` files or else a bounded
    number of bytes, so catching up with a long topic takes several.
    """
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BATCH_BYTES}
    path = table_path(tables_dir, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return read_message_stream(spark, path=os.path.dirname(path), options={"pathGlobFilter": os.path.basename(local), **limit})
    return read_message_stream(spark, path=path, options=limit)


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_path(table, batch_id))


def unseen_records(rows: DataFrame, table: str, batch_id: int) -> DataFrame:
    """The rows whose record no earlier micro-batch has stored in ``table``.

    A record delivered twice can arrive in two micro-batches. Only stored
    records in the batch's range of offsets are read, and none of this batch:
    a batch that runs again must find its own records new.
    """
    if batch_id == 0:
        return rows
    low, high = rows.agg(F.min("offset"), F.max("offset")).first()
    if low is None:
        return rows
    try:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(table)
    except AnalysisException:
        return rows  # earlier batches ran under a policy that does not write this table
    if "batch_id" not in stored.columns:
        return rows
    earlier = stored.where((F.col("batch_id") < batch_id) & F.col("offset").between(low, high)).select(*RECORD_KEY)
    return rows.join(earlier, RECORD_KEY, "left_anti").select(*rows.columns)


def ingest_batch(batch: DataFrame, batch_id: int, paths: IngestPaths, on_error: str = "fail", date_format: str = "yyyy-MM-dd") -> None:
    """Validate one micro-batch and write its events (and bad records) idempotently."""
    validated = bad_values(validate_events(spread(batch), date_format, keep_value=True)).persist()
    try:
        bad = quarantined_records(validated)
        good = unseen_records(valid_events(validated.drop("value")), paths.events, batch_id)
        if on_error == "fail":
            if not bad.isEmpty():
                first_bad = bad.agg(F.min(F.struct(*ARRIVAL_ORDER))).scalar()
                _write_batch(good.where(F.struct(*ARRIVAL_ORDER) < first_bad), paths.events, batch_id)
                raise BadRecordError(f"micro-batch {batch_id} holds a bad sale record; ingest stopped")
            _write_batch(good, paths.events, batch_id)
        else:
            _write_batch(good, paths.events, batch_id)
            _write_batch(unseen_records(bad, paths.quarantine, batch_id), paths.quarantine, batch_id)
    finally:
        validated.unpersist()


def ingest_stream(
    messages: DataFrame,
    paths: IngestPaths,
    on_error: str = "fail",
    date_format: str = "yyyy-MM-dd",
    trigger: dict | None = None,
    stop_after: int | None = None,
) -> StreamingQuery:
    """Start ingest of a message stream; restarting on the same paths resumes it.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "1 minute"}`` or ``{"availableNow": True}``). With
    ``stop_after``, the stream fails with ``StopRequested`` when another
    micro-batch comes after so many; that one is left to the next start.
    """
    if on_error not in POLICIES:
        raise ValueError(f"on_error must be one of {POLICIES}")

    done = []

    def run(batch: DataFrame, batch_id: int) -> None:
        if stop_after is not None and len(done) >= stop_after:
            raise StopRequested(f"stopped before micro-batch {batch_id}")
        ingest_batch(batch, batch_id, paths, on_error, date_format)
        done.append(batch_id)

    writer = messages.writeStream.foreachBatch(run).option("checkpointLocation", paths.checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_batches(spark: SparkSession, table: str, schema_columns: list[str]) -> DataFrame:
    """A per-batch table written by the stream, without its ``batch_id`` column."""
    return spark.read.parquet(table).select(*schema_columns)


def recover_records(spark: SparkSession, paths: IngestPaths, date_formats: Sequence[str]) -> DataFrame:
    """Append quarantined records that are valid in these date formats to the event table.

    Returns all events recovered so far. They have a folder of their own in the
    event table; a record that is there already is not added again. Records held
    for another fault than their dates stay, even if the faulty text is cleared.
    """
    held = spark.read.parquet(paths.quarantine).where("error = 'bad_date'").drop("batch_id", "error")
    events = valid_events(validate_events(held, date_formats))
    known = spark.read.parquet(paths.events).select(*RECORD_KEY)
    events.join(known, RECORD_KEY, "left_anti").select(events.columns).write.mode("append").parquet(_batch_path(paths.events, RECOVERED))
    return spark.read.parquet(_batch_path(paths.events, RECOVERED))


def open_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Quarantined records that have not been recovered."""
    held = spark.read.parquet(paths.quarantine).drop("batch_id")
    recovered = spark.read.parquet(paths.events).where(F.col("batch_id") == RECOVERED).select(*RECORD_KEY)
    return held.join(recovered, RECORD_KEY, "left_anti").select(held.columns)
