"""Decoding and validating raw sale messages.

Input: message records ``(topic, partition, offset, timestamp, key, value)``
as a topic or its stored copy delivers them. A record is named by
``(topic, partition, offset)``; a record delivered twice arrives as two
identical rows. Arrival order is ``(timestamp, partition, offset)``.

Everything here is a row-wise projection, so it runs the same on a batch
DataFrame and on a streaming one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.payload import (
    DECIMAL_TEXT,
    as_text,
    as_written,
    marked_numbers,
    object_keys,
    only_object,
    payload_members,
    payload_struct,
    payload_text,
)
from tillroll.schemas import ARRIVAL_ORDER, EVENT_COLUMNS, EVENT_FIELDS, EVENT_KEYS, MONEY, RECORD_KEY

# Validation outcomes, in the order they are checked: the first that applies wins.
ERROR_LABELS = ["malformed", "missing_key", "null_id", "too_long", "bad_date", "bad_number"]
ID_COLUMNS = ["order_id", "customer_id", "product_id"]
DATE_COLUMNS = ["order_date", "ship_date"]


def _parse(messages: DataFrame) -> DataFrame:
    text = marked_numbers(payload_text(F.col("value")))
    # The one-element explode is a fence: filters on fields derived from the
    # members stay above it, so the payload is parsed once per row instead of
    # once per referencing predicate.
    return messages.select("*", F.explode(F.array(payload_members(text))).alias("_members"))


def _parse_fields(messages: DataFrame) -> DataFrame:
    # The parse is a column of its own below the fence, so the object check
    # reads it instead of parsing again; the text is kept for the rare
    # key-presence check.
    parsed = messages.select("*", marked_numbers(payload_text(F.col("value"))).alias("_text")).select(
        "*", payload_struct(F.col("_text")).alias("_raw")
    )
    fields = F.explode(F.array(only_object(F.col("_raw")))).alias("_fields")
    return parsed.select(*messages.columns, "_text", fields)


def decode_events(messages: DataFrame) -> DataFrame:
    """The 17 fields of each message as text, plus the sorted list of keys present.

    ``parsed`` is false (and everything else null) when the value is null,
    not UTF-8 or not one JSON object. Numbers read as written, bare NaN
    reads ``NaN``; an absent key and a JSON null both give null.
    """
    parsed = _parse(messages)
    ok = F.col("_members").isNotNull()
    fields = [F.when(ok, as_written(F.col("_members")[key])).alias(column) for key, column, _ in EVENT_FIELDS]
    return parsed.select(
        *RECORD_KEY,
        ok.alias("parsed"),
        F.when(ok, F.array_sort(F.array_distinct(F.map_keys("_members")))).alias("json_keys"),
        *fields,
    )


def _parsed_date(text: Column, date_formats: Sequence[str]) -> Column:
    return F.coalesce(*[F.try_to_date(text, date_format) for date_format in date_formats])


def _real_date(parsed: Column) -> Column:
    # Year 0 and five-digit years are not calendar dates anyone ships on.
    return F.when(F.year(parsed).between(1, 9999), parsed)


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _first_error(any_null: Column, dates_given: dict[str, Column]) -> Column:
    """The label of the first check that a row of typed columns fails."""
    # A null field is a JSON null or a missing key; only rows with a null
    # field parse the key list to tell which.
    present = object_keys(F.col("_text"))
    missing = any_null & (F.size(F.array_except(F.array(*[F.lit(k) for k in EVENT_KEYS]), present)) > 0)
    null_id = _any([F.col(c).isNull() for c in ID_COLUMNS])
    too_long = _any([F.coalesce(F.char_length(c) > limit, F.lit(False)) for _, c, limit in EVENT_FIELDS if limit])
    bad_date = _any([given & F.col(c).isNull() for c, given in dates_given.items()])
    bad_number = F.col("_sales_text").isNotNull() & F.col("sales").isNull()
    return (
        F.when(F.col("_fields").isNull(), F.lit("malformed"))
        .when(missing, F.lit("missing_key"))
        .when(null_id, F.lit("null_id"))
        .when(too_long, F.lit("too_long"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_number, F.lit("bad_number"))
    )


def validate_events(messages: DataFrame, date_format: str | Sequence[str] = "yyyy-MM-dd", keep_value: bool = False) -> DataFrame:
    """Type the 17 fields of each message and label the first validation error.

    ``error`` is null for a valid event, else one of ``ERROR_LABELS``. Text
    keeps the JSON string untrimmed; a number in a text field becomes its
    text as written and a bare NaN there becomes null. ``sales`` is rounded half up to 4
    places. A date may be in any of several formats; the first that fits
    counts. One output row per input row, repeats kept; ``keep_value`` keeps
    the raw bytes for quarantine.
    """
    date_formats = [date_format] if isinstance(date_format, str) else date_format
    parsed = _parse_fields(messages)
    fields = F.col("_fields")
    raw = {column: fields[key] for key, column, _ in EVENT_FIELDS}
    texts = [column for _, column, limit in EVENT_FIELDS if limit]
    # One expression reads all texts: written out for each column, the code that
    # Spark generates is too long for the JVM to compile, and runs interpreted.
    parsed = parsed.withColumn("_texts", F.transform(F.array(*[raw[column] for column in texts]), as_text))
    # Each value is typed in a column of its own, which the checks then read.
    typed = parsed.select(
        *messages.columns,
        "_text",
        "_fields",
        *[F.col("_texts")[i].alias(column) for i, column in enumerate(texts)],
        *[_parsed_date(as_written(raw[column]), date_formats).alias(f"_{column}") for column in DATE_COLUMNS],
        as_written(raw["sales"]).alias("_sales_text"),
    )
    sales_text = F.col("_sales_text")
    exact = F.when(sales_text.rlike(DECIMAL_TEXT), sales_text.try_cast("decimal(38,18)"))
    typed = typed.withColumns({column: _real_date(F.col(f"_{column}")) for column in DATE_COLUMNS} | {"sales": F.round(exact, 4).try_cast(MONEY)})
    any_null = _any([raw[c].isNull() for c in EVENT_COLUMNS])
    error = _first_error(any_null, {c: raw[c].isNotNull() for c in DATE_COLUMNS})
    return typed.select(*RECORD_KEY, "timestamp", *(["value"] if keep_value else []), *EVENT_COLUMNS, error.alias("error"))


def valid_rows(validated: DataFrame) -> DataFrame:
    """Valid events as delivered: a record delivered twice has two equal rows.

    Enough, and free of a shuffle, where equal rows make no difference, such
    as finding the first event of a customer.
    """
    return validated.where(F.col("error").isNull()).drop("error")


def valid_events(validated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid events, one row per record: copies of a record delivered twice count once.

    Only ``columns`` and the record's key and time are kept, if given.

    Payloads repeated under new offsets are distinct records and all stay.
    """
    # Copies are identical rows, so a distinct over the narrow typed columns
    # removes them with a hash aggregation (partial before the shuffle).
    rows = valid_rows(validated)
    return (rows.select(*RECORD_KEY, "timestamp", *columns) if columns else rows).distinct()


def event_error_summary(validated: DataFrame) -> DataFrame:
    """Records and rows per validation outcome (``ok`` for valid records)."""
    outcome = F.coalesce(F.col("error"), F.lit("ok")).alias("error")
    # Copies of a record are identical, so they share an outcome; counting per
    # record first keeps both steps plain partial aggregations.
    per_record = validated.groupBy(outcome, *RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("error").agg(
        F.count(F.lit(1)).alias("records"), F.sum("copies").cast("long").alias("rows")
    )


def bad_values(validated: DataFrame) -> DataFrame:
    """Validated events with the raw bytes of bad records only, so that holding them costs less."""
    return validated.withColumn("value", F.when(F.col("error").isNotNull(), F.col("value")))


def quarantined_records(validated: DataFrame) -> DataFrame:
    """Bad records with their raw bytes and error label, one row per record."""
    return (
        validated.where(F.col("error").isNotNull())
        .select(*RECORD_KEY, "timestamp", "value", "error")
        .distinct()
    )


def resent_sales(validated: DataFrame) -> DataFrame:
    """Valid messages sent under more than one offset, named by their first copy.

    ``validated`` keeps the raw bytes, which tell messages apart.
    ``extra_sales`` is what the copies after the first add to the order line.
    """
    ids = ["order_id", "product_id", "customer_id"]
    # The digest stands for the bytes, so long payloads are not shuffled.
    events = valid_events(validated.withColumn("message", F.sha2("value", 256)), ["message", *ids, "sales"])
    first = F.min_by(F.struct(*RECORD_KEY, *ids, "sales"), F.struct(*ARRIVAL_ORDER)).alias("first")
    sent = events.groupBy("message").agg(first, F.count(F.lit(1)).alias("copies"), F.max("timestamp").alias("last_arrival"))
    extra = (F.col("first.sales") * (F.col("copies") - 1)).cast("double").alias("extra_sales")
    return sent.where("copies > 1").select(*[f"first.{c}" for c in [*RECORD_KEY, *ids]], "copies", "last_arrival", extra)


def resent_copies(validated: DataFrame) -> DataFrame:
    """The records that repeat an earlier valid message byte for byte; ``message`` is a digest of its bytes."""
    events = valid_events(validated, ["message"])
    arrived = F.struct(*ARRIVAL_ORDER, "topic")
    sent = events.groupBy("message").agg(F.min(arrived).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return events.join(sent, "message").where(arrived != F.col("first")).select(*RECORD_KEY)
