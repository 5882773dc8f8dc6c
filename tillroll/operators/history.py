"""Every version of the customers' details, with its period of validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import ARRIVAL_ORDER, CUSTOMER_ATTRIBUTES, LINE_KEY, RECORD_KEY

_ARRIVED = [*ARRIVAL_ORDER, "topic"]


def _changes(rows: DataFrame, *within: str) -> DataFrame:
    """Rows whose details differ from the row before, and the first, of each ``within``."""
    order = [F.col(c).asc_nulls_first() for c in _ARRIVED]
    before = F.lag("details").over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.col("details"))).drop("_before")


def customer_versions(customers: DataFrame, events: DataFrame) -> DataFrame:
    """One row per customer and version of its details, with the record that ``started`` it.

    The stored row of a customer is its earliest version; then each event that
    brings other details starts a new one. Details that return after a change
    are a new version. ``started`` has nulls for a version that begins with the
    stored row.
    """
    details = F.struct(*CUSTOMER_ATTRIBUTES).alias("details")
    record = [F.lit(None).cast(events.schema[c].dataType).alias(c) for c in [*RECORD_KEY, "timestamp"]]
    rows = customers.select("customer_id", *record, details).unionByName(events.select("customer_id", *RECORD_KEY, "timestamp", details))
    # Repetitions go within each day first, so that a customer with a large
    # share of all events leaves only its changes to the sort of its whole history.
    changes = _changes(rows.withColumn("day", F.to_date("timestamp")), "customer_id", "day")
    started = F.struct(*_ARRIVED).alias("started")
    by_time = Window.partitionBy("customer_id").orderBy("started")
    versions = _changes(changes, "customer_id").select("customer_id", "details", started)
    return versions.select("customer_id", F.row_number().over(by_time).alias("version"), "details.*", "started")


def customer_history(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Every version of the customers' details with its period of validity.

    ``valid_from`` is null for a version that begins with the stored row,
    ``valid_to`` for the current one.
    """
    by_version = Window.partitionBy("customer_id").orderBy("version")
    return customer_versions(customers, events).select(
        *["customer_id", "version", *CUSTOMER_ATTRIBUTES],
        F.col("started.timestamp").alias("valid_from"),
        F.lead("started.timestamp").over(by_version).alias("valid_to"),
    )


def versions_sold_to(order_lines: DataFrame, events: DataFrame, versions: DataFrame) -> DataFrame:
    """The customer version that each order line was sold to, as line key and ``version``.

    A stored line was sold to the first version, and a line that came with
    the events to the version in force at its first event. Lines of customers
    without any version are left out.
    """
    first = events.groupBy(*LINE_KEY).agg(F.min(F.struct(*_ARRIVED)).alias("at")).join(order_lines.select(*LINE_KEY), LINE_KEY, "left_anti")
    none = F.lit(None).cast("string")
    starts = versions.select(none.alias("order_id"), none.alias("product_id"), "customer_id", F.col("started").alias("at"), "version")
    both = starts.unionByName(first.withColumn("version", F.lit(None).cast("int"))).withColumn("day", F.to_date("at.timestamp"))
    # Versions count up, so the one in force is the highest so far: either one
    # that began earlier the same day, or the last of the days before. No
    # customer's lines have to be sorted as a whole.
    so_far = Window.partitionBy("customer_id", "day").orderBy("at", F.col("version").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("customer_id", "day").agg(F.max("version").alias("last")).select("customer_id", "day", F.max("last").over(earlier).alias("before"))
    lines = both.withColumn("today", F.max("version").over(so_far)).where("order_id is not null").join(days, ["customer_id", "day"])
    new = lines.select(*LINE_KEY, F.coalesce("today", "before").alias("version"))
    known = versions.where("version = 1").select("customer_id", "version")
    return order_lines.select(*LINE_KEY).join(known, "customer_id").select(new.columns).unionByName(new)
