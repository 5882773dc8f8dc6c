"""Mending a star schema into which extracts were loaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import Star


def _replaced_keys(dim: DataFrame, key: str, member: str) -> DataFrame:
    """``key`` of each row that repeats a member, and ``kept``, the member's smallest key."""
    known = dim.where(F.col(member).isNotNull() & F.col(key).isNotNull()).select(key, member)
    repeated = known.groupBy(member).agg(F.min(key).alias("kept"), F.max(key).alias("_last")).where(F.col("kept") < F.col("_last"))
    return known.join(repeated, member).where(F.col(key) > F.col("kept")).select(key, "kept").distinct()


def repair_star(star: Star) -> Star:
    """The star schema with one row per date, customer and product.

    Of dimension rows for one member, that with the smallest key stays and
    takes over the facts of the others; rows without a date or id all stay.
    Facts that then name the same order, customer and product are one order
    line loaded repeatedly, of which the latest stays.
    """
    facts, dims = star.facts, []
    for dim, key, member in [
        (star.time_dim, "time_key", "order_date"),
        (star.customers_dim, "customer_key", "customer_id"),
        (star.products_dim, "product_key", "product_id"),
    ]:
        replaced = _replaced_keys(dim, key, member)
        dims.append(dim.join(replaced, key, "left_anti").select(dim.columns))
        facts = facts.join(replaced, key, "left").withColumn(key, F.coalesce("kept", key)).drop("kept")
    line = ["order_id", "customer_key", "product_key"]
    # A fact without one of the three cannot be told to repeat another one.
    apart = F.when(F.greatest(*[F.col(c).isNull() for c in line]), F.col("sales_key"))
    latest = F.max(F.struct("sales_key", *[c for c in star.facts.columns if c not in ("sales_key", *line)])).alias("_latest")
    facts = facts.groupBy(*line, apart.alias("_apart")).agg(latest).select(*line, "_latest.*").select(star.facts.columns)
    return Star(facts, *dims)
