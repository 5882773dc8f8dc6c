"""Helpers shared by the jobs that run over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import as_date

# ``as_of`` value meaning "the latest order date in the order lines": the most
# recent business day of the data, used when replaying or backfilling.
LATEST = "latest"


def resolve_day(orders: DataFrame, as_of) -> Column:
    """A date Column for ``as_of``; ``LATEST`` becomes a scalar subquery on the lines."""
    if isinstance(as_of, str) and as_of == LATEST:
        return orders.agg(F.max("order_date")).scalar()
    return as_date(as_of)
