"""Intermediate tables in the shared work folder, and joins that know their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_folder

# A table of at most this many rows of a few numbers each is sent to every executor.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that survive a lost executor, see the
    same rows each time, and let the optimizer plan with the real size.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``max_rows`` rows.

    ``df`` should be a stored table of narrow rows. A larger one is returned
    as it is, so the join is shuffled and split by size at run time.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
