"""Dense surrogate keys in a chosen order, computed in parallel.

A global ``row_number()`` window would pull every row into one task. Here
rows are range-partitioned and sorted on the order columns, each row gets
its position inside its partition, and each partition's offset is the
number of rows in the partitions before it. The sorted rows are written to
the checkpoint folder first, so counting and numbering see the same
partitions even if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root

# monotonically_increasing_id() puts the partition index above bit 33.
_POSITION_BITS = 33


def assign_keys(
    df: DataFrame,
    key_name: str,
    order: Sequence[Column],
    start: int | Column = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_name``: start, start + 1, ... without gaps, following ``order``.

    ``order`` must be a total order of the rows for the keys to be
    reproducible; ``start`` may be a scalar Column (for example one more
    than the largest existing key).
    """
    checkpoint_root(df.sparkSession)
    # Without a fixed count AQE may merge adjacent ranges of small data; a
    # merge keeps the ranges in order, so the numbering stays global.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_row_id", _POSITION_BITS)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a small, bounded table, so the window and the
    # broadcast below stay cheap at any data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part", "inner")
    key = (start_col + F.col("_offset") + position).cast("long").alias(key_name)
    return keyed.select(key, *[c for c in df.columns])


def ascending(columns: Sequence[str]) -> list[Column]:
    """Ascending order on ``columns`` with nulls last (text compares by code point)."""
    return [F.col(c).asc_nulls_last() for c in columns]
