"""Reproducible shuffling of a table into shards of equal row counts.

Rows are numbered 0 to n - 1 in key order, and a keyed permutation of those
numbers gives each row its place in the shuffled order. Place ``p`` lies in
shard ``p mod shards`` at slot ``p div shards``, so shard sizes differ by one
row at most, and the row behind any shard and slot can be computed backwards
without reading the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

_ROUNDS = 6
_POSITION_BITS = 33  # monotonically_increasing_id() puts the partition index above these


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permute(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Map each of 0..size-1 to another of them, one to one.

    A Feistel network permutes the next power of four; a result outside the
    range is permuted again until it falls inside, which keeps the map one to
    one. ``inverse`` runs it backwards.
    """
    half = np.uint64(max(1, ((max(size, 1) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = _mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed % 2**64))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        if inverse:
            for key in keys[::-1]:
                left, right = right ^ (_mix(left + key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mix(right + key) & mask)
        return (left << half) | right

    places = network(np.asarray(numbers).astype(np.uint64))
    outside = places >= size
    while outside.any():
        places[outside] = network(places[outside])
        outside = places >= size
    return places.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, size: int, seed: int = 0) -> int:
    """The row number that lies at ``slot`` of ``shard``."""
    return int(permute(np.array([slot * shards + shard]), size, seed, inverse=True)[0])


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> tuple[DataFrame, int]:
    """Add ``name``: 0 to n - 1 following ``order``; also return n.

    Rows equal in ``order`` follow a hash of all their columns. The sorted
    rows are stored first, so counting and numbering see the same partitions;
    a random last key spreads rows that are equal in every column.
    """
    keys = [f"_key{i}" for i in range(len(order))] + ["_tie", "_spread"]
    sorted_rows = df.select("*", *[o.alias(k) for o, k in zip(order, keys)], F.xxhash64(*df.columns).alias("_tie"), F.rand(1).alias("_spread"))
    sorted_rows = sorted_rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)
    rows = stored(sorted_rows.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_row", _POSITION_BITS)
    # One row per partition, however large the table is.
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    number = F.col("_offset") + F.col("_row").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = rows.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(*df.columns, number.alias(name))
    return numbered, rows.count()


def shard_rows(df: DataFrame, shards: int, order: Sequence[Column], seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    The same rows, ``order``, ``shards`` and ``seed`` give the same places,
    however the table is stored. Null keys come first, repeated rows get a
    place each, an empty table stays empty, and columns of ``df`` named
    ``shard`` or ``slot`` are replaced.
    """
    kept = df.drop("shard", "slot")
    numbered, size = number_rows(kept, order, "_number")

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    placed = numbered.withColumn("_place", place("_number"))
    return placed.select(
        *kept.columns,
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.expr(f"_place div {int(shards)}").alias("slot"),
    )
