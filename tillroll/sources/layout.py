"""Writing tables with a warehouse layout: distribution and sort keys.

A distribution key groups rows with the same key into the same files
(hash-distributed); a sort key orders rows inside each file. With a
catalog table name, the table is bucketed, so later joins and
aggregations on the key read co-located buckets without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_clustered(
    df: DataFrame,
    path: str,
    dist_key: Sequence[str] | None = None,
    sort_key: Sequence[str] = (),
    num_buckets: int | None = None,
    table: str | None = None,
) -> None:
    """Write ``df`` under ``path`` distributed by ``dist_key`` and sorted by ``sort_key``.

    Rows of one key share a file unless the key is large enough for AQE to
    split it. Without ``dist_key`` the rows are range-partitioned on
    ``sort_key``, so the files together hold one global order.
    """
    n = num_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if table is not None and dist_key:
        # Rows are grouped as the buckets will be, so each bucket gets one file,
        # or a few if AQE splits a bucket with a very large key.
        grouped = df.withColumn("_bucket", F.pmod(F.hash(*dist_key), F.lit(n))).hint("rebalance", "_bucket").drop("_bucket")
        writer = grouped.write.mode("overwrite").option("path", path).bucketBy(n, *dist_key)
        if sort_key:
            writer = writer.sortBy(*sort_key)
        writer.saveAsTable(table)
        return
    if dist_key:
        # Rebalancing hashes rows by the key like a repartition, but lets AQE
        # split a key holding a large share of all rows over several tasks
        # (each file still sorted) instead of loading one task with it.
        laid_out = df.hint("rebalance", *dist_key).sortWithinPartitions(*dist_key, *sort_key)
    else:
        laid_out = df.repartitionByRange(n, *sort_key).sortWithinPartitions(*sort_key)
    laid_out.write.mode("overwrite").parquet(path)
