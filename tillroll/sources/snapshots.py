"""Tables that are replaced as a whole, in one step.

Each batch writes its own snapshot, ``<root>/batch=<n>``. Readers take the
latest batch listed in ``<root>/finished``, to which a batch adds itself, in a
file of one row, once its snapshot is complete. So readers see the old table or
the new one, and a batch that runs again after it finished changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class SnapshotTable:
    """A stored table that starts as ``initial``."""

    spark: SparkSession
    root: str
    initial: DataFrame

    def _latest(self) -> int | None:
        try:
            return self.spark.read.parquet(f"{self.root}/finished").agg(F.max("batch")).first()[0]
        except AnalysisException:
            return None  # no batch has finished yet

    def read(self) -> DataFrame:
        latest = self._latest()
        return self.initial if latest is None else self.spark.read.parquet(f"{self.root}/batch={latest}")

    def replace(self, batch: int, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the table with ``change(table)``, unless this or a later batch has done so. One writer at a time."""
        latest = self._latest()
        if latest is not None and latest >= batch:
            return
        change(self.read()).write.mode("overwrite").parquet(f"{self.root}/batch={batch}")
        finished = self.spark.createDataFrame([(batch,)], "batch long").coalesce(1)
        finished.write.mode("append").parquet(f"{self.root}/finished")
