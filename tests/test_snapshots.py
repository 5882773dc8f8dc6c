import pytest
from pyspark.sql import functions as F

from tillroll.session import run_folder
from tillroll.sources.snapshots import SnapshotTable


def test_a_batch_replaces_the_table_once(spark):
    table = SnapshotTable(spark, run_folder(spark, "test-snapshots"), spark.range(2))

    def values():
        return sorted(r[0] for r in table.read().collect())

    def ten_more(rows):
        return rows.select((F.col("id") + 10).alias("id"))

    assert values() == [0, 1]
    table.replace(0, ten_more)
    table.replace(0, ten_more)
    assert values() == [10, 11]
    with pytest.raises(Exception, match="stopped"):
        table.replace(1, lambda rows: rows.select(F.raise_error(F.lit("stopped")).cast("long").alias("id")))
    assert values() == [10, 11]
    table.replace(1, ten_more)
    assert values() == [20, 21]
