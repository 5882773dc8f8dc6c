import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.sources import messages


@pytest.fixture
def one_row_group(spark, tmp_path):
    """A file of one row group that a scan still cuts into a split per core."""
    sent = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [{"topic": "t", "partition": 0, "offset": i, "timestamp": sent, "value": b"%0500d" % i} for i in range(400)]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "topic.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield spark.read.parquet(str(tmp_path / "topic.parquet"))
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _rows_by_task(df):
    return [r[0] for r in df.groupBy(F.spark_partition_id()).count().select("count").collect()]


def test_messages_of_one_row_group_go_to_all_cores(one_row_group):
    assert len(_rows_by_task(one_row_group)) == 1
    assert _rows_by_task(messages.spread(one_row_group)) == [100] * 4


def test_more_payload_takes_more_tasks(one_row_group, monkeypatch):
    monkeypatch.setattr(messages, "TASK_BYTES", 20_000)
    assert max(_rows_by_task(messages.spread(one_row_group))) <= 40
