import datetime as dt
from collections import defaultdict

import plain_rules as rules
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.plans.streams import hourly_feed_health
from tillroll.sources.messages import read_messages
from tillroll.session import run_folder
from tillroll.streaming.feed_health import HealthPaths, feed_health, measure_batch


def _expected(messages):
    """The figures, counted record by record in order of offsets."""
    found, last = defaultdict(lambda: [0, 0, 0, 0, 0]), {}
    records = {(m["topic"], m["partition"], m["offset"]): m for m in messages}
    for m in messages:
        found[m["topic"], m["timestamp"].replace(minute=0, second=0, microsecond=0)][2] += 1
    for (topic, partition, offset), m in sorted(records.items(), key=lambda r: r[0]):
        row = found[topic, m["timestamp"].replace(minute=0, second=0, microsecond=0)]
        row[0] += 1
        row[1] += rules.validate(m)["error"] is not None
        row[2] -= 1
        row[3] += offset - last.get((topic, partition), offset - 1) - 1
        last[topic, partition] = offset
    before = {}
    for topic, hour in sorted(found):
        if topic in before:
            found[topic, hour][4] = (hour - before[topic]) // dt.timedelta(hours=1) - 1
        before[topic] = hour
    return {k: tuple(v) for k, v in found.items()}


def _figures(df):
    return {(r.topic, r.hour.replace(tzinfo=None)): tuple(r)[2:] for r in df.collect()}


def _utc(messages):
    return [m | {"timestamp": m["timestamp"].replace(tzinfo=None)} for m in messages]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_figures_match_plain_count(spark, scale):
    assert _figures(hourly_feed_health(spark, data_dir(scale))) == _expected(_utc(rules.load_messages(data_dir(scale))))


def test_order_of_reading_changes_nothing(spark):
    messages = read_messages(spark, data_dir("sf0.001")).where("offset % 7 != 3")
    paths = HealthPaths(run_folder(spark, "test-health"))
    # Neighbouring offsets and copies of a record land in different batches; one batch runs twice.
    parts = F.pmod(F.xxhash64("offset") + (F.rand(1) * 2).cast("int"), F.lit(3))
    dealt = messages.withColumn("part", parts).persist()
    for batch_id, part in enumerate([2, 0, 1]):
        for _ in range(1 + (batch_id == 1)):
            measure_batch(dealt.where(F.col("part") == part).drop("part"), batch_id, paths)
    found = feed_health(spark.read.parquet(paths.table("counts")), spark.read.parquet(paths.table("runs")))
    assert _figures(found) == _expected(_utc(r for r in rules.load_messages(data_dir("sf0.001")) if r["offset"] % 7 != 3))
