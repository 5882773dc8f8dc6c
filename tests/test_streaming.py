import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.functions.money import cents_or_zero, exact_sum
from tillroll.operators.events import quarantined_records, valid_events, validate_events
from tillroll.operators.fold import merge_customers, merge_order_lines, merge_products
from tillroll.plans import streams as s
from tillroll.schemas import ARRIVAL_ORDER, CUSTOMER_COLUMNS, LINE_KEY, PRODUCT_COLUMNS, RECORD_KEY
from tillroll.session import run_folder
from tillroll.sources.tables import Operational, read_table
from tillroll.streaming.ingest import IngestPaths, ingest_stream, open_quarantine, read_batches, recover_records, stored_topic_stream
from tillroll.streaming.live import LivePaths, current_kpis, current_tables, live_kpis

SCALES = ["sf0.001", "odd"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _rounded(lines):
    """Rows of order lines, without the last bits of sales that the order of additions decides."""
    return _rows(lines.withColumn("sales", F.round("sales", 5)))


def _batch_events(spark, tables):
    return valid_events(validate_events(read_table(spark, tables, "sale_messages")))


@pytest.mark.parametrize("scale", SCALES)
def test_stream_ingest_equals_batch_validation(spark, scale):
    tables = data_dir(scale)
    assert _rows(s.ingest_sale_stream(spark, tables)) == _rows(_batch_events(spark, tables).select(*s.EVENT_TABLE_COLUMNS))
    bad = quarantined_records(validate_events(read_table(spark, tables, "sale_messages"), keep_value=True))
    assert _rows(s.ingest_quarantine(spark, tables)) == _rows(bad.select(*s.QUARANTINE_COLUMNS))


def test_fail_policy_stops_at_first_bad_record(spark):
    tables = data_dir("sf0.001")
    validated = validate_events(read_table(spark, tables, "sale_messages"))
    first_bad = validated.where("error IS NOT NULL").agg(F.min(F.struct(*ARRIVAL_ORDER))).first()[0]
    events = valid_events(validated).select(*s.EVENT_TABLE_COLUMNS).collect()
    before = [tuple(r) for r in events if (r.timestamp, r.partition, r.offset) < tuple(first_bad)]
    assert _rows(s.ingest_fail_stop(spark, tables)) == sorted(before, key=repr)


def _split_topic(tables, folder, parts, latest_first=False):
    """Write the stored topic as ``parts`` files in arrival order or its reverse, second copies of records in the last."""
    rows = pq.read_table(f"{tables}/sale_messages.parquet").to_pylist()
    rows.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]), reverse=latest_first)
    firsts, copies, seen = [], [], set()
    for row in rows:
        key = (row["topic"], row["partition"], row["offset"])
        (copies if key in seen else firsts).append(row)
        seen.add(key)
    assert copies
    size = -(-len(firsts) // parts)
    cuts = [firsts[i : i + size] for i in range(0, len(firsts), size)]
    cuts[-1] += copies
    schema = pq.read_schema(f"{tables}/sale_messages.parquet")
    paths = []
    for i, chunk in enumerate(cuts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_resume_continues_where_it_stopped(spark):
    tables = data_dir("sf0.001")
    source = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    staging = tempfile.mkdtemp(prefix="topic-all-", dir="/tmp")
    files = _split_topic(tables, staging, 6)
    paths = IngestPaths(run_folder(spark, "test-resume"))
    for upto in (2, 4, len(files)):
        for f in files[:upto]:
            target = os.path.join(source, os.path.basename(f))
            if not os.path.exists(target):
                os.link(f, target)
        stream = spark.readStream.schema(stored_topic_stream(spark, tables).schema).option("maxFilesPerTrigger", 1).parquet(source)
        ingest_stream(stream, paths, "quarantine", trigger={"availableNow": True}).awaitTermination()
    # Restarting with nothing new changes nothing.
    stream = spark.readStream.schema(stored_topic_stream(spark, tables).schema).parquet(source)
    ingest_stream(stream, paths, "quarantine", trigger={"availableNow": True}).awaitTermination()
    got = read_batches(spark, paths.events, s.EVENT_TABLE_COLUMNS)
    assert spark.read.parquet(paths.events).select("batch_id").distinct().count() == len(files)
    assert _rows(got) == _rows(_batch_events(spark, tables).select(*s.EVENT_TABLE_COLUMNS))


def test_ingest_stops_midway_and_resumes(spark):
    tables, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    os.mkdir(f"{folder}/sale_messages.parquet")
    _split_topic(tables, f"{folder}/sale_messages.parquet", 5)
    paths = IngestPaths(run_folder(spark, "test-stop"))
    s.run_ingest(spark, folder, "quarantine", paths, stop_after=2, max_files=1)
    assert spark.read.parquet(paths.events).select("batch_id").distinct().count() == 2
    assert _rows(s.resume_ingest(spark, folder).select(*RECORD_KEY)) == _rows(_batch_events(spark, tables).select(*RECORD_KEY))


def test_ingest_goes_on_under_another_policy(spark):
    tables, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    os.mkdir(f"{folder}/sale_messages.parquet")
    validated = validate_events(read_table(spark, tables, "sale_messages"))
    good = validated.where("error is null").select(*RECORD_KEY).distinct()
    messages = read_table(spark, tables, "sale_messages")
    messages.join(good, RECORD_KEY, "left_semi").select(messages.columns).coalesce(1).write.mode("append").parquet(f"{folder}/sale_messages.parquet")
    paths = IngestPaths(run_folder(spark, "test-policy"))
    s.run_ingest(spark, folder, "fail", paths)
    # The next file has bad records, so ingest stops and is started anew.
    messages.join(good, RECORD_KEY, "left_anti").select(messages.columns).coalesce(1).write.mode("append").parquet(f"{folder}/sale_messages.parquet")
    s.run_ingest(spark, folder, "fail", paths)
    s.run_ingest(spark, folder, "quarantine", paths)
    assert _rows(read_batches(spark, paths.events, s.EVENT_TABLE_COLUMNS)) == _rows(_batch_events(spark, tables).select(*s.EVENT_TABLE_COLUMNS))
    assert spark.read.parquet(paths.quarantine).count() == quarantined_records(validate_events(messages, keep_value=True)).count()


@pytest.mark.parametrize(("latest_first", "compact_after"), [(False, 20), (True, 2)])
def test_live_kpis_over_batches_equal_batch_merge(spark, latest_first, compact_after):
    tables = data_dir("sf0.001")
    source = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    _split_topic(tables, source, 4, latest_first)
    initial = Operational.load(spark, tables)
    paths = LivePaths(run_folder(spark, "test-live"))
    stream = spark.readStream.schema(stored_topic_stream(spark, tables).schema).option("maxFilesPerTrigger", 1).parquet(source)
    live_kpis(stream, initial, paths, trigger={"availableNow": True}, compact_after=compact_after).awaitTermination()

    events = _batch_events(spark, tables)
    merged = merge_order_lines(initial.order_lines, events)
    touched = merged.join(events.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi")
    dates = touched.where("order_date IS NOT NULL").select("order_date").distinct()
    want = merged.join(dates, "order_date", "left_semi").groupBy("order_date").agg(
        cents_or_zero(exact_sum("sales")).alias("total_sales"), F.count(F.lit(1)).alias("total_orders")
    )
    assert _rows(current_kpis(spark, paths, initial).drop("updated_at")) == _rows(want)

    # Batches write only what they touch, and what a new base replaces is removed.
    changes = paths.changes("order_lines")
    assert spark.read.parquet(changes).count() <= events.select(*LINE_KEY, "partition", "offset").count()
    assert sorted(os.listdir(changes)) == [f"batch_id={i}" for i in (range(4) if compact_after > 4 else (2, 3))]

    # The final tables equal merging all events at once: batch boundaries and their order do not matter.
    got = current_tables(spark, paths, initial)
    assert _rows(got.customers) == _rows(merge_customers(initial.customers, events))
    assert _rows(got.products) == _rows(merge_products(initial.products, events))
    assert _rounded(got.order_lines) == _rounded(merged)
    bad = quarantined_records(validate_events(read_table(spark, tables, "sale_messages"), keep_value=True))
    assert _rows(spark.read.parquet(paths.quarantine).select(*s.QUARANTINE_COLUMNS)) == _rows(bad.select(*s.QUARANTINE_COLUMNS))


def test_synced_lines_carry_customer_and_product(spark):
    tables = data_dir("sf0.001")
    initial, events = Operational.load(spark, tables), _batch_events(spark, tables)
    want = merge_order_lines(initial.order_lines, events)
    want = want.join(merge_customers(initial.customers, events), "customer_id", "left").join(merge_products(initial.products, events), "product_id", "left")
    got = s.sync_operational_tables(spark, tables)
    assert _rounded(got) == _rounded(want.select(got.columns))


def test_lines_of_a_very_frequent_customer_are_split(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    ids = spark.range(20_000)
    lines = ids.selectExpr("string(id) order_id", "date'2024-01-01' order_date", "date'2024-01-02' ship_date", "'Air' ship_mode", "if(id % 20 = 0, string(id), 'c') customer_id", "string(id % 50) product_id", "1.0D sales")
    customers = lines.select("customer_id").distinct().selectExpr("customer_id", *[f"'x' {c}" for c in CUSTOMER_COLUMNS[1:]])
    products = lines.select("product_id").distinct().selectExpr("product_id", *[f"'y' {c}" for c in PRODUCT_COLUMNS[1:]])
    initial = Operational(customers, products, lines)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        named = s.named_lines(current_tables(spark, LivePaths(run_folder(spark, "test-live")), initial))
        assert len([r for r in named.collect() if r.city == "x" and r.category == "y"]) == 20_000
        named.explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "skew=true" in capsys.readouterr().out


def test_month_first_dates_are_recovered_once(spark):
    tables = data_dir("sf0.001")
    formats = ["yyyy-MM-dd", "M/d/yyyy"]
    messages = read_table(spark, tables, "sale_messages")
    both = valid_events(validate_events(messages, formats))
    before = valid_events(validate_events(messages))
    wanted = _rows(both.join(before, RECORD_KEY, "left_anti").select(*s.EVENT_TABLE_COLUMNS))
    paths = s.run_ingest(spark, tables, "quarantine")
    held = read_batches(spark, paths.quarantine, s.QUARANTINE_COLUMNS).count()
    assert wanted
    for _ in range(2):
        assert _rows(recover_records(spark, paths, formats).select(*s.EVENT_TABLE_COLUMNS)) == wanted
        assert _rows(read_batches(spark, paths.events, s.EVENT_TABLE_COLUMNS)) == _rows(both.select(*s.EVENT_TABLE_COLUMNS))
        assert open_quarantine(spark, paths).count() == held - len(wanted)
