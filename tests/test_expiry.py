import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.operators.expiry import clear_customers, clear_messages, expired_customers
from tillroll.plans.events import merge_order_lines
from tillroll.plans.expiry import expire_customers, write_batches
from tillroll.plans.streams import run_ingest
from tillroll.plans.warehouse import reload_days, write_extracts
from tillroll.session import run_folder
from tillroll.sources.store import WarehouseStore
from tillroll.sources.tables import Operational, Star, read_table
from tillroll.streaming.ingest import IngestPaths, recover_records


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _cleared(df, expired):
    """The rows of ``df`` with the details of expired customers taken out in plain Python."""
    hidden = {"customer_name", "postal_code"}
    return sorted((tuple(None if c in hidden and r["customer_id"] in expired else r[c] for c in df.columns) for r in df.collect()), key=repr)


def _expired(spark, tables, years):
    last = max(r[0] for r in read_table(spark, tables, "sale_messages").select(F.date_format("timestamp", "yyyy-MM-dd")).collect())
    cutoff = dt.date(int(last[:4]) - years, int(last[5:7]), int(last[8:]))
    dates = {}
    for r in merge_order_lines(spark, tables).where("order_date is not null").collect():
        dates.setdefault(r.customer_id, []).append(r.order_date)
    return {c for c, found in dates.items() if max(found) < cutoff}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_details_of_expired_customers_go_from_every_store(spark, scale):
    tables, years = data_dir(scale), 1
    ops, star, expired = Operational.load(spark, tables), Star.load(spark, tables), _expired(spark, tables, 1)
    assert expired
    days = sorted({r[0] for r in ops.order_lines.where(F.col("customer_id").isin(list(expired)[:3])).select("order_date").collect()} - {None})
    extracts, target = run_folder(spark, "extract"), run_folder(spark, "expiry")
    write_extracts(ops, days, extracts)
    ingest = run_ingest(spark, tables, "quarantine")
    found = expire_customers(spark, tables, ingest, extracts, target, years)
    assert found.columns == star.customers_dim.columns and _rows(found) == _cleared(star.customers_dim, expired)
    customers = read_table(spark, target, "customers")
    assert _rows(customers) == _cleared(ops.customers, expired)
    events = spark.read.parquet(ingest.events)
    new = IngestPaths(target)
    assert _rows(spark.read.parquet(new.events).select(events.columns)) == _cleared(events, expired)

    # An old day that is loaded again brings nothing back.
    store = WarehouseStore(spark, run_folder(spark, "warehouse"), Star(star.facts, star.time_dim, found, star.products_dim))
    reload_days(spark, store, Operational(customers, ops.products, ops.order_lines), days, f"{target}/extracts-again")
    loaded = store.dimension("customers_dim").where(F.col("customer_id").isin(list(expired)))
    assert loaded.where("customer_name is not null or postal_code is not null").count() == 0
    # The replaced files of these days equal those exported from the cleared table.
    replaced = spark.read.option("header", True).csv(f"{target}/extracts/*/customers")
    again = spark.read.option("header", True).csv(f"{target}/extracts-again/*/customers")
    assert replaced.count() and replaced.exceptAll(again).count() == 0

    kept = {r[0] for r in recover_records(spark, ingest, ["yyyy-MM-dd", "M/d/yyyy"]).select("offset").collect()}
    assert {r[0] for r in recover_records(spark, new, ["yyyy-MM-dd", "M/d/yyyy"]).select("offset").collect()} == kept


# Made-up sale messages, some of them damaged on purpose.
MESSAGES = [
    (b'{"Customer ID": "A", "Customer Name": "Ann \\"B\\" C", "Postal Code": "01234", "City": "X"}', b'{"Customer ID": "A", "Customer Name": null, "Postal Code": null, "City": "X"}'),
    (b'{"Customer Name": "Ann", "Postal Code" : 1234.0, "Customer ID" : "\\u0041"}', b'{"Customer Name": null, "Postal Code" : null, "Customer ID" : "\\u0041"}'),
    (b'{"Order ID": "\xff\xfe", "Customer ID": "A", "Customer Name": "Z\xc3\xa9', b'{"Order ID": "\xff\xfe", "Customer ID": "A", "Customer Name": null'),
    (b'{"Customer ID": "A", "Customer Name": "Ann\\', b'{"Customer ID": "A", "Customer Name": null'),
    (b'{"Customer ID": "A", "Customer Name": ', b'{"Customer ID": "A", "Customer Name": '),
    (b'[{"Customer ID": "B", "Customer Name": "Bo"}, {"Customer ID": "A", "Customer Name": "Ann"}]', b'[{"Customer ID": "B", "Customer Name": null}, {"Customer ID": "A", "Customer Name": null}]'),
    (b'{"Customer ID": "A", "Customer Name": {"first": "Ann"}, "City": "X"}', b'{"Customer ID": "A", "Customer Name": null'),
    (b'{"Customer ID": 7, "Customer Name": "Sue"}', b'{"Customer ID": 7, "Customer Name": null}'),
    (b'{"Customer ID": "\xc3\x89", "Customer Name": "Eve"}', b'{"Customer ID": "\xc3\x89", "Customer Name": null}'),
    (b'{"Customer ID": "a", "Customer Name": "Al", "Notes": "\\"Customer ID\\": \\"A\\""}', None),
    (b'{"Customer ID": "B", "Customer Name": "Bo\xff"}', None),
    (b'{"Customer Name": "Nobody"}', None),
    (b"null", None),
    (b"", None),
    (None, None),
]


def test_names_go_from_damaged_messages(spark):
    long = json.dumps({"Notes": '"\\' * 200_000, "Customer ID": "A", "Customer Name": "x" * 200_000}).encode()
    cases = [*MESSAGES, (long, long.replace(b'"' + b"x" * 200_000 + b'"', b"null"))]
    records = spark.createDataFrame([("t", 0, i, value) for i, (value, _) in enumerate(cases)], "topic string, partition int, offset long, value binary")
    expired = spark.createDataFrame([("A",), ("7",), ("É",)], "customer_id string")
    once = clear_messages(records, expired)
    found = {r.offset: r.value if r.value is None else bytes(r.value) for r in once.collect()}
    assert found == {i: value if want is None else want for i, (value, want) in enumerate(cases)}
    assert _rows(clear_messages(once, expired)) == _rows(once)


def test_who_expires(spark):
    day = dt.date(2024, 2, 28)
    lines = [("old", dt.date(2024, 2, 27)), ("old", None), ("today", day), ("back", dt.date(2020, 1, 1)), ("back", dt.date(2025, 1, 1)), ("undated", None)]
    lines = spark.createDataFrame(lines, "customer_id string, order_date date")
    assert _rows(expired_customers(lines, day)) == [("old",)]
    assert _rows(expired_customers(lines, None)) == []
    rows = spark.createDataFrame([(None, "n", "p"), ("old", "n", "p"), ("old", None, "p")], "customer_id string, customer_name string, postal_code string")
    assert _rows(clear_customers(rows, expired_customers(lines, day))) == sorted([(None, "n", "p"), ("old", None, None), ("old", None, None)], key=repr)


def test_a_large_batch_is_written_by_several_tasks(spark):
    merging, path = "spark.sql.adaptive.coalescePartitions.enabled", run_folder(spark, "test-batches")
    before = spark.conf.get(merging)
    rows = spark.range(0, 50_000, 1, 1).selectExpr("int(id % 3) partition", "id offset", "string(id) text", "if(id < 10, 1, 0) batch_id")
    try:
        spark.conf.set(merging, "false")
        write_batches(rows, path)
    finally:
        spark.conf.set(merging, before)
    written = spark.read.parquet(path)
    assert _rows(written.select(rows.columns)) == _rows(rows)
    files = dict(map(tuple, written.select("batch_id", F.input_file_name()).distinct().groupBy("batch_id").count().collect()))
    assert files[0] > 3 and files[1] == 1
