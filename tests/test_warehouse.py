import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_rules as rules
from conftest import assert_same_rows, data_dir, duck
from tillroll.operators import warehouse as wh
from tillroll.plans import warehouse as w
from tillroll.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS
from tillroll.session import run_folder
from tillroll.sources.store import WarehouseStore, import_star
from tillroll.sources.tables import Operational, Star

SCALES = os.environ.get("TEST_SCALES", "sf0.001,odd").split(",")

SQL_CASES = [
    (w.build_time_dim, w.BUILD_TIME_DIM_SQL),
    (w.build_customers_dim, w.BUILD_CUSTOMERS_DIM_SQL),
    (w.build_products_dim, w.BUILD_PRODUCTS_DIM_SQL),
    (w.natural_sales_facts, w.NATURAL_SALES_FACTS_SQL),
    (w.build_sales_facts, w.BUILD_SALES_FACTS_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_first_load_matches_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def _load(tables):
    t = {n: pq.read_table(f"{tables}/{n}.parquet").to_pylist() for n in
         ("time_dim", "customers_dim", "products_dim", "sales_facts", "order_lines", "customers", "products")}
    return t


def _daily_load(t, day):
    """Load one day the plain way: extend dimensions, then replace the day's facts."""
    lines = t["order_lines"]
    if any(l["order_date"] == day for l in lines) and not any(r["order_date"] == day for r in t["time_dim"]):
        t["time_dim"].append({"time_key": max(r["time_key"] for r in t["time_dim"]) + 1, "order_date": day,
                              "year": day.year, "quarter": (day.month - 1) // 3 + 1, "month": day.month, "day": day.day})
    cust = {c["customer_id"]: c for c in t["customers"]}
    prod = {p["product_id"]: p for p in t["products"]}
    loaded = [l for l in lines if l["order_date"] == day and l["customer_id"] in cust and l["product_id"] in prod]
    for dim, key, ids, src in (("customers_dim", "customer_key", "customer_id", cust), ("products_dim", "product_key", "product_id", prod)):
        have = {r[ids] for r in t[dim]}
        top = max(r[key] for r in t[dim])
        for i, new_id in enumerate(sorted({l[ids] for l in loaded} - have)):
            t[dim].append({key: top + 1 + i, **src[new_id]})
    tkey = min(r["time_key"] for r in t["time_dim"] if r["order_date"] == day) if loaded else None
    ckey, pkey = {}, {}
    for r in t["customers_dim"]:
        ckey[r["customer_id"]] = min(ckey.get(r["customer_id"], r["customer_key"]), r["customer_key"])
    for r in t["products_dim"]:
        pkey[r["product_id"]] = min(pkey.get(r["product_id"], r["product_key"]), r["product_key"])
    day_keys = {r["time_key"] for r in t["time_dim"] if r["order_date"] == day}
    cid = {r["customer_key"]: r["customer_id"] for r in t["customers_dim"]}
    pid = {r["product_key"]: r["product_id"] for r in t["products_dim"]}
    old = {}
    for f in t["sales_facts"]:
        if f["time_key"] in day_keys and f["customer_key"] in cid and f["product_key"] in pid:
            ids = (f["order_id"], pid[f["product_key"]], cid[f["customer_key"]])
            old[ids] = min(old.get(ids, f["sales_key"]), f["sales_key"])
    top = max((f["sales_key"] for f in t["sales_facts"]), default=0)
    new = []
    fresh = sorted((l for l in loaded if (l["order_id"], l["product_id"], l["customer_id"]) not in old),
                   key=lambda l: (l["order_id"], l["product_id"], l["customer_id"]))
    numbering = {id(l): top + 1 + i for i, l in enumerate(fresh)}
    for l in loaded:
        ids = (l["order_id"], l["product_id"], l["customer_id"])
        new.append({"sales_key": old.get(ids, numbering.get(id(l))), "order_id": l["order_id"], "time_key": tkey,
                    "customer_key": ckey[l["customer_id"]], "product_key": pkey[l["product_id"]], "sales": l["sales"]})
    t["sales_facts"] = [f for f in t["sales_facts"] if f["time_key"] not in day_keys] + new


def _facts_of(t, days):
    keys = {r["time_key"] for r in t["time_dim"] if r["order_date"] in days}
    return sorted(tuple(f.values()) for f in t["sales_facts"] if f["time_key"] in keys)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _latest(t):
    return max(l["order_date"] for l in t["order_lines"] if l["order_date"] is not None)


@pytest.mark.parametrize("scale", SCALES)
def test_increments_match_daily_load(spark, scale):
    tables = data_dir(scale)
    t = _load(tables)
    day = _latest(t)
    _daily_load(t, day)
    assert _rows(w.increment_time_dim(spark, tables)) == sorted(tuple(r.values()) for r in t["time_dim"])
    assert _rows(w.increment_customers_dim(spark, tables)) == sorted(tuple(r.values()) for r in t["customers_dim"])
    assert _rows(w.increment_products_dim(spark, tables)) == sorted(tuple(r.values()) for r in t["products_dim"])
    assert _rows(w.increment_sales_facts(spark, tables)) == _facts_of(t, {day})


@pytest.mark.parametrize("scale", SCALES)
def test_replay_matches_day_by_day_loads(spark, scale):
    tables = data_dir(scale)
    t = _load(tables)
    start = max(r["order_date"] for r in t["time_dim"] if r["order_date"] is not None)
    days = [start + dt.timedelta(days=i) for i in range(1, (_latest(t) - start).days + 1)]
    for day in days:
        _daily_load(t, day)
    assert _rows(w.replay_daily_loads(spark, tables)) == _facts_of(t, set(days))


@pytest.mark.parametrize("scale", SCALES)
def test_reload_of_late_days_matches_day_by_day_loads(spark, scale):
    tables = data_dir(scale)
    t = _load(tables)
    late = set()
    for e in rules.valid_events(rules.load_messages(tables)):
        ts = e["timestamp"]
        ts = (ts - ts.utcoffset()).replace(tzinfo=None) if ts.tzinfo else ts
        if e["order_date"] is not None and ts.date() > e["order_date"]:
            late.add(e["order_date"])
    for day in sorted(late):
        _daily_load(t, day)
    assert _rows(w.reload_late_days(spark, tables)) == _facts_of(t, late)


@pytest.mark.parametrize("over_base", [True, False])
def test_one_pass_load_equals_sequential_loads(spark, over_base):
    # A few loaded days, including days already in the warehouse and a day
    # whose old facts hold the largest key, loaded in one pass.
    tables = data_dir("sf0.001")
    t = _load(tables)
    loaded_days = sorted({r["order_date"] for r in t["time_dim"] if r["order_date"] is not None})
    top_fact = max(t["sales_facts"], key=lambda f: f["sales_key"])
    top_day = next(r["order_date"] for r in t["time_dim"] if r["time_key"] == top_fact["time_key"])
    days = sorted({loaded_days[0], loaded_days[len(loaded_days) // 2], top_day, _latest(t)})
    for day in days:
        _daily_load(t, day)
    ops = Operational.load(spark, tables)
    star, folder = Star.load(spark, tables), run_folder(spark, "test-warehouse")
    store = WarehouseStore(spark, folder, star) if over_base else import_star(spark, star, folder)
    w.load_days(store, ops.order_lines, ops.customers, ops.products, days)
    assert _rows(store.facts_of_days(days)) == _facts_of(t, set(days))
    if over_base:  # no other day was written
        assert {r[0] for r in spark.read.parquet(store.path("sales_facts")).select("load_date").distinct().collect()} <= set(days)
    # Loading the same days again changes nothing.
    before = _rows(store.facts())
    w.load_days(store, ops.order_lines, ops.customers, ops.products, days)
    assert _rows(store.facts()) == before
    assert sorted(before) == sorted(tuple(f.values()) for f in t["sales_facts"])
    # The key ledger matches the stored facts day by day.
    summary = spark.read.parquet(store.path("sales_facts")).groupBy("load_date").agg(F.max("sales_key"), F.count(F.lit(1)))
    assert _rows(store.key_ledger().where("facts > 0")) == _rows(summary)


def test_reload_parses_each_extract_once(spark, tmp_path, monkeypatch):
    lines = [("O-1", dt.date(2025, 1, 1), None, None, "C-1", "P-1", 1.0), ("O-2", dt.date(2025, 1, 1), None, None, "C-1", "P-1", 2.0)]
    customers, products = [("C-1", "Ann", *[None] * 6)], [("P-1", "Desk", None, None)]
    ops = Operational(*(spark.createDataFrame(r, s) for r, s in ((customers, CUSTOMERS), (products, PRODUCTS), (lines, ORDER_LINES))))
    loaded = []
    monkeypatch.setattr(w, "load_days", lambda store, *tables: loaded.extend(tables[:3]))
    w.reload_days(spark, None, ops, [dt.date(2025, 1, 1)], str(tmp_path))
    assert [t.count() for t in loaded] == [2, 1, 1]
    assert not [f for t in loaded for f in t.inputFiles() if f.endswith(".csv")]


def test_loaded_lines_are_matched_once(spark):
    tables = data_dir("sf0.001")
    ops, star = Operational.load(spark, tables), Star.load(spark, tables)
    store, days = WarehouseStore(spark, run_folder(spark, "test-warehouse"), star), [_latest(_load(tables))]
    dims = (star.time_dim, star.customers_dim, star.products_dim)
    facts = wh.load_days_facts(store.dated_facts_of_days(days), *dims, ops.order_lines, ops.customers, ops.products, days, 0)
    assert facts.inputFiles() == []  # stored rows, not the tables joined anew
