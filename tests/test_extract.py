import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_dir, duck
from tillroll.operators.reports import sales_per_customer, star_view
from tillroll.plans import extract as x
from tillroll.plans import warehouse as w
from tillroll.schemas import CUSTOMERS, ORDER_LINES
from tillroll.session import run_folder
from tillroll.sources.extract import export_csv, extract_path, read_extract
from tillroll.sources.tables import Star

CASES = [
    (x.export_daily_orders, x.EXPORT_DAILY_ORDERS_SQL),
    (x.export_daily_customers, x.EXPORT_DAILY_CUSTOMERS_SQL),
    (x.export_daily_products, x.EXPORT_DAILY_PRODUCTS_SQL),
    (x.read_daily_extract, x.READ_DAILY_EXTRACT_SQL),
    (x.read_operational_table, x.READ_OPERATIONAL_TABLE_SQL),
    (w.write_clustered_facts, w.WRITE_CLUSTERED_FACTS_SQL),
    (w.customer_sales, w.CUSTOMER_SALES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_extract_jobs_match_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_csv_round_trip_keeps_every_value(spark):
    # Awkward values made up for the test: quotes, commas, newlines, padding,
    # leading zeros, accents, CJK, a literal backslash-N, empty and null text.
    texts = ['say "hi"', "a,b", "two\nlines", "  padded  ", "05408", "Brennñez", "東京", "\\N", "", None, '""', "x\r\ny"]
    customers = spark.createDataFrame(
        [(f"C-{i}", t, t, "US", t, "S", t, "R") for i, t in enumerate(texts)], CUSTOMERS
    )
    orders = spark.createDataFrame(
        [(f"O-{i}", dt.date(2025, 3, 4), None if i % 2 else dt.date(2025, 3, 9), t, f"C-{i}", "P-1", [12.1061, None, -3.5, 71.88999938964844][i % 4])
         for i, t in enumerate(texts)],
        ORDER_LINES,
    )
    base = run_folder(spark, "test-extract")
    for name, df in (("customers", customers), ("orders", orders)):
        export_csv(df, extract_path(base, "2025-03-04", name))
        back = read_extract(spark, base, dt.date(2025, 3, 4), name)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    # A rerun replaces the day's folder.
    export_csv(orders.limit(2), extract_path(base, "2025-03-04", "orders"))
    assert read_extract(spark, base, "2025-03-04", "orders").count() == 2


def test_clustered_layout(spark):
    tables = data_dir("sf0.001")
    store = w.write_clustered_star(spark, Star.load(spark, tables), run_folder(spark, "test-clustered"))
    seen = {}
    for path in glob.glob(store.path("sales_facts").replace("file:", "") + "/*.parquet"):
        rows = pq.read_table(path, columns=["customer_key", "time_key"]).to_pylist()
        pairs = [(r["customer_key"] is None, r["customer_key"] or 0, r["time_key"] is None, r["time_key"] or 0) for r in rows]
        assert pairs == sorted(pairs)
        for r in rows:
            assert seen.setdefault(r["customer_key"], path) == path
    dates = []
    for path in sorted(glob.glob(store.path("time_dim").replace("file:", "") + "/*.parquet")):
        dates += [d for d in pq.read_table(path, columns=["order_date"]).column(0).to_pylist()]
    known = [d for d in dates if d is not None]
    assert known == sorted(known)
    assert star_view(store.star()).count() == star_view(Star.load(spark, tables)).count()


def test_bucketed_facts_are_not_shuffled(spark):
    root = run_folder(spark, "test-bucketed")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = w.bucketed_star(spark, Star.load(spark, data_dir("sf0.001")), root, root.rsplit("/", 1)[1].replace("-", "_"), 8)
        plan = sales_per_customer(star)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert len(glob.glob(f"{root}/sales_facts".replace("file:", "") + "/*.parquet")) <= 8
