"""Ten hand-made sale events sent in two batches, with the results they must give."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import daily, reports
from tillroll.operators.events import valid_events, validate_events
from tillroll.operators.fold import fold_customers, fold_order_lines, fold_products, merge_customers, merge_order_lines, merge_products
from tillroll.plans.warehouse import first_load
from tillroll.schemas import MESSAGES
from tillroll.session import run_folder
from tillroll.sources.tables import Operational

# Events made up for the test: (order, date, ship mode, customer, segment,
# city, state, postal code, product, product name, category, sales).
EVENTS = [
    ("O-1", "2024-12-31", "Standard", "C-1", "Consumer", "Burlington", "Vermont", "05408", "P-1", 'Frame, 12" x 9"', "Furniture", 100),
    ("O-2", "2025-03-04", "Standard", "C-1", "Consumer", "Austin", "Texas", "78701", "P-2", "Stapler", "Office Supplies", 10.005),
    ("O-2", "2025-03-04", "Standard", "C-1", "Consumer", "Austin", "Texas", "78701", "P-3", "Stapler", "Office Supplies", 20),
    ("O-3", "2025-03-04", "Standard", "C-2", "Corporate", "Springfield", "Illinois", "62701", "P-4", "Phone", "Technology", 200),
    ("O-3", "2025-03-04", "Standard", "C-2", "Corporate", "Springfield", "Illinois", "62701", "P-5", "Desk", "Furniture", 150),
    ("O-1", "2025-03-04", "Same Day", "C-1", "Consumer", "Austin", "Texas", "78701", "P-1", "Renamed frame", "Furniture", 50),
    ("O-4", "2025-03-04", "Standard", "C-3", "Home Office", "Springfield", "Oregon", None, "P-1", "Renamed frame", "Furniture", 40),
    ("O-4", "2025-03-04", "Standard", "C-3", "Home Office", "Springfield", "Oregon", "97477", "P-6", "Cable", "Technology", 5),
    ("O-4", "2025-03-04", "Standard", "C-3", "Home Office", "Springfield", "Oregon", "97477", "P-7", "Binder", "Office Supplies", 5),
    ("O-3", "2025-03-04", "Standard", "C-2", "Corporate", "Springfield", "Illinois", "62701", "P-4", "Phone", "Technology", 200),
]
DAY = dt.date(2025, 3, 4)


def _message(seq, e):
    order, date, mode, cust, segment, city, state, postal, prod, name, category, sales = e
    payload = {
        "Order ID": order, "Order Date": date, "Ship Date": date, "Ship Mode": mode, "Customer ID": cust,
        "Customer Name": f"Name {cust}", "Segment": segment, "Country": "United States", "City": city,
        "State": state, "Postal Code": postal, "Region": "Region", "Product ID": prod, "Product Name": name,
        "Category": category, "Sub-Category": "Sub", "Sales": sales,
    }
    return ("sales", 0, seq, dt.datetime(2026, 1, 1, 0, 0, seq), None, json.dumps(payload).encode())


@pytest.fixture(scope="module")
def batches(spark):
    rows = [_message(i + 1, e) for i, e in enumerate(EVENTS)]
    first = valid_events(validate_events(spark.createDataFrame(rows[:5], MESSAGES)))
    second = valid_events(validate_events(spark.createDataFrame(rows[5:], MESSAGES)))
    return first, second


@pytest.fixture(scope="module")
def tables(spark, batches):
    first, second = batches
    everything = first.unionByName(second)
    lines = fold_order_lines(everything).withColumn("sales", F.col("sales").cast("double"))
    return Operational(fold_customers(everything), fold_products(everything), lines)


def test_first_whole_row_wins(tables):
    customers = {r.customer_id: r for r in tables.customers.collect()}
    assert len(customers) == 3
    assert (customers["C-1"].city, customers["C-1"].postal_code) == ("Burlington", "05408")
    assert customers["C-3"].postal_code is None
    products = {r.product_id: r.product_name for r in tables.products.collect()}
    assert len(products) == 7 and products["P-1"] == 'Frame, 12" x 9"'


def test_order_lines_keep_first_dates_and_add_sales(spark, batches):
    first, second = batches
    lines = {(r.order_id, r.product_id): r for r in fold_order_lines(first.unionByName(second)).collect()}
    assert len(lines) == 8
    assert (lines["O-1", "P-1"].sales, lines["O-1", "P-1"].order_date, lines["O-1", "P-1"].ship_mode) == (
        Decimal("150.0000"), dt.date(2024, 12, 31), "Standard")
    assert lines["O-3", "P-4"].sales == Decimal("400.0000")


def test_batch_boundaries_do_not_matter(spark, batches, tables):
    first, second = batches
    empty = tables.customers.limit(0)
    customers = merge_customers(merge_customers(empty, first), second)
    assert sorted(map(tuple, customers.collect())) == sorted(map(tuple, tables.customers.collect()))
    products = merge_products(merge_products(tables.products.limit(0), first), second)
    assert sorted(map(tuple, products.collect())) == sorted(map(tuple, tables.products.collect()))
    lines = merge_order_lines(merge_order_lines(tables.order_lines.limit(0), first), second)
    assert sorted(map(tuple, lines.collect())) == sorted(map(tuple, tables.order_lines.collect()))


def test_daily_dashboard(tables):
    kpis = daily.daily_kpis(tables.order_lines, DAY).collect()[0]
    assert (kpis.total_sales, kpis.total_orders) == (630.01, 7)
    top = [(r.rank, r.product_name, r.total_sales) for r in daily.daily_top_products(tables.products, tables.order_lines, DAY).collect()]
    assert top == [(1, "Phone", 400.0), (2, "Desk", 150.0), (3, 'Frame, 12" x 9"', 40.0), (4, "Stapler", 30.005), (5, "Binder", 5.0)]
    share = {r.category: (r.total_sales, r.share_pct) for r in daily.daily_category_share(tables.products, tables.order_lines, DAY).collect()}
    assert share == {"Technology": (405.0, 64.3), "Furniture": (190.0, 30.2), "Office Supplies": (35.005, 5.6)}
    empty = daily.top_products_series(tables.products, tables.order_lines, dt.date(1990, 1, 1)).collect()[0]
    assert (empty.labels, empty.values) == (["No Data"], [0.0])
    empty = daily.category_share_series(tables.products, tables.order_lines, dt.date(1990, 1, 1)).collect()[0]
    assert (empty.labels, empty.values) == (["No Data"], [1.0])
    none = daily.daily_kpis(tables.order_lines, dt.date(1990, 1, 1)).collect()[0]
    assert (none.total_sales, none.total_orders) == (0.0, 0)


def test_reports_follow_first_seen_geography(spark, tables):
    store = first_load(spark, tables, run_folder(spark, "test-hand-made"))
    star = reports.star_view(store.star())
    kpis = reports.overall_kpis(star).collect()[0]
    assert (kpis.total_sales, kpis.city_count) == (pytest.approx(780.005), 2)
    assert {r.year: r.total_sales for r in reports.yearly_sales(star).collect()} == {2024: 150.0, 2025: pytest.approx(630.005)}
    states = {r.state: r.total_sales for r in reports.state_sales(star).collect()}
    assert states == {"Illinois": 550.0, "Vermont": pytest.approx(180.005), "Oregon": 50.0}


def test_amount_too_large_stops_the_fold(spark):
    event = ("t", 0, 1, dt.datetime(2026, 1, 1), "o", dt.date(2026, 1, 1), None, None, "c", "p", Decimal(60_000_000_000_000))
    schema = "topic string, partition int, offset long, timestamp timestamp, order_id string, order_date date, ship_date date, ship_mode string, customer_id string, product_id string, sales decimal(18,4)"
    events = spark.createDataFrame([event, ("t", 0, 2, *event[3:])], schema)
    with pytest.raises(Exception, match="amount too large"):
        fold_order_lines(events).collect()
    lines = spark.createDataFrame([], "order_id string, order_date date, ship_date date, ship_mode string, customer_id string, product_id string, sales double")
    assert merge_order_lines(lines, events).first()["sales"] == 1.2e14
