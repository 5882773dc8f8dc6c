import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from tillroll.operators.recommend import recommend_products
from tillroll.plans import reports


def _popular(lines, top=10):
    """Offers found by going through all products for each customer."""
    buyers, bought = defaultdict(set), defaultdict(set)
    for customer, product, _ in lines:
        buyers[product].add(customer)
        bought[customer].add(product)
    order = sorted(buyers, key=lambda p: (-len(buyers[p]), p))
    offers = {c: [p for p in order if p not in own][:top] for c, own in bought.items()}
    return {(c, i + 1, p) for c, found in offers.items() for i, p in enumerate(found)}


def _expected(lines):
    latest = max(d for *_, d in lines if d)
    recent = [r for r in lines if r[2] and r[2] > latest - dt.timedelta(90)]
    hits = {r[:2] for r in recent}
    past = _popular([r for r in lines if r not in set(recent)])
    return {("backtest", c, i, p, (c, p) in hits) for c, i, p in past} | {("next", *r, None) for r in _popular(lines)}


def test_small_table(spark):
    day = dt.date(2025, 6, 1)
    lines = [("a", "p1", day), ("a", "p2", None), ("b", "p1", day - dt.timedelta(89)), ("b", "p1", day - dt.timedelta(90)), ("c", "p3", None), ("c", "p3", None)]
    lines += [("all", f"p{i}", None) for i in range(1, 25)]
    found = recommend_products(spark.createDataFrame(lines, "customer_id string, product_id string, order_date date"))
    assert {tuple(r) for r in found.collect()} == _expected(lines)
    assert found.where("customer_id = 'all'").count() == 0
    assert recommend_products(found.sparkSession.createDataFrame([], "customer_id string, product_id string, order_date date")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_brute_force(spark, scale):
    rows = pq.read_table(f"{data_dir(scale)}/order_lines.parquet").to_pylist()
    lines = [(r["customer_id"], r["product_id"], r["order_date"]) for r in rows]
    found = reports.recommend_products(spark, data_dir(scale)).collect()
    assert {tuple(r) for r in found} == _expected(lines) and len(found) == len(_expected(lines))
