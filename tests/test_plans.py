"""The physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.operators import fold
from tillroll.operators.events import valid_events, validate_events
from tillroll.operators.reports import star_view
from tillroll.plans import dashboard, events
from tillroll.sources.tables import Star, read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_payload_is_parsed_once_per_row(spark):
    messages = read_table(spark, data_dir("sf0.001"), "sale_messages")
    plan = _plan(validate_events(messages).where(F.col("error").isNull()))
    # One struct parse below the fence; the key-list parse appears only in the
    # error label (projected and filtered), never copied per field.
    assert plan.count("from_json(") <= 3
    assert "Generate explode" in plan


def test_day_filter_reaches_the_scan(spark):
    plan = _plan(dashboard.daily_orders(spark, data_dir("sf0.001"), as_of="2025-12-31"))
    assert "PushedFilters: [IsNotNull(order_date), EqualTo(order_date,2025-12-31)]" in plan


def test_folds_aggregate_before_the_shuffle(spark):
    events = valid_events(validate_events(read_table(spark, data_dir("sf0.001"), "sale_messages")))
    plan = _plan(fold.fold_customers(events))
    assert "partial_min_by" in plan
    assert plan.index("partial_min_by") > plan.index("Exchange hashpartitioning(customer_id")


def test_customer_fold_shuffles_once(spark):
    plan = _plan(events.fold_customers(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(") == 1 and "Exchange hashpartitioning(customer_id" in plan


def test_star_view_broadcasts_only_the_date_dimension_explicitly(spark):
    plan = _plan(star_view(Star.load(spark, data_dir("sf0.001"))))
    assert "BroadcastHashJoin [time_key" in plan
    assert "ReadSchema: struct<time_key:bigint,order_date:date,year:int,quarter:int,month:int,day:int>" in plan
