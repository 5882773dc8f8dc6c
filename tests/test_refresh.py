import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import data_dir
from tillroll.operators.events import valid_events, validate_events
from tillroll.operators.fold import merge_customers, merge_order_lines, merge_products
from tillroll.operators.reports import SUMMARY_KEY, category_trend, kpis_of_days, overall_kpis, report_summary, sales_by, star_view
from tillroll.plans import refresh as plan
from tillroll.plans.events import resent_sales
from tillroll.plans.refresh import REFRESHED_COLUMNS, Refresh, ReportStore, refresh_report_summary, refresh_warehouse, refreshed_overall_kpis, withdraw_resent_sales
from tillroll.schemas import LINE_KEY, RECORD_KEY
from tillroll.session import run_folder
from tillroll.sources.extract import read_days
from tillroll.sources.messages import read_messages
from tillroll.sources.tables import Operational, Star, read_table


def _rows(df):
    return sorted(tuple(r) for r in df.withColumn("sales", F.round("sales", 2)).select("order_id", "order_date", "customer_id", "product_id", "sales").collect())


def _expected(spark, tables):
    """Merged lines of the touched days whose customer and product are known."""
    ops, events = Operational.load(spark, tables), valid_events(validate_events(read_table(spark, tables, "sale_messages")))
    lines = merge_order_lines(ops.order_lines, events)
    days = lines.join(events.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi").where("order_date is not null").select("order_date").distinct()
    lines = lines.join(days, "order_date", "left_semi").join(merge_customers(ops.customers, events), "customer_id", "left_semi")
    return lines.join(merge_products(ops.products, events), "product_id", "left_semi")


def _key(rows):
    return [(r[:4], None if r[4] is None else pytest.approx(r[4], rel=1e-6, abs=0.02)) for r in rows]


def test_refresh_loads_the_touched_days_once(spark):
    tables, root = data_dir("sf0.001"), run_folder(spark, "test-refresh")
    found = refresh_warehouse(spark, tables, root)
    assert found.columns == REFRESHED_COLUMNS
    want = _rows(_expected(spark, tables))
    assert [(r[:4], r[4]) for r in _rows(found)] == _key(want)

    state = Refresh(spark, root, f"{root}/extracts", Operational.load(spark, tables), Star.load(spark, tables))
    days = sorted({r[1] for r in want})
    extract = read_days(spark, f"{root}/extracts", days, "orders")
    assert extract.count() == state.tables().order_lines.where(F.col("order_date").isin(days)).count()
    facts = sorted(map(tuple, state.warehouse.facts().collect()), key=repr)
    assert refresh_warehouse(spark, tables, root).collect() == []
    assert sorted(map(tuple, state.warehouse.facts().collect()), key=repr) == facts


def test_later_messages_add_to_what_is_there(spark):
    tables, root = data_dir("sf0.001"), run_folder(spark, "test-refresh")
    state = Refresh(spark, root, f"{root}/extracts", Operational.load(spark, tables), Star.load(spark, tables))
    messages = read_messages(spark, tables)
    middle = messages.agg(F.expr("percentile_approx(timestamp, 0.97)")).first()[0]
    first = state.run(messages.where(F.col("timestamp") < middle))
    later = state.run(messages)
    assert first and later and len(later) < len(first)
    both = state.warehouse.dated_facts_of_days(sorted({*first, *later}))
    want = _expected(spark, tables).groupBy("order_date").count().collect()
    assert {tuple(r) for r in both.groupBy("load_date").count().collect()} == {tuple(r) for r in want}


def test_summary_follows_the_reloaded_days(spark):
    tables, root = data_dir("sf0.001"), run_folder(spark, "test-summary")
    found = refresh_report_summary(spark, tables, root)
    star = star_view(Refresh(spark, root, f"{root}/extracts", Operational.load(spark, tables), Star.load(spark, tables)).warehouse.star())

    def rows(df):
        return {tuple(r)[:-1]: None if r[-1] is None else pytest.approx(r[-1]) for r in df.collect()}

    assert found.count() == len(rows(found)) and rows(found) == rows(report_summary(star))
    kpis, wanted = refreshed_overall_kpis(spark, tables, root, "2023-01-01", "2024-06-30").first(), overall_kpis(star.where("order_date between '2023-01-01' and '2024-06-30'")).first()
    assert kpis.total_sales == pytest.approx(wanted.total_sales) and kpis.city_count == pytest.approx(wanted.city_count, rel=0.05)
    by_year = found.withColumn("year", F.year("order_date")).withColumnRenamed("total_sales", "sales")
    assert rows(sales_by(by_year, "year", "category")) == rows(category_trend(star))


def _lines(df):
    return {tuple(r[c] for c in LINE_KEY): (*r[1:4], None if r.sales is None else pytest.approx(r.sales, abs=1e-6)) for r in df.collect()}


def test_withdrawn_records_never_count(spark):
    tables, root = data_dir("sf0.001"), run_folder(spark, "test-withdraw")
    initial, messages = Operational.load(spark, tables), read_messages(spark, tables)
    events = valid_events(validate_events(messages))
    state = Refresh(spark, root, f"{root}/extracts", initial, Star.load(spark, tables))
    middle = messages.agg(F.expr("percentile_approx(timestamp, 0.97)")).first()[0]
    state.run(messages.where(F.col("timestamp") < middle))
    # Some were merged already, some arrive later; lines that only they created go.
    withdrawn = events.where("offset % 5 = 1").select(*RECORD_KEY)
    days = state.run(messages, withdrawn=withdrawn)
    want = _lines(merge_order_lines(initial.order_lines, events.join(withdrawn, RECORD_KEY, "left_anti")))
    assert _lines(state.tables().order_lines) == want and len(want) < merge_order_lines(initial.order_lines, events).count()
    loaded = star_view(state.warehouse.star()).where(F.col("order_date").isin(days)).select(*LINE_KEY).distinct()
    assert loaded.join(state.tables().order_lines, LINE_KEY, "left_anti").count() == 0
    assert state.run(messages, withdrawn=withdrawn) == [] and state.run(messages) == []


def test_resent_sales_count_once(spark):
    tables = data_dir("sf0.001")
    extra = {}
    for r in resent_sales(spark, tables).collect():
        line = tuple(r[c] for c in LINE_KEY)
        extra[line] = extra.get(line, 0) + (r.extra_sales or 0)
    before = merge_order_lines(read_table(spark, tables, "order_lines"), valid_events(validate_events(read_messages(spark, tables))))
    before, after = ({tuple(r[c] for c in LINE_KEY): r.sales for r in df.collect()} for df in (before, withdraw_resent_sales(spark, tables)))
    assert extra and {k: v and v - extra.get(k, 0) for k, v in before.items()} == {k: v and pytest.approx(v, abs=1e-6) for k, v in after.items()}


def test_resent_messages_are_parsed_once(spark, monkeypatch):
    parsed, seen = [], []
    monkeypatch.setattr(plan.ev, "validate_events", lambda *a, **k: parsed.append(a) or validate_events(*a, **k))
    # Only the events are stored, no day is loaded.
    monkeypatch.setattr(Refresh, "run", lambda self, messages, withdrawn: seen.append((self._new_events(messages, 0), withdrawn)))
    withdraw_resent_sales(spark, data_dir("sf0.001"))
    events, withdrawn = seen[0]
    assert len(parsed) == 1 and events.count() == valid_events(validate_events(read_messages(spark, data_dir("sf0.001")))).count()
    assert all("sale_messages" not in f for f in withdrawn.inputFiles())


def test_report_store_replaces_days_without_a_file_for_each(spark):
    columns = ", ".join(f"{c} {'date' if c == 'order_date' else 'double' if c == 'sales' else 'string'}" for c in [*SUMMARY_KEY, "city", "sales"])
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(300)]

    def star(amounts):
        return spark.createDataFrame([(day, "c", None, "r", "s", f"city {day}", sales) for day, sales in amounts], columns)

    reports = ReportStore(spark, run_folder(spark, "test-reports"))
    assert not reports.exists()
    reports.store(star([*((day, 1.0) for day in days), (None, 7.0)]), [])
    # The second day is left without facts, the last one is new.
    reports.store(star([(days[0], 2.0), (days[0], 3.0), (dt.date(2025, 1, 1), 4.0)]), [*days[:2], dt.date(2025, 1, 1)])
    reports.store(star([(days[0], 6.0)]), days[:1])
    summary, cities = reports.read()
    assert sorted(map(repr, summary.select("order_date", "facts", "total_sales").collect())) == sorted(
        repr(Row(order_date=day, facts=1, total_sales=sales)) for day, sales in [(days[0], 6.0), *((day, 1.0) for day in days[2:]), (dt.date(2025, 1, 1), 4.0), (None, 7.0)]
    )
    assert cities.count() == 301 and kpis_of_days(summary, cities).first().total_sales == 315.0
    assert len(summary.inputFiles()) < 100
