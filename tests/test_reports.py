import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from tillroll.operators import reports as ops
from tillroll.plans import reports as r

CASES = [
    (r.star_view, r.STAR_VIEW_SQL),
    (r.overall_kpis, r.OVERALL_KPIS_SQL),
    (r.category_trend, r.CATEGORY_TREND_SQL),
    (r.category_trend_quarterly, r.CATEGORY_TREND_QUARTERLY_SQL),
    (r.category_trend_monthly, r.CATEGORY_TREND_MONTHLY_SQL),
    (r.category_trend_daily, r.CATEGORY_TREND_DAILY_SQL),
    (r.segment_sales, r.SEGMENT_SALES_SQL),
    (r.region_sales, r.REGION_SALES_SQL),
    (r.state_sales, r.STATE_SALES_SQL),
    (r.yearly_sales, r.YEARLY_SALES_SQL),
    (r.report_totals_check, r.REPORT_TOTALS_CHECK_SQL),
    (r.sliced_state_sales, r.SLICED_STATE_SALES_SQL),
    (r.sliced_overall_kpis, r.SLICED_OVERALL_KPIS_SQL),
    (r.sliced_category_trend, r.SLICED_CATEGORY_TREND_SQL),
    (r.sliced_segment_sales, r.SLICED_SEGMENT_SALES_SQL),
    (r.sliced_region_sales, r.SLICED_REGION_SALES_SQL),
    (r.sliced_yearly_sales, r.SLICED_YEARLY_SALES_SQL),
    (r.ship_delay_report, r.SHIP_DELAY_REPORT_SQL),
    (r.customer_repeat_rate, r.CUSTOMER_REPEAT_RATE_SQL),
    (r.products_bought_together, r.PRODUCTS_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_report_totals_add_up(spark):
    rows = r.report_totals_check(spark, data_dir("sf0.001")).collect()
    assert {row.report for row in rows} == {"segment", "region", "state", "year", "category"}
    for row in rows:
        assert row.report_total == pytest.approx(row.overall_total, rel=1e-12)


def test_empty_slice(spark):
    tables = data_dir("sf0.001")
    kpis = r.sliced_overall_kpis(spark, tables, years=[1900], states=None).collect()
    assert [(k.total_sales, k.city_count) for k in kpis] == [(None, 0)]
    assert r.sliced_region_sales(spark, tables, years=[], states=None).count() == 0


@pytest.mark.parametrize("cities", [0, 1, 7, 100, 5000])
def test_approx_city_count(spark, cities):
    rows = spark.range(cities * 3).select(
        F.concat(F.lit("City "), (F.col("id") % max(cities, 1)).cast("string")).alias("city"),
        F.lit(1.5).alias("sales"),
    )
    got = ops.approx_overall_kpis(rows).collect()[0]
    if cities <= 100:
        assert got.city_count == cities
    else:
        assert abs(got.city_count - cities) <= 0.05 * cities
    assert got.total_sales == (None if cities == 0 else pytest.approx(4.5 * cities))


def test_approx_matches_exact_on_tables(spark):
    tables = data_dir("sf0.001")
    exact = r.overall_kpis(spark, tables).collect()[0]
    approx = r.approx_overall_kpis(spark, tables).collect()[0]
    assert approx.total_sales == exact.total_sales
    assert abs(approx.city_count - exact.city_count) <= max(0.05 * exact.city_count, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_last_year(spark, scale):
    tables = data_dir(scale)
    rows = r.category_sales_forecast(spark, tables).collect()
    sold = Counter()
    for s in r.category_trend_daily(spark, tables).where("order_date is not null").collect():
        sold[s.category, s.order_date.year, s.order_date.month] += s.total_sales or 0
    past = [row for row in rows if row.actual_sales is not None]
    assert len(rows) == 2 * len(past) == 24 * len({row.category for row in rows})
    assert len({(row.category, row.month) for row in rows}) == len(rows)
    for row in past:
        assert row.actual_sales == pytest.approx(sold[row.category, row.month.year, row.month.month])
    error = sum(abs(row.forecast_sales - row.actual_sales) for row in past)
    last_year = sum(abs(sold[row.category, row.month.year - 1, row.month.month] - row.actual_sales) for row in past)
    assert error <= last_year
