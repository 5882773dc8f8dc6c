import pytest

from conftest import assert_same_rows, data_dir, duck
from tillroll.plans import dashboard as d

CASES = [
    (d.daily_orders, d.DAILY_ORDERS_SQL, ()),
    (d.daily_product_lines, d.DAILY_PRODUCT_LINES_SQL, ()),
    (d.daily_total_sales, d.DAILY_TOTAL_SALES_SQL, ()),
    (d.daily_order_count, d.DAILY_ORDER_COUNT_SQL, ()),
    (d.daily_kpi_json, d.DAILY_KPI_JSON_SQL, ("kpis",)),
    (d.kpis_by_date, d.KPIS_BY_DATE_SQL, ()),
    (d.daily_top_products, d.DAILY_TOP_PRODUCTS_SQL, ()),
    (d.daily_category_sales, d.DAILY_CATEGORY_SALES_SQL, ()),
    (d.daily_category_share, d.DAILY_CATEGORY_SHARE_SQL, ()),
    (d.top_products_series, d.TOP_PRODUCTS_SERIES_SQL, ()),
    (d.category_share_series, d.CATEGORY_SHARE_SERIES_SQL, ()),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_dashboard_matches_sql(spark, scale, job, sql, json_cols):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql, json_cols)


def test_orders_of_a_chosen_day(spark):
    tables = data_dir("sf0.001")
    latest = d.daily_orders(spark, tables, as_of="latest")
    assert not latest.isEmpty()
    assert_same_rows(latest, duck(tables), d.LATEST_ORDERS_SQL)
