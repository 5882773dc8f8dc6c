"""Historical report jobs over a stored star schema.

Each job takes ``(spark, tables_dir)``; the sliced reports also take the
dashboard's year and state slicers (``None``: no filter). The ``*_SQL``
constants state each result in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, forecast
from tillroll.operators.recommend import recommend_products as _recommend_products
from tillroll.operators import reports as r
from tillroll.sources.tables import Star, read_table

# The slicer preset of the dashboard: two recent years, the three largest states.
PRESET_YEARS = (2024, 2025)
PRESET_STATES = ("California", "New York", "Texas")


def _star(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.star_view(Star.load(spark, tables_dir))


def _sliced(spark, tables_dir, years, states) -> DataFrame:
    return r.slice_sales(_star(spark, tables_dir), years, states)


def star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir)


STAR_VIEW_SQL = """
SELECT f.sales_key, f.order_id, t.order_date, t.year, t.quarter, t.month, t.day,
       c.customer_id, c.customer_name, c.segment, c.country, c.city, c.state, c.postal_code, c.region,
       p.product_id, p.product_name, p.category, p.sub_category, f.sales
FROM sales_facts f
JOIN time_dim t ON f.time_key = t.time_key
JOIN customers_dim c ON f.customer_key = c.customer_key
JOIN products_dim p ON f.product_key = p.product_key
"""
_TOTAL = "CAST(sum(TRY_CAST(sales AS DECIMAL(38,10))) AS DOUBLE) AS total_sales"


def _slice_sql(years, states) -> str:
    conditions = []
    if years is not None:
        conditions.append("year IN (" + ", ".join(str(int(y)) for y in years) + ")" if years else "FALSE")
    if states is not None:
        quoted = ", ".join("'" + s.replace("'", "''") + "'" for s in states)
        conditions.append(f"state IN ({quoted})" if states else "FALSE")
    where = " AND ".join(conditions) or "TRUE"
    return f"(SELECT * FROM ({STAR_VIEW_SQL}) WHERE {where})"


def _by_sql(source: str, *columns: str) -> str:
    keys = ", ".join(columns)
    return f"SELECT {keys}, {_TOTAL} FROM {source} GROUP BY {keys}"


def _share_sql(source: str, column: str) -> str:
    return f"""
SELECT {column}, CAST(e AS DOUBLE) AS total_sales,
       CASE WHEN e IS NULL OR sum(e) OVER () IS NULL OR sum(e) OVER () = 0 THEN NULL
            ELSE CAST(round(100 * e / sum(e) OVER (), 1) AS DOUBLE) END AS share_pct
FROM (SELECT {column}, sum(TRY_CAST(sales AS DECIMAL(38,10))) AS e FROM {source} GROUP BY {column})
"""


def _kpis_sql(source: str) -> str:
    return f"SELECT {_TOTAL}, count(DISTINCT city) AS city_count FROM {source}"


_ALL = f"({STAR_VIEW_SQL})"
_PRESET = _slice_sql(PRESET_YEARS, PRESET_STATES)


def overall_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.overall_kpis(_star(spark, tables_dir))


OVERALL_KPIS_SQL = _kpis_sql(_ALL)


def approx_overall_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.approx_overall_kpis(_star(spark, tables_dir))


def category_trend(spark: SparkSession, tables_dir: str, grain: str = "year") -> DataFrame:
    return r.category_trend(_star(spark, tables_dir), grain)


CATEGORY_TREND_SQL = _by_sql(_ALL, "year", "category")


def category_trend_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.category_trend(_star(spark, tables_dir), "quarter")


CATEGORY_TREND_QUARTERLY_SQL = _by_sql(_ALL, "year", "quarter", "category")


def category_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.category_trend(_star(spark, tables_dir), "month")


CATEGORY_TREND_MONTHLY_SQL = _by_sql(_ALL, "year", "month", "category")


def category_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.category_trend(_star(spark, tables_dir), "day")


CATEGORY_TREND_DAILY_SQL = _by_sql(_ALL, "order_date", "category")


def segment_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.segment_sales(_star(spark, tables_dir))


SEGMENT_SALES_SQL = _share_sql(_ALL, "segment")


def region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.region_sales(_star(spark, tables_dir))


REGION_SALES_SQL = _by_sql(_ALL, "region")


def state_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.state_sales(_star(spark, tables_dir))


STATE_SALES_SQL = _by_sql(_ALL, "state")


def yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.yearly_sales(_star(spark, tables_dir))


YEARLY_SALES_SQL = _by_sql(_ALL, "year")


def report_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.report_totals_check(_star(spark, tables_dir))


def _report_total_sql(name: str, report: str) -> str:
    return (
        f"SELECT '{name}' AS report, CAST(sum(TRY_CAST(total_sales AS DECIMAL(38,10))) AS DOUBLE) AS report_total, "
        f"(SELECT total_sales FROM ({OVERALL_KPIS_SQL})) AS overall_total FROM ({report})"
    )


REPORT_TOTALS_CHECK_SQL = " UNION ALL ".join(
    _report_total_sql(name, sql)
    for name, sql in [
        ("segment", SEGMENT_SALES_SQL),
        ("region", REGION_SALES_SQL),
        ("state", STATE_SALES_SQL),
        ("year", YEARLY_SALES_SQL),
        ("category", CATEGORY_TREND_SQL),
    ]
)


def sliced_state_sales(spark: SparkSession, tables_dir: str, years=PRESET_YEARS, states=PRESET_STATES) -> DataFrame:
    return r.state_sales(_sliced(spark, tables_dir, years, states))


SLICED_STATE_SALES_SQL = _by_sql(_PRESET, "state")


def sliced_overall_kpis(spark: SparkSession, tables_dir: str, years=PRESET_YEARS, states=PRESET_STATES) -> DataFrame:
    return r.overall_kpis(_sliced(spark, tables_dir, years, states))


SLICED_OVERALL_KPIS_SQL = _kpis_sql(_PRESET)


def sliced_category_trend(spark: SparkSession, tables_dir: str, years=PRESET_YEARS, states=PRESET_STATES) -> DataFrame:
    return r.category_trend(_sliced(spark, tables_dir, years, states), "year")


SLICED_CATEGORY_TREND_SQL = _by_sql(_PRESET, "year", "category")


def sliced_segment_sales(spark: SparkSession, tables_dir: str, years=PRESET_YEARS, states=PRESET_STATES) -> DataFrame:
    return r.segment_sales(_sliced(spark, tables_dir, years, states))


SLICED_SEGMENT_SALES_SQL = _share_sql(_PRESET, "segment")


def sliced_region_sales(spark: SparkSession, tables_dir: str, years=PRESET_YEARS, states=PRESET_STATES) -> DataFrame:
    return r.region_sales(_sliced(spark, tables_dir, years, states))


SLICED_REGION_SALES_SQL = _by_sql(_PRESET, "region")


def sliced_yearly_sales(spark: SparkSession, tables_dir: str, years=PRESET_YEARS, states=PRESET_STATES) -> DataFrame:
    return r.yearly_sales(_sliced(spark, tables_dir, years, states))


SLICED_YEARLY_SALES_SQL = _by_sql(_PRESET, "year")


def ship_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.ship_delays(read_table(spark, tables_dir, "order_lines"))


SHIP_DELAY_REPORT_SQL = """
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, ship_mode,
       count(*) AS lines, count(ship_date) AS shipped_lines, avg(ship_date - order_date) AS avg_days,
       min(ship_date - order_date) AS min_days, max(ship_date - order_date) AS max_days
FROM order_lines WHERE order_date IS NOT NULL GROUP BY ALL
"""


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.repeat_rates(_star(spark, tables_dir))


CUSTOMER_REPEAT_RATE_SQL = f"""
SELECT year, segment, count(*) AS customers, count(*) FILTER (dates > 1) AS repeat_customers,
       count(*) FILTER (dates > 1) / count(*) AS repeat_rate
FROM (SELECT year, segment, customer_id, count(DISTINCT order_date) AS dates FROM ({STAR_VIEW_SQL})
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
GROUP BY year, segment
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(read_table(spark, tables_dir, "order_lines"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(nx.orders) AS orders_a, any_value(ny.orders) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_lines)
           / (any_value(nx.orders)::DOUBLE * any_value(ny.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""


def category_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.category_sales_forecast(_star(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new products for each customer, now and 90 days before the latest order date."""
    return _recommend_products(read_table(spark, tables_dir, "order_lines"))
