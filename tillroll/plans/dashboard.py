"""Daily dashboard jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)`` and the day ``as_of``; by default the
day is today for ``daily_orders`` and the latest order date in ``order_lines``
for the others. The ``*_SQL`` constants state
the same results in DuckDB SQL over views named like the tables; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import daily
from tillroll.plans.common import LATEST, resolve_day
from tillroll.sources.tables import read_table

_DAY = "(SELECT max(order_date) FROM order_lines)"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def _inputs(spark, tables_dir, as_of):
    orders = _orders(spark, tables_dir)
    return read_table(spark, tables_dir, "products"), orders, resolve_day(orders, as_of)


def daily_orders(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    orders = _orders(spark, tables_dir)
    return daily.daily_orders(orders, resolve_day(orders, as_of))


DAILY_ORDERS_SQL = """
SELECT order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales
FROM order_lines WHERE order_date = current_date
"""
LATEST_ORDERS_SQL = DAILY_ORDERS_SQL.replace("current_date", _DAY)


def daily_product_lines(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    products, orders, day = _inputs(spark, tables_dir, as_of)
    return daily.daily_product_lines(products, orders, day)


DAILY_PRODUCT_LINES_SQL = f"""
SELECT o.order_id, o.product_id, o.customer_id, o.sales, p.product_name, p.category
FROM order_lines o JOIN products p ON o.product_id = p.product_id
WHERE o.order_date = {_DAY}
"""


def daily_total_sales(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    orders = _orders(spark, tables_dir)
    return daily.daily_total_sales(orders, resolve_day(orders, as_of))


DAILY_TOTAL_SALES_SQL = f"""
SELECT coalesce(CAST(round(sum(TRY_CAST(sales AS DECIMAL(38,10))), 2) AS DOUBLE), 0.0) AS total_sales
FROM order_lines WHERE order_date = {_DAY}
"""


def daily_order_count(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    orders = _orders(spark, tables_dir)
    return daily.daily_order_count(orders, resolve_day(orders, as_of))


DAILY_ORDER_COUNT_SQL = f"""
SELECT count(order_id) AS total_orders FROM order_lines WHERE order_date = {_DAY}
"""


def daily_kpi_json(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    orders = _orders(spark, tables_dir)
    return daily.kpi_json(orders, resolve_day(orders, as_of))


DAILY_KPI_JSON_SQL = f"""
SELECT to_json({{'total_sales':
          coalesce(CAST(round(sum(TRY_CAST(sales AS DECIMAL(38,10))), 2) AS DOUBLE), 0.0),
        'total_orders': count(order_id)}}) AS kpis
FROM order_lines WHERE order_date = {_DAY}
"""


def kpis_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.kpis_by_date(_orders(spark, tables_dir))


KPIS_BY_DATE_SQL = """
SELECT order_date,
       coalesce(CAST(round(sum(TRY_CAST(sales AS DECIMAL(38,10))), 2) AS DOUBLE), 0.0) AS total_sales,
       count(*) AS total_orders
FROM order_lines WHERE order_date IS NOT NULL GROUP BY order_date
"""


def daily_top_products(spark: SparkSession, tables_dir: str, as_of=LATEST, k: int = 5) -> DataFrame:
    products, orders, day = _inputs(spark, tables_dir, as_of)
    return daily.daily_top_products(products, orders, day, k)


_TOP_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, product_name ASC NULLS LAST) AS INTEGER)
         AS rank, product_name, total_sales
FROM (SELECT p.product_name, CAST(sum(TRY_CAST(o.sales AS DECIMAL(38,10))) AS DOUBLE) AS total_sales
      FROM order_lines o JOIN products p ON o.product_id = p.product_id
      WHERE o.order_date = {_DAY}
      GROUP BY p.product_name)
QUALIFY rank <= 5
"""
DAILY_TOP_PRODUCTS_SQL = _TOP_PRODUCTS


def daily_category_sales(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    products, orders, day = _inputs(spark, tables_dir, as_of)
    return daily.daily_category_sales(products, orders, day)


_CATEGORY_TOTALS = f"""
SELECT p.category, sum(TRY_CAST(o.sales AS DECIMAL(38,10))) AS exact_total
FROM order_lines o JOIN products p ON o.product_id = p.product_id
WHERE o.order_date = {_DAY}
GROUP BY p.category
"""
DAILY_CATEGORY_SALES_SQL = f"""
SELECT category, CAST(exact_total AS DOUBLE) AS total_sales FROM ({_CATEGORY_TOTALS})
"""


def daily_category_share(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    products, orders, day = _inputs(spark, tables_dir, as_of)
    return daily.daily_category_share(products, orders, day)


DAILY_CATEGORY_SHARE_SQL = f"""
SELECT category, CAST(exact_total AS DOUBLE) AS total_sales,
       CASE WHEN exact_total IS NULL OR sum(exact_total) OVER () IS NULL OR sum(exact_total) OVER () = 0 THEN NULL
            ELSE CAST(round(100 * exact_total / sum(exact_total) OVER (), 1) AS DOUBLE) END AS share_pct
FROM ({_CATEGORY_TOTALS})
"""


def top_products_series(spark: SparkSession, tables_dir: str, as_of=LATEST, k: int = 5) -> DataFrame:
    products, orders, day = _inputs(spark, tables_dir, as_of)
    return daily.top_products_series(products, orders, day, k)


TOP_PRODUCTS_SERIES_SQL = f"""
SELECT CASE WHEN count(*) = 0 THEN ['No Data'] ELSE list(product_name ORDER BY rank) END AS labels,
       CASE WHEN count(*) = 0 THEN [0.0::DOUBLE] ELSE list(total_sales ORDER BY rank) END AS values
FROM ({_TOP_PRODUCTS})
"""


def category_share_series(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    products, orders, day = _inputs(spark, tables_dir, as_of)
    return daily.category_share_series(products, orders, day)


CATEGORY_SHARE_SERIES_SQL = f"""
SELECT CASE WHEN count(*) = 0 THEN ['No Data'] ELSE list(category ORDER BY category NULLS FIRST) END AS labels,
       CASE WHEN count(*) = 0 THEN [1.0::DOUBLE]
            ELSE list(CAST(exact_total AS DOUBLE) ORDER BY category NULLS FIRST) END AS values
FROM ({_CATEGORY_TOTALS})
"""
