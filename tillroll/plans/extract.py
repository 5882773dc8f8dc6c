"""Daily extract jobs and the operational-table reader.

The extract of a day is three headed CSV folders under
``<base>/<day>/{orders,customers,products}/``: the day's order lines, and
once per line its customer row and its product row (all-null when the id
is unknown). Each job writes its folder, replacing an earlier run, and
returns it read back with the declared schema. ``base`` defaults to a new
folder under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import warehouse as wh
from tillroll.operators.daily import daily_orders
from tillroll.plans.common import LATEST
from tillroll.plans.dashboard import DAILY_ORDERS_SQL, LATEST_ORDERS_SQL
from tillroll.plans.warehouse import day_value
from tillroll.session import run_folder
from tillroll.sources.extract import export_csv, extract_path, read_extract
from tillroll.sources.tables import Operational, read_table

_DAY = "(SELECT max(order_date) FROM order_lines)"


def _export(spark: SparkSession, tables_dir: str, as_of, base, table: str) -> DataFrame:
    ops = Operational.load(spark, tables_dir)
    day = day_value(ops.order_lines, as_of)
    base = base or run_folder(spark, "extract")
    files = {
        "orders": lambda: daily_orders(ops.order_lines, day),
        "customers": lambda: wh.customer_extract(ops.order_lines, ops.customers, day),
        "products": lambda: wh.product_extract(ops.order_lines, ops.products, day),
    }
    export_csv(files[table](), extract_path(base, day, table))
    return read_extract(spark, base, day, table)


def export_daily_orders(spark: SparkSession, tables_dir: str, as_of=None, base: str | None = None) -> DataFrame:
    return _export(spark, tables_dir, as_of, base, "orders")


EXPORT_DAILY_ORDERS_SQL = DAILY_ORDERS_SQL


def export_daily_customers(spark: SparkSession, tables_dir: str, as_of=LATEST, base: str | None = None) -> DataFrame:
    return _export(spark, tables_dir, as_of, base, "customers")


EXPORT_DAILY_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.customer_name, c.segment, c.country, c.city, c.state, c.postal_code, c.region
FROM order_lines o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_date = {_DAY}
"""


def export_daily_products(spark: SparkSession, tables_dir: str, as_of=LATEST, base: str | None = None) -> DataFrame:
    return _export(spark, tables_dir, as_of, base, "products")


EXPORT_DAILY_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, p.category, p.sub_category
FROM order_lines o LEFT JOIN products p ON o.product_id = p.product_id
WHERE o.order_date = {_DAY}
"""


def read_daily_extract(spark: SparkSession, tables_dir: str, as_of=LATEST, base: str | None = None) -> DataFrame:
    """Write the day's three files, read all three back; the orders file is returned.

    Every value of the three files is read with the declared schemas, so a
    damaged file stops the job here and not in a later load.
    """
    ops = Operational.load(spark, tables_dir)
    day = day_value(ops.order_lines, as_of)
    base = base or run_folder(spark, "extract")
    for table in ("orders", "customers", "products"):
        _export(spark, tables_dir, day, base, table).write.format("noop").mode("overwrite").save()
    return read_extract(spark, base, day, "orders")


READ_DAILY_EXTRACT_SQL = LATEST_ORDERS_SQL


def read_operational_table(spark: SparkSession, tables_dir: str, name: str = "order_lines") -> DataFrame:
    """A stored operational table, read unchanged and split across tasks by file ranges.

    For a database source use ``tillroll.sources.jdbc.scan_table`` with the
    connection and partitioning options.
    """
    return read_table(spark, tables_dir, name)


READ_OPERATIONAL_TABLE_SQL = "SELECT * FROM order_lines"
