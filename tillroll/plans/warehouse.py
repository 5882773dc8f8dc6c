"""Warehouse load jobs: the first full load, daily increments, reloads and replays.

Jobs that change the warehouse work on a ``WarehouseStore`` folder. The jobs
taking ``(spark, tables_dir)`` lay a fresh store, under the checkpoint folder,
over the star schema found in ``tables_dir``: the load writes only the rows and
days it changes, and the job returns them read back from storage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import warehouse as wh
from tillroll.operators.repair import repair_star
from tillroll.operators.reports import sales_per_customer
from tillroll.plans.common import LATEST
from tillroll.plans.events import late_arrival_days
from tillroll.schemas import CUSTOMER_COLUMNS, ORDER_LINES, PRODUCT_COLUMNS
from tillroll.session import run_folder
from tillroll.sources.extract import export_days, read_days
from tillroll.sources.layout import write_clustered
from tillroll.sources.store import WarehouseStore
from tillroll.sources.tables import Operational, Star, read_table, table_path


def day_value(order_lines: DataFrame, as_of) -> dt.date:
    """A concrete date for ``as_of`` (``LATEST``: the latest order date; None: today)."""
    if isinstance(as_of, dt.date):
        return as_of
    if as_of is None:
        return order_lines.sparkSession.sql("SELECT current_date()").first()[0]  # in the session's time zone
    if as_of == LATEST:
        return order_lines.agg(F.max("order_date")).first()[0]
    return dt.date.fromisoformat(as_of)


# First full load ---------------------------------------------------------


def build_time_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.build_time_dim(read_table(spark, tables_dir, "order_lines"))


BUILD_TIME_DIM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY order_date ASC NULLS LAST) AS BIGINT) AS time_key, order_date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day
FROM (SELECT DISTINCT order_date FROM order_lines)
"""


def build_customers_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    ops = Operational.load(spark, tables_dir)
    return wh.build_customers_dim(ops.order_lines, ops.customers)


def _dim_sql(parent: str, id_column: str, columns: list[str], key: str) -> str:
    cols = ", ".join(f"p.{c}" for c in columns)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns)
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS {key}, *
FROM (SELECT DISTINCT {cols} FROM order_lines o LEFT JOIN {parent} p ON o.{id_column} = p.{id_column})
"""


BUILD_CUSTOMERS_DIM_SQL = _dim_sql("customers", "customer_id", CUSTOMER_COLUMNS, "customer_key")


def build_products_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    ops = Operational.load(spark, tables_dir)
    return wh.build_products_dim(ops.order_lines, ops.products)


BUILD_PRODUCTS_DIM_SQL = _dim_sql("products", "product_id", PRODUCT_COLUMNS, "product_key")


def natural_sales_facts(spark: SparkSession, tables_dir: str, float32: bool = False) -> DataFrame:
    ops = Operational.load(spark, tables_dir)
    return wh.natural_sales_facts(ops.order_lines, ops.customers, ops.products, float32)


NATURAL_SALES_FACTS_SQL = """
SELECT o.order_id, o.order_date, o.customer_id, o.product_id, o.sales
FROM order_lines o
JOIN (SELECT DISTINCT c.* FROM (SELECT DISTINCT customer_id FROM order_lines) l JOIN customers c USING (customer_id)) c
  ON o.customer_id = c.customer_id
JOIN (SELECT DISTINCT p.* FROM (SELECT DISTINCT product_id FROM order_lines) l JOIN products p USING (product_id)) p
  ON o.product_id = p.product_id
WHERE o.order_date IS NOT NULL
"""


def first_load(spark: SparkSession, ops: Operational, root: str) -> WarehouseStore:
    """Build the four star tables from all order lines and write them under ``root``.

    Keys depend only on the input, so rerunning on the same input gives the
    same keys.
    """
    store = WarehouseStore(spark, root)
    store.write_dimension("time_dim", wh.build_time_dim(ops.order_lines))
    store.write_dimension("customers_dim", wh.build_customers_dim(ops.order_lines, ops.customers))
    store.write_dimension("products_dim", wh.build_products_dim(ops.order_lines, ops.products))
    time_dim = store.dimension("time_dim")
    facts = wh.keyed_facts(ops.order_lines, time_dim, store.dimension("customers_dim"), store.dimension("products_dim"))
    store.write_facts(facts, time_dim)
    return store


def build_sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = first_load(spark, Operational.load(spark, tables_dir), run_folder(spark, "warehouse"))
    return store.facts()


BUILD_SALES_FACTS_SQL = f"""
WITH t AS ({BUILD_TIME_DIM_SQL}), c AS ({BUILD_CUSTOMERS_DIM_SQL}), p AS ({BUILD_PRODUCTS_DIM_SQL}),
n AS ({NATURAL_SALES_FACTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY n.order_id, n.product_id, n.customer_id) AS BIGINT) AS sales_key,
       n.order_id, t.time_key, c.customer_key, p.product_key, n.sales
FROM n JOIN t ON n.order_date = t.order_date
JOIN c ON n.customer_id = c.customer_id JOIN p ON n.product_id = p.product_id
"""


# Daily loads -------------------------------------------------------------


def load_days(store: WarehouseStore, order_lines: DataFrame, customers: DataFrame, products: DataFrame, days) -> None:
    """Load ``days`` into the store: extend the dimensions, then replace those days' facts.

    Equivalent to loading the days one at a time in ascending order, and
    idempotent: loading the same days again changes nothing.
    """
    days = sorted(set(days))
    spark = store.spark
    store.append_dimension("time_dim", wh.added_time_rows(store.dimension("time_dim"), order_lines, days))
    store.append_dimension(
        "customers_dim", wh.added_customer_rows(store.dimension("customers_dim"), order_lines, customers, products, days)
    )
    store.append_dimension(
        "products_dim", wh.added_product_rows(store.dimension("products_dim"), order_lines, customers, products, days)
    )
    dims = [store.dimension(n) for n in ("time_dim", "customers_dim", "products_dim")]
    staged_path = run_folder(spark, "facts-stage")
    # The new facts are computed from the old ones, so they are written aside
    # before the old partitions are replaced.
    wh.load_days_facts(
        store.dated_facts_of_days(days), *dims, order_lines, customers, products, days, store.largest_key_outside(days)
    ).write.parquet(staged_path)
    store.replace_days(spark.read.parquet(staged_path), days)


def _store_over(spark: SparkSession, tables_dir: str) -> WarehouseStore:
    return WarehouseStore(spark, run_folder(spark, "warehouse"), Star.load(spark, tables_dir))


def _increment_dim(spark, tables_dir, as_of, name, added_rows) -> DataFrame:
    ops = Operational.load(spark, tables_dir)
    day = day_value(ops.order_lines, as_of)
    store = _store_over(spark, tables_dir)
    store.append_dimension(name, added_rows(store.dimension(name), ops, day))
    return store.dimension(name)


def increment_time_dim(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    return _increment_dim(
        spark, tables_dir, as_of, "time_dim", lambda dim, ops, day: wh.added_time_rows(dim, ops.order_lines, [day])
    )


def increment_customers_dim(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    return _increment_dim(
        spark,
        tables_dir,
        as_of,
        "customers_dim",
        lambda dim, ops, day: wh.added_customer_rows(dim, ops.order_lines, ops.customers, ops.products, [day]),
    )


def increment_products_dim(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    return _increment_dim(
        spark,
        tables_dir,
        as_of,
        "products_dim",
        lambda dim, ops, day: wh.added_product_rows(dim, ops.order_lines, ops.customers, ops.products, [day]),
    )


def increment_sales_facts(spark: SparkSession, tables_dir: str, as_of=LATEST) -> DataFrame:
    ops = Operational.load(spark, tables_dir)
    day = day_value(ops.order_lines, as_of)
    store = _store_over(spark, tables_dir)
    load_days(store, ops.order_lines, ops.customers, ops.products, [day])
    return store.facts_of_days([day])


def _stored_by_day(spark: SparkSession, ops: Operational, days: list[dt.date]) -> Operational:
    """The order lines of ``days`` in a folder per day, with the customers and products that they name.

    One scan of each table makes them; a load of one day then reads that day only.
    """
    folder = run_folder(spark, "days")
    lines = ops.order_lines.where(F.col("order_date").between(days[0], days[-1])).hint("rebalance", "order_date")
    lines.write.partitionBy("order_date").parquet(table_path(folder, "order_lines"))
    lines = spark.read.schema(ORDER_LINES).parquet(table_path(folder, "order_lines"))
    for name, id_column in (("customers", "customer_id"), ("products", "product_id")):
        getattr(ops, name).join(lines.select(id_column), id_column, "left_semi").write.parquet(table_path(folder, name))
    return Operational(read_table(spark, folder, "customers"), read_table(spark, folder, "products"), lines)


def replay_daily_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every date after the warehouse's last loaded date, one day after another.

    The dimensions and facts are written after each day.
    """
    ops = Operational.load(spark, tables_dir)
    store = _store_over(spark, tables_dir)
    last_loaded = store.dimension("time_dim").agg(F.max("order_date")).first()[0]
    last_line = ops.order_lines.agg(F.max("order_date")).first()[0]
    days = []
    if last_loaded is not None and last_line is not None:
        days = [last_loaded + dt.timedelta(days=i) for i in range(1, (last_line - last_loaded).days + 1)]
    if days:
        ops = _stored_by_day(spark, ops, days)
    for day in days:
        load_days(store, ops.order_lines, ops.customers, ops.products, [day])
    return store.facts_of_days(days)


# Extracts and reloads ----------------------------------------------------


def _per_line(lines: DataFrame, parent: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Per line, the parent row (or an all-null row) tagged with the line's date."""
    ids = lines.select("order_date", F.col(id_column).alias("_line_id"))
    return wh.left_parent(ids, parent, id_column, columns, ["order_date"])


def write_extracts(ops: Operational, days, base: str) -> None:
    """Write the three extract files of every day in ``days``, one job per file."""
    lines = ops.order_lines.where(F.col("order_date").isin(list(days)))
    export_days(lines, "order_date", days, base, "orders")
    for name, parent, key, columns in (("customers", ops.customers, "customer_id", CUSTOMER_COLUMNS), ("products", ops.products, "product_id", PRODUCT_COLUMNS)):
        rows = _per_line(lines, parent, key, columns).withColumnRenamed("order_date", "_day")
        export_days(rows, "_day", days, base, name)


def read_extracts(spark: SparkSession, base: str, days) -> Operational:
    """Read back the extracts of ``days`` with declared schemas."""
    return Operational(*(read_days(spark, base, days, name) for name in ("customers", "products", "orders")))


class InconsistentExtractError(ValueError):
    """An extract names one customer or product id with two different rows."""


def check_extract(extract: Operational) -> None:
    """Refuse an extract whose customers or products file has two different rows for one id.

    Loading it would give the id two dimension rows and double its facts.
    """
    for name, df, key in (("customers", extract.customers, "customer_id"), ("products", extract.products, "product_id")):
        clashing = df.where(F.col(key).isNotNull()).distinct().groupBy(key).count().where(F.col("count") > 1)
        if not clashing.isEmpty():
            raise InconsistentExtractError(f"the {name} extract holds different rows for one {key}")


def _parsed_once(spark: SparkSession, extract: Operational) -> Operational:
    """The rows of an extract stored as Parquet, for a load that reads them many times.

    The extract has a customer and a product row per line; equal ones are kept once.
    """
    folder = run_folder(spark, "extract-rows")
    for name, rows in (("customers", extract.customers.distinct()), ("products", extract.products.distinct()), ("order_lines", extract.order_lines)):
        rows.write.parquet(table_path(folder, name))
    return Operational.load(spark, folder)


def reload_days(spark: SparkSession, store: WarehouseStore, ops: Operational, days, extract_base: str) -> None:
    """Rewrite the extracts of ``days``, check them, and reload those days from them."""
    days = sorted(set(days))
    write_extracts(ops, days, extract_base)
    extract = _parsed_once(spark, read_extracts(spark, extract_base, days))
    check_extract(extract)
    load_days(store, extract.order_lines, extract.customers, extract.products, days)


def reload_late_days(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Re-export and reload the days that received late events (default: all of them)."""
    ops = Operational.load(spark, tables_dir)
    if days is None:
        days = [r[0] for r in late_arrival_days(spark, tables_dir).select("order_date").collect()]
    store = _store_over(spark, tables_dir)
    reload_days(spark, store, ops, days, run_folder(spark, "extract"))
    return store.facts_of_days(sorted(set(days)))


# Layout -----------------------------------------------------------------


def write_clustered_star(spark: SparkSession, star: Star, root: str) -> WarehouseStore:
    """Store the star tables with the warehouse layout.

    Facts are distributed by ``customer_key`` and sorted by ``time_key``;
    the date dimension is ordered by date; the customer and product
    dimensions are distributed by their natural ids.
    """
    store = WarehouseStore(spark, root)
    write_clustered(star.facts, store.path("sales_facts"), ["customer_key"], ["time_key"])
    write_clustered(star.time_dim, store.path("time_dim"), None, ["order_date"])
    write_clustered(star.customers_dim, store.path("customers_dim"), ["customer_id"])
    write_clustered(star.products_dim, store.path("products_dim"), ["product_id"])
    return store


def write_clustered_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = write_clustered_star(spark, Star.load(spark, tables_dir), run_folder(spark, "clustered"))
    return spark.read.parquet(store.path("sales_facts"))


WRITE_CLUSTERED_FACTS_SQL = "SELECT * FROM sales_facts"


def bucketed_star(spark: SparkSession, star: Star, root: str, database: str, buckets: int) -> Star:
    """The star with facts and customers stored in buckets of the same customers.

    Joins and sums by ``customer_key`` then need no shuffle of the facts.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/{database}'")
    for name, table, order in (("sales_facts", star.facts, ["time_key"]), ("customers_dim", star.customers_dim, [])):
        write_clustered(table, f"{root}/{name}", ["customer_key"], order, buckets, f"{database}.{name}")
    return replace(star, facts=spark.table(f"{database}.sales_facts"), customers_dim=spark.table(f"{database}.customers_dim"))


def customer_sales(spark: SparkSession, tables_dir: str, database: str | None = None, buckets: int = 64) -> DataFrame:
    """Orders and sales of every customer in the warehouse, from tables bucketed by customer.

    The tables stay in the catalog under ``database`` for later joins; by
    default it is a new one.
    """
    root = run_folder(spark, "bucketed")
    star = bucketed_star(spark, Star.load(spark, tables_dir), root, database or root.rsplit("/", 1)[1].replace("-", "_"), buckets)
    return sales_per_customer(star)


CUSTOMER_SALES_SQL = """
SELECT customer_key, any_value(c.customer_id) AS customer_id, any_value(c.segment) AS segment, count(*) AS lines,
       CAST(sum(TRY_CAST(sales AS DECIMAL(38,10))) AS DOUBLE) AS total_sales
FROM sales_facts JOIN customers_dim c USING (customer_key) GROUP BY customer_key
"""


# Repair ------------------------------------------------------------------


def repair_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the star schema without repeated members and return its facts."""
    repaired = repair_star(Star.load(spark, tables_dir))
    folder = run_folder(spark, "repaired-star")
    for name, table in [
        ("time_dim", repaired.time_dim),
        ("customers_dim", repaired.customers_dim),
        ("products_dim", repaired.products_dim),
        ("sales_facts", repaired.facts),
    ]:
        table.write.parquet(table_path(folder, name))
    return read_table(spark, folder, "sales_facts")


def _kept_keys_sql(dim: str, key: str, member: str) -> str:
    return f"(SELECT {key} AS k, CASE WHEN {member} IS NULL THEN {key} ELSE min({key}) OVER (PARTITION BY {member}) END AS kept FROM {dim})"


REPAIR_STAR_SCHEMA_SQL = f"""
WITH moved AS (
  SELECT sales_key, order_id, coalesce(t.kept, time_key) AS time_key, coalesce(c.kept, customer_key) AS customer_key,
         coalesce(p.kept, product_key) AS product_key, sales
  FROM sales_facts LEFT JOIN {_kept_keys_sql("time_dim", "time_key", "order_date")} t ON t.k = time_key
  LEFT JOIN {_kept_keys_sql("customers_dim", "customer_key", "customer_id")} c ON c.k = customer_key
  LEFT JOIN {_kept_keys_sql("products_dim", "product_key", "product_id")} p ON p.k = product_key)
SELECT * FROM moved
QUALIFY order_id IS NULL OR customer_key IS NULL OR product_key IS NULL
     OR row_number() OVER (PARTITION BY order_id, customer_key, product_key ORDER BY sales_key DESC) = 1
"""
