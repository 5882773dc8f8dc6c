"""Data-quality jobs over a folder of stored operational and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality as q
from tillroll.operators.reports import star_view
from tillroll.plans.reports import STAR_VIEW_SQL
from tillroll.sources.tables import Star, read_table

# The key of each stored table: primary keys of the operational tables and
# natural keys of the dimensions, which a reloaded extract can repeat.
TABLE_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "order_lines": ["order_id", "product_id", "customer_id"],
    "time_dim": ["order_date"],
    "customers_dim": ["customer_id"],
    "products_dim": ["product_id"],
    "sales_facts": ["sales_key"],
}


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.union_all(
        [q.duplicate_keys(name, read_table(spark, tables_dir, name), key) for name, key in TABLE_KEYS.items()]
    )


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, [{', '.join(f'CAST({k} AS VARCHAR)' for k in key)}] AS key_parts, "
    f"count(*) AS row_count FROM {name} GROUP BY {', '.join(key)} "
    f"HAVING count(*) > 1 OR {' OR '.join(f'{k} IS NULL' for k in key)}"
    for name, key in TABLE_KEYS.items()
)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = {n: read_table(spark, tables_dir, n) for n in ("order_lines", "customers", "products")}
    return q.orphan_order_lines(t["order_lines"], t["customers"], t["products"])


ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, product_id, customer_id, 'customer' AS missing FROM order_lines o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT order_id, product_id, customer_id, 'product' AS missing FROM order_lines o
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
"""


def orphan_sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = Star.load(spark, tables_dir)
    return q.orphan_sales_facts(s.facts, s.time_dim, s.customers_dim, s.products_dim)


ORPHAN_SALES_FACTS_SQL = " UNION ALL ".join(
    f"SELECT sales_key, '{label}' AS missing FROM sales_facts f WHERE {key} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = f.{key})"
    for label, key, dim in [
        ("time", "time_key", "time_dim"),
        ("customer", "customer_key", "customers_dim"),
        ("product", "product_key", "products_dim"),
    ]
)


def reconcile_load(spark: SparkSession, tables_dir: str, from_date=None, to_date=None) -> DataFrame:
    """Lines against loaded facts; by default over every dated line and fact."""
    return q.reconcile_load(
        read_table(spark, tables_dir, "order_lines"), star_view(Star.load(spark, tables_dir)), from_date, to_date
    )


RECONCILE_LOAD_SQL = f"""
WITH src AS (SELECT order_id, product_id, customer_id, sales FROM order_lines WHERE order_date IS NOT NULL),
ld AS (SELECT order_id, product_id, customer_id, count(*) AS n,
              CAST(sum(TRY_CAST(sales AS DECIMAL(38,10))) AS DOUBLE) AS s
       FROM ({STAR_VIEW_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL),
j AS (SELECT src.sales AS a, src.order_id IS NOT NULL AS has_src, ld.n, ld.s
      FROM src FULL OUTER JOIN ld USING (order_id, product_id, customer_id))
SELECT count(*) FILTER (WHERE has_src) AS source_lines,
       coalesce(sum(n), 0)::BIGINT AS loaded_rows,
       (SELECT count(*) FROM order_lines WHERE order_date IS NULL) AS null_date_lines,
       count(*) FILTER (WHERE has_src AND n IS NULL) AS missing_lines,
       coalesce(sum(n) FILTER (WHERE NOT has_src), 0)::BIGINT AS extra_rows,
       count(*) FILTER (WHERE has_src AND n IS NOT NULL
                        AND (abs(a - s) > 0.01 OR ((a IS NULL) <> (s IS NULL)))) AS sales_mismatches
FROM j
"""


def unreconciled_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order dates to load again because their facts differ from their order lines."""
    return q.unreconciled_days(read_table(spark, tables_dir, "order_lines"), star_view(Star.load(spark, tables_dir)))


UNRECONCILED_DAYS_SQL = f"""
WITH src AS (SELECT order_date, order_id, product_id, customer_id, true AS has, CAST(sum(TRY_CAST(sales AS DECIMAL(38,10))) AS DOUBLE) AS s
             FROM order_lines WHERE order_date IS NOT NULL GROUP BY ALL),
ld AS (SELECT order_date, order_id, product_id, customer_id, true AS has, CAST(sum(TRY_CAST(sales AS DECIMAL(38,10))) AS DOUBLE) AS s
       FROM ({STAR_VIEW_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT order_date, count(*) FILTER (WHERE ld.has IS NULL) AS missing_lines, count(*) FILTER (WHERE src.has IS NULL) AS extra_lines,
       count(*) FILTER (WHERE src.has AND ld.has AND (abs(src.s - ld.s) > 0.01 OR ((src.s IS NULL) <> (ld.s IS NULL)))) AS sales_mismatches
FROM src FULL JOIN ld USING (order_date, order_id, product_id, customer_id)
GROUP BY order_date HAVING missing_lines + extra_lines + sales_mismatches > 0
"""
