"""Jobs that find or mend what reports would show wrongly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.categories import SPELLED, preferred_spellings, with_spellings
from tillroll.operators.quality import lost_amounts as _lost_amounts
from tillroll.plans.events import merge_products
from tillroll.session import run_folder
from tillroll.sources.tables import read_table, table_path


def lost_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines and facts whose amount no total can include."""
    return _lost_amounts(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "sales_facts"))


_REASON = """CASE WHEN sales IS NULL THEN 'null' WHEN isnan(sales) THEN 'nan' WHEN isinf(sales) THEN 'infinite'
WHEN abs(sales) >= 1e14 THEN 'too_large' END"""
LOST_AMOUNTS_SQL = f"""
SELECT * FROM (
  SELECT 'order_lines' AS table_name, [order_id, product_id, customer_id] AS key_parts, {_REASON} AS reason FROM order_lines
  UNION ALL
  SELECT 'sales_facts', [CAST(sales_key AS VARCHAR)], {_REASON} FROM sales_facts)
WHERE reason IS NOT NULL
"""


def unify_categories(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Give each category and sub-category one spelling in the merged products and in their dimension.

    Under ``root`` this stores both tables and, for each column, the replaced
    spellings with their number of products. Returns the products.
    """
    root = root or run_folder(spark, "categories")
    products = merge_products(spark, tables_dir)
    spellings = {}
    for column in SPELLED:
        preferred_spellings(products, column).write.parquet(table_path(root, f"replaced_{column}"))
        spellings[column] = read_table(spark, root, f"replaced_{column}")
    with_spellings(products, spellings).write.parquet(table_path(root, "products"))
    with_spellings(read_table(spark, tables_dir, "products_dim"), spellings).write.parquet(table_path(root, "products_dim"))
    return read_table(spark, root, "products")
