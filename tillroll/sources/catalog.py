"""Creating the operational and warehouse tables in a catalog database.

The tables are Parquet tables declared from the same schemas the jobs use,
so a job reading through the catalog gets exactly the declared types.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillroll.schemas import TABLE_SCHEMAS

# Tables of the operational store and of the warehouse.
OPERATIONAL_TABLES = ("customers", "products", "order_lines")
WAREHOUSE_TABLES = ("time_dim", "customers_dim", "products_dim", "sales_facts")


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> list[str]:
    """Create the three operational and four warehouse tables if they do not exist.

    With ``location`` each table lives in ``<location>/<table>``; otherwise
    in the catalog's warehouse folder. Returns the qualified table names.
    """
    where_db = f" LOCATION '{location.rstrip('/')}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where_db}")
    names = []
    for table in (*OPERATIONAL_TABLES, *WAREHOUSE_TABLES):
        where = f" LOCATION '{location.rstrip('/')}/{table}'" if location else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({_ddl_columns(TABLE_SCHEMAS[table])}) USING parquet{where}"
        )
        names.append(f"{database}.{table}")
    return names
