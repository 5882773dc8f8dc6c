"""Reading the stored tables of the operational store and the warehouse.

A tables folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory of parts). Reads are lazy, so filters and column
selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Operational:
    """The operational tables the sale events are folded into."""

    customers: DataFrame
    products: DataFrame
    order_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Operational":
        return cls(*(read_table(spark, tables_dir, n) for n in ("customers", "products", "order_lines")))


@dataclass(frozen=True)
class Star:
    """The warehouse star schema: one fact table and three dimensions."""

    facts: DataFrame
    time_dim: DataFrame
    customers_dim: DataFrame
    products_dim: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Star":
        names = ("sales_facts", "time_dim", "customers_dim", "products_dim")
        return cls(*(read_table(spark, tables_dir, n) for n in names))
