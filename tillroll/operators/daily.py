"""The daily dashboard: one day's KPIs, top products and category mix.

"Today" is always an order date, never a ship date or an arrival time. Every
function takes the day as ``as_of`` (a date, ISO text, a date Column, or
None for the session's current date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import as_date
from tillroll.functions.money import cents_or_zero, exact_sum, share_pct

PLACEHOLDER_LABEL = "No Data"


def daily_orders(orders: DataFrame, as_of=None) -> DataFrame:
    """The day's order lines with all their columns; null dates never qualify."""
    return orders.where(F.col("order_date") == as_date(as_of))


def daily_product_lines(products: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """The day's lines with product name and category; unknown products are dropped."""
    day = daily_orders(orders, as_of).select("order_id", "product_id", "customer_id", "sales")
    names = products.select("product_id", "product_name", "category")
    return day.join(names, "product_id", "inner").select(
        "order_id", "product_id", "customer_id", "sales", "product_name", "category"
    )


def _kpi_columns() -> list[Column]:
    return [
        cents_or_zero(exact_sum("sales")).alias("total_sales"),
        F.count("order_id").alias("total_orders"),
    ]


def daily_kpis(orders: DataFrame, as_of=None) -> DataFrame:
    """Total sales (cents, half up, 0 if none) and order-line count of the day, in one pass."""
    return daily_orders(orders, as_of).agg(*_kpi_columns())


def daily_total_sales(orders: DataFrame, as_of=None) -> DataFrame:
    return daily_kpis(orders, as_of).select("total_sales")


def daily_order_count(orders: DataFrame, as_of=None) -> DataFrame:
    """Order lines of the day with an order id; repeats of an order each count."""
    return daily_kpis(orders, as_of).select("total_orders")


def kpi_json(orders: DataFrame, as_of=None) -> DataFrame:
    """The live dashboard's refresh payload: ``{"total_sales": .., "total_orders": ..}``."""
    return daily_kpis(orders, as_of).select(F.to_json(F.struct("total_sales", "total_orders")).alias("kpis"))


def kpis_by_date(orders: DataFrame) -> DataFrame:
    """Total sales and line count for every order date: the backfill of the live KPIs."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(cents_or_zero(exact_sum("sales")).alias("total_sales"), F.count(F.lit(1)).alias("total_orders"))
    )


def _top_order(total: str = "total_sales", name: str = "product_name") -> list[Column]:
    # Null totals first (as the operational database sorts them), ties by name.
    return [F.col(total).desc_nulls_first(), F.col(name).asc_nulls_last()]


def daily_top_products(products: DataFrame, orders: DataFrame, as_of=None, k: int = 5) -> DataFrame:
    """The day's ``k`` best-selling product names, ids sharing a name merged."""
    per_name = (
        daily_product_lines(products, orders, as_of)
        .groupBy("product_name")
        .agg(exact_sum("sales").cast("double").alias("total_sales"))
    )
    # Sort-and-limit runs as a per-partition top-k; the window then ranks at most k rows.
    top = per_name.orderBy(*_top_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_top_order())).cast("int").alias("rank"),
        "product_name",
        "total_sales",
    )


def _category_totals(products: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    return daily_product_lines(products, orders, as_of).groupBy("category").agg(exact_sum("sales").alias("exact_total"))


def daily_category_sales(products: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """The day's unrounded sales per category; null is a category of its own."""
    return _category_totals(products, orders, as_of).select(
        "category", F.col("exact_total").cast("double").alias("total_sales")
    )


def daily_category_share(products: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """Each category's percentage of the day's sales, rounded half up to one place."""
    totals = _category_totals(products, orders, as_of)
    # The window spans the aggregated categories only, one row each.
    day_total = F.sum("exact_total").over(Window.partitionBy())
    return totals.select(
        "category",
        F.col("exact_total").cast("double").alias("total_sales"),
        share_pct(F.col("exact_total"), day_total).alias("share_pct"),
    )


def report_series(report: DataFrame, order: list[str], label: str, value: str, placeholder: float) -> DataFrame:
    """Aligned label and value arrays of a small report, or a placeholder when it is empty."""
    rows = F.sort_array(F.collect_list(F.struct(*order, F.col(label).alias("_l"), F.col(value).alias("_v"))))
    packed = report.agg(rows.alias("rows"))
    empty = F.size("rows") == 0
    return packed.select(
        F.when(empty, F.array(F.lit(PLACEHOLDER_LABEL)))
        .otherwise(F.transform("rows", lambda r: r["_l"]))
        .alias("labels"),
        F.when(empty, F.array(F.lit(placeholder).cast("double")))
        .otherwise(F.transform("rows", lambda r: r["_v"].cast("double")))
        .alias("values"),
    )


def top_products_series(products: DataFrame, orders: DataFrame, as_of=None, k: int = 5) -> DataFrame:
    """The bar chart's names and totals in rank order; ``No Data`` and 0 on an empty day."""
    top = daily_top_products(products, orders, as_of, k)
    return report_series(top, ["rank"], "product_name", "total_sales", 0.0)


def category_share_series(products: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """The pie chart's categories and totals; ``No Data`` and 1 on an empty day."""
    cats = daily_category_sales(products, orders, as_of)
    return report_series(cats, ["category"], "category", "total_sales", 1.0)
