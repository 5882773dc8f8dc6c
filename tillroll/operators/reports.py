"""Historical reports over the star schema.

``star_view`` joins the facts to their three dimensions on surrogate keys;
every report is an aggregation of it. Null groups (a null region, year or
category) are groups of their own, so every breakdown adds up to the
overall total. Sums are exact decimals, returned as doubles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_sum, share_pct
from tillroll.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS
from tillroll.sources.tables import Star

STAR_COLUMNS = [
    "sales_key",
    "order_id",
    "order_date",
    "year",
    "quarter",
    "month",
    "day",
    *CUSTOMER_COLUMNS,
    *PRODUCT_COLUMNS,
    "sales",
]

# Time grains of the category trend and the columns that name a period.
GRAINS = {
    "year": ["year"],
    "quarter": ["year", "quarter"],
    "month": ["year", "month"],
    "day": ["order_date"],
}


def star_view(star: Star) -> DataFrame:
    """Facts with their date, customer and product attributes.

    Inner joins: a fact with an unmatched or null key is dropped. The date
    dimension has one row per loaded day, a size bounded by the calendar,
    so it is broadcast; the optimizer sizes the other two joins and AQE
    splits a skewed customer partition at run time.
    """
    facts = star.facts.select("sales_key", "order_id", "time_key", "customer_key", "product_key", "sales")
    joined = (
        facts.join(F.broadcast(star.time_dim), "time_key", "inner")
        .join(star.customers_dim, "customer_key", "inner")
        .join(star.products_dim, "product_key", "inner")
    )
    return joined.select(*STAR_COLUMNS)


def slice_sales(star_rows: DataFrame, years: Iterable[int] | None = None, states: Iterable[str] | None = None) -> DataFrame:
    """The dashboard slicers: keep rows whose year and state are selected.

    ``None`` means no filter; a null year or state never passes a present one.
    """
    if years is not None:
        star_rows = star_rows.where(F.col("year").isin(list(years)))
    if states is not None:
        star_rows = star_rows.where(F.col("state").isin(list(states)))
    return star_rows


def _total(column: str = "sales") -> F.Column:
    return exact_sum(column).cast("double").alias("total_sales")


def sales_by(star_rows: DataFrame, *columns: str) -> DataFrame:
    """Total sales per distinct value of ``columns``; null when all are null."""
    return star_rows.groupBy(*columns).agg(_total())


SUMMARY_KEY = ["order_date", "category", "segment", "region", "state"]


def report_summary(star_rows: DataFrame) -> DataFrame:
    """The number of facts and their sales for everything that a report or slicer can ask for."""
    return star_rows.groupBy(*SUMMARY_KEY).agg(F.count(F.lit(1)).alias("facts"), _total())


def overall_kpis(star_rows: DataFrame) -> DataFrame:
    """Total sales and the number of distinct non-null city names with sales."""
    return star_rows.agg(_total(), F.count_distinct("city").alias("city_count"))


def _city_sketch(lg_config_k: int = 14) -> F.Column:
    return F.hll_sketch_agg(F.concat(F.lit("="), "city"), lg_config_k)  # the sketch skips empty text


def approx_overall_kpis(star_rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact total sales with a sketched city count, for very large fact tables.

    The HLL sketch counts a few hundred distinct values exactly and stays
    within about 1% (one standard error) beyond; partial sketches merge
    before the shuffle, so no task sees every city.
    """
    return star_rows.agg(_total(), F.hll_sketch_estimate(_city_sketch(lg_config_k)).alias("city_count"))


def city_sketches(star_rows: DataFrame) -> DataFrame:
    """A mergeable sketch of the cities with sales on each date."""
    return star_rows.groupBy("order_date").agg(_city_sketch().alias("cities"))


def kpis_of_days(summary: DataFrame, sketches: DataFrame) -> DataFrame:
    """``approx_overall_kpis`` from the sums and sketches of days, without their facts."""
    cities = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("cities"))).scalar()
    return summary.agg(exact_sum("total_sales").cast("double").alias("total_sales")).withColumn("city_count", F.coalesce(cities, F.lit(0)))


def category_trend(star_rows: DataFrame, grain: str = "year") -> DataFrame:
    """Sales per category per period; ``grain`` is year, quarter, month or day."""
    return sales_by(star_rows, *GRAINS[grain], "category")


def share_of_total(star_rows: DataFrame, column: str) -> DataFrame:
    """Sales and percentage of the total per distinct value of ``column``."""
    totals = star_rows.groupBy(column).agg(exact_sum("sales").alias("_exact"))
    # The window spans the aggregated groups only.
    whole = F.sum("_exact").over(Window.partitionBy())
    return totals.select(column, F.col("_exact").cast("double").alias("total_sales"), share_pct(F.col("_exact"), whole).alias("share_pct"))


def segment_sales(star_rows: DataFrame) -> DataFrame:
    return share_of_total(star_rows, "segment")


def region_sales(star_rows: DataFrame) -> DataFrame:
    return sales_by(star_rows, "region")


def state_sales(star_rows: DataFrame) -> DataFrame:
    return sales_by(star_rows, "state")


def yearly_sales(star_rows: DataFrame) -> DataFrame:
    """The growth series: total sales per year of the kept order date."""
    return sales_by(star_rows, "year")


# Breakdowns whose totals must each equal the overall total, with their grouping columns.
BREAKDOWNS = {
    "segment": ["segment"],
    "region": ["region"],
    "state": ["state"],
    "year": ["year"],
    "category": ["year", "category"],
}


def report_totals_check(star_rows: DataFrame) -> DataFrame:
    """Each breakdown's summed totals beside the overall total.

    A lost or doubled group shows as a difference. The star rows are read
    once: all totals come from their sums per combination of the columns.
    """
    columns = list(dict.fromkeys(c for group in BREAKDOWNS.values() for c in group))
    sums = star_rows.groupBy(*columns).agg(exact_sum("sales").alias("sales"))
    groups = [
        F.struct(F.lit(name).alias("report"), F.array(*[F.col(c).cast("string") for c in group]).alias("group"))
        for name, group in [*BREAKDOWNS.items(), (None, [])]
    ]
    per_group = sums.select(F.inline(F.array(*groups)), "sales").groupBy("report", "group").agg(_total())
    totals = per_group.groupBy("report").agg(exact_sum("total_sales").cast("double").alias("report_total"))
    # The row without a report name is the overall total; the window spans one row per report.
    overall = F.max(F.when(F.col("report").isNull(), F.col("report_total"))).over(Window.partitionBy())
    return totals.select("report", "report_total", overall.alias("overall_total")).where(F.col("report").isNotNull())


def ship_delays(order_lines: DataFrame) -> DataFrame:
    """Days from order to shipping per order month and ship mode.

    Lines without an order date are left out; those not shipped yet count as
    lines only. A null ship mode is a mode of its own.
    """
    dated = order_lines.where(F.col("order_date").isNotNull())
    days = F.datediff("ship_date", "order_date")
    return dated.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "ship_mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("ship_date").alias("shipped_lines"),
        F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


def repeat_rates(star_rows: DataFrame) -> DataFrame:
    """Share of customers with orders on more than one date, per year and segment."""
    known = star_rows.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    # Two dates differ exactly if the first and the last do.
    per_customer = known.groupBy("year", "segment", "customer_id").agg((F.min("order_date") < F.max("order_date")).alias("repeats"))
    counted = per_customer.groupBy("year", "segment").agg(F.count(F.lit(1)).alias("customers"), F.count_if("repeats").alias("repeat_customers"))
    return counted.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def sales_per_customer(star: Star) -> DataFrame:
    """Number of lines and total sales of each customer row that has facts."""
    sold = star.facts.join(star.customers_dim.select("customer_key", "customer_id", "segment"), "customer_key")
    return sold.groupBy("customer_key", "customer_id", "segment").agg(F.count(F.lit(1)).alias("lines"), _total())
