"""Products to offer to each customer next.

A customer is offered the products that most customers buy and they have not
bought. Products are numbered by popularity once. What a customer has bought
then leaves gaps in that numbering, and the first gaps are the offers, so no
customer is ever paired with all products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import assign_keys


def popular_new_products(order_lines: DataFrame, top: int = 10) -> DataFrame:
    """For each customer, up to ``top`` products new to them, most popular first.

    Popularity is the number of customers who bought a product, whatever they
    paid; ties go to the smaller id.
    """
    bought = order_lines.where("customer_id is not null and product_id is not null").select("customer_id", "product_id").distinct()
    popularity = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    places = assign_keys(popularity, "place", [F.desc("buyers"), F.asc("product_id")]).select("place", "product_id")
    # Everyone starts at place 0, before the most popular product.
    starts = order_lines.where("customer_id is not null").select("customer_id", F.lit(0).cast("long").alias("place")).distinct()
    taken = starts.unionByName(bought.join(places, "product_id").select("customer_id", "place"))
    by_place = Window.partitionBy("customer_id").orderBy("place")
    gaps = taken.select(
        "customer_id",
        "place",
        (F.col("place") - F.row_number().over(by_place) + 1).alias("offered"),  # free places up to here
        F.coalesce(F.lead("place").over(by_place), places.agg(F.max("place")).scalar() + 1).alias("next"),
    ).where((F.col("next") > F.col("place") + 1) & (F.col("offered") < top))
    last = F.least(F.col("next") - 1, F.col("place") + top - F.col("offered"))
    free = gaps.select("customer_id", "offered", F.posexplode(F.sequence(F.col("place") + 1, last)).alias("at", "place"))
    return free.join(places, "place").select("customer_id", (F.col("offered") + F.col("at") + 1).cast("int").alias("rank"), "product_id")


def recommend_products(order_lines: DataFrame, top: int = 10, days: int = 90) -> DataFrame:
    """Recommendations from all lines (``next``), and as they were ``days`` days before the latest date (``backtest``).

    ``hit`` says whether the customer bought the product in those days.
    Undated lines count as earlier ones.
    """
    recent = F.coalesce(F.col("order_date") > F.date_sub(order_lines.agg(F.max("order_date")).scalar(), days), F.lit(False))
    sold = order_lines.where(recent).select("customer_id", "product_id", F.lit(True).alias("sold")).distinct()
    past = popular_new_products(order_lines.where(~recent), top).join(sold, ["customer_id", "product_id"], "left")
    columns = ["period", "customer_id", "rank", "product_id", "hit"]
    backtest = past.withColumns({"period": F.lit("backtest"), "hit": F.coalesce("sold", F.lit(False))}).select(columns)
    following = popular_new_products(order_lines, top).withColumns({"period": F.lit("next"), "hit": F.lit(None).cast("boolean")})
    return backtest.unionByName(following.select(columns))
