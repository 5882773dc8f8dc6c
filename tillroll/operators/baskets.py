"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """Pairs of products with the orders that hold both and the lift over chance.

    A product counts once per order. ``lift`` is how many times more often the
    pair occurs than if the two products were bought independently.
    """
    baskets = order_lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    a = baskets.withColumnRenamed("product_id", "product_a")
    b = baskets.withColumnRenamed("product_id", "product_b")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = order_lines.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .withColumn("lift", F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b")))
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")
    )
