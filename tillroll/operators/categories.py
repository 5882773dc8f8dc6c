"""One spelling for each product category and sub-category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPELLED = ("category", "sub_category")


def folded(name: Column | str) -> Column:
    """What all spellings of a name have in common: letter case and white space aside."""
    return F.lower(F.regexp_replace(F.regexp_replace(name, r"\p{IsWhite_Space}+", " "), "^ | $", ""))


def preferred_spellings(products: DataFrame, column: str) -> DataFrame:
    """``spelling``, the ``preferred`` one and ``products``, for every spelling that is not the preferred one.

    The spelling that most products carry wins, and of equal ones the first by
    code points. There are as many rows as spellings, however many products.
    """
    counts = products.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("products"))
    best = F.min_by("spelling", F.struct(-F.col("products"), "spelling")).alias("preferred")
    winners = counts.groupBy(folded("spelling").alias("name")).agg(best, F.collect_list(F.struct("spelling", "products")).alias("all"))
    return winners.select("preferred", F.explode("all").alias("one")).where("one.spelling != preferred").select("one.spelling", "preferred", "one.products")


def with_spellings(rows: DataFrame, spellings: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with the preferred spellings; other columns and unknown names stay."""
    for column, replaced in spellings.items():
        new = replaced.select(F.col("spelling").alias(column), F.col("preferred").alias("_preferred"))
        fixed = F.coalesce("_preferred", column).alias(column)
        rows = rows.join(new, column, "left").select(*[fixed if c == column else c for c in rows.columns])
    return rows
