"""Mixing the sources of a corpus to target weights by repeating documents.

Each source has a mean repetition rate that brings it to its share of the
mixture. A document's number of copies is drawn from the Poisson distribution
with that mean: a hash of the document and a seed serves as the uniform
number, and the distribution function is inverted. Documents are drawn
independently, so nothing has to be counted or sorted per source, and the
same corpus and seed give the same mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import small_side, stored

# A larger mean is drawn as a sum of independent draws with means up to this,
# which keeps exp(-mean) and the tabulated distribution short.
_MAX_MEAN = 8.0
_TABLE = 64  # P(more than 64 copies) with mean 8 is below the spacing of doubles


def repetition_rates(
    docs: DataFrame,
    source: str,
    amount: Column,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    total: float | None = None,
) -> DataFrame:
    """One row per source: ``source_key``, its ``amount`` and mean repetition ``rate``.

    ``amount`` says what the weights are shares of, such as text bytes.
    ``weights`` gives the wanted share of each source; one not named gets
    none. Without weights, shares follow amount ** exponent, which lifts
    small sources. ``total`` is the amount of the mixture, by default that of
    the corpus. A source without any amount keeps each document once.
    """
    sizes = docs.groupBy(F.col(source).alias("source_key")).agg(F.sum(amount).cast("double").alias("amount"))
    sizes = stored(sizes, "source-amounts")
    if weights is None:
        wanted = F.pow("amount", F.lit(exponent))
    else:
        wanted = F.lit(0.0)
        for name, weight in weights.items():
            wanted = F.when(F.col("source_key") == name, F.lit(float(weight))).otherwise(wanted)
    sizes = sizes.withColumn("_wanted", F.when(F.col("amount") > 0, wanted).otherwise(0.0))
    whole = sizes.agg(F.sum("_wanted").alias("_all_wanted"), F.sum("amount").alias("_all_amount"))
    share = F.col("_wanted") / F.nullif("_all_wanted", F.lit(0.0)) * (F.lit(float(total)) if total is not None else F.col("_all_amount"))
    rate = F.when(F.col("amount") > 0, F.coalesce(share, F.lit(0.0)) / F.col("amount")).otherwise(1.0)
    # The totals are one row, so this join only adds two numbers to each source.
    return sizes.join(F.broadcast(whole)).select("source_key", "amount", rate.alias("rate"))


def _distribution(mean: Column) -> Column:
    """P(copies <= k) for k = 0, 1, ... as an array."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("c"), F.array(first).alias("all"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), (acc["c"] + p).alias("c"), F.concat(acc["all"], F.array(acc["c"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TABLE)), start, step, lambda acc: acc["all"])


def mix_sources(docs: DataFrame, rates: DataFrame, source: str, key: list[str], seed: int = 0) -> DataFrame:
    """Repeat each document by its drawn count and shuffle the result globally.

    Adds ``copy`` (1, 2, ...), replacing a column of that name. ``key`` names
    the columns that tell documents apart; rows equal in all of them draw the
    same count. A null source is a source of its own. An empty table stays
    empty.
    """
    docs = docs.drop("copy")
    draws = F.greatest(F.ceil(F.col("rate") / _MAX_MEAN), F.lit(1))
    table = rates.select(F.col("source_key").alias("_source"), draws.alias("_draws"), _distribution(F.col("rate") / draws).alias("_cdf"))
    table = small_side(stored(table, "repetition"), 50_000)

    def drawn(i: Column) -> Column:
        # 52 bits of the hash as a number in [0, 1).
        u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), i, *key), 12) / F.lit(float(2**52))
        return F.size(F.filter("_cdf", lambda c: c <= u)).cast("long")

    copies = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("_draws")), F.lit(0).cast("long"), lambda acc, i: acc + drawn(i))
    repeated = (
        docs.join(table, F.col(source).eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("copy"))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "copy", *key))
    )
    # Places are random, so partitions are a random split and sorting by place
    # inside each completes the shuffle.
    return repeated.repartition("_place").sortWithinPartitions("_place").drop("_place")
