"""Database connectors: parallel reads of operational tables and star appends.

Connection settings (URL, user, password, driver) always come from the
caller; nothing here names a server or a credential.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import Star


def scan_table(
    spark: SparkSession,
    name: str,
    url: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a table unchanged, in parallel.

    Without ``url`` the table comes from the session catalog. With ``url``
    it is read over JDBC, split either into ``num_partitions`` ranges of a
    numeric or date ``partition_column`` between the bounds, or into one
    task per ``predicates`` entry. The bounds only decide the split: rows
    outside them are still read, by the first and last tasks.
    """
    if url is None:
        return spark.table(name)
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, name, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(
            url,
            name,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, name, properties=props)


def append_star_jdbc(star: Star, url: str, properties: dict, batch_size: int = 10_000) -> None:
    """Append the date, customer and product dimensions, then the facts, as four writes.

    A plain append: running it again adds every row again. Dimensions go
    first so a database enforcing the facts' foreign keys accepts them.
    """
    props = {**properties, "batchsize": str(batch_size)}
    for table, df in (
        ("time_dim", star.time_dim),
        ("customers_dim", star.customers_dim),
        ("products_dim", star.products_dim),
        ("sales_facts", star.facts),
    ):
        df.write.jdbc(url, table, mode="append", properties=props)
