"""Names and postal codes of customers who stopped ordering, found and cleared.

Ids and everything that reports count by stay, so history does not change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import RECORD_KEY

PERSONAL_COLUMNS = ["customer_name", "postal_code"]

# Bad messages are read as bytes, one character each: they may be cut off, hold
# several objects or not be UTF-8. Strings are possessive, as they can be long.
_BYTES = "ISO-8859-1"
_TEXT = r'"[^"\\]*+(?:\\.[^"\\]*+)*+'
_CUSTOMER_ID = rf'(?s)"Customer ID"\s*+:\s*+({_TEXT}"|[^",{{}}\[\]\s]++)'
# A text that never ends was cut off. An object or list has no end that a pattern
# can tell, so the rest of the message goes with it.
_PERSONAL = rf'(?s)("(?:Customer Name|Postal Code)"\s*+:\s*+)(?:{_TEXT}(?:"|\\?+\z)|[\[{{].*+|[^",{{}}\[\]\s]++)'


def expired_customers(order_lines: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Ids of customers with dated order lines, all of them before ``cutoff``; none without a cutoff."""
    latest = order_lines.groupBy("customer_id").agg(F.max("order_date").alias("latest"))
    return latest.where(F.col("latest") < F.lit(cutoff).cast("date")).select("customer_id")


def clear_customers(rows: DataFrame, expired: DataFrame) -> DataFrame:
    """``rows`` with name and postal code null wherever ``customer_id`` is one of ``expired``."""
    marked = rows.join(expired.select("customer_id", F.lit(True).alias("_expired")), "customer_id", "left")
    return marked.select(*[F.when(F.col("_expired").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else F.col(c) for c in rows.columns])


def _customer_id(member: Column) -> Column:
    """The id in a JSON member as written: the content of a string, or a bare number."""
    text = F.encode(member, _BYTES).cast("string")
    return F.when(member.startswith('"'), F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")[0]).otherwise(text)


def clear_messages(records: DataFrame, expired: DataFrame) -> DataFrame:
    """Raw messages with name and postal code set to null in those that name an expired customer.

    All other bytes stay. A message with several customers is cleared of all
    names as soon as one of them has expired; one without a readable customer
    id stays as it is.
    """
    content = F.decode("value", _BYTES)
    named = records.select(*RECORD_KEY, F.explode(F.regexp_extract_all(content, F.lit(_CUSTOMER_ID), 1)).alias("_member"))
    found = named.select(*RECORD_KEY, _customer_id(F.col("_member")).alias("customer_id")).join(expired, "customer_id", "left_semi")
    marked = records.join(found.select(*RECORD_KEY, F.lit(True).alias("_expired")).distinct(), RECORD_KEY, "left")
    cleared = F.encode(F.regexp_replace(content, _PERSONAL, "$1null"), _BYTES)
    return marked.withColumn("value", F.when(F.col("_expired"), cleared).otherwise(F.col("value"))).select(*records.columns)
