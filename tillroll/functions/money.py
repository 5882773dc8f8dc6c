"""Money expressions.

Amounts are summed as decimals so a total never depends on how rows are
split across partitions, and rounded half up as a cash register does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide enough for any amount with float noise trimmed to 10 places.
EXACT = "decimal(38,10)"


def exact(amount: Column | str) -> Column:
    """A double amount as an exact decimal; NaN and infinities become null."""
    return (F.col(amount) if isinstance(amount, str) else amount).try_cast(EXACT)


def exact_sum(amount: Column | str) -> Column:
    """Sum of the non-null amounts as a decimal; null when all are null."""
    return F.sum(exact(amount))


def rounded(total: Column, places: int) -> Column:
    """Round a decimal half up and return it as a double."""
    return F.round(total, places).cast("double")


def cents_or_zero(total: Column) -> Column:
    """A decimal total rounded half up to cents, 0 when there is none."""
    return F.coalesce(rounded(total, 2), F.lit(0.0))


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to one place; null for a null part or a zero whole."""
    return F.when(part.isNotNull() & whole.isNotNull() & (whole != 0), rounded(F.lit(100) * part / whole, 1))


def null_if_any_null_sum(amount: Column | str) -> Column:
    """Sum that is null as soon as one amount is null (NULL-propagating addition)."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.count(F.lit(1)) == F.count(amount), F.sum(amount))


def checked_cast(total: Column, money_type: DecimalType) -> Column:
    """``total`` in a narrower decimal type; one that does not fit raises an error."""
    fits = total.isNull() | total.try_cast(money_type).isNotNull()
    too_large = F.raise_error(F.concat(F.lit("amount too large: "), total.cast("string"))).cast(money_type)
    return F.when(fits, total.try_cast(money_type)).otherwise(too_large)
