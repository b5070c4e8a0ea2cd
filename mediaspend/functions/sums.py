"""Aggregates with the null and rounding behaviour the reports need.

Money is priced per plan line in double precision and then converted to a
``DECIMAL(28, 10)`` before it is summed. Decimal sums are exact, so a
supplier's weekly spend does not depend on how rows are spread over
partitions or in which order tasks finish, and the result is converted back
to double only once, at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,10)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: str | Column) -> Column:
    """Sum that is null as soon as one summand is null (or there are none)."""
    x = _col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def to_money(c: str | Column) -> Column:
    """Double amount to the exact decimal type used for summing money."""
    return _col(c).cast(MONEY)


def money(c: str | Column) -> Column:
    """Exact decimal amount back to double."""
    return _col(c).cast("double")


def money_sum(c: str | Column) -> Column:
    """Null-skipping exact sum of double amounts, returned as double."""
    return money(F.sum(to_money(c)))
