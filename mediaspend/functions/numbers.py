"""Numeric parsing and division helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits, optionally a point followed by digits.
# No sign, no thousands separators, no surrounding blanks.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def plain_decimal(text: str | Column) -> Column:
    """Parse text that is a plain decimal number; anything else is null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(PLAIN_DECIMAL), col.try_cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))
