"""Column expressions shared by every job."""

from mediaspend.functions.codes import code_of
from mediaspend.functions.dates import (
    iso_week,
    iso_week_bounds,
    iso_year,
    ordinal_week,
    ordinal_week_bounds,
    parse_flight_date,
    parse_vendor_date,
    week_diff,
)
from mediaspend.functions.numbers import plain_decimal
from mediaspend.functions.sums import money, money_sum, strict_sum, to_money

__all__ = [
    "code_of",
    "iso_week",
    "iso_week_bounds",
    "iso_year",
    "money",
    "money_sum",
    "ordinal_week",
    "ordinal_week_bounds",
    "parse_flight_date",
    "parse_vendor_date",
    "plain_decimal",
    "strict_sum",
    "to_money",
    "week_diff",
]
