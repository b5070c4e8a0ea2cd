"""Week systems and date parsing.

Two week systems are in use:

* ordinal weeks: seven-day blocks counted from 1 January, so week 1 is
  1-7 January and week 53 holds 31 December (and 30 December in leap
  years). The week year is the calendar year.
* ISO weeks: Monday to Sunday, numbered within the ISO week-year, which can
  differ from the calendar year around New Year.

Dates arrive as text in vendor formats. Every parser here first checks the
shape with a regular expression, then converts with ``try_to_date`` so that
impossible dates (30 February) come out null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verification vendors write month-day-year text in these shapes.
VENDOR_DATE_FORMATS = (
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$", "MM/dd/yy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
)

# Media plans write flight dates as year-month-day text.
FLIGHT_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(text: Column, formats) -> Column:
    expr = None
    for pattern, fmt in formats:
        parsed = F.try_to_date(text, fmt)
        expr = F.when(text.rlike(pattern), parsed) if expr is None else expr.when(text.rlike(pattern), parsed)
    return expr


def parse_vendor_date(text: str | Column) -> Column:
    """Month-day-year text (M/D/YYYY, MM/DD/YY as 20YY, M-D-YYYY) to a date.

    Blanks around the text are trimmed. Any other text, including empty
    strings, year-first dates, words and impossible dates, gives null.
    """
    return _parse(F.trim(_col(text)), VENDOR_DATE_FORMATS)


def parse_flight_date(text: str | Column) -> Column:
    """Year-month-day text (YYYY-MM-DD or YYYYMMDD) to a date, else null."""
    return _parse(_col(text), FLIGHT_DATE_FORMATS)


def ordinal_week(d: str | Column) -> Column:
    """Seven-day block of the year counted from 1 January (1..53)."""
    return (F.floor((F.dayofyear(_col(d)) - 1) / 7) + 1).cast("int")


def week_year(d: str | Column) -> Column:
    """Year of an ordinal week: the calendar year."""
    return F.year(_col(d)).cast("int")


def week_index(year: str | Column, week: str | Column) -> Column:
    """Running number of an ordinal week across years. Every calendar year
    has 53 of them, the last with one or two days."""
    return _col(year) * 53 + _col(week)


def iso_week(d: str | Column) -> Column:
    """ISO week number (Monday to Sunday)."""
    return F.weekofyear(_col(d)).cast("int")


def iso_year(d: str | Column) -> Column:
    """ISO week-year, which differs from the calendar year near New Year."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def ordinal_week_bounds(year: str | Column, week: str | Column) -> tuple[Column, Column]:
    """First and last day of an ordinal week; the last is clipped at 31 December."""
    y, w = _col(year), _col(week)
    start = F.date_add(F.make_date(y, F.lit(1), F.lit(1)), (w - 1) * 7)
    end = F.least(F.date_add(start, 6), F.make_date(y, F.lit(12), F.lit(31)))
    return start, end


def iso_week_bounds(d: str | Column) -> tuple[Column, Column]:
    """Monday and Sunday of the ISO week holding a date."""
    c = _col(d)
    monday = F.date_sub(c, (F.dayofweek(c) + 5) % 7)
    return monday, F.date_add(monday, 6)


def week_diff(start: str | Column, end: str | Column) -> Column:
    """Absolute difference of the ordinal week numbers of two dates.

    Only the week numbers are compared, not the years, so a flight from week
    51 to week 3 of the next year gives 48. Null if either date is null.
    """
    return F.abs(ordinal_week(end) - ordinal_week(start)).cast("int")
