"""Media plan lines: codes, parsed flights and carried-down monthly cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.functions.codes import code_of
from mediaspend.functions.dates import parse_flight_date, week_diff
from mediaspend.functions.numbers import plain_decimal
from mediaspend.operators.fill import forward_fill

LINE_KEY = ("source_file", "sheet", "plan_row")
SHEET_KEY = ("advertiser", "source_file", "sheet")
WEEKS_PER_MONTH = 4

PLAN_LINE_COLUMNS = (
    "advertiser", "source_file", "sheet", "plan_row", "name", "p_code", "placement_number",
    "supplier", "cost_method", "rate", "total_planned_cost", "flight_start", "flight_end",
    "flight_week_diff", "flight_days", "weekly_planned_cost",
)


def plan_lines(plan: DataFrame, weeks_per_month: int = WEEKS_PER_MONTH, carry_monthly_cost: bool = True,
               sheet_key: tuple[str, ...] = SHEET_KEY, tie_cols: tuple[str, ...] = ()) -> DataFrame:
    """Typed plan lines, one per sheet row, duplicates kept.

    * ``p_code``: first six characters of ``name``.
    * ``flight_start``/``flight_end``: real dates written YYYY-MM-DD or
      YYYYMMDD, else null; swapped dates are left as they are.
    * ``flight_week_diff``: |week(end) - week(start)| in ordinal week
      numbers, ignoring the year; ``flight_days``: |end - start| in days.
    * ``weekly_planned_cost``: the month's planned cost, if written as a
      plain decimal number, divided by ``weeks_per_month``; otherwise the
      value of the nearest earlier row of the same sheet (whatever its
      method or supplier); null when no earlier row has one. Reports that
      do not price by the month's cost pass ``carry_monthly_cost=False``
      and get the line's own value only, which saves the carry.

    ``sheet_key`` tells sheets apart; ``tie_cols`` order lines that share a
    ``plan_row`` within one.
    """
    typed = plan.withColumns(
        {
            "p_code": code_of("name"),
            "flight_start": parse_flight_date("flight_start"),
            "flight_end": parse_flight_date("flight_end"),
            "_weekly": plain_decimal("month_planned_cost") / F.lit(weeks_per_month),
        }
    ).withColumns(
        {
            "flight_week_diff": week_diff("flight_start", "flight_end"),
            "flight_days": F.abs(F.datediff("flight_end", "flight_start")).cast("int"),
        }
    )
    if carry_monthly_cost:
        filled = forward_fill(typed, list(sheet_key), "plan_row", "_weekly", "weekly_planned_cost", tie_cols=tie_cols)
    else:
        filled = typed.withColumnRenamed("_weekly", "weekly_planned_cost")
    return filled.select(*PLAN_LINE_COLUMNS, *[c for c in plan.columns if c not in PLAN_LINE_COLUMNS and c != "month_planned_cost"], "month_planned_cost")
