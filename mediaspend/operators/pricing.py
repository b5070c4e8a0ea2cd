"""Cost-method pricing rules.

Each rule is a Column expression over the line's plan fields and the
week's delivery metrics; a rule set is a mapping from the exact, case-
sensitive method name to its rule. ``price`` folds a rule set into a single
``CASE WHEN`` chain without a default branch, so any other spelling, or a
null method, prices to null. Everything stays inside Spark's generated code;
no Python runs per row.

Metric columns the rules read: ``billable`` (verified impressions),
``impressions`` (served), ``completions`` (completed video views); plan
columns: ``rate``, ``total_planned_cost``, ``flight_week_diff`` and
``weekly_planned_cost``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from mediaspend.functions.dates import ordinal_week, week_index, week_year

# The six cost methods a plan line can be priced by, spelled exactly.
KNOWN_METHODS = ("CPMV", "CPM", "CPCV", "Flat", "CPA", "Free")


def _flat() -> Column:
    billable, total, d = F.col("billable"), F.col("total_planned_cost"), F.col("flight_week_diff")
    per_week = F.when(d == 0, total).when(d != 0, total / d)
    return F.when(billable > 0, per_week).when(billable <= 0, F.lit(0.0))


def flat_by_touched_week() -> Column:
    """The fee in equal parts over the ordinal weeks that hold a day of the
    flight, whichever of its dates comes first; charged only in weeks with
    verified impressions, and null then when a flight date is missing. Reads
    ``flight_start``, ``flight_end``, ``week_year`` and ``week`` as well."""
    start, end = F.col("flight_start"), F.col("flight_end")
    first, last = (week_index(week_year(d), ordinal_week(d)) for d in (F.least(start, end), F.greatest(start, end)))
    touched = week_index("week_year", "week").between(first, last)
    fee = F.when(touched, F.col("total_planned_cost") / (last - first + 1)).otherwise(F.lit(0.0))
    return F.when(F.col("billable") > 0, F.when(start.isNotNull() & end.isNotNull(), fee)).otherwise(F.lit(0.0))


def rules() -> dict[str, Column]:
    """All pricing rules, by method name."""
    return {
        # per thousand verified impressions
        "CPMV": F.col("billable") / 1000 * F.col("rate"),
        # per thousand served impressions
        "CPM": F.col("impressions") / 1000 * F.col("rate"),
        # per completed video view
        "CPCV": F.col("completions") * F.col("rate"),
        # fixed fee spread over the flight's week difference, charged only in
        # weeks with verified impressions
        "Flat": _flat(),
        # the month's planned cost split into weekly shares, every week
        "CPA": F.col("weekly_planned_cost"),
        # never charged
        "Free": F.lit(0.0),
    }


def rule_set(methods: Iterable[str]) -> dict[str, Column]:
    """The rules for a subset of methods, in the given order."""
    all_rules = rules()
    return {m: all_rules[m] for m in methods}


def price(rule_map: Mapping[str, Column], method_col: str = "cost_method") -> Column:
    """Fold rules into one CASE WHEN on the exact method; no match is null."""
    method = F.col(method_col)
    expr = None
    for name, rule in rule_map.items():
        cond = method == F.lit(name)
        expr = F.when(cond, rule) if expr is None else expr.when(cond, rule)
    return expr.cast("double")


def price_status(rule_map: Mapping[str, Column], price_col: str = "price", method_col: str = "cost_method") -> Column:
    """'unknown_method' for methods outside the rules (or null), 'missing_input'
    when the rule had a null input, else 'priced'."""
    known = F.col(method_col).isin(list(rule_map))
    return (
        F.when(~F.coalesce(known, F.lit(False)), F.lit("unknown_method"))
        .when(F.col(price_col).isNull(), F.lit("missing_input"))
        .otherwise(F.lit("priced"))
    )


def case_default_price() -> Column:
    """Simple nested rule: CPMV on the metric, 5 for Flat, 0 for anything else."""
    m = F.col("cost_method")
    return (
        F.when(m == "CPMV", F.col("metric") / 1000 * F.col("rate"))
        .when(m == "Flat", F.lit(5.0))
        .otherwise(F.lit(0.0))
        .cast("double")
    )
