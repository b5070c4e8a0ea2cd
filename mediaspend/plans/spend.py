"""Weekly supplier spend reports and the line-level prices behind them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions.dates import ordinal_week_bounds
from mediaspend.functions.sums import money_sum
from mediaspend.operators import spend as sp
from mediaspend.plans.inputs import Inputs

SPEND_COLUMNS = ["advertiser", "supplier", "week_year", "week", "spend"]
DATED_COLUMNS = [*SPEND_COLUMNS, "start_date", "end_date"]


def _spend(spark: SparkSession, data_dir: str, profile: sp.Profile) -> DataFrame:
    inp = Inputs(spark, data_dir)
    delivery = sp.weekly_delivery(inp.adserver, inp.verification, profile)
    return sp.supplier_week_spend(inp.plan_for(profile.methods), delivery, profile)


def with_week_dates(df: DataFrame) -> DataFrame:
    """Add the first and last day of each row's ordinal week."""
    start, end = ordinal_week_bounds("week_year", "week")
    return df.withColumns({"start_date": start, "end_date": end})


def spend_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spend per supplier pricing CPMV, Flat and Free lines.

    One row per advertiser, supplier and ordinal week present in either
    delivery feed. A supplier's week is null when any of its lines prices to
    null (an unknown method spelling, a missing rate, a Flat line without
    valid flight dates in a week with verified impressions).
    """
    return _spend(spark, data_dir, sp.BASE).select(*SPEND_COLUMNS)


def spend_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """spend_base plus CPA lines charged a weekly share of the month's
    planned cost in every week, with each week's first and last day."""
    return with_week_dates(_spend(spark, data_dir, sp.CPA)).select(*DATED_COLUMNS)


def spend_flight_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """spend_base with Flat fees spread over the weeks that a flight touches,
    so that a line billed in each of them adds up to its total, beside
    spend_base's own spend (``week_difference_spend``)."""
    inp = Inputs(spark, data_dir)
    delivery = sp.weekly_delivery(inp.adserver, inp.verification, sp.BASE)
    lines = inp.plan_for(sp.BASE.methods)
    return sp.side_by_side({
        "spend": sp.supplier_week_spend(lines, delivery, sp.FLIGHT),
        "week_difference_spend": sp.supplier_week_spend(lines, delivery, sp.BASE),
    })


def spend_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """spend_base plus CPM on served impressions and CPCV on completed views.

    Completions are not zero-filled: a CPCV line whose code has no ad-server
    row in a week, or whose completions include a null, prices to null and
    voids its supplier's week.
    """
    return with_week_dates(_spend(spark, data_dir, sp.VIDEO)).select(*DATED_COLUMNS)


def spend_package_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly supplier spend keyed by package code and ISO week.

    Ad-server delivery is keyed by package code, verification by placement
    code, and plan lines by their placement number. CPMV and Free are priced;
    other methods and unmatched CPMV lines are skipped in the sum.
    ``matched_week`` is the week when any of the supplier's lines had
    delivery, else null.
    """
    return _spend(spark, data_dir, sp.PACKAGE_ISO).select(*SPEND_COLUMNS, "matched_week")


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-supplier and per-advertiser totals of the package/ISO spend.

    One rollup pass: level 'supplier' rows per advertiser and supplier (a
    null supplier is its own row) and one level 'advertiser' row per
    advertiser with a null supplier.
    """
    weekly = spend_package_iso(spark, data_dir)
    rolled = weekly.rollup("advertiser", "supplier").agg(
        money_sum("spend").alias("total_spend"),
        F.grouping_id().alias("_level"),
    )
    return rolled.where(F.col("_level") < 3).select(
        "advertiser",
        F.when(F.col("_level") == 0, F.lit("supplier")).otherwise(F.lit("advertiser")).alias("level"),
        F.when(F.col("_level") == 0, F.col("supplier")).alias("supplier"),
        "total_spend",
    )


def spend_one_week(spark: SparkSession, data_dir: str, week_year: int = 2017, week: int = 43) -> DataFrame:
    """The spend_base rows of one chosen ordinal week, from the delivery of
    that week alone. The ad-server scan skips files and row groups of other dates."""
    inp = Inputs(spark, data_dir)
    first = date(week_year, 1, 1) + timedelta(weeks=week - 1)
    last = min(first + timedelta(days=6), date(week_year, 12, 31))
    delivery = sp.weekly_delivery(
        inp.adserver.where(F.col("date").between(first, last)),
        inp.verification.where(F.col("date").between(first, last)), sp.BASE,
    )
    return sp.supplier_week_spend(inp.plan_for(sp.BASE.methods), delivery, sp.BASE).select(*SPEND_COLUMNS)


def plan_line_weekly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan line priced in every delivery week of its advertiser.

    All six methods are priced; ``status`` explains a null price:
    'unknown_method' (another spelling or null), 'missing_input' (a needed
    input is null) or 'priced'.
    """
    inp = Inputs(spark, data_dir)
    delivery = sp.weekly_delivery(inp.adserver, inp.verification, sp.ALL_METHODS)
    grid = sp.line_week_prices(inp.plan, delivery, sp.ALL_METHODS)
    return grid.select(
        "advertiser", "source_file", "sheet", "plan_row", "supplier", "cost_method",
        F.col("week_year").cast("int").alias("week_year"), F.col("week").cast("int").alias("week"),
        "price", "status",
    )
