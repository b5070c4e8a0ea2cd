"""Reports in which plan lines that share a code don't count its delivery twice."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions.sums import money
from mediaspend.operators import spend as sp
from mediaspend.operators.assignment import days_of_lines, split_between_lines, weekly
from mediaspend.operators.delivery import ORDINAL, align_feeds
from mediaspend.operators.plan import LINE_KEY
from mediaspend.plans.inputs import Inputs

BY_LINE = replace(sp.ALL_METHODS, name="by_line", plan_code="line")


def spend_single_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly supplier spend in which each delivery day counts for one plan line,
    the one whose flight covers it, beside the spend in which every line
    with a code counts all of its delivery (``repeated_spend``).

    Lines without a price in a week are skipped.
    """
    inp = Inputs(spark, data_dir)
    lines = inp.plan.withColumns({"line": F.struct(*LINE_KEY), "payee": F.col("supplier")})
    days = days_of_lines(lines, inp.adserver, inp.verification)
    by_code = weekly(days, "code")
    weeks = sp.delivery_weeks(by_code)
    single = weekly(days.where("line IS NOT NULL"), "line")
    reports = {
        "spend": sp.supplier_week_spend(lines, single, BY_LINE, by="payee", weeks=weeks),
        "repeated_spend": sp.supplier_week_spend(lines, by_code, sp.ALL_METHODS, by="payee", weeks=weeks),
    }
    named = {name: df.select("advertiser", F.col("payee").alias("supplier"), *sp.WEEK, money("_v").alias("spend")) for name, df in reports.items()}
    return sp.side_by_side(named)


def plan_line_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly impressions and billable impressions of each plan line. Lines that
    share a code split its delivery in proportion to their planned totals, in
    whole impressions that add up to what the code delivered."""
    inp = Inputs(spark, data_dir)
    delivery = align_feeds(inp.adserver, inp.verification, ["advertiser", "p_code", *ORDINAL],
                           ad_metrics=("impressions",), dated_only=True)
    delivery = delivery.where("p_code IS NOT NULL").drop("in_adserver", "in_verification")
    return split_between_lines(inp.plan_for(()), delivery, ("impressions", "billable_impressions"))
