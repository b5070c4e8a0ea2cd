"""Paid-search reports over the two search engines' daily exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions.dates import ordinal_week, ordinal_week_bounds, week_year
from mediaspend.functions.numbers import ratio
from mediaspend.functions.sums import strict_sum
from mediaspend.operators.response import clicks_at, divide_budget, response_curves
from mediaspend.plans.inputs import Inputs
from mediaspend.session import ship_package, stored

METRICS = ("impressions", "clicks", "cost")


def engine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both engines' daily rows under common names, tagged 'a' or 'b'.

    The second engine's ``impr`` and ``spend`` become impressions and cost.
    """
    inp = Inputs(spark, data_dir)
    a = inp.raw("search_a_daily").select(
        F.lit("a").alias("engine"), "advertiser", "day", "account", "campaign", "impressions", "clicks", "cost"
    )
    b = inp.raw("search_b_daily").select(
        F.lit("b").alias("engine"), "advertiser", "day", F.lit(None).cast("string").alias("account"), "campaign",
        F.col("impr").alias("impressions"), "clicks", F.col("spend").alias("cost"),
    )
    return a.unionByName(b).withColumns({"week_year": week_year("day"), "week": ordinal_week("day")})


def _strict_totals(grouped) -> DataFrame:
    return grouped.agg(*[strict_sum(m).alias(m) for m in METRICS])


def _cpc(df: DataFrame) -> DataFrame:
    return df.withColumn("cpc", ratio(F.col("cost"), F.col("clicks")))


def search_campaign_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engine summed per advertiser, ordinal week and campaign (exact
    text), stacked; a total is null when one of its summands is null."""
    rows = engine_rows(spark, data_dir)
    return _strict_totals(rows.groupBy("engine", "advertiser", "week_year", "week", "campaign"))


def search_tactic_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-engine impressions, clicks, cost and cost per click per tactic
    and ordinal week, with the week's first and last day.

    Campaign totals are joined to the tactic lookup on exact text; a
    campaign listed n times counts n times and an unlisted one falls into
    the null tactic. The lookup is joined after the campaign rollup, so the
    join sees one row per campaign and week rather than one per day.
    """
    weekly = search_campaign_weekly(spark, data_dir)
    lookup = Inputs(spark, data_dir).raw("campaign_tactics").select(
        F.col("advertiser").alias("_adv"), F.col("campaign").alias("_campaign"), "tactic")
    same = (F.col("advertiser") == F.col("_adv")) & F.col("campaign").eqNullSafe(F.col("_campaign"))
    tagged = weekly.join(lookup, same, "left")
    totals = _strict_totals(tagged.groupBy("advertiser", "week_year", "week", "tactic"))
    start, end = ordinal_week_bounds("week_year", "week")
    return _cpc(totals).withColumns({"start_date": start, "end_date": end}).select(
        "advertiser", "week_year", "week", "tactic", *METRICS, "cpc", "start_date", "end_date"
    )


def search_account_weekly(spark: SparkSession, data_dir: str, account: str = "Quince Trading Group Brand") -> DataFrame:
    """Weekly totals and cost per click of one account of the first engine
    (exact text match)."""
    a = Inputs(spark, data_dir).raw("search_a_daily").where(F.col("account") == F.lit(account))
    a = a.withColumns({"week_year": week_year("day"), "week": ordinal_week("day")})
    totals = _strict_totals(a.groupBy("advertiser", "week_year", "week", "account"))
    return _cpc(totals)


def search_account_weekly_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """search_account_weekly for every account of the first engine at once."""
    a = Inputs(spark, data_dir).raw("search_a_daily")
    a = a.withColumns({"week_year": week_year("day"), "week": ordinal_week("day")})
    totals = _strict_totals(a.groupBy("advertiser", "account", "week_year", "week"))
    return _cpc(totals)


def unmapped_search_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns with no exact-text row in the tactic lookup, with their cost."""
    rows = engine_rows(spark, data_dir)
    lookup = Inputs(spark, data_dir).raw("campaign_tactics").select("advertiser", "campaign")
    unmapped = rows.join(lookup, ["advertiser", "campaign"], "left_anti")
    return unmapped.groupBy("engine", "advertiser", "campaign").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("cost").alias("cost")
    )


def search_tactic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns listed more than once in the tactic lookup."""
    lookup = Inputs(spark, data_dir).raw("campaign_tactics")
    grouped = lookup.groupBy("advertiser", "campaign").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("tactic")).alias("tactics"),
    )
    return grouped.where(F.col("n_rows") >= 2).withColumn("conflicting", F.size("tactics") > 1)


def search_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each advertiser's weekly search budget divided between its campaigns so that the
    expected clicks are highest.

    Every campaign's weeks with known clicks and a cost give its response curve. The
    budget is what the campaigns cost in a mean week.
    """
    ship_package(spark)
    points = search_campaign_weekly(spark, data_dir).where("clicks IS NOT NULL AND cost >= 0")
    curves = stored(response_curves(points, ["engine", "advertiser", "campaign"]), "search_budget/curves")
    return divide_budget(curves, "advertiser").select(
        "engine", "advertiser", "campaign", "mean_cost", "budget",
        clicks_at(F.col("mean_cost"), F.col("pieces")).alias("current_clicks"),
        clicks_at(F.col("budget"), F.col("pieces")).alias("expected_clicks"),
    )
