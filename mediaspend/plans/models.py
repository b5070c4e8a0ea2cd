"""Estimates built from delivery history: spend forecast and billable rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaspend.functions.dates import ordinal_week, ordinal_week_bounds, week_index
from mediaspend.functions.numbers import ratio
from mediaspend.functions.sums import money, money_sum, to_money
from mediaspend.operators.delivery import site_code_weeks
from mediaspend.plans.inputs import Inputs
from mediaspend.plans.spend import spend_base
from mediaspend.session import stored

HORIZON_WEEKS = 4
WEEKLY_DECAY = 0.25


def weekly_spend_forecast(spark: SparkSession, data_dir: str, horizon: int = HORIZON_WEEKS,
                          decay: float = WEEKLY_DECAY) -> DataFrame:
    """Forecast of each supplier's spend in the weeks after the advertiser's
    last delivery week.

    The forecast for a future week is the mean of the supplier's non-null
    weekly spend, in which a week weighs ``decay`` times as much as the week
    after it, charged only when at least one of its plan lines has a valid
    flight covering the future week (0 otherwise). One row per advertiser,
    supplier and future week (``horizon`` weeks), with the lines in flight
    and the weeks averaged.
    """
    base = stored(spend_base(spark, data_dir), "weekly_spend")
    return _forecast(base, Inputs(spark, data_dir).plan_for(()), horizon, decay)


def _forecast(base: DataFrame, plan: DataFrame, horizon: int, decay: float) -> DataFrame:
    last_week = base.groupBy("advertiser").agg(F.max(F.struct("week_year", "week")).alias("_w"))
    age = week_index("_w.week_year", "_w.week") - week_index("week_year", "week")
    aged = base.join(last_week, "advertiser").withColumn("_weight", F.pow(F.lit(decay), age))
    level = aged.groupBy("advertiser", "supplier").agg(
        ratio(F.sum(F.col("spend") * F.col("_weight")), F.sum(F.when(F.col("spend").isNotNull(), F.col("_weight")))).alias("recent_mean"),
        F.count("spend").alias("weeks_used"),
    )
    start, _ = ordinal_week_bounds(F.col("_w.week_year"), F.col("_w.week"))
    future = last_week.select(
        "advertiser", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"), start.alias("_s")
    ).withColumn("_d", F.date_add("_s", F.col("horizon") * 7))
    future = future.select(
        "advertiser", "horizon", F.year("_d").cast("int").alias("week_year"), ordinal_week("_d").alias("week")
    )
    ws, we = ordinal_week_bounds("week_year", "week")
    future = future.withColumns({"_ws": ws, "_we": we})
    lines = plan.where(F.col("flight_start").isNotNull() & F.col("flight_end").isNotNull()).select(
        "advertiser", "supplier", "flight_start", "flight_end"
    )
    grid = level.join(future, "advertiser")
    in_flight = grid.join(
        lines.withColumnRenamed("supplier", "_sup"),
        (grid["advertiser"] == lines["advertiser"]) & grid["supplier"].eqNullSafe(F.col("_sup"))
        & (lines["flight_start"] <= grid["_we"]) & (lines["flight_end"] >= grid["_ws"]),
        "left",
    ).groupBy(grid["advertiser"], "supplier", "horizon", "week_year", "week", "recent_mean", "weeks_used").agg(
        F.count("flight_start").alias("lines_in_flight")
    )
    forecast = F.when(F.col("lines_in_flight") > 0, F.coalesce(F.col("recent_mean"), F.lit(0.0))).otherwise(F.lit(0.0))
    return in_flight.select("advertiser", "supplier", "week_year", "week", "horizon", "lines_in_flight",
                            "weeks_used", forecast.alias("forecast_spend"))


def _history(base: DataFrame, holdout_weeks: int) -> DataFrame:
    """Weekly spend without each advertiser's last ``holdout_weeks`` delivery
    weeks (a window over one advertiser's distinct weeks, at most a few
    hundred rows)."""
    if holdout_weeks <= 0:
        return base
    weeks = base.select("advertiser", "week_year", "week").distinct()
    latest = Window.partitionBy("advertiser").orderBy(F.col("week_year").desc(), F.col("week").desc())
    kept = weeks.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") > holdout_weeks).drop("_r")
    return base.join(kept, ["advertiser", "week_year", "week"], "left_semi")


def weekly_spend_forecast_backtest(spark: SparkSession, data_dir: str, holdout_weeks: int = HORIZON_WEEKS,
                                   decay: float = WEEKLY_DECAY) -> DataFrame:
    """Held-out accuracy of the forecast: forecasts made ``holdout_weeks``
    delivery weeks before the end, against the actual weekly spend of the
    weeks that followed. One row per advertiser: compared rows, actual and
    forecast totals, and the weighted absolute percentage error."""
    base = stored(spend_base(spark, data_dir), "weekly_spend")
    forecast = _forecast(_history(base, holdout_weeks), Inputs(spark, data_dir).plan_for(()), holdout_weeks, decay)
    actual = base.where(F.col("spend").isNotNull())
    pairs = forecast.join(actual, ["advertiser", "supplier", "week_year", "week"])
    agg = pairs.groupBy("advertiser").agg(
        F.count(F.lit(1)).alias("rows"),
        money(F.sum(to_money("spend"))).alias("actual"),
        money(F.sum(to_money("forecast_spend"))).alias("forecast"),
        money(F.sum(to_money(F.abs(F.col("forecast_spend") - F.col("spend"))))).alias("_abs_error"),
    )
    return agg.withColumn("wape", ratio(F.col("_abs_error"), F.col("actual"))).drop("_abs_error")


def site_billable_rates(weeks: DataFrame, by: tuple[str, ...] = ("advertiser", "site")) -> DataFrame:
    """Verified-to-served ratio per advertiser and site over the code-weeks
    present in both feeds (see ``site_code_weeks``)."""
    agg = weeks.where(F.col("in_adserver") & F.col("in_verification")).groupBy(*by).agg(
        F.sum("impressions").alias("served"), F.sum("billable_impressions").alias("billable"),
        F.countDistinct("p_code").alias("codes"),
    )
    return agg.withColumn("rate", ratio(F.col("billable").cast("double"), F.col("served")))


def billable_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated billable impressions for served placement codes the
    verification feed never reports, per code and ordinal week, from the
    site's fitted verified-to-served rate."""
    inp = Inputs(spark, data_dir)
    weeks = site_code_weeks(inp.adserver, inp.verification)
    verified = weeks.where("in_verification").select("advertiser", "p_code").distinct()
    missing = weeks.join(verified, ["advertiser", "p_code"], "left_anti")
    out = missing.join(site_billable_rates(weeks).select("advertiser", "site", "rate"), ["advertiser", "site"], "left")
    return out.select("advertiser", "site", "p_code", "week_year", "week", "impressions", "rate",
                      F.round(F.col("impressions") * F.col("rate")).cast("long").alias("estimated_billable"))


def billable_rate_holdout(spark: SparkSession, data_dir: str, holdout_share: float = 0.2) -> DataFrame:
    """Held-out check of the rate model: codes are split by a hash of the
    code; rates fitted on the rest predict the held-out codes' verified
    totals. One row per advertiser and site with actual, predicted and the
    absolute percentage error."""
    inp = Inputs(spark, data_dir)
    weeks = site_code_weeks(inp.adserver, inp.verification)
    bucket = (F.pmod(F.xxhash64("advertiser", "p_code"), F.lit(1000)) < int(holdout_share * 1000))
    held = weeks.where(bucket & F.col("in_adserver") & F.col("in_verification"))
    rates = site_billable_rates(weeks.where(~bucket)).select("advertiser", "site", "rate")
    agg = held.join(rates, ["advertiser", "site"]).groupBy("advertiser", "site").agg(
        F.sum("billable_impressions").alias("actual"),
        F.sum(F.col("impressions") * F.col("rate")).alias("predicted"),
    )
    return agg.withColumn("abs_pct_error", ratio(F.abs(F.col("predicted") - F.col("actual")), F.col("actual")))


def unverified_spend_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend that weekly reports miss because served CPMV placements have no
    verification rows yet.

    ``full_spend`` bills every served impression of these lines;
    ``estimated_spend`` bills the share that verification usually leaves of
    the site's impressions, across advertisers. A site without history takes
    the share of all sites, and 1 when neither feed has any.
    """
    inp = Inputs(spark, data_dir)
    weeks = site_code_weeks(inp.adserver, inp.verification)
    share = F.least(F.greatest("rate", F.lit(0.0)), F.lit(1.0)).alias("share")
    known = site_billable_rates(weeks, by=("site",)).where(F.col("rate").isNotNull()).select("site", share)
    overall = site_billable_rates(weeks, by=()).select(share).first()["share"]
    unverified = weeks.where(~F.col("in_verification") & F.col("served_complete") & (F.col("impressions") > 0))
    lines = inp.plan_for(()).where((F.col("cost_method") == "CPMV") & F.col("rate").isNotNull())
    missed = lines.select("advertiser", "p_code", "supplier", "rate").join(unverified, ["advertiser", "p_code"])
    missed = missed.join(known, "site", "left")
    full = F.col("impressions") / 1000 * F.col("rate")
    return missed.groupBy("advertiser", "supplier", "week_year", "week").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(full).alias("full_spend"),
        money_sum(full * F.coalesce("share", F.lit(1.0 if overall is None else overall))).alias("estimated_spend"),
    )
