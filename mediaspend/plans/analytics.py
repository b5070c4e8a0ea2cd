"""Spend analytics built on the weekly spend and line-level prices."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from mediaspend.functions.codes import code_of
from mediaspend.functions.sums import money, money_sum, to_money
from mediaspend.operators import spend as sp
from mediaspend.operators.delivery import with_weeks
from mediaspend.operators.levels import shifts
from mediaspend.operators.plan import LINE_KEY
from mediaspend.operators.topk import top_k
from mediaspend.plans.delivery import adserver_latest_restatement
from mediaspend.plans.inputs import Inputs
from mediaspend.plans.spend import spend_base, spend_video
from mediaspend.session import ship_package

WEEK = ["week_year", "week"]
LEVEL_SHIFT_PENALTY = 0.25  # squared log levels that a cut must save


def _line_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    delivery = sp.weekly_delivery(inp.adserver, inp.verification, sp.ALL_METHODS)
    return sp.line_week_prices(inp.plan, delivery, sp.ALL_METHODS)


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running spend of each plan line week by week against its planned total.

    The running window is partitioned by plan line, so each window partition
    holds one line's weeks.
    """
    grid = _line_prices(spark, data_dir)
    running = Window.partitionBy(*LINE_KEY).orderBy(*WEEK).rowsBetween(Window.unboundedPreceding, 0)
    out = grid.select(
        *LINE_KEY, F.col("week_year").cast("int").alias("week_year"), F.col("week").cast("int").alias("week"),
        F.col("price").alias("price_week"),
        money(F.sum(to_money("price")).over(running)).alias("cumulative"),
        "total_planned_cost",
    )
    share = F.when(F.col("total_planned_cost") != 0, F.col("cumulative") / F.col("total_planned_cost"))
    return out.withColumn("share_of_plan", share).drop("total_planned_cost")


def supplier_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each supplier's share of its advertiser's weekly spend."""
    base = spend_base(spark, data_dir)
    week = Window.partitionBy("advertiser", *WEEK)
    out = base.withColumn("advertiser_spend", money(F.sum(to_money("spend")).over(week)))
    share = F.when(F.col("spend").isNotNull() & (F.col("advertiser_spend") != 0), F.col("spend") / F.col("advertiser_spend"))
    return out.withColumn("share", share)


def spend_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in each supplier's weekly spend against its previous delivery week."""
    base = spend_base(spark, data_dir)
    prior = Window.partitionBy("advertiser", "supplier").orderBy(*WEEK)
    out = base.withColumn("prev_spend", F.lag("spend").over(prior))
    change = money(to_money("spend") - to_money("prev_spend"))
    return out.withColumn("change", change)


def top_suppliers_by_spend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k suppliers with the highest total spend per advertiser (ties to
    the smaller supplier name); null totals and null suppliers are left out."""
    base = spend_base(spark, data_dir)
    totals = (
        base.where(F.col("supplier").isNotNull())
        .groupBy("advertiser", "supplier")
        .agg(money_sum("spend").alias("total"))
        .where(F.col("total").isNotNull())
    )
    ranked = top_k(totals, ["advertiser"], [F.col("total").desc(), F.col("supplier").asc()], k, "supplier")
    return ranked.select("advertiser", "rank", "supplier", "total")


def spend_by_cost_method_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly spend per advertiser split by cost method (as written).

    Uses the sparse evaluation of line prices, so the line x week grid is
    never materialised.
    """
    inp = Inputs(spark, data_dir)
    profile = sp.ALL_METHODS
    delivery = sp.weekly_delivery(inp.adserver, inp.verification, profile)
    agg = sp.supplier_week_spend(inp.plan, delivery, profile, by="cost_method")
    return agg.select(
        "advertiser", "cost_method", F.col("week_year").cast("int").alias("week_year"),
        F.col("week").cast("int").alias("week"),
        (F.col("_nulls") + F.col("_vals")).cast("long").alias("lines"),
        F.col("_vals").cast("long").alias("priced_lines"),
        F.when(F.col("_vals") > 0, money("_v")).alias("spend"),
    )


def advertiser_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weekly line per advertiser: served and verified impressions,
    display spend (the video report's non-null spend) and search cost.

    All five sources are tagged, stacked and aggregated in one shuffle.
    """
    inp = Inputs(spark, data_dir)
    zero_l, zero_d, null_m = F.lit(None).cast("long"), F.lit(None).cast("double"), F.lit(None).cast("decimal(28,10)")

    def part(df, served=None, billable=None, cost=None, display=None):
        return df.select(
            "advertiser", F.col("week_year").cast("int").alias("week_year"), F.col("week").cast("int").alias("week"),
            (served if served is not None else zero_l).alias("served"),
            (billable if billable is not None else zero_l).alias("billable"),
            (cost if cost is not None else zero_d).alias("search_cost"),
            (display if display is not None else null_m).alias("display"),
        )

    ad = inp.adserver.where(F.col("date").isNotNull())
    ver = inp.verification.where(F.col("date").isNotNull())
    search = []
    for name, cost in (("search_a_daily", "cost"), ("search_b_daily", "spend")):
        df = inp.raw(name).withColumns(
            {"week_year": F.year("day"), "week": (F.floor((F.dayofyear("day") - 1) / 7) + 1)}
        )
        search.append(part(df, cost=F.col(cost)))
    video = spend_video(spark, data_dir)
    stacked = part(ad, served=F.col("impressions")).unionByName(part(ver, billable=F.col("billable_impressions")))
    for s in search:
        stacked = stacked.unionByName(s)
    stacked = stacked.unionByName(part(video, display=to_money("spend")))
    return stacked.groupBy("advertiser", *WEEK).agg(
        F.coalesce(F.sum("served"), F.lit(0)).alias("served"),
        F.coalesce(F.sum("billable"), F.lit(0)).alias("billable"),
        F.coalesce(money(F.sum(to_money("search_cost"))), F.lit(0.0)).alias("search_cost"),
        money(F.sum("display")).alias("display_spend"),
    )


def delivery_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a placement code's daily delivery moves to another level
    and stays there, with the levels and weeks on both sides.

    A level is ln(1 + impressions a day) over the days with rows. A code's weeks
    are one short array, as long as the calendar, whatever its number of rows.
    """
    rows = with_weeks(adserver_latest_restatement(spark, data_dir).where("impressions IS NOT NULL"))
    rows = rows.withColumn("p_code", code_of("placement"))
    weekly = rows.groupBy("advertiser", "p_code", "week_year", "week").agg(
        F.sum("impressions").alias("served"), F.count_distinct("date").alias("days"))
    level = F.log1p(F.greatest(F.col("served") / F.col("days"), F.lit(0.0)))
    series = weekly.groupBy("advertiser", "p_code").agg(
        F.array_sort(F.collect_list(F.struct("week_year", "week", level.alias("level")))).alias("weeks"))

    def find(batches):
        for batch in batches:
            found = [
                (advertiser, code, weeks[at]["week_year"], weeks[at]["week"], *sides)
                for advertiser, code, weeks in zip(*(c.to_pylist() for c in batch.columns)) if len(weeks) > 1
                for at, *sides in shifts([w["level"] for w in weeks], LEVEL_SHIFT_PENALTY)
            ]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], f.type) for i, f in enumerate(arrow)], schema=arrow)

    schema = ("advertiser string, p_code string, week_year int, week int, level_before double, level_after double, "
              "weeks_before int, weeks_after int")
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))
    ship_package(spark)
    return series.mapInArrow(find, schema)
