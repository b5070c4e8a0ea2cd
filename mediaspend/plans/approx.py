"""Approximate rollups: distinct counts, quantiles and heavy placements.

Sketches keep a fixed-size state per group, so these aggregates stay cheap
however many rows a site or week holds, and they merge map-side before the
shuffle like any other partial aggregate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.operators.reach import reach, summaries
from mediaspend.operators.topk import top_k
from mediaspend.plans.inputs import Inputs
from mediaspend.session import stored

# HyperLogLog++ relative standard deviation: 1% keeps estimates well within
# a 5% error band (small groups are counted almost exactly).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
TOP_PLACEMENTS = 20
HEAVY_SHARE = 0.01


def approx_distinct_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct placements per site and ordinal week."""
    ad = Inputs(spark, data_dir).adserver.where(F.col("date").isNotNull() & F.col("placement").isNotNull())
    return ad.groupBy("site", "week_year", "week").agg(
        F.approx_count_distinct("placement", DISTINCT_RSD).alias("placements")
    )


def approx_impression_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, approximate median and 95th percentile of daily
    impressions per placement row, per site and ordinal week."""
    ad = Inputs(spark, data_dir).adserver.where(F.col("date").isNotNull() & F.col("impressions").isNotNull())
    q = F.percentile_approx("impressions", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = ad.groupBy("site", "week_year", "week").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("site", "week_year", "week", "n", F.col("_q")[0].cast("long").alias("p50"),
                      F.col("_q")[1].cast("long").alias("p95"))


def approx_top_placements(spark: SparkSession, data_dir: str, k: int = TOP_PLACEMENTS) -> DataFrame:
    """Placement codes with the most impressions per advertiser.

    Totals per code are exact (a partial aggregate per code is small), so the
    k largest are exact too; every code holding more than 1% of its
    advertiser's impressions is returned as well, even beyond the k.
    """
    ad = Inputs(spark, data_dir).adserver.where(F.col("p_code").isNotNull() & F.col("impressions").isNotNull())
    totals = ad.groupBy("advertiser", "p_code").agg(F.sum("impressions").alias("impressions"))
    adv_total = totals.groupBy("advertiser").agg(F.sum("impressions").alias("_adv_total"))
    ranked = top_k(totals, ["advertiser"], [F.col("impressions").desc(), F.col("p_code").asc()], k, "p_code")
    heavy = totals.join(adv_total, "advertiser").where(F.col("impressions") > F.col("_adv_total") * HEAVY_SHARE)
    return ranked.select("advertiser", "p_code", "impressions").unionByName(
        heavy.select("advertiser", "p_code", "impressions")
    ).distinct()


def campaign_window_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct placements that served in the dates of each
    campaign. The summaries that are written for it answer any other dates too."""
    inp = Inputs(spark, data_dir)
    windows = inp.raw("media_plan").select("advertiser", "campaign_start", "campaign_end")
    daily = stored(summaries(inp.raw("adserver_daily"), "advertiser", "placement"), "placement_summaries")
    return reach(windows, daily, "advertiser", "campaign_start", "campaign_end", "placements")
