"""Delivery-side queries: typed ingest, weekly rollups, restatements, lateness."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaspend.functions.dates import iso_week_bounds, ordinal_week_bounds
from mediaspend.functions.digests import digest
from mediaspend.functions.numbers import ratio
from mediaspend.operators.delivery import adserver_ingest as split_adserver
from mediaspend.operators.delivery import align_feeds
from mediaspend.operators.delivery import verification_ingest as split_verification
from mediaspend.operators.plan import PLAN_LINE_COLUMNS
from mediaspend.plans.inputs import Inputs
from mediaspend.sources.tables import SCHEMAS

ALIGNED_KEY = ["advertiser", "p_code", "week_year", "week"]


def adserver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ad-server rows (date, placement and impressions present) with
    p_code, package_code and both week systems; restatements and repeats are
    kept. ``adserver_ingest_rejects`` returns the other rows with a reason."""
    good, _ = split_adserver(Inputs(spark, data_dir).raw("adserver_daily"))
    return good


def adserver_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-server rows that the load turns away, with the names of the columns
    that they lack (``missing``)."""
    _, rejects = split_adserver(Inputs(spark, data_dir).raw("adserver_daily"))
    return rejects


def verification_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verification rows whose month-day-year text is a valid date, typed,
    with p_code and both week systems. ``verification_ingest_rejects``
    returns the others with their raw text."""
    good, _ = split_verification(Inputs(spark, data_dir).raw("verification_daily"))
    return good


def verification_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verification rows that the load turns away, as they came."""
    _, rejects = split_verification(Inputs(spark, data_dir).raw("verification_daily"))
    return rejects


def undated_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of both feeds that no weekly report can count, as they have no
    valid date; ``impressions`` are served or verified ones by ``feed``."""
    inp = Inputs(spark, data_dir)
    ad = inp.adserver.select(F.lit("adserver").alias("feed"), "advertiser", "file_id", "placement",
                             F.lit(None).cast("string").alias("date_text"), "impressions", "date")
    ver = inp.verification.select(F.lit("verification").alias("feed"), "advertiser", "file_id", "placement",
                                  "date_text", F.col("billable_impressions").alias("impressions"), "date")
    return ad.unionByName(ver).where(F.col("date").isNull()).drop("date")


def plan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plan lines: code, parsed flights, flight week difference and
    days, and the carried-down weekly planned cost."""
    return Inputs(spark, data_dir).plan.select(*PLAN_LINE_COLUMNS)


def delivery_weekly_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' weekly totals per placement code side by side.

    One row per (advertiser, p_code, ordinal week) seen in either feed with
    a valid date; a null code is a key of its own. Totals are null when the
    feed has no row for the key or one of the summands is null.
    """
    inp = Inputs(spark, data_dir)
    ad = inp.adserver.where(F.col("date").isNotNull())
    ver = inp.verification.where(F.col("date").isNotNull())
    return align_feeds(ad, ver, ALIGNED_KEY).select(
        *ALIGNED_KEY, "clicks", "impressions", "video_completions", "billable_impressions",
        "in_adserver", "in_verification",
    )


def week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date from the earliest to the latest valid delivery date, with
    its ordinal and ISO weeks and their first and last days.

    The span is found by one global min/max aggregate; its length is bounded
    by the calendar, not by the data volume.
    """
    inp = Inputs(spark, data_dir)
    dates = inp.adserver.select("date").unionByName(inp.verification.select("date"))
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    wy = F.year("date").cast("int")
    w = (F.floor((F.dayofyear("date") - 1) / 7) + 1).cast("int")
    out = days.withColumns({"week_year": wy, "week": w})
    ws, we = ordinal_week_bounds("week_year", "week")
    iso_s, iso_e = iso_week_bounds("date")
    return out.select(
        "date", "week_year", "week", ws.alias("week_start"), we.alias("week_end"),
        F.extract(F.lit("YEAROFWEEK"), F.col("date")).cast("int").alias("iso_year"),
        F.weekofyear("date").cast("int").alias("iso_week"),
        iso_s.alias("iso_start"), iso_e.alias("iso_end"),
    )


def report_select(spark: SparkSession, data_dir: str, report_id: int = 4294967303, file_id: int | None = None) -> DataFrame:
    """Landed ad-server rows of one report (and optionally one file of it).

    The filter is pushed into the Parquet scan; columns are unchanged.
    """
    ad = Inputs(spark, data_dir).raw("adserver_daily")
    cond = F.col("report_id") == F.lit(report_id)
    if file_id is not None:
        cond = cond & (F.col("file_id") == F.lit(file_id))
    return ad.where(cond)


def site_weekly_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served impressions, clicks, advertiser count and click-through rate
    per ad-server site and ordinal week, across all advertisers."""
    ad = Inputs(spark, data_dir).adserver.where(F.col("date").isNotNull())
    agg = ad.groupBy("site", "week_year", "week").agg(
        F.coalesce(F.sum("impressions"), F.lit(0)).alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
        F.countDistinct("advertiser").alias("advertisers"),
    )
    return agg.withColumn("ctr", ratio(F.col("clicks").cast("double"), F.col("impressions")))


def package_weekly_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-server delivery per package code and ISO week."""
    ad = Inputs(spark, data_dir).adserver.where(F.col("date").isNotNull() & F.col("package").isNotNull())
    return ad.groupBy("advertiser", "package_code", "iso_year", "iso_week").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.countDistinct("placement").alias("placements"),
    )


def placement_package_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which placement codes roll up into which package codes."""
    ad = Inputs(spark, data_dir).adserver.where(F.col("placement").isNotNull() & F.col("package").isNotNull())
    return ad.groupBy("advertiser", "package_code", "p_code").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )


def campaign_verified_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified impressions per verification campaign, media property and week."""
    ver = Inputs(spark, data_dir).verification.where(F.col("date").isNotNull())
    return ver.groupBy("advertiser", "campaign", "media_property", "week_year", "week").agg(
        F.sum("billable_impressions").alias("billable_impressions"),
        F.countDistinct("placement").alias("placements"),
    )


def adserver_latest_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ad-server delivery: per placement and day, the rows of the
    latest landed file only (ties to the larger file id), identical repeats
    within that file counted once.

    One shuffle on (advertiser, placement, date) serves both the window that
    finds the latest file and the de-duplication, which groups by a superset
    of those keys.
    """
    ad = Inputs(spark, data_dir).raw("adserver_daily")
    cols = list(SCHEMAS["adserver_daily"].fieldNames())
    rows = ad.where(F.col("placement").isNotNull() & F.col("date").isNotNull())
    group = Window.partitionBy("advertiser", "placement", "date")
    latest = rows.withColumn("_latest", F.max(F.struct("landed_at", "file_id")).over(group))
    current = latest.where(F.struct("landed_at", "file_id") == F.col("_latest")).select(*cols)
    return current.dropDuplicates(cols)


def latest_rows(ad: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of the ad-server rows that ``adserver_latest_restatement``
    keeps of ``ad``. Nothing else is shuffled but digests of the rows."""
    rows = ad.where(F.col("placement").isNotNull() & F.col("date").isNotNull()).select(
        *columns, F.struct("landed_at", "file_id").alias("_file"),
        digest(ad, "advertiser", "placement", "date").alias("_group"), digest(ad).alias("_row"))
    latest = rows.withColumn("_latest", F.max("_file").over(Window.partitionBy("_group"))).where("_file = _latest")
    return latest.drop("_file", "_latest").distinct().drop("_group", "_row")


def exact_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated rows per delivery table and landed file.

    Rows are grouped on a digest of every column (nulls equal nulls); in each
    group, all rows but one are extra copies. The search tables have no file id.
    """
    inp = Inputs(spark, data_dir)
    parts = []
    for name in ("adserver_daily", "verification_daily", "search_a_daily", "search_b_daily"):
        df = inp.raw(name)
        file_id = F.col("file_id") if "file_id" in df.columns else F.lit(None).cast("long")
        copies = df.groupBy(file_id.alias("file_id"), digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.select(F.lit(name).alias("table_name"), "file_id", "_n"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    per_file = union.groupBy("table_name", "file_id").agg(
        F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("extra_copies")
    )
    return per_file.where(F.col("extra_copies") > 0)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their date delivery rows land, per feed,
    advertiser and ordinal week; rows more than 14 days late are late."""
    inp = Inputs(spark, data_dir)

    def lag(df: DataFrame, feed: str) -> DataFrame:
        return df.where(F.col("date").isNotNull()).select(
            F.lit(feed).alias("feed"), "advertiser", "week_year", "week",
            F.datediff(F.to_date("landed_at"), F.col("date")).alias("lag_days"),
        )

    both = lag(inp.adserver, "adserver").unionByName(lag(inp.verification, "verification"))
    return both.groupBy("feed", "advertiser", "week_year", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("lag_days") > 14).cast("long")).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )
