"""Queries over raw ad-server report files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions.codes import code_of
from mediaspend.plans.delivery import latest_rows
from mediaspend.plans.inputs import Inputs
from mediaspend.session import stored
from mediaspend.sources.reports import checked_rows, current_rows, footer_check, parse_report_rows


def report_export_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery rows parsed from every raw report file, preamble and footer
    skipped, with the file's reporting date range."""
    return parse_report_rows(Inputs(spark, data_dir).raw("report_exports"))


def report_footer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report file's data row count and sums against its footer."""
    return footer_check(Inputs(spark, data_dir).raw("report_exports"))


def report_footer_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report files that fail their footer check, whole, with the status."""
    failed = report_footer_check(spark, data_dir).where("status <> 'ok'").select("export_id", "status")
    return Inputs(spark, data_dir).raw("report_exports").join(failed, "export_id")


def report_vs_adserver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions per report file and placement code against the landed
    ad-server table for the same code over the file's date range.

    The range condition is turned into an equi-join: each (file, code)
    expands to the days of its reporting range (a report covers days or
    weeks), and meets the ad-server table pre-aggregated per code and day.
    """
    inp = Inputs(spark, data_dir)
    rows = parse_report_rows(inp.raw("report_exports")).withColumn("p_code", code_of("placement"))
    per_code = rows.groupBy("export_id", "advertiser", "p_code", "range_start", "range_end").agg(
        F.sum("impressions").alias("report_impressions")
    )
    daily = (
        inp.adserver.where(F.col("date").isNotNull() & F.col("p_code").isNotNull())
        .groupBy("advertiser", "p_code", "date")
        .agg(F.sum("impressions").alias("_impr"))
    )
    days = per_code.where(F.col("p_code").isNotNull() & (F.col("range_start") <= F.col("range_end"))).select(
        "export_id", "advertiser", "p_code", F.explode(F.sequence("range_start", "range_end")).alias("date")
    )
    table = days.join(daily, ["advertiser", "p_code", "date"]).groupBy("export_id", "p_code").agg(
        F.sum("_impr").alias("_table")
    )
    out = per_code.join(table, ["export_id", "p_code"], "left").select(
        "export_id", "advertiser", "p_code", "report_impressions",
        F.coalesce("_table", F.lit(0)).cast("long").alias("table_impressions"),
    )
    return out.withColumn("diff", F.col("report_impressions") - F.col("table_impressions"))


def report_day_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements and days on which the dated report files and the landed
    ad-server table disagree, on the days that a valid file covers.

    ``difference`` tells whether one side lacks the day ('not_in_table',
    'not_in_report') or the counts differ. Both sides are the newest counts: the
    report's by file, the table's by landed file.
    """
    inp = Inputs(spark, data_dir)
    loaded = stored(checked_rows(inp.raw("report_dated_exports")), "report_rows")
    covered = stored(loaded.where("status = 'ok' AND range_start <= range_end").select(
        "advertiser", F.explode(F.sequence("range_start", "range_end")).alias("date")).distinct(), "report_days")

    key, counts = ["advertiser", "placement", "date"], ("impressions", "clicks")
    landed = latest_rows(inp.raw("adserver_daily").join(covered, ["advertiser", "date"], "left_semi"), *key, *counts)
    sides = []
    for side, rows in (("report", current_rows(loaded)), ("table", landed)):
        other = "table" if side == "report" else "report"
        none = F.lit(None).cast("long")
        sides.append(rows.where("placement <> ''").select(
            *key, F.lit(side).alias("side"), *[F.col(c).alias(f"{side}_{c}") for c in counts], *[none.alias(f"{other}_{c}") for c in counts]))
    both = sides[0].unionByName(sides[1]).groupBy(*key).agg(
        F.bool_or(F.col("side") == "report").alias("reported"), F.bool_or(F.col("side") == "table").alias("landed"),
        *[F.sum(f"{side}_{c}").alias(f"{side}_{c}") for c in counts for side in ("report", "table")])
    same = F.col("report_impressions").eqNullSafe(F.col("table_impressions")) & F.col("report_clicks").eqNullSafe(F.col("table_clicks"))
    difference = (
        F.when(~F.col("landed"), F.lit("not_in_table")).when(~F.col("reported"), F.lit("not_in_report")).when(~same, F.lit("counts_differ"))
    )
    return both.withColumn("difference", difference).where("difference IS NOT NULL").select(
        *key, "difference", *[f"{side}_{c}" for c in counts for side in ("report", "table")])
