"""Alerts for placements that fall silent during their flight.

A stream keeps the days on which each placement code delivered, one short list per
code. Alerts follow from these lists and the plan whenever they are asked for, so a
row that lands late corrects or withdraws its alert by itself, and a restart can
neither lose one nor raise it twice.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaspend.functions.codes import code_of
from mediaspend.operators.plan import plan_lines
from mediaspend.session import run_dir
from mediaspend.sources.tables import read_table, read_table_stream
from mediaspend.streaming.streams import UpdatedTable, run_to_end

CODE = ["advertiser", "p_code"]
LEAST_DAYS = 2


def silent_runs(days: DataFrame, lines: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """Unbroken runs of flight days without delivery, after a code's first one.

    ``days`` has each code's ``delivered`` days and the ``latest`` day of any of its
    rows. Flights count up to the advertiser's latest day.
    """
    latest = days.groupBy("advertiser").agg(F.max("latest").alias("last_day"))
    served = days.where("p_code IS NOT NULL AND size(delivered) > 0").join(latest, "advertiser").select(
        *CODE, "delivered", "last_day", F.array_min("delivered").alias("first"), F.array_max("delivered").alias("last"))
    flights = lines.where("flight_start IS NOT NULL AND flight_end IS NOT NULL").select(
        *CODE, F.least("flight_start", "flight_end").alias("start"), F.greatest("flight_start", "flight_end").alias("end"))
    start, end = F.greatest("start", F.date_add("first", 1)), F.least("end", "last_day")
    in_flight = flights.join(served, CODE).where(start <= end).select(*CODE, F.explode(F.sequence(start, end)).alias("day")).distinct()
    silent = in_flight.join(served, CODE).where(~F.array_contains("delivered", F.col("day")))
    # Days of one run all lie equally far from their place in the list of silent days.
    place = F.row_number().over(Window.partitionBy(*CODE).orderBy("day"))
    runs = silent.withColumn("run", F.date_sub("day", place)).groupBy(*CODE, "run").agg(
        F.min("day").alias("silent_from"), F.max("day").alias("silent_to"), F.count("*").cast("int").alias("days"),
        F.first("last").alias("last"))
    return runs.where(F.col("days") >= least_days).select(
        *CODE, "silent_from", "silent_to", "days", (F.col("last") > F.col("silent_to")).alias("resumed"))


def silent_placement_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Every run of two or more days on which a placement code should have
    delivered and didn't, and whether it has delivered since (``resumed``)."""
    root = state_dir or run_dir(spark, "silent_placement_alerts")
    table = UpdatedTable(spark, f"{root}/days", "advertiser string, p_code string, delivered array<date>, latest date")
    rows = read_table_stream(spark, data_dir, "adserver_daily", max_files_per_trigger).where("advertiser IS NOT NULL AND date IS NOT NULL")
    days = rows.groupBy("advertiser", code_of("placement").alias("p_code")).agg(
        F.collect_set(F.when(F.col("impressions") > 0, F.col("date"))).alias("delivered"), F.max("date").alias("latest"))
    run_to_end(days, table.append, f"{root}/checkpoint")
    lines = plan_lines(read_table(spark, data_dir, "media_plan"), carry_monthly_cost=False)
    return silent_runs(table.current(CODE), lines)
