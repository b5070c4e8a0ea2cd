"""Structured Streaming jobs that keep weekly totals, daily totals and spend current.

Each job reads landed files as a stream and aggregates with Spark's stateful
aggregation, whose state is checkpointed with the query. There is no watermark:
a row counts however late it lands, so state grows with the number of keys.

A micro-batch appends the totals that it changed, in full and with its number, to
the job's table. Readers take the newest row of each key. A batch that is repeated
after a failure appends the same rows again, which changes nothing, and a batch
costs what its own keys cost, however large the table is.

The registered functions run each job over all files that have landed
(``availableNow``) and return the current table. Passing the same ``state_dir``
again goes on where the last run stopped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions.numbers import ratio
from mediaspend.operators.delivery import adserver_keyed, verification_keyed
from mediaspend.operators.plan import plan_lines
from mediaspend.session import run_dir
from mediaspend.sources.tables import read_table, read_table_stream
from mediaspend.streaming import delivery_state as ds

WEEK_KEY = ["advertiser", "p_code", "week_year", "week"]
ADSERVER_WEEKLY = (
    "advertiser string, p_code string, week_year int, week int, impressions long, clicks long, video_completions long, rows long"
)
VERIFICATION_WEEKLY = "advertiser string, p_code string, week_year int, week int, billable_impressions long, rows long"
SEARCH_DAILY = "engine string, advertiser string, day date, impressions long, clicks long, cost double"


class UpdatedTable:
    """A table of totals by key, to which each batch appends those it changed."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, f"{schema}, batch long"
        spark.createDataFrame([], self.schema).write.mode("ignore").parquet(path)

    def append(self, changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(self.path)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def current(self, key: list[str]) -> DataFrame:
        """The newest row of each key; null is a key value."""
        rows = self.rows()
        values = [c for c in rows.columns if c not in [*key, "batch"]]
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
        return newest.select(*key, "newest.*")


def run_to_end(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand the changed totals of all landed files to ``sink``, batch by batch."""
    writer = df.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def adserver_stream_weekly(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly ad-server totals per code (rows with a date)."""
    root = state_dir or run_dir(spark, "adserver_stream_weekly")
    table = UpdatedTable(spark, f"{root}/table", ADSERVER_WEEKLY)
    rows = adserver_keyed(read_table_stream(spark, data_dir, "adserver_daily", max_files_per_trigger))
    totals = rows.where(F.col("date").isNotNull()).groupBy(*WEEK_KEY).agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "video_completions")], F.count(F.lit(1)).alias("rows"))
    run_to_end(totals, table.append, f"{root}/checkpoint")
    return table.current(WEEK_KEY)


def verification_stream_weekly(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly billable impressions per code. Rows whose date text is not a valid
    date go to ``<state_dir>/rejects``, by a stream of their own."""
    root = state_dir or run_dir(spark, "verification_stream_weekly")
    table = UpdatedTable(spark, f"{root}/table", VERIFICATION_WEEKLY)
    rows = verification_keyed(read_table_stream(spark, data_dir, "verification_daily", max_files_per_trigger))
    rejects = rows.where(F.col("date").isNull()).select(
        "advertiser", "file_id", "landed_at", "campaign", "media_property", "placement", "date_text", "billable_impressions")
    rejects.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint/rejects").trigger(
        availableNow=True).start(f"{root}/rejects").awaitTermination()
    totals = rows.where(F.col("date").isNotNull()).groupBy(*WEEK_KEY).agg(
        F.sum("billable_impressions").alias("billable_impressions"), F.count(F.lit(1)).alias("rows"))
    run_to_end(totals, table.append, f"{root}/checkpoint/totals")
    return table.current(WEEK_KEY)


def search_stream_daily(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily paid-search totals per engine and advertiser of both exports."""
    root, key = state_dir or run_dir(spark, "search_stream_daily"), ["engine", "advertiser", "day"]
    table = UpdatedTable(spark, f"{root}/table", SEARCH_DAILY)
    a = read_table_stream(spark, data_dir, "search_a_daily", max_files_per_trigger)
    b = read_table_stream(spark, data_dir, "search_b_daily", max_files_per_trigger).withColumnsRenamed({"impr": "impressions", "spend": "cost"})
    counts = ("impressions", "clicks", "cost")
    rows = a.select(F.lit("a").alias("engine"), *key[1:], *counts).unionByName(b.select(F.lit("b").alias("engine"), *key[1:], *counts))
    run_to_end(rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in counts]), table.append, f"{root}/checkpoint")
    return table.current(key).withColumn("cpc", ratio(F.col("cost"), F.col("clicks")))


class SpendTables:
    """Weekly delivery totals and the supplier spend that follows from them."""

    def __init__(self, spark: SparkSession, root: str, lines: DataFrame):
        self.delivery = UpdatedTable(spark, f"{root}/delivery", ds.STATE_DDL)
        self.spend = UpdatedTable(spark, f"{root}/spend", ds.SPEND_DDL)
        self.lines = lines

    def refresh(self, changed: DataFrame, batch: int) -> None:
        """Store changed delivery totals, and reprice the advertisers' weeks that they touch."""
        self.delivery.append(changed, batch)
        weeks = ds.touched_weeks(self.delivery.rows().where(F.col("batch") == batch))
        self.spend.append(ds.spend_of_weeks(self.delivery.current(ds.KEY), weeks, self.lines), batch)

    def current(self) -> DataFrame:
        """All suppliers of an advertiser's week as the last batch priced them."""
        rows = self.spend.rows()
        newest = rows.groupBy(*ds.SPEND_WEEK).agg(F.max("batch").alias("batch"))
        latest = rows.join(newest, [*ds.SPEND_WEEK, "batch"], "left_semi")
        return latest.dropDuplicates(ds.SPEND_KEY).select(*ds.SPEND_KEY, "spend")


def spend_stream_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly supplier spend kept current over both delivery feeds; the plan is
    read as it is at the start of each run."""
    root = state_dir or run_dir(spark, "spend_stream_refresh")
    tables = SpendTables(spark, root, plan_lines(read_table(spark, data_dir, "media_plan")))
    ad, ver = (read_table_stream(spark, data_dir, t, max_files_per_trigger) for t in ("adserver_daily", "verification_daily"))
    run_to_end(ds.components(ds.tagged_rows(adserver_keyed(ad), verification_keyed(ver))), tables.refresh, f"{root}/checkpoint")
    return tables.current()


def spend_incremental_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                              files_at_once: int = 200) -> DataFrame:
    """The same upkeep as a scheduled load: each run takes in the delivery files
    that have landed since the last one, ``files_at_once`` of each feed at a
    time, and returns the whole spend table."""
    return spend_stream_refresh(spark, data_dir, state_dir or run_dir(spark, "spend_incremental_refresh"), files_at_once)
