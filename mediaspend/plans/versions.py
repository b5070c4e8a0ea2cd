"""What changed between the saved versions of a plan workbook, and what it cost."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaspend.functions.dates import ordinal_week, week_index, week_year
from mediaspend.functions.sums import money
from mediaspend.operators import spend as sp
from mediaspend.operators.plan import plan_lines
from mediaspend.plans.inputs import Inputs

TRACKED = ("cost_method", "rate", "total_planned_cost")


def plan_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan lines whose cost method, rate or planned total changed.

    A line is compared with itself in the nearest earlier version of its
    workbook that holds it, wherever it stood there. Null equals null. A
    change that is later undone gives two rows; added, dropped and moved
    lines give none.
    """
    before = Window.partitionBy("source_file", "line_id").orderBy("version")
    lines = Inputs(spark, data_dir).raw("plan_versions").withColumn(
        "_old", F.lag(F.struct("version", *TRACKED)).over(before))
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in TRACKED]), lambda c: c.isNotNull())
    log = lines.where(F.col("_old").isNotNull()).withColumn("changed", changed).where(F.size("changed") > 0)
    return log.select(
        "source_file", "version", "line_id", F.col("_old.version").alias("prev_version"), "advertiser", "saved_at",
        "name", "supplier",
        *[col for c in TRACKED for col in (F.col(f"_old.{c}").alias(f"old_{c}"), F.col(c).alias(f"new_{c}"))],
        "changed",
    )


def plan_version_spend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of every delivery week under each saved version of a workbook.

    Each version is priced as the whole plan of its workbook, all six methods
    included, and stands beside the version before it. ``unpriced_lines``
    counts its lines without a price that week. An advertiser with lines in
    only one of two neighbouring versions has 0 in the other.
    """
    inp = Inputs(spark, data_dir)
    delivery = sp.weekly_delivery(inp.adserver, inp.verification, sp.ALL_METHODS)
    saved = inp.raw("plan_versions")
    lines = plan_lines(saved, sheet_key=("advertiser", "source_file", "version", "sheet"), tie_cols=("line_id",))
    lines = lines.withColumn("workbook", F.struct("source_file", "version"))
    spend = sp.supplier_week_spend(lines, delivery, sp.ALL_METHODS, by="workbook")
    spend = spend.select("advertiser", "workbook.*", *sp.WEEK, money("_v").alias("spend"), F.col("_nulls").alias("unpriced"))

    in_order = Window.partitionBy("source_file").orderBy("version")
    versions = saved.select("source_file", "version").distinct().withColumns({
        "before": F.lag("version").over(in_order), "after": F.lead("version").over(in_order)})
    # Each total counts for its own version and as the one before the next.
    uses = F.array(
        F.struct(F.col("version").alias("version"), F.col("before").alias("prev_version"), F.col("spend").alias("spend"),
                 F.lit(None).cast("double").alias("prev_spend"), F.col("unpriced").alias("unpriced_lines")),
        F.struct(F.col("after").alias("version"), F.col("version").alias("prev_version"), F.lit(None).cast("double").alias("spend"),
                 F.col("spend").alias("prev_spend"), F.lit(0).cast("long").alias("unpriced_lines")),
    )
    used = spend.join(versions, ["source_file", "version"]).select(
        "advertiser", "source_file", *sp.WEEK, F.inline(uses)).where(F.col("version").isNotNull())
    keys = ["advertiser", "source_file", "version", *sp.WEEK, "prev_version"]
    return used.groupBy(*keys).agg(
        F.coalesce(F.max("spend"), F.lit(0.0)).alias("spend"),
        F.max("prev_spend").alias("prev_spend"),
        F.sum("unpriced_lines").alias("unpriced_lines"),
    ).withColumn("prev_spend", F.when(F.col("prev_version").isNotNull(), F.coalesce("prev_spend", F.lit(0.0))))


def spend_plan_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly supplier spend as billed at the time: every delivery week is
    priced with the plan version that was in force, so that saving a new
    version never changes past weeks.

    In force is each workbook's highest version saved by the end of the week.
    ``unpriced_lines`` counts its lines without a price. ``latest_plan_spend``
    is the same week under the highest version of all, and 0 for a supplier
    that this version no longer holds.

    A version is in force over one run of weeks: from the week in which it was
    saved up to that of the first higher version. Lines carry this run, so
    delivery meets only the lines in force and the latest ones.
    """
    inp = Inputs(spark, data_dir)
    delivery = sp.weekly_delivery(inp.adserver, inp.verification, sp.ALL_METHODS)
    saved = inp.raw("plan_versions")
    lines = plan_lines(saved, sheet_key=("advertiser", "source_file", "version", "sheet"), tie_cols=("line_id",))

    higher = Window.partitionBy("source_file").orderBy("version").rowsBetween(1, Window.unboundedFollowing)
    day = F.to_date(F.min("saved_at"))
    first_week = saved.groupBy("source_file", "version").agg(week_index(week_year(day), ordinal_week(day)).alias("first"))
    runs = first_week.select("source_file", "version", F.struct(
        "first", F.min("first").over(higher).alias("next"), F.max("version").over(higher).isNull().alias("latest")).alias("run"))
    lines = lines.join(runs, ["source_file", "version"]).withColumn("payee", F.struct("supplier", "run"))

    week, run = week_index("week_year", "week"), F.col("payee.run")
    in_force = (week >= run["first"]) & F.coalesce(week < run["next"], F.lit(True))
    spend = sp.supplier_week_spend(lines, delivery, sp.ALL_METHODS, by="payee", during=in_force | run["latest"])
    return spend.groupBy("advertiser", F.col("payee.supplier").alias("supplier"), *sp.WEEK).agg(
        money(F.sum(F.when(in_force, F.col("_v")).otherwise(0))).alias("spend"),
        F.sum(F.when(in_force, F.col("_nulls")).otherwise(0)).alias("unpriced_lines"),
        money(F.sum(F.when(run["latest"], F.col("_v")).otherwise(0))).alias("latest_plan_spend"),
    )
