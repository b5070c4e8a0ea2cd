"""Spend and delivery that faults in the feeds distort, with what is meant."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaspend.functions.codes import CODE_LENGTH, code_of
from mediaspend.functions.digests import digest
from mediaspend.operators import spend as sp
from mediaspend.operators.delivery import adserver_keyed, verification_keyed
from mediaspend.plans.delivery import latest_rows
from mediaspend.plans.inputs import Inputs


def double_count_spend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """spend_video as its feeds landed, and without rows that count twice.

    ``corrected`` takes the latest ad-server restatement of each placement
    and day, and repeated verification rows once. Lines and weeks are those
    of ``as_landed``, so each of its rows has its counterpart.
    """
    inp = Inputs(spark, data_dir)
    lines = inp.plan_for(sp.VIDEO.methods)
    landed = sp.weekly_delivery(inp.adserver, inp.verification, sp.VIDEO)
    ad, ver = inp.raw("adserver_daily"), inp.raw("verification_daily")
    code, no_package = code_of("placement").alias("placement"), F.lit(None).cast("string")  # video spend goes by placement
    served = latest_rows(ad, "advertiser", code, "date", "impressions", "video_completions").withColumn("package", no_package)
    verified = ver.select("advertiser", code, "date", "billable_impressions", digest(ver).alias("_row")).distinct()
    current = sp.weekly_delivery(adserver_keyed(served), verification_keyed(verified), sp.VIDEO)
    return sp.side_by_side({
        "as_landed": sp.supplier_week_spend(lines, landed, sp.VIDEO),
        "corrected": sp.supplier_week_spend(lines, current, sp.VIDEO, weeks=sp.delivery_weeks(landed)),
    })


def _folded(text: Column) -> Column:
    """Text with the letters A to Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def placement_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered placements whose code no plan line has as written, but some
    have in other case, without outer blanks, or in full where it is cut short.

    ``plan_code`` is the code meant when only one fits; ``candidates`` lists
    all that fit.
    """
    inp = Inputs(spark, data_dir)
    planned = inp.raw("media_plan").select("advertiser", code_of("name").alias("plan_code"))
    planned = planned.where(F.col("plan_code").isNotNull()).distinct()

    # A code is found by its whole text, and by its beginnings for cut ones.
    folded = _folded(F.col("plan_code"))
    whole = F.array(F.struct(F.lit(False).alias("cut"), folded.alias("text")))
    lengths = F.filter(F.array(*map(F.lit, range(1, CODE_LENGTH))), lambda n: n <= F.length("plan_code"))
    starts = F.transform(lengths, lambda n: F.struct(F.lit(True).alias("cut"), folded.substr(F.lit(1), n).alias("text")))
    found_by = planned.select("advertiser", "plan_code", F.inline(F.concat(whole, starts)))
    found_by = found_by.groupBy("advertiser", "cut", "text").agg(F.sort_array(F.collect_set("plan_code")).alias("candidates"))

    none = F.lit(None).cast("long")
    ad = inp.raw("adserver_daily").select("advertiser", "placement", "impressions", none.alias("billable_impressions"))
    ver = inp.raw("verification_daily").select("advertiser", "placement", none.alias("impressions"), "billable_impressions")
    delivered = ad.unionByName(ver).where(F.col("placement").isNotNull()).groupBy("advertiser", "placement").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("impressions", "billable_impressions")])
    stray = delivered.withColumn("p_code", code_of("placement")).join(
        planned.withColumnRenamed("plan_code", "p_code"), ["advertiser", "p_code"], "left_anti")
    trimmed = F.trim("placement")
    stray = stray.withColumns({
        "cut": F.length(trimmed).between(1, CODE_LENGTH - 1), "text": _folded(code_of(trimmed))})
    return stray.join(found_by, ["advertiser", "cut", "text"]).select(
        "advertiser", "placement", "p_code",
        F.when(F.size("candidates") == 1, F.col("candidates")[0]).alias("plan_code"),
        "candidates", "impressions", "billable_impressions",
    )
