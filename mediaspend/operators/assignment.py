"""Delivery of a code given to its plan lines, so that nothing counts twice.

Several plan lines often share one code, and each of them then counts the code's
whole delivery. Two ways out: each delivery day goes to the one line whose
flight covers it (``days_of_lines``), or the lines split every week's delivery in
whole impressions (``split_between_lines``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mediaspend.functions.dates import ordinal_week, week_year
from mediaspend.operators.plan import LINE_KEY
from mediaspend.session import stored

COUNTS = ("impressions", "video_completions", "billable_impressions")
WEEK = ("week_year", "week")
WEIGHT_STEPS = 10_000  # planned totals are weighed to a hundredth of a cent


def days_of_lines(lines: DataFrame, ad: DataFrame, ver: DataFrame) -> DataFrame:
    """Totals of each advertiser, code and delivery day, with the ``line`` that
    gets the day: of the lines with that code whose flight holds it, the one
    that starts last, then ends first, then stands first in the plans. ``line``
    is null for days outside all flights.

    Flights are laid out as days and meet the delivery in one aggregate, in
    which both are summed up before the shuffle; no range of dates is joined.
    """
    none, day = F.lit(None), ["advertiser", "code", "date"]
    served = ad.where("date IS NOT NULL").select(
        "advertiser", F.col("p_code").alias("code"), "date", *COUNTS[:2], none.cast("long").alias(COUNTS[2]),
        F.lit(1).alias("ad_rows"), F.lit(0).alias("ver_rows"))
    verified = ver.select(
        "advertiser", F.col("p_code").alias("code"), "date", *[none.cast("long").alias(c) for c in COUNTS[:2]], COUNTS[2],
        F.lit(0).alias("ad_rows"), F.lit(1).alias("ver_rows"))
    delivery = served.unionByName(verified)
    span = delivery.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()

    first = F.greatest(F.least("flight_start", "flight_end"), F.lit(span["first"]).cast("date"))
    last = F.least(F.greatest("flight_start", "flight_end"), F.lit(span["last"]).cast("date"))
    start, end = F.unix_date(F.least("flight_start", "flight_end")), F.unix_date(F.greatest("flight_start", "flight_end"))
    rank = F.struct((-start).alias("start"), end.alias("end"), *LINE_KEY)
    flights = lines.where(F.col("flight_start").isNotNull() & F.col("flight_end").isNotNull() & (first <= last)).select(
        "advertiser", F.col("p_code").alias("code"), F.explode(F.sequence(first, last)).alias("date"), rank.alias("rank"))

    totals = delivery.unionByName(flights, allowMissingColumns=True).groupBy(*day).agg(
        F.min("rank").alias("rank"), F.sum("ad_rows").alias("ad_rows"), F.sum("ver_rows").alias("ver_rows"),
        *[F.sum(c).alias(c) for c in COUNTS], *[F.count(c).alias(f"n_{c}") for c in COUNTS])
    line = F.when(F.col("rank").isNotNull(), F.struct(*[F.col(f"rank.{c}").alias(c) for c in LINE_KEY]))
    delivered = totals.where("ad_rows > 0 OR ver_rows > 0").where("date IS NOT NULL")
    return stored(delivered.withColumn("line", line).drop("rank"), "days_of_lines")


def weekly(days: DataFrame, owner: str) -> DataFrame:
    """Days summed up by week for ``owner``, a line or a code, as the delivery of
    the spend operators: a total is null if one of its values is, or without rows."""
    rows = {"billable_impressions": "ver_rows"}
    strict = [
        F.when(F.sum(f"n_{c}") == F.sum(rows.get(c, "ad_rows")), F.sum(c)).alias(c) for c in COUNTS]
    return days.groupBy(
        "advertiser", F.col(owner).alias("code"), week_year("date").alias("week_year"), ordinal_week("date").alias("week"),
    ).agg(*strict, (F.sum("ad_rows") > 0).alias("in_adserver"))


def _share(count: str, rest: str) -> Column:
    """A line's share of ``count``: its exact part rounded down, and one more
    for the lines whose ``rest`` is among the largest."""
    week = Window.partitionBy("advertiser", "p_code", *WEEK)
    whole = F.expr(f"abs({count}) * weight div weights")
    left = F.abs(count) - F.sum(whole).over(week)
    place = F.row_number().over(week.orderBy(F.desc(rest), *LINE_KEY))
    return (F.signum(count).cast("long") * (whole + (place <= left).cast("long"))).cast("long").alias(count)


def split_between_lines(lines: DataFrame, delivery: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    """Weekly ``delivery`` of each code split between the lines with that code,
    in whole numbers that add up to the code's own.

    Lines get parts in proportion to ``total_planned_cost``, or equal ones where
    no line of the code has a total above 0. What rounding down leaves goes, one
    each, to the lines with the largest fractions, then to those that stand first.
    """
    code = Window.partitionBy("advertiser", "p_code")
    planned = F.greatest(F.col("total_planned_cost"), F.lit(0.0)) * WEIGHT_STEPS
    weight = F.coalesce(F.round(F.nanvl(planned, F.lit(0.0))), F.lit(0.0)).cast("decimal(19,0)")
    weighed = lines.where("p_code IS NOT NULL").select("advertiser", "p_code", *LINE_KEY, weight.alias("weight"))
    weighed = weighed.withColumn("weight", F.when(F.max("weight").over(code) > 0, F.col("weight")).otherwise(1))
    weighed = weighed.withColumn("weights", F.sum("weight").over(code))
    shared = weighed.join(delivery.fillna(0, list(counts)), ["advertiser", "p_code"])
    rests = {f"_rest_{c}": F.expr(f"abs({c}) * weight % weights") for c in counts}
    return shared.withColumns(rests).select(
        *LINE_KEY, *WEEK, "advertiser", "p_code", *[_share(c, f"_rest_{c}") for c in counts])
