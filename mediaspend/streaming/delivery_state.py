"""Mergeable weekly delivery totals and the spend of touched weeks.

A strict weekly total (null when one summand is null) cannot be carried on from
the total alone, so each (advertiser, code, week) keeps its components: row
counts per feed, non-null counts and sums per metric. The strict totals are
derived from them.
Spend depends only on the delivery of its own advertiser-week, so after a
batch only the advertiser-weeks it touched are repriced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.operators import spend as sp

KEY = ["advertiser", "code", "week_year", "week"]
AD = ("impressions", "clicks", "video_completions")
VER = ("billable_impressions",)
COMPONENTS = ["ad_rows", *[f"nn_{m}" for m in AD + VER], *[f"sum_{m}" for m in AD + VER], "ver_rows"]

_WEEK_DDL = "week_year int, week int"
STATE_DDL = f"advertiser string, code string, {_WEEK_DDL}, " + ", ".join(f"{c} long" for c in COMPONENTS)
SPEND_DDL = f"advertiser string, supplier string, {_WEEK_DDL}, spend double"
SPEND_WEEK = ["advertiser", "week_year", "week"]
SPEND_KEY = ["advertiser", "supplier", "week_year", "week"]


def tagged_rows(ad_keyed: DataFrame | None, ver_keyed: DataFrame | None) -> DataFrame:
    """Keyed feed rows with a valid date, stacked under common columns."""
    parts = []
    null_long = F.lit(None).cast("long")
    if ad_keyed is not None:
        parts.append(ad_keyed.where(F.col("date").isNotNull()).select(
            "advertiser", F.col("p_code").alias("code"), "week_year", "week",
            *[F.col(m).cast("long").alias(m) for m in AD], null_long.alias("billable_impressions"),
            F.lit(1).cast("long").alias("_ad"), F.lit(0).cast("long").alias("_ver"),
        ))
    if ver_keyed is not None:
        parts.append(ver_keyed.where(F.col("date").isNotNull()).select(
            "advertiser", F.col("p_code").alias("code"), "week_year", "week",
            *[null_long.alias(m) for m in AD], F.col("billable_impressions").cast("long"),
            F.lit(0).cast("long").alias("_ad"), F.lit(1).cast("long").alias("_ver"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def component_aggregates() -> list:
    return [
        F.sum("_ad").alias("ad_rows"),
        *[F.count(m).alias(f"nn_{m}") for m in AD + VER],
        *[F.sum(m).alias(f"sum_{m}") for m in AD + VER],
        F.sum("_ver").alias("ver_rows"),
    ]


def components(rows: DataFrame) -> DataFrame:
    """Per-key components of tagged rows (batch or streaming)."""
    return rows.groupBy(*KEY).agg(*component_aggregates())


def aligned_from_components(state: DataFrame) -> DataFrame:
    """Strict weekly totals in the layout ``operators.spend`` prices from."""
    def strict(m: str, rows: str):
        return F.when((F.col(rows) > 0) & (F.col(f"nn_{m}") == F.col(rows)), F.col(f"sum_{m}")).alias(m)

    return state.select(
        *KEY, *[strict(m, "ad_rows") for m in AD], strict("billable_impressions", "ver_rows"),
        (F.col("ad_rows") > 0).alias("in_adserver"), (F.col("ver_rows") > 0).alias("in_verification"),
    )


def touched_weeks(new: DataFrame) -> DataFrame:
    return new.select(*SPEND_WEEK).distinct()


def spend_of_weeks(state: DataFrame, weeks: DataFrame, lines: DataFrame, profile: sp.Profile = sp.BASE) -> DataFrame:
    """Weekly supplier spend of the given advertiser-weeks only."""
    delivery = aligned_from_components(state.join(weeks, SPEND_WEEK, "left_semi"))
    return sp.supplier_week_spend(lines, delivery, profile).select(*SPEND_KEY, "spend")
