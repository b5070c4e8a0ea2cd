"""Ad-server and verification delivery: typing, codes, weeks and rollups.

Both feeds are daily rows per placement. Jobs key them by a six-character
code and a week, and align the two weekly rollups side by side. The
alignment is written as one union followed by one aggregate instead of two
aggregates and a full outer join: the union is shuffled once, partial
aggregation runs before the shuffle, and null codes group together without
a null-safe join condition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediaspend.functions.codes import code_of
from mediaspend.functions.dates import iso_week, iso_year, ordinal_week, parse_vendor_date, week_year
from mediaspend.session import stored

AD_METRICS = ("clicks", "impressions", "video_completions")
VER_METRICS = ("billable_impressions",)
ORDINAL = ("week_year", "week")
ISO = ("iso_year", "iso_week")


def with_weeks(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ordinal (week_year, week) and ISO (iso_year, iso_week) columns."""
    return df.withColumns(
        {
            "week_year": week_year(date_col),
            "week": ordinal_week(date_col),
            "iso_year": iso_year(date_col),
            "iso_week": iso_week(date_col),
        }
    )


def adserver_keyed(ad: DataFrame) -> DataFrame:
    """Ad-server rows with p_code, package_code and both week systems."""
    return with_weeks(ad.withColumns({"p_code": code_of("placement"), "package_code": code_of("package")}))


def verification_keyed(ver: DataFrame) -> DataFrame:
    """Verification rows with the date parsed, p_code and both week systems.

    The vendor's text is kept in ``date_text``; ``date`` is null when the
    text is not a valid month-day-year date.
    """
    parsed = ver.withColumnRenamed("date", "date_text").withColumn("date", parse_vendor_date("date_text"))
    return with_weeks(parsed.withColumn("p_code", code_of("placement")))


def adserver_ingest(ad: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed ad-server rows into typed delivery rows and rejects.

    A row is usable when date, placement and impressions are all present.
    Rejects keep the input's columns and name the ``missing`` ones.
    """
    needed = ("date", "impressions", "placement")
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in needed]))
    usable = " AND ".join(f"{c} IS NOT NULL" for c in needed)
    good = adserver_keyed(ad.where(usable)).select(*ad.columns, "p_code", "package_code", *ORDINAL, *ISO)
    return good, ad.where(f"NOT ({usable})").withColumn("missing", missing)


def verification_ingest(ver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the verification feed into rows with a valid date and rejects,
    which are as they came, with the raw text in ``date``."""
    keyed = verification_keyed(ver)
    good = keyed.where(F.col("date").isNotNull()).select(*ver.columns, "p_code", *ORDINAL, *ISO)
    raw = {"date": F.col("date_text").alias("date")}
    return good, keyed.where(F.col("date").isNull()).select(*[raw.get(c, F.col(c)) for c in ver.columns])


def align_feeds(
    ad: DataFrame,
    ver: DataFrame,
    keys: list[str],
    ad_metrics: tuple[str, ...] = AD_METRICS,
    ver_metrics: tuple[str, ...] = VER_METRICS,
    strict: bool = True,
    dated_only: bool = False,
) -> DataFrame:
    """Weekly totals of both feeds side by side, one row per key in either.

    ``ad`` and ``ver`` must already carry the key columns. With ``strict``, a
    metric is null when any of its summands is null; otherwise nulls are
    skipped. A metric is null when its feed has no row for the key;
    ``in_adserver`` and ``in_verification`` tell which feeds have rows.
    With ``dated_only``, keys whose rows all lack a ``date`` are dropped
    after the aggregate (the inputs must then carry ``date``).
    """
    null_long = F.lit(None).cast("long")
    dated = [F.col("date").alias("_dated")] if dated_only else []
    ad_side = ad.select(
        *keys, *dated,
        *[F.col(m).cast("long").alias(m) for m in ad_metrics],
        *[null_long.alias(m) for m in ver_metrics],
        F.lit(1).alias("_ad"),
        F.lit(0).alias("_ver"),
    )
    ver_side = ver.select(
        *keys, *dated,
        *[null_long.alias(m) for m in ad_metrics],
        *[F.col(m).cast("long").alias(m) for m in ver_metrics],
        F.lit(0).alias("_ad"),
        F.lit(1).alias("_ver"),
    )

    def total(metric: str, flag: str) -> F.Column:
        s = F.sum(metric)
        if strict:
            return F.when(F.count(metric) == F.sum(flag), s).alias(metric)
        return s.alias(metric)

    aggregates = [
        *[total(m, "_ad") for m in ad_metrics],
        *[total(m, "_ver") for m in ver_metrics],
        (F.sum("_ad") > 0).alias("in_adserver"),
        (F.sum("_ver") > 0).alias("in_verification"),
    ]
    if dated_only:
        aggregates.append(F.count("_dated").alias("_dated_rows"))
    out = ad_side.unionByName(ver_side).groupBy(*keys).agg(*aggregates)
    if dated_only:
        out = out.where(F.col("_dated_rows") > 0).drop("_dated_rows")
    return out


def site_code_weeks(ad_keyed: DataFrame, ver_keyed: DataFrame) -> DataFrame:
    """Served and verified impressions per placement code and ordinal week,
    with the ``site`` that most of the code's ad-server rows name (ties to
    the smallest name; null for codes never served).

    ``served_complete`` tells whether every ad-server row had a count. The
    feeds are read once: their totals by code, site and week are written to
    the shared folder, and sites and weeks both come from these.
    """
    key = ["advertiser", "p_code", *ORDINAL]
    none = F.lit(None)
    ad = ad_keyed.select(*key, "site", "impressions", none.cast("long").alias("billable_impressions"),
                         F.lit(1).alias("_ad"), F.lit(0).alias("_ver"))
    ver = ver_keyed.select(*key, none.cast("string").alias("site"), none.cast("long").alias("impressions"),
                           "billable_impressions", F.lit(0).alias("_ad"), F.lit(1).alias("_ver"))
    totals = ad.unionByName(ver).groupBy(*key, "site").agg(
        F.sum("impressions").alias("impressions"), F.sum("billable_impressions").alias("billable_impressions"),
        F.sum("_ad").alias("_ad"), F.sum("_ver").alias("_ver"), F.count("impressions").alias("_counts"),
    )
    totals = stored(totals.where(F.col("week").isNotNull() & F.col("p_code").isNotNull()), "site_code_weeks")
    rows = totals.where(F.col("_ad") > 0).groupBy("advertiser", "p_code", "site").agg((-F.sum("_ad")).alias("_n"))
    sites = rows.groupBy("advertiser", "p_code").agg(F.min_by("site", F.struct("_n", "site")).alias("site"))
    weeks = totals.groupBy(*key).agg(
        F.sum("impressions").alias("impressions"), F.sum("billable_impressions").alias("billable_impressions"),
        (F.sum("_ad") > 0).alias("in_adserver"), (F.sum("_ver") > 0).alias("in_verification"),
        (F.sum("_counts") == F.sum("_ad")).alias("served_complete"),
    )
    return weeks.join(sites, ["advertiser", "p_code"], "left")
