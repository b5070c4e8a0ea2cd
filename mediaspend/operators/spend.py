"""Weekly spend per supplier: every plan line priced in every delivery week.

A report profile fixes the choices that differ between spend reports: which
cost methods are priced, which week system and code keys are used, whether
missing delivery counts as zero, and whether one unpriced line voids its
supplier's week or is skipped.

Two evaluation strategies give identical results:

* ``line_week_prices`` builds the dense grid of plan lines x delivery weeks
  and prices every cell. Its size is lines x weeks, which is what a
  line-level report must return.
* ``supplier_week_spend`` avoids the grid. A line whose code has no
  delivery in a week always prices the same ("idle" price), so

      spend(supplier, week) = sum of idle prices of the supplier's lines
                            + sum over delivered (line, week) of (price - idle)

  Only the delivered line-weeks are joined and priced, the idle part is one
  aggregate per supplier, and the dense part is the supplier x week output
  itself. Null prices are counted through the same formula so that strict
  and null-skipping sums both come out exactly. Money is summed as exact
  decimals, so both strategies agree to the last digit and the result does
  not depend on partitioning.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mediaspend.functions.dates import week_index
from mediaspend.functions.sums import money, to_money
from mediaspend.operators.delivery import align_feeds
from mediaspend.operators.pricing import KNOWN_METHODS, flat_by_touched_week, price, price_status, rule_set
from mediaspend.session import stored

KEY = ["advertiser", "code", "week_year", "week"]
WEEK = ["week_year", "week"]
METRICS = ("billable", "impressions", "completions")


@dataclass(frozen=True)
class Profile:
    """How one spend report prices and sums.

    methods:        cost methods priced, by exact name.
    dropped:        known methods whose lines are removed before pricing.
    weeks:          'ordinal' or 'iso'.
    ad_code:        ad-server column keyed on: 'p_code' or 'package_code'.
    plan_code:      plan column keyed on: 'p_code' or 'placement_number'.
    strict_feeds:   feed totals are null when a summand is null.
    zero_filled:    metrics set to 0 when absent or null.
    strict_spend:   one null line price voids the supplier-week.
    null_codes:     null codes are a key value (True) or dropped (False).
    fill_plan:      null rate and total count 0.
    unmatched_null: a line whose code has no delivery that week sees null
                    metrics (instead of the zero-filled ones).
    flat_by_flight: Flat fees are spread over the weeks that the flight
                    touches instead of its week difference.
    """

    name: str
    methods: tuple[str, ...]
    dropped: tuple[str, ...] = ()
    weeks: str = "ordinal"
    ad_code: str = "p_code"
    plan_code: str = "p_code"
    strict_feeds: bool = True
    zero_filled: tuple[str, ...] = ("billable", "impressions", "completions")
    strict_spend: bool = True
    null_codes: bool = True
    fill_plan: bool = False
    unmatched_null: bool = False
    flat_by_flight: bool = False

    @property
    def rules(self) -> dict[str, Column]:
        chosen = rule_set(self.methods)
        return chosen | {"Flat": flat_by_touched_week()} if self.flat_by_flight else chosen


BASE = Profile(
    name="base",
    methods=("CPMV", "Flat", "Free"),
    dropped=("CPM", "CPCV", "CPA"),
)
FLIGHT = replace(BASE, name="flight", flat_by_flight=True)
CPA = Profile(
    name="cpa",
    methods=("CPMV", "Flat", "Free", "CPA"),
    dropped=("CPM", "CPCV"),
)
VIDEO = Profile(
    name="video",
    methods=("CPMV", "Flat", "Free", "CPM", "CPCV"),
    dropped=("CPA",),
    zero_filled=("billable", "impressions"),
)
PACKAGE_ISO = Profile(
    name="package_iso",
    methods=("CPMV", "Free"),
    weeks="iso",
    ad_code="package_code",
    plan_code="placement_number",
    strict_feeds=False,
    zero_filled=("billable", "impressions"),
    strict_spend=False,
    null_codes=False,
    fill_plan=True,
    unmatched_null=True,
)
ALL_METHODS = Profile(
    name="all_methods",
    methods=KNOWN_METHODS,
    zero_filled=("billable", "impressions"),
)


def weekly_delivery(ad_keyed: DataFrame, ver_keyed: DataFrame, profile: Profile) -> DataFrame:
    """Aligned weekly feed totals keyed by (advertiser, code, week_year, week).

    Inputs are keyed feeds (see ``operators.delivery``) restricted to rows
    with a valid date. For ISO profiles the ISO week-year and week take the
    week_year/week names. The totals, one row per code and week, are written
    once and read back: spend needs them twice, for the prices and for the
    weeks, and would otherwise scan both feeds for each.
    """
    wy, w = ("iso_year", "iso_week") if profile.weeks == "iso" else ("week_year", "week")

    def key(df: DataFrame, code: str) -> DataFrame:
        out = df.withColumns({"code": F.col(code), "_wy": F.col(wy), "_w": F.col(w)})
        if not profile.null_codes:
            out = out.where(F.col("code").isNotNull())
        return out.drop("week_year", "week").withColumnsRenamed({"_wy": "week_year", "_w": "week"})

    # Rows without a valid date are not filtered before the aggregate: such a
    # filter is pushed below the date parsing and parses every date twice.
    # They form groups without a week, which are dropped after aggregation.
    totals = align_feeds(key(ad_keyed, profile.ad_code), key(ver_keyed, "p_code"), KEY,
                         ad_metrics=("impressions", "video_completions"), strict=profile.strict_feeds, dated_only=True)
    return stored(totals, "weekly_delivery")


def metric_columns(profile: Profile, matched: Column | None) -> dict[str, Column]:
    """Metric columns from an aligned delivery row (or its absence)."""
    source = {
        "billable": F.col("billable_impressions"),
        "impressions": F.col("impressions"),
        "completions": F.col("video_completions"),
    }
    out = {}
    for m in METRICS:
        present = F.coalesce(source[m], F.lit(0)) if m in profile.zero_filled else source[m]
        if matched is None:
            out[m] = present
        elif profile.unmatched_null:
            out[m] = F.when(matched, present)
        else:
            out[m] = F.when(matched, present).otherwise(F.lit(0) if m in profile.zero_filled else F.lit(None))
    return {k: v.cast("long") for k, v in out.items()}


def _idle_metrics(profile: Profile) -> dict[str, Column]:
    """Metrics a line sees in a week its code has no delivery."""
    null_long = F.lit(None).cast("long")
    if profile.unmatched_null:
        return {m: null_long for m in METRICS}
    return {m: (F.lit(0).cast("long") if m in profile.zero_filled else null_long) for m in METRICS}


def delivery_weeks(delivery: DataFrame) -> DataFrame:
    """Distinct (advertiser, week) pairs of the aligned delivery."""
    return delivery.select("advertiser", *WEEK).distinct()


def scoped_lines(lines: DataFrame, profile: Profile) -> DataFrame:
    """Plan lines the profile prices, keyed by its plan code as ``code``."""
    out = lines.where(~F.coalesce(F.col("cost_method").isin(list(profile.dropped)), F.lit(False)))
    out = out.withColumn("code", F.col(profile.plan_code))
    if profile.fill_plan:
        out = out.withColumns(
            {
                "rate": F.coalesce("rate", F.lit(0.0)),
                "total_planned_cost": F.coalesce("total_planned_cost", F.lit(0.0)),
            }
        )
    return out


def line_week_prices(lines: DataFrame, delivery: DataFrame, profile: Profile) -> DataFrame:
    """Dense grid: every scoped plan line in every delivery week of its
    advertiser, with its metrics, ``price``, ``status`` and ``matched``.

    Lines meet their code's delivery as one map by week and are laid out over
    the weeks last, so the grid itself is never shuffled.
    """
    scoped = scoped_lines(lines, profile)
    weeks = delivery_weeks(delivery).groupBy("advertiser").agg(F.collect_list(F.struct(*WEEK)).alias("_weeks"))
    totals = F.struct("billable_impressions", "impressions", "video_completions", "in_adserver")
    d = delivery.groupBy(F.col("advertiser").alias("_d_adv"), F.col("code").alias("_d_code")).agg(
        F.map_from_entries(F.collect_list(F.struct(week_index("week_year", "week"), totals))).alias("_by_week"))
    dated = scoped.join(weeks, "advertiser")
    code_cond = dated["code"].eqNullSafe(d["_d_code"]) if profile.null_codes else dated["code"] == d["_d_code"]
    joined = dated.join(d, (dated["advertiser"] == d["_d_adv"]) & code_cond, "left")
    grid = joined.select(*scoped.columns, "_by_week", F.inline("_weeks")).withColumn(
        "_total", F.try_element_at("_by_week", week_index("week_year", "week")))
    matched = F.col("_total").isNotNull()
    priced = (
        grid.select(*scoped.columns, *WEEK, "_total", "_total.*").withColumns(metric_columns(profile, matched))
        .withColumn("matched", matched)
        .withColumn("ad_row", F.coalesce(F.col("in_adserver"), F.lit(False)))
        .withColumn("price", price(profile.rules))
    )
    priced = priced.withColumn("status", price_status(profile.rules))
    return priced.drop("_total", "billable_impressions", "video_completions", "in_adserver")


def supplier_spend_from_grid(grid: DataFrame, profile: Profile) -> DataFrame:
    """Supplier-week spend summed from the dense grid."""
    p = F.col("price")
    agg = grid.groupBy("advertiser", "supplier", *WEEK).agg(
        F.sum(to_money(p)).alias("_v"),
        F.sum(p.isNull().cast("int")).alias("_nulls"),
        F.max(F.col("matched").cast("int")).alias("_matched"),
    )
    return _finish(agg, profile)


def supplier_week_spend(lines: DataFrame, delivery: DataFrame, profile: Profile, by: str = "supplier",
                        weeks: DataFrame | None = None, during: Column | None = None) -> DataFrame:
    """Supplier-week spend without building the line x week grid.

    ``by`` names the plan column the lines are grouped on (the supplier for
    spend reports; the cost method for a method breakdown). ``weeks`` holds
    the advertisers' weeks to report, if not those of ``delivery``; no
    delivery may lie outside them. ``during`` tells, from the ``by`` column
    and the week, whether a line counts in that week.
    """
    during = F.lit(True) if during is None else during
    rules = profile.rules
    scoped = scoped_lines(lines, profile)
    no_week = {c: F.lit(None).cast("int") for c in WEEK}  # an idle price is the same in every week
    with_idle = scoped.withColumns(_idle_metrics(profile) | no_week).withColumn("_idle", price(rules)).drop(*METRICS, *WEEK)

    idle = F.col("_idle")
    idle_stats = with_idle.groupBy("advertiser", by).agg(
        F.sum(_nz_money(idle)).alias("_v"),
        F.sum(idle.isNull().cast("int")).alias("_nulls"),
        F.sum(idle.isNotNull().cast("int")).alias("_vals"),
    )
    weeks = delivery_weeks(delivery) if weeks is None else weeks
    skeleton = idle_stats.join(weeks, "advertiser").where(during).withColumn("_matched", F.lit(0))

    d = delivery.select(
        F.col("advertiser").alias("_d_adv"), F.col("code").alias("_d_code"), *WEEK,
        "billable_impressions", F.col("impressions").alias("_d_impr"), "video_completions",
    ).withColumnRenamed("_d_impr", "impressions")
    line_cols = ["advertiser", "supplier", by, "code", "cost_method", "rate", "total_planned_cost",
                 "flight_start", "flight_end", "flight_week_diff", "weekly_planned_cost", "_idle"]
    lines_side = with_idle.select(*dict.fromkeys(line_cols))
    code_cond = lines_side["code"].eqNullSafe(d["_d_code"]) if profile.null_codes else lines_side["code"] == d["_d_code"]
    delivered = lines_side.join(d, (lines_side["advertiser"] == d["_d_adv"]) & code_cond, "inner").where(during)
    priced = delivered.withColumns(metric_columns(profile, None)).withColumn("price", price(rules))
    p = F.col("price")
    deltas = priced.select(
        "advertiser", by, *WEEK,
        (_nz_money(p) - _nz_money(idle)).alias("_v"),
        (p.isNull().cast("int") - idle.isNull().cast("int")).alias("_nulls"),
        (p.isNotNull().cast("int") - idle.isNotNull().cast("int")).alias("_vals"),
        F.lit(1).alias("_matched"),
    )
    combined = skeleton.select("advertiser", by, *WEEK, "_v", "_nulls", "_vals", "_matched").unionByName(deltas)
    # A few small tasks lay the idle prices out over all weeks. Their rows are
    # dealt out before they are summed up, so that no task holds all of them.
    agg = combined.repartition("advertiser", by, *WEEK).groupBy("advertiser", by, *WEEK).agg(
        F.sum("_v").alias("_v"), F.sum("_nulls").alias("_nulls"), F.sum("_vals").alias("_vals"),
        F.max("_matched").alias("_matched"),
    )
    return agg if by != "supplier" else _finish(agg, profile, has_vals=True)


def _nz_money(c: Column) -> Column:
    return to_money(F.coalesce(c, F.lit(0.0)))


def _finish(agg: DataFrame, profile: Profile, has_vals: bool = False) -> DataFrame:
    if profile.strict_spend:
        spend = F.when(F.col("_nulls") == 0, money("_v"))
    elif has_vals:
        spend = F.when(F.col("_vals") > 0, money("_v"))
    else:
        spend = money("_v")  # sum of decimals already skips nulls
    cols = [
        "advertiser", "supplier", F.col("week_year").cast("int").alias("week_year"),
        F.col("week").cast("int").alias("week"), spend.alias("spend"),
    ]
    if not profile.strict_spend:
        cols.append(F.when(F.col("_matched") > 0, F.col("week")).cast("int").alias("matched_week"))
    return agg.select(*cols)


def side_by_side(reports: dict[str, DataFrame]) -> DataFrame:
    """Supplier-week spend of several reports as one column each, by one
    aggregate, in which null suppliers meet as well."""
    keys = ["advertiser", "supplier", *WEEK]
    parts = [
        df.select(*keys, *[(F.col("spend") if n == name else F.lit(None).cast("double")).alias(n) for n in reports])
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.max(n).alias(n) for n in reports])
