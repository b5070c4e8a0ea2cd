"""Approximate rollups against exact answers; estimates against brute force."""

import math

import pandas as pd
from pyspark.sql import functions as F

from mediaspend.operators.delivery import site_code_weeks
from mediaspend.plans import approx, models, spend
from mediaspend.plans.inputs import Inputs


def test_distinct_placements_within_five_percent(spark, sf01):
    ad = Inputs(spark, sf01).adserver.where("date IS NOT NULL AND placement IS NOT NULL")
    exact = {(r.site, r.week_year, r.week): r.n for r in
             ad.groupBy("site", "week_year", "week").agg(F.countDistinct("placement").alias("n")).collect()}
    got = {(r.site, r.week_year, r.week): r.placements for r in approx.approx_distinct_placements(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_one_percent_of_rank(spark, sf01):
    ad = Inputs(spark, sf01).adserver.where("date IS NOT NULL AND impressions IS NOT NULL").select(
        "site", "week_year", "week", "impressions").toPandas()
    got = {(r.site, r.week_year, r.week): r for r in approx.approx_impression_quantiles(spark, sf01).collect()}
    groups = ad.groupby(["site", "week_year", "week"])["impressions"]
    assert len(got) == groups.ngroups
    for key, values in groups:
        v = sorted(values)
        n = len(v)
        r = got[key]
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            target = q * n
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_top_placements_complete_and_exact(spark, sf01):
    ad = Inputs(spark, sf01).adserver.where("p_code IS NOT NULL AND impressions IS NOT NULL")
    totals = ad.groupBy("advertiser", "p_code").agg(F.sum("impressions").alias("t")).toPandas()
    got = {(r.advertiser, r.p_code): r.impressions for r in approx.approx_top_placements(spark, sf01).collect()}
    for adv, g in totals.groupby("advertiser"):
        total = g.t.sum()
        top = set(g.sort_values(["t", "p_code"], ascending=[False, True]).head(20).p_code)
        heavy = set(g[g.t > 0.01 * total].p_code)
        assert {c for a, c in got if a == adv} == top | heavy
        for c in top | heavy:
            assert got[(adv, c)] == int(g[g.p_code == c].t.iloc[0])


def test_forecast_matches_brute_force(spark, sf001):
    got = models.weekly_spend_forecast(spark, sf001, horizon=3, decay=0.5).toPandas()
    base = spend.spend_base(spark, sf001).toPandas()
    lines = Inputs(spark, sf001).plan.select("advertiser", "supplier", "flight_start", "flight_end").toPandas()
    last = base[["week_year", "week"]].apply(tuple, axis=1).max()
    start = pd.Timestamp(last[0], 1, 1) + pd.Timedelta(days=7 * (last[1] - 1))
    for (adv, sup), g in base.groupby(["advertiser", "supplier"], dropna=False):
        priced = g.dropna(subset=["spend"])
        weights = 0.5 ** ((last[0] - priced.week_year) * 53 + last[1] - priced.week)
        mean = (priced.spend * weights).sum() / weights.sum() if len(priced) else None
        for h in (1, 2, 3):
            d = (start + pd.Timedelta(days=7 * h)).date()
            wy, w = d.year, (d.timetuple().tm_yday - 1) // 7 + 1
            ws = pd.Timestamp(wy, 1, 1).date() + pd.Timedelta(days=7 * (w - 1))
            we = min(ws + pd.Timedelta(days=6), pd.Timestamp(wy, 12, 31).date())
            sl = lines[(lines.supplier.isna() if sup is None or (isinstance(sup, float) and math.isnan(sup)) else lines.supplier == sup)]
            sl = sl.dropna(subset=["flight_start", "flight_end"])
            active = int(((sl.flight_start <= we) & (sl.flight_end >= ws)).sum())
            want = (mean or 0.0) if active > 0 else 0.0
            row = got[(got.supplier.isna() if sup is None or (isinstance(sup, float) and math.isnan(sup)) else got.supplier == sup)
                      & (got.horizon == h)]
            assert len(row) == 1 and row.lines_in_flight.iloc[0] == active
            assert math.isclose(row.forecast_spend.iloc[0], want, rel_tol=1e-9, abs_tol=1e-9)


def test_billable_rates_match_brute_force(spark, sf001):
    inp = Inputs(spark, sf001)
    ad = inp.adserver.where("date IS NOT NULL AND p_code IS NOT NULL").toPandas()
    ver = inp.verification.where("date IS NOT NULL AND p_code IS NOT NULL").toPandas()
    key = ["advertiser", "p_code", "week_year", "week"]
    a = ad.groupby(key, dropna=False).impressions.sum(min_count=1).reset_index()
    v = ver.groupby(key, dropna=False).billable_impressions.sum(min_count=1).reset_index()
    both = a.merge(v, on=key)
    counts = ad.groupby(["advertiser", "p_code", "site"]).size().reset_index(name="n")
    counts = counts.sort_values(["advertiser", "p_code", "n", "site"], ascending=[True, True, False, True])
    site = counts.drop_duplicates(["advertiser", "p_code"])[["advertiser", "p_code", "site"]]
    both = both.merge(site, on=["advertiser", "p_code"])
    want = both.groupby(["advertiser", "site"]).agg(s=("impressions", "sum"), b=("billable_impressions", "sum"))
    got = {(r.advertiser, r.site): r.rate for r in models.site_billable_rates(
        site_code_weeks(inp.adserver, inp.verification)).collect()}
    for (adv, s), r in want.iterrows():
        assert math.isclose(got[(adv, s)], r.b / r.s, rel_tol=1e-12)
    est = models.billable_rate_model(spark, sf001).toPandas()
    assert not est.empty
    verified = set(zip(ver.advertiser, ver.p_code))
    assert not any((x, c) in verified for x, c in zip(est.advertiser, est.p_code))
    holdout = models.billable_rate_holdout(spark, sf001).toPandas()
    assert (holdout.abs_pct_error.dropna() < 0.5).all()


def test_forecast_backtest_scores_held_out_weeks(spark, sf01):
    scores = models.weekly_spend_forecast_backtest(spark, sf01, holdout_weeks=4).collect()
    assert scores
    for r in scores:
        assert r.rows > 0 and r.actual is not None and r.forecast is not None
        assert r.wape is None or 0 <= r.wape < 1, "worse than forecasting no spend"
    history = models._history(spend.spend_base(spark, sf01), 4)
    full = spend.spend_base(spark, sf01)
    weeks = full.select("advertiser", "week_year", "week").distinct().count()
    assert history.select("advertiser", "week_year", "week").distinct().count() == weeks - 4
