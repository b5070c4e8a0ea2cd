"""Hand-computed cases for weeks, dates, pricing and whole-pipeline spend."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mediaspend.functions.dates import (
    iso_week, iso_week_bounds, iso_year, ordinal_week, ordinal_week_bounds, parse_flight_date,
    parse_vendor_date, week_diff,
)
from mediaspend.functions.numbers import plain_decimal
from mediaspend.operators import spend as sp
from mediaspend.operators.delivery import adserver_keyed, verification_keyed
from mediaspend.operators.fill import forward_fill
from mediaspend.operators.plan import plan_lines
from mediaspend.operators.pricing import case_default_price, price, rule_set
from mediaspend.sources.tables import SCHEMAS


def test_week_systems(spark):
    cases = [
        ("2016-12-31", 53, 2016, 52), ("2017-01-01", 1, 2016, 52), ("2017-10-22", 43, 2017, 42),
        ("2017-10-28", 43, 2017, 43), ("2017-10-29", 44, 2017, 43), ("2017-12-31", 53, 2017, 52),
    ]
    df = spark.createDataFrame([(dt.date.fromisoformat(c[0]),) for c in cases], "d date")
    got = df.select(ordinal_week("d").alias("w"), iso_year("d").alias("iy"), iso_week("d").alias("iw")).collect()
    assert [(r.w, r.iy, r.iw) for r in got] == [c[1:] for c in cases]


def test_week_bounds_and_diff(spark):
    df = spark.createDataFrame([(2017, 43), (2017, 53), (2016, 53)], "y int, w int")
    s, e = ordinal_week_bounds("y", "w")
    got = [(str(r.s), str(r.e)) for r in df.select(s.alias("s"), e.alias("e")).collect()]
    assert got == [("2017-10-22", "2017-10-28"), ("2017-12-31", "2017-12-31"), ("2016-12-30", "2016-12-31")]
    d = spark.createDataFrame([(dt.date(2017, 12, 18), dt.date(2018, 1, 15))], "a date, b date")
    assert d.select(week_diff("a", "b").alias("x")).first().x == 48
    m, su = iso_week_bounds(F.lit(dt.date(2017, 10, 22)))
    r = spark.range(1).select(m.alias("m"), su.alias("s")).first()
    assert (str(r.m), str(r.s)) == ("2017-10-16", "2017-10-22")


@pytest.mark.parametrize("text,want", [
    ("6/4/2016", "2016-06-04"), ("06/03/16", "2016-06-03"), ("6-4-2016", "2016-06-04"), (" 12/31/2017 ", "2017-12-31"),
    ("2/30/2017", None), ("", None), ("n/a", None), ("TOTAL", None), ("2017-06-04", None), ("6/3/16", None),
    (None, None),
])
def test_vendor_dates(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_vendor_date("t").alias("d")).first().d
    assert (str(got) if got else None) == want


@pytest.mark.parametrize("text,want", [
    ("2017-09-04", "2017-09-04"), ("20170904", "2017-09-04"), ("TBC", None), ("ongoing", None),
    ("2017-02-30", None), ("20171340", None), (None, None),
])
def test_flight_dates(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_flight_date("t").alias("d")).first().d
    assert (str(got) if got else None) == want


@pytest.mark.parametrize("text,want", [("1000", 1000.0), ("12.50", 12.5), ("1,250.00", None), ("-", None),
                                       ("TBD", None), (" 5", None), ("n/a", None), (None, None)])
def test_plain_decimal(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(plain_decimal("t").alias("x")).first().x == want


def _price(spark, method, billable=0, impressions=0, completions=None, rate=None, total=None, d=None, weekly=None):
    df = spark.createDataFrame(
        [(method, billable, impressions, completions, rate, total, d, weekly)],
        "cost_method string, billable long, impressions long, completions long, rate double, "
        "total_planned_cost double, flight_week_diff int, weekly_planned_cost double",
    )
    rules = rule_set(["CPMV", "CPM", "CPCV", "Flat", "CPA", "Free"])
    return df.select(price(rules).alias("p")).first().p


def test_pricing_rules(spark):
    assert _price(spark, "CPMV", billable=2000, rate=100.0) == 200
    assert _price(spark, "CPMV", billable=0, rate=100.0) == 0
    assert _price(spark, "CPM", impressions=3000, rate=5.0) == 15
    assert _price(spark, "CPCV", completions=40, rate=0.25) == 10
    assert _price(spark, "CPCV", completions=None, rate=0.25) is None
    assert _price(spark, "Flat", billable=1, total=900.0, d=3) == 300
    assert _price(spark, "Flat", billable=1, total=900.0, d=0) == 900
    assert _price(spark, "Flat", billable=0, impressions=500, total=900.0, d=3) == 0
    assert _price(spark, "Flat", billable=1, total=900.0, d=None) is None
    assert _price(spark, "CPA", weekly=250.0) == 250
    assert _price(spark, "Free", rate=9.0) == 0
    assert _price(spark, "cpm", impressions=3000, rate=5.0) is None
    assert _price(spark, None, impressions=3000, rate=5.0) is None


def test_case_default_rule(spark):
    rows = [("CPMV", 2000, 100.0), ("CPMV", 4000, 100.0), ("Flat", 0, 0.0), ("Flat", 0, 0.0), ("Free", 1, 2.0), (None, 1, 2.0)]
    df = spark.createDataFrame(rows, "cost_method string, metric long, rate double")
    assert [r.p for r in df.select(case_default_price().alias("p")).collect()] == [200, 400, 5, 5, 0, 0]


def test_forward_fill_across_chunks(spark):
    values = [None, 1000.0, None, 400.0, None, None, 7.0, None]
    df = spark.createDataFrame([("s", i + 1, v) for i, v in enumerate(values)] + [("t", 1, None), ("t", 2, 3.0)],
                               "sheet string, plan_row int, v double")
    for chunk in (1, 2, 3, 100):
        out = forward_fill(df, ["sheet"], "plan_row", "v", "f", chunk_size=chunk)
        got = {(r.sheet, r.plan_row): r.f for r in out.collect()}
        assert [got[("s", i + 1)] for i in range(8)] == [None, 1000, 1000, 400, 400, 400, 7, 7]
        assert got[("t", 1)] is None and got[("t", 2)] == 3


def test_weekly_planned_cost_carry(spark):
    rows = [("A", "f", "2h", i + 1, f"P{i}", None if v is None else v) for i, v in enumerate([None, "1000", None, "400", "TBD"])]
    plan = spark.createDataFrame(rows, "advertiser string, source_file string, sheet string, plan_row int, name string, month_planned_cost string")
    for c in SCHEMAS["media_plan"].fieldNames():
        if c not in plan.columns:
            plan = plan.withColumn(c, F.lit(None).cast(SCHEMAS["media_plan"][c].dataType))
    got = [r.weekly_planned_cost for r in plan_lines(plan).orderBy("plan_row").collect()]
    assert got == [None, 250, 250, 100, 100]


def test_whole_pipeline_small_case(spark):
    """Supplier X has a CPMV line and a Flat line, Y a Free line; the ad
    server only has an unplanned code (made-up rows)."""
    plan_rows = [
        ("A", "f", "2h", 1, "AAAAAA_x", "AAAAAA", "X", "CPMV", 10.0, 0.0, "2017-09-04", "2017-09-25"),
        ("A", "f", "2h", 2, "BBBBBB_x", "BBBBBB", "X", "Flat", 0.0, 900.0, "2017-09-04", "2017-09-25"),
        ("A", "f", "2h", 3, "CCCCCC_y", "CCCCCC", "Y", "Free", 0.0, 0.0, None, None),
    ]
    plan = spark.createDataFrame(plan_rows, "advertiser string, source_file string, sheet string, plan_row int, name string, "
                                 "placement_number string, supplier string, cost_method string, rate double, "
                                 "total_planned_cost double, flight_start string, flight_end string")
    for c in ("campaign_start", "campaign_end"):
        plan = plan.withColumn(c, F.lit(None).cast("date"))
    plan = plan.withColumn("month_planned_cost", F.lit(None).cast("string"))
    ver = spark.createDataFrame(
        [("A", 1, "AAAAAA_p", "9/4/2017", 2000), ("A", 1, "AAAAAA_p", "9/10/2017", 1000), ("A", 1, "BBBBBB_p", "9/5/2017", 1)],
        "advertiser string, file_id long, placement string, date string, billable_impressions long",
    )
    ad = spark.createDataFrame([("A", "ZZZZZZ_p", "P0", dt.date(2017, 9, 18), 5, 1, None)],
                               "advertiser string, placement string, package string, date date, impressions long, "
                               "clicks long, video_completions long")
    delivery = sp.weekly_delivery(adserver_keyed(ad), verification_keyed(ver), sp.BASE)
    lines = plan_lines(plan)
    got = {(r.supplier, r.week): r.spend for r in sp.supplier_week_spend(lines, delivery, sp.BASE).collect()}
    assert got == {("X", 36): 320.0, ("X", 37): 10.0, ("X", 38): 0.0, ("Y", 36): 0.0, ("Y", 37): 0.0, ("Y", 38): 0.0}
    dense = {(r.supplier, r.week): r.spend
             for r in sp.supplier_spend_from_grid(sp.line_week_prices(lines, delivery, sp.BASE), sp.BASE).collect()}
    assert dense == got
