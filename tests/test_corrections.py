"""Hand-worked cases of corrected spend, repaired codes and plan versions."""

import datetime as dt

from mediaspend.plans import corrections, models, spend, versions
from tests.made_up import data_folder

D = dt.date


def ad(placement, date, impressions, landed=1, **more):
    return {"placement": placement, "date": date, "impressions": impressions, "file_id": landed, "site": "S",
            "landed_at": dt.datetime(2018, 1, landed), **more}


def verified(placement, date, billable, **more):
    return {"placement": placement, "date": date, "billable_impressions": billable, **more}


def line(name, method, **more):
    return {"name": name, "cost_method": method, "supplier": "S", "source_file": "p", "sheet": "q4", **more}


def test_flat_fee_over_touched_weeks_adds_up_to_the_total(spark):
    """29 December to 2 January touches weeks 52 and 53 of 2016 and week 1 of
    2017; the dates are written the wrong way round."""
    data = data_folder(
        spark,
        media_plan=[line("PAAAAA_x", "Flat", total_planned_cost=90.0, flight_start="2017-01-02", flight_end="20161229")],
        verification_daily=[verified("PAAAAA_x", d, 5) for d in ("12/29/2016", "12/31/2016", "1/1/2017", "1/9/2017")],
    )
    got = {(r.week_year, r.week): (r.spend, r.week_difference_spend) for r in spend.spend_flight_weekly(spark, data).collect()}
    assert {k: v[0] for k, v in got.items()} == {(2016, 52): 30.0, (2016, 53): 30.0, (2017, 1): 30.0, (2017, 2): 0.0}
    assert got[2017, 1][1] == round(90.0 / 51, 10)


def test_rows_sent_again_count_once_in_corrected_spend(spark):
    twice = verified("PAAAAA_x", "1/2/2017", 1000)
    data = data_folder(
        spark,
        media_plan=[line("PAAAAA_x", "CPMV", rate=2.0), line("PBBBBB_x", "CPM", rate=1.0)],
        verification_daily=[twice, twice],
        adserver_daily=[ad("PBBBBB_x", D(2017, 1, 2), 1000), ad("PBBBBB_x", D(2017, 1, 2), 3000, landed=2), ad(None, D(2017, 1, 9), 7)],
    )
    got = {r.week: (r.as_landed, r.corrected) for r in corrections.double_count_spend_audit(spark, data).collect()}
    assert got == {1: (4.0 + 4.0, 2.0 + 3.0), 2: (0.0, 0.0)}


def test_codes_written_differently_find_their_plan_line(spark):
    data = data_folder(
        spark,
        media_plan=[line(n, "CPM") for n in ("PAAAA1_x", "PAAAA2_x", "PBBBBB_x", "pbbbbb_x", None)],
        adserver_daily=[ad(p, None, 5) for p in (" PAAAA1_x", "paaaa1_x", "PAAA ", "Pbbbbb_x", "PAAAA1_y", "PZZZZZ", "  ", None)]
        + [ad("paaaa1_x", None, None)],
        verification_daily=[verified("paaaa1_x", "n/a", 3)],
    )
    got = {r.placement: (r.plan_code, r.candidates, r.impressions, r.billable_impressions)
           for r in corrections.placement_code_repair(spark, data).collect()}
    assert got == {
        " PAAAA1_x": ("PAAAA1", ["PAAAA1"], 5, 0), "paaaa1_x": ("PAAAA1", ["PAAAA1"], 5, 3),
        "PAAA ": (None, ["PAAAA1", "PAAAA2"], 5, 0), "Pbbbbb_x": (None, ["PBBBBB", "pbbbbb"], 5, 0),
    }


def test_versions_of_a_plan(spark):
    def saved(version, line_id, method, **more):
        return {**line("PAAAAA_x", method), "version": version, "line_id": line_id, "plan_row": 1,
                "saved_at": dt.datetime(2017, 1, version), **more}

    data = data_folder(
        spark,
        plan_versions=[saved(1, 7, "CPM", rate=1.0), saved(1, 8, "Free"), saved(3, 7, "cpm", rate=1.0), saved(4, 7, "cpm"),
                       saved(4, 8, "Free", name="moved", plan_row=2)],
        adserver_daily=[ad("PAAAAA_x", D(2017, 1, 2), 2000)],
    )
    log = {(r.version, r.line_id): (r.prev_version, r.changed) for r in versions.plan_change_log(spark, data).collect()}
    assert log == {(3, 7): (1, ["cost_method"]), (4, 7): (3, ["rate"])}
    impact = versions.plan_version_spend_impact(spark, data).orderBy("version").collect()
    assert [(r.version, r.prev_version, r.spend, r.prev_spend, r.unpriced_lines) for r in impact] == [
        (1, None, 2.0, None, 0), (3, 1, 0.0, 2.0, 1), (4, 3, 0.0, 0.0, 1)]


def test_unverified_lines_are_billed_their_sites_usual_share(spark):
    data = data_folder(
        spark,
        media_plan=[line("PAAAAA_x", "CPMV", rate=10.0), line("PBBBBB_x", "CPMV", rate=10.0), line("PCCCCC_x", "CPM", rate=1.0)],
        adserver_daily=[ad("PAAAAA_x", D(2017, 1, 2), 1000), ad("PAAAAA_x", D(2017, 1, 9), 500), ad("PCCCCC_x", D(2017, 1, 9), 5),
                        ad("PBBBBB_x", D(2017, 1, 9), 2000, site="T"), ad("PBBBBB_x", D(2017, 1, 16), None, site="T")],
        verification_daily=[verified("PAAAAA_x", "1/2/2017", 800)],
    )
    (row,) = models.unverified_spend_estimate(spark, data).collect()
    assert (row.supplier, row.week, row.lines, row.full_spend, row.estimated_spend) == ("S", 2, 2, 25.0, 20.0)
