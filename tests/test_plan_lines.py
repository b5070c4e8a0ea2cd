"""Hand-worked cases of plans that change and of lines that share a code."""

import datetime as dt
import random

import pytest

from mediaspend.plans import reference_sql, single_count, versions
from tests.made_up import data_folder
from tests.oracle import assert_same_rows, run_sql
from tests.test_corrections import D, ad, line, verified


def version(number, saved, line_id, **more):
    return line("PAAAAA_x", "CPMV", version=number, saved_at=dt.datetime(*saved), line_id=line_id, plan_row=line_id, **more)


def test_weeks_before_a_rate_change_keep_the_old_rate(spark):
    """Version 2 is saved on the last day of week 2; version 3 moves the line to another supplier."""
    data = data_folder(
        spark,
        verification_daily=[verified("PAAAAA_x", d, 1000) for d in ("1/2/2017", "1/9/2017", "1/16/2017", "1/23/2017")],
        plan_versions=[
            version(1, (2017, 1, 8), 1, rate=1.0), version(2, (2017, 1, 14, 23, 59), 1, rate=2.0),
            version(2, (2017, 1, 14), 2, rate=None), version(3, (2017, 1, 22), 1, rate=5.0, supplier="T"),
        ],
    )
    got = {(r.supplier, r.week): tuple(r)[4:] for r in versions.spend_plan_in_force(spark, data).collect()}
    assert got == {
        ("S", 2): (2.0, 1, 0.0), ("S", 3): (2.0, 1, 0.0),
        **{("T", week): (0.0, 0, 5.0) for week in (1, 2, 3)}, ("T", 4): (5.0, 0, 5.0),
    }


def test_each_day_counts_for_the_line_whose_flight_covers_it(spark):
    flight = lambda row, start, end, rate: line("PAAAAA_x", "CPM", plan_row=row, rate=rate, flight_start=start, flight_end=end)
    data = data_folder(
        spark,
        adserver_daily=[ad("PAAAAA_x", D(2017, 1, day), 1000) for day in (1, 3, 4, 6, 7)],
        media_plan=[
            flight(1, "2017-01-03", "2017-01-04", 1.0), flight(2, "2017-01-06", "2017-01-03", 10.0),  # dates swapped
            flight(3, "2017-01-04", "2017-01-04", 100.0), flight(4, "TBC", "2017-01-09", 1000.0),
        ],
    )
    rows = single_count.spend_single_count(spark, data).collect()
    assert [tuple(r)[3:] for r in rows] == [(1, 1.0 + 10.0 + 100.0, 5 * 1111.0)]


def test_lines_of_one_code_split_its_delivery_in_whole_impressions(spark):
    draw = random.Random(3)
    planned = {f"P{c:05}": [draw.choice([None, -1.0, 0.0, 10.0, 10.0, 33.33]) for _ in range(draw.randint(1, 5))] for c in range(60)}
    served = {code: draw.choice([0, 1, 2, 3, 7, 100]) for code in planned}
    data = data_folder(
        spark,
        adserver_daily=[ad(code + "_x", D(2017, 1, 2), n) for code, n in served.items()],
        media_plan=[line(code, "CPM", plan_row=100 * c + i, total_planned_cost=t) for c, (code, totals) in enumerate(planned.items()) for i, t in enumerate(totals)],
    )
    expected = {}
    for c, (code, totals) in enumerate(planned.items()):
        weights = [round(100 * max(t or 0, 0)) for t in totals]
        weights = weights if sum(weights) else [1] * len(totals)
        parts = [served[code] * w // sum(weights) for w in weights]
        for i in sorted(range(len(parts)), key=lambda i: (-(served[code] * weights[i] % sum(weights)), i))[: served[code] - sum(parts)]:
            parts[i] += 1
        expected |= {100 * c + i: part for i, part in enumerate(parts)}
    got = {r.plan_row: r.impressions for r in single_count.plan_line_delivery(spark, data).collect()}
    assert got == expected
