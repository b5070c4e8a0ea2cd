"""Level shifts against an exhaustive search, and distinct counts of any dates against exact ones."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from mediaspend.operators import levels, reach
from mediaspend.plans import analytics
from tests.made_up import data_folder
from tests.test_corrections import D, ad


def exhaustive_cuts(values, penalty):
    def cost(places):
        edges = [0, *places, len(values)]
        parts = [values[a:b] for a, b in zip(edges, edges[1:])]
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(places), 9)

    ways = [c for k in range(len(values)) for c in combinations(range(1, len(values)), k)]
    return list(min(ways, key=lambda c: (cost(c), len(c), c)))


def test_cuts_are_the_best_ones():
    draw = random.Random(5)
    for _ in range(150):
        values = np.array([draw.choice([0.0, 1.0, 1.5, draw.random()]) for _ in range(draw.randint(1, 9))])
        penalty = draw.choice([0.1, 0.25, 0.5])
        assert levels.cuts(values, penalty) == exhaustive_cuts(values, penalty), (values, penalty)


def test_a_planted_shift_is_found_and_a_steady_series_is_not(spark):
    weeks = [D(2017, 1, 1) + dt.timedelta(weeks=w) for w in range(8)]
    steady = [ad("PAAAAA_x", day, 1000 + i) for i, day in enumerate(weeks)]
    moved = [ad("PBBBBB_x", day, 10 if i < 5 else 1000) for i, day in enumerate(weeks)]
    odd = [ad("PCCCCC_x", weeks[0], None), ad("PDDDDD_x", weeks[0], 5), ad(None, weeks[0], 5), ad("PAAAAA_x", None, 5)]
    got = [tuple(r)[1:] for r in analytics.delivery_level_shifts(spark, data_folder(spark, adserver_daily=steady + moved + odd)).collect()]
    assert [(*r[:3], *r[5:]) for r in got] == [("PBBBBB", 2017, 6, 5, 3)]
    assert math.isclose(got[0][3], math.log(11)) and math.isclose(got[0][4], math.log(1001))


def test_any_dates_are_counted_from_the_summaries(spark):
    draw = random.Random(6)
    start = D(2016, 6, 1)
    rows = [(draw.choice("AB"), start + dt.timedelta(days=draw.randint(0, 700)), f"p{int(draw.paretovariate(0.3)) % 3000}") for _ in range(20_000)]
    rows += [("C", start, "x"), ("C", None, "y"), ("C", start, None), (None, start, "x")]
    table = spark.createDataFrame(rows, "advertiser string, date date, placement string")
    spans = [(a, *(start + dt.timedelta(days=draw.randint(-20, 720)) for _ in range(2))) for a in "ABC" for _ in range(60)]
    spans += [("A", start, start), ("C", start, start), ("D", start, start), ("A", D(1990, 1, 1), D(2030, 1, 1)), ("A", None, start)]
    windows = spark.createDataFrame(spans, "advertiser string, first date, last date")
    got = reach.reach(windows, reach.summaries(table, "advertiser", "placement"), "advertiser", "first", "last", "n").collect()
    assert len(got) == len(set(spans))
    for advertiser, first, last, n in got:
        exact = len({p for a, day, p in rows if a == advertiser and p and day and first and first <= day <= last})
        assert abs(n - exact) <= (0.05 * exact if exact >= 20 else 0), (advertiser, first, last)


def test_a_range_takes_few_blocks(spark):
    days = spark.range(2000).select((F.col("id") * 7 % 900).alias("a"), (F.col("id") * 13 % 1100).alias("b"))
    blocks = days.select("a", "b", reach._blocks_of(F.col("a"), F.col("b")).alias("blocks")).collect()
    for a, b, found in blocks:
        covered = sorted(d for x in found for d in range(x["block"] << x["size"], (x["block"] + 1) << x["size"]))
        assert covered == list(range(a, b + 1)) and len(found) <= 2 * reach.SIZES + 2
