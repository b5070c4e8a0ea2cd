"""Response curves and divided budgets against plain searches."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from mediaspend.operators import response
from mediaspend.plans import search


def at(pieces, cost):
    clicks = 0.0
    for width, slope in pieces:
        clicks += min(cost, width) * slope
        cost = max(0.0, cost - width)
    return clicks


def test_curves_are_the_nearest_ones():
    draw = random.Random(1)
    for _ in range(60):
        costs = np.array([float(draw.choice([0, 1, 2, 4, 7])) for _ in range(draw.randint(1, 7))])
        clicks = np.array([draw.choice([0, 3.0, 5, 5, 9, 20]) for _ in costs])
        pieces = response.curve(costs, clicks)
        assert all(a[1] >= b[1] for a, b in zip(pieces, pieces[1:])) and all(w > 0 and s >= 0 for w, s in pieces)
        error = sum((at(pieces, x) - y) ** 2 for x, y in zip(costs, clicks))
        ends = sorted({c for c in costs if c})
        for weights in product([0, 0.2, 0.5, 1, 2, 5], repeat=len(ends)):  # all such curves on a coarse grid
            other = sum((sum(w * min(x, e) for w, e in zip(weights, ends)) - y) ** 2 for x, y in zip(costs, clicks))
            assert error <= other + 1e-6
        for end in ends:  # no small change of one ramp helps
            for change in (1e-3, -1e-3):
                moved = [at(pieces, x) + change * min(x, end) for x in [0, *ends]]
                slopes = np.diff(moved) / np.diff([0, *ends])
                if (np.diff(slopes) <= 1e-12).all() and slopes[-1] >= 0:
                    assert error <= sum((at(pieces, x) + change * min(x, end) - y) ** 2 for x, y in zip(costs, clicks)) + 1e-6


def test_budgets_give_the_most_clicks(spark):
    draw = random.Random(2)
    rows = []
    for owner in range(6):
        for name in range(draw.randint(1, 3)):
            slopes = sorted((draw.choice([0.0, 0.5, 1.0, 2.0, draw.random() * 5]) for _ in range(3)), reverse=True)
            pieces = [(float(draw.randint(1, 4)), s) for s in slopes]
            rows.append((f"o{owner}", name, float(draw.randint(0, int(sum(w for w, _ in pieces)))), pieces))
    rows += [(None, 1, 2.0, [(3.0, 1.0)]), ("only zeros", 1, 0.0, [])]
    curves = spark.createDataFrame(rows, "owner string, name int, mean_cost double, pieces array<struct<width: double, slope: double>>")
    got = response.divide_budget(curves, "owner").withColumn("clicks", response.clicks_at(F.col("budget"), F.col("pieces"))).collect()
    assert len(got) == len(rows)
    for owner in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == owner]
        budget = sum(r[2] for r in mine)
        best = max(  # whole amounts are enough, as all pieces have whole widths
            sum(at(r[3], x) for r, x in zip(mine, amounts))
            for amounts in product(*(range(int(sum(w for w, _ in r[3])) + 1) for r in mine)) if sum(amounts) <= budget
        )
        found = [r for r in got if r["owner"] == owner]
        assert abs(sum(r["budget"] for r in found) - budget) < 1e-6 and all(r["budget"] >= 0 for r in found)
        assert best * 0.999 - 1e-9 <= sum(r["clicks"] for r in found) <= best + 1e-6


def test_campaigns_of_an_advertiser_share_its_budget(spark, sf01):
    got = search.search_budget_allocation(spark, sf01).toPandas()
    sums = got.groupby("advertiser")[["mean_cost", "budget", "current_clicks", "expected_clicks"]].sum()
    assert np.allclose(sums["mean_cost"], sums["budget"]) and (sums["expected_clicks"] >= sums["current_clicks"] * 0.999).all()
    assert not got.duplicated(["engine", "advertiser", "campaign"]).any() and len(got) > 10
