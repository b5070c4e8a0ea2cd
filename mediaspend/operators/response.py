"""Response curves from cost to clicks, and the division of a budget by them.

A curve starts at (0, 0), never falls and never gets steeper, and is as near to the
observed points as such a curve can be (least squares). It is a sum of ramps: each
rises evenly up to one of the observed costs and is flat beyond it, so the best curve
is the best sum of ramps with weights of 0 or more.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEPS = 4096  # steepness classes for each factor e: less than 0.025% apart


def nonnegative_weights(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The weights, 0 or more, with which the columns add up to nearest the target.

    Columns come in one by one, the most useful first; after each, those whose weight
    would fall below 0 leave again.
    """
    n = columns.shape[1]
    weights, inside = np.zeros(n), np.zeros(n, bool)
    least = 1e-10 * max(1.0, float(np.abs(columns.T @ target).max(initial=0)))
    for _ in range(10 * n + 10):
        gain = np.where(inside, -np.inf, columns.T @ (target - columns @ weights))
        if inside.all() or gain.max() <= least:
            break
        inside[gain.argmax()] = True
        while True:
            best = np.zeros(n)
            best[inside] = np.linalg.lstsq(columns[:, inside], target, rcond=None)[0]
            below = inside & (best <= 0)
            if not below.any():
                break
            share = (weights[below] / np.maximum(weights[below] - best[below], 1e-300)).min()
            weights += share * (best - weights)
            inside &= ~(below & (weights <= 1e-12 * max(1.0, weights.max())))
            weights[~inside] = 0
        weights = best
    return weights


def curve(costs: np.ndarray, clicks: np.ndarray) -> list[tuple[float, float]]:
    """The best curve as straight pieces of (``width``, ``slope``), steepest first, up
    to the highest cost."""
    ends, which = np.unique(costs, return_inverse=True)
    times = np.bincount(which)
    means = np.bincount(which, clicks) / times
    used = ends > 0
    ends, times, means = ends[used], np.sqrt(times[used]), means[used]
    if not len(ends):
        return []
    ramps = np.minimum(ends[:, None], ends[None, :]) / ends  # each rises to 1
    slopes = nonnegative_weights(ramps * times[:, None], means * times) / ends
    pieces: list[tuple[float, float]] = []
    for (start, end), slope in zip(pairwise([0.0, *ends]), np.cumsum(slopes[::-1])[::-1]):
        if pieces and pieces[-1][1] == slope:
            pieces[-1] = (pieces[-1][0] + end - start, slope)
        else:
            pieces.append((end - start, float(slope)))
    return pieces


def response_curves(points: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``mean_cost`` and ``pieces`` of each series of ``cost`` and ``clicks``."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = curve(rows["cost"].to_numpy(float), rows["clicks"].to_numpy(float))
        found = [{"width": w, "slope": s} for w, s in pieces]
        return pd.DataFrame([[*rows[keys].iloc[0], rows["cost"].mean(), found]], columns=[*keys, "mean_cost", "pieces"])

    types = ", ".join(f"{k} {points.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{types}, mean_cost double, pieces array<struct<width: double, slope: double>>"
    return points.select(*keys, F.col("cost").cast("double"), F.col("clicks").cast("double")).groupBy(*keys).applyInPandas(fit, schema)


def clicks_at(cost: Column, pieces: Column) -> Column:
    """The clicks that a curve expects at a cost."""
    start = F.struct(cost.alias("left"), F.lit(0.0).alias("clicks"))
    return F.aggregate(
        pieces, start,
        lambda at, piece: F.struct(
            F.greatest(at["left"] - piece["width"], F.lit(0.0)).alias("left"),
            (at["clicks"] + F.least(at["left"], piece["width"]) * piece["slope"]).alias("clicks"),
        ),
        lambda at: at["clicks"],
    )


def divide_budget(curves: DataFrame, owner: str) -> DataFrame:
    """``curves`` with ``budget``: each owner's sum of ``mean_cost``, divided so that the
    expected clicks are the most possible.

    Money goes to the steepest pieces first. Pieces are added up by class of steepness,
    so an owner with any number of campaigns has a few thousand rows to put in order.
    The class in which the money runs out gives each of its pieces the same share.
    """
    steepness = F.when(F.col("piece.slope") > 0, F.floor(F.log("piece.slope") * STEPS))  # null: no more clicks
    total = curves.groupBy(F.col(owner).alias("_owner")).agg(F.sum("mean_cost").alias("total"))
    same = F.col(owner).eqNullSafe(F.col("_owner"))
    classes = curves.select(owner, F.explode("pieces").alias("piece")).groupBy(owner, steepness.alias("class")).agg(
        F.sum("piece.width").alias("width")
    )
    steepest = Window.partitionBy(owner).orderBy(F.desc_nulls_last("class")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("width").over(steepest), F.lit(0.0))
    last = (
        classes.join(total, same).withColumn("left", left).where("left > 0").groupBy("_owner")
        .agg(F.min_by(F.struct("class", F.least(F.lit(1.0), F.col("left") / F.col("width")).alias("share")), "left").alias("last"))
    )

    def money(piece: Column) -> Column:
        own = F.when(piece["slope"] > 0, F.floor(F.log(piece["slope"]) * STEPS))
        lowest = F.col("last.class")
        return piece["width"] * (
            F.when(F.col("last").isNull(), 0.0)  # no money at all
            .when(own.eqNullSafe(lowest), F.col("last.share"))
            .when(lowest.isNull() | (own > lowest), 1.0)
            .otherwise(0.0)
        )

    budget = F.aggregate(F.transform("pieces", money), F.lit(0.0), lambda a, b: a + b)
    return curves.join(last, same, "left").withColumn("budget", budget).drop("last", "_owner")
