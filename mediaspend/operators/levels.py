"""Level shifts: where a series moves to another level and stays there.

A series is cut into stretches so that the squared distances of its values to the
mean of their stretch, plus a fixed penalty for each cut, add up to the least
possible. Steady series have no cut, and neither does a single odd value whose
distance costs less than the two cuts around it.
"""

from itertools import pairwise

import numpy as np

TIE = 1e-9  # totals this close are equal; floating-point sums differ by less


def cuts(values: np.ndarray, penalty: float) -> list[int]:
    """The first places of all stretches but the first one. Of equally good
    ways to cut, the one with the fewest cuts, then with the earliest ones.

    The best way to cut each end of the series is found from back to front, from
    the best ways for the shorter ends.
    """
    n = len(values)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values**2))
    best, number, follows = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        within = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        more = ends < n
        total = within + best[ends] + penalty * more
        count = number[ends] + more
        good = np.flatnonzero(total <= total.min() + TIE)
        chosen = good[count[good] == count[good].min()][0]  # the earliest next cut
        best[start], number[start], follows[start] = total[chosen], count[chosen], ends[chosen]
    found, at = [], follows[0] if n else n
    while at < n:
        found.append(int(at))
        at = follows[at]
    return found


def shifts(values: list[float], penalty: float) -> list[tuple[int, float, float, int, int]]:
    """For each cut: its place, the mean levels before and after it, and the
    lengths of the stretches on both sides."""
    series = np.array(values, float)
    places = cuts(series, penalty)
    stretches = [series[a:b] for a, b in pairwise([0, *places, len(series)])]
    return [
        (place, float(before.mean()), float(after.mean()), len(before), len(after))
        for place, (before, after) in zip(places, pairwise(stretches))
    ]
