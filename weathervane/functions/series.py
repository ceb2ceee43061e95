"""Solvers for one station's series of months: level shifts, and trend plus season.

Series hold at most one value per calendar month, so their length is bounded
by the calendar, however many readings a station sends.
"""

from __future__ import annotations

import math

import numpy as np

TIE = 1e-6


def level_shifts(values: np.ndarray, weight: float = 3.0) -> list[int]:
    """Starts of the segments with the best fit of one mean each, 0 first.

    The total is the squared deviations from the segment means plus, per cut,
    ``weight`` times ln(n) times half the mean squared change between
    neighbours (a noise estimate that level shifts hardly touch).  It is
    minimised exactly by dynamic programming over the last cut; a cut that is
    worse than a later one even without the price of cutting is never looked at
    again.  Of totals within 1e-6 the one with fewest cuts wins.
    """
    n = len(values)
    if n < 2:
        return [0] if n else []
    price = weight * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred ** 2)]
    best = np.full(n + 1, -price)  # least total of the values before each place
    cuts = np.full(n + 1, -1)
    last = np.zeros(n + 1, int)
    open_ = np.array([0])  # places that may still be the last cut
    for end in range(1, n + 1):
        spread = squares[end] - squares[open_] - (sums[end] - sums[open_]) ** 2 / (end - open_)
        fit = best[open_] + np.maximum(spread, 0)
        best[end] = fit.min() + price
        near = open_[fit <= fit.min() + TIE]
        last[end] = near[np.argmin(cuts[near])]
        cuts[end] = cuts[last[end]] + 1
        open_ = np.r_[open_[fit <= best[end] + TIE], end]
    starts, at = [], n
    while at:
        at = int(last[at])
        starts.append(at)
    return starts[::-1]


def trend_and_season(months: np.ndarray, values: np.ndarray, reach: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Local linear trend and season of a monthly series, each fitted to the values without the other.

    ``months`` count from year 0, so their remainder by 12 is the calendar
    month.  Fitting by turns converges to the solution of one linear system in
    the twelve seasonal values, which is solved here directly.
    """
    n = len(months)
    away = (months[None, :] - months[:, None]).astype(float)
    weights = np.where(np.abs(away) < reach, (1 - np.minimum(np.abs(away) / reach, 1) ** 3) ** 3, 0)
    s0, s1, s2 = weights.sum(1), (weights * away).sum(1), (weights * away ** 2).sum(1)
    spread = s0 * s2 - s1 ** 2
    alone = s2 == 0  # a month without others in reach is its own trend
    smooth = weights * (s2[:, None] - s1[:, None] * away) / np.where(alone, 1, spread)[:, None]
    smooth[alone] = np.eye(n)[alone]
    kinds, kind = np.unique(months % 12, return_inverse=True)
    spread_out = np.eye(len(kinds))[kind]  # a seasonal value per month of the series
    average = spread_out.T / spread_out.sum(0)[:, None] - 1 / n
    left = np.eye(len(kinds)) - average @ smooth @ spread_out
    right = average @ (values - smooth @ values)
    season = spread_out @ np.linalg.lstsq(left, right, rcond=1e-10)[0]
    return smooth @ (values - season), season
