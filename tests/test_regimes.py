"""Two-way regime splits: exactness, numbering, nulls and summaries."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from weathervane.functions.two_means import best_two_split, split_cost

# Feature rows made up for the test: the two feature sets split them differently.
FEATURES = [
    ("f", 1, 2001, 100, 200, 1800), ("f", 2, 2002, 140, 300, 1810), ("f", 3, 2003, 102, 210, 1820),
    ("f", 4, 2004, 138, 290, 2700), ("f", 5, 2005, 98, 190, 2720), ("f", 6, 2006, 142, 310, 2740),
]
SCHEMA = "file_path string, line_no long, year int, avg_temp long, avg_prcp long, avg_wind long"


def brute_force_cost(points: np.ndarray) -> float:
    n = len(points)
    best = np.inf
    for bits in itertools.product([0, 1], repeat=n - 1):
        labels = np.array((0, *bits))
        if labels.max() == 0:
            continue
        best = min(best, split_cost(points, labels))
    return best


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 3).flatmap(lambda d: st.lists(
    st.lists(st.integers(-5, 40), min_size=d, max_size=d), min_size=2, max_size=10)))
def test_split_is_optimal(rows):
    pts = np.array(rows)
    labels = best_two_split(pts)
    if len(np.unique(pts, axis=0)) < 2:
        assert labels is None
        return
    assert split_cost(pts, labels) <= brute_force_cost(pts) + 1e-6


def test_coplanar_and_collinear_points_are_exact():
    line = np.array([[i, 2 * i, 3 * i] for i in (0, 1, 2, 10, 11, 12)])
    plane = np.array([[x, y, 7] for x in (0, 1, 9, 10) for y in (0, 5)])
    for pts in (line, plane):
        assert split_cost(pts, best_two_split(pts)) <= brute_force_cost(pts) + 1e-6


def test_numbering_by_ascending_centre():
    pts = np.array([[140, 300, 1810], [100, 200, 1800], [138, 290, 2700], [98, 190, 2720]])
    labels = best_two_split(pts)
    low = pts[labels == 1].mean(axis=0)
    high = pts[labels == 2].mean(axis=0)
    assert tuple(low) < tuple(high)


def test_fewer_than_two_distinct_points():
    assert best_two_split(np.array([[1], [1], [1]])) is None


def _lloyd_best(points: np.ndarray, starts: int = 300, seed: int = 0) -> float:
    """Cheapest local optimum of Lloyd's algorithm over many random starts (an upper bound)."""
    rng = np.random.default_rng(seed)
    x = points.astype(float)
    best = np.inf
    for _ in range(starts):
        centres = x[rng.choice(len(x), 2, replace=False)]
        for _ in range(100):
            d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
            lab = d.argmin(axis=1)
            if lab.min() == lab.max():
                break
            new = np.array([x[lab == k].mean(axis=0) for k in (0, 1)])
            if np.allclose(new, centres):
                break
            centres = new
        if lab.min() != lab.max():
            best = min(best, split_cost(x, lab))
    return best


def test_a_large_file_is_split_like_its_own_halves():
    """Points on lines and planes, and two clouds of 200 that only one split separates well."""
    rng = np.random.default_rng(5)
    low = rng.integers(0, 40, (200, 3))
    both = np.concatenate([low, low + [60, 0, 60]])
    labels = best_two_split(both)
    assert set(labels[:200]) == {1} and set(labels[200:]) == {2}
    for points in ([(i, 2 * i, 3) for i in range(9)], [(i % 3, i // 3, 5) for i in range(9)],
                   [(i % 2, i // 2 % 2, i // 4) for i in range(8)]):
        points = np.array(points)
        least = min(split_cost(points, np.array(side)) for side in itertools.product((1, 2), repeat=len(points))
                    if len(set(side)) == 2)
        assert split_cost(points, best_two_split(points)) == pytest.approx(least)
