"""Exact two-cluster k-means on a small set of integer points.

In the best split of points into two clusters (least total within-cluster sum
of squared distances) each point is closer to its own cluster's mean, so a
plane separates the clusters.  That plane can be moved until it touches a
point of either side, and so it is enough to turn a plane about the line
through every two points.  The others change sides one by one, in the order of
their angle around the line, while running sums give the cost of each split:
``n^2 log n`` steps for each of ``n`` points.  One feature needs only a sort
and prefix sums.

Points on a common line or plane would change sides together.  The sweep
therefore sees each point moved by about a millionth, which no optimal split
notices, as its points stay clear of the plane between the means; costs are
those of the true points.  Identical points are merged with a weight first.

This is the per-group helper behind the regime analyses.  Each call sees one
feature file or one table of yearly means, usually a few dozen points, and
Spark distributes the groups.
"""

from __future__ import annotations

import numpy as np

NUDGE = 1e-6


def _best_in_space(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Cheapest split of distinct points with two or three coordinates."""
    n = len(points)
    x = points - np.average(points, axis=0, weights=weights)  # the sums of both sides then differ in sign only
    x = np.pad(x, ((0, 0), (0, 3 - x.shape[1])))
    moved = x + np.random.default_rng(1).uniform(-NUDGE, NUDGE, x.shape)
    carried = np.column_stack([weights, weights[:, None] * x]).T  # weight and weighted place of each point
    best, best_gain = None, -1.0
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        away = moved - moved[i]
        axis = away[others]
        flat = np.eye(3)[np.abs(axis).argmin(axis=1)]
        east = np.cross(axis, flat)
        north = np.cross(axis, east) / np.linalg.norm(axis, axis=1)[:, None]
        angle = np.arctan2(north @ away.T, east @ away.T)
        above = angle >= 0  # side of each point before the plane turns
        turn = np.argsort(np.where(above, angle, angle + np.pi), axis=1)
        idle = np.zeros_like(above)
        idle[:, i] = idle[np.arange(len(others)), others] = True  # the two points on the line don't change sides
        begins, changes = np.where(above & ~idle, 1.0, 0.0), np.where(idle, 0.0, np.where(above, -1.0, 1.0))
        changes = np.take_along_axis(changes, turn, axis=1)
        sums = [(begins @ c)[:, None] + np.cumsum(changes * c[turn], axis=1) for c in carried]
        for side in (np.full(len(others), i), others):  # one of the two joins the upper side
            weight, *place = (s + c[side][:, None] for s, c in zip(sums, carried))
            gain = sum(p * p for p in place) * (1 / weight + 1 / (carried[0].sum() - weight))
            row, step = np.unravel_index(gain.argmax(), gain.shape)
            if gain[row, step] > best_gain:
                best_gain = gain[row, step]
                best = begins[row] > 0
                best[turn[row, :step + 1]] ^= ~idle[row, turn[row, :step + 1]]
                best[side[row]] = True
    return best


def _best_on_a_line(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Cheapest split of sorted distinct 1-D values by prefix sums: O(n) after sorting."""
    x = values.astype(float)
    w = weights.astype(float)
    cw, cs, cq = np.cumsum(w), np.cumsum(w * x), np.cumsum(w * x * x)
    wa, sa = cw[:-1], cs[:-1]
    wb, sb = cw[-1] - wa, cs[-1] - sa
    cost = cq[-1] - sa * sa / wa - sb * sb / wb
    k = int(np.argmin(cost))
    return np.arange(len(x)) <= k


def best_two_split(points: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray | None:
    """Cluster number (1 or 2) of each row for the cheapest two-way split.

    Rows are integer points, repeats allowed; ``weights`` counts how many
    times each row occurs (default once).  Cluster 1 has the smaller centre,
    compared coordinate by coordinate.  Returns None when there are fewer
    than two distinct points.
    """
    pts = np.asarray(points, dtype=np.int64)
    if pts.ndim == 1:
        pts = pts[:, None]
    uniq, inverse = np.unique(pts, axis=0, return_inverse=True)
    inverse = np.asarray(inverse).reshape(-1)
    w_rows = np.ones(len(pts), dtype=np.int64) if weights is None else np.asarray(weights, dtype=np.int64)
    counts = np.bincount(inverse, weights=w_rows, minlength=len(uniq))
    if len(uniq) < 2:
        return None
    if uniq.shape[1] == 1:
        best = _best_on_a_line(uniq[:, 0], counts)
    else:
        best = _best_in_space(uniq, counts)
    w = counts.astype(float)
    ca = (uniq[best] * w[best, None]).sum(axis=0) / w[best].sum()
    cb = (uniq[~best] * w[~best, None]).sum(axis=0) / w[~best].sum()
    first_is_a = tuple(ca) < tuple(cb)
    labels_uniq = np.where(best == first_is_a, 1, 2)
    return labels_uniq[inverse]


def split_cost(points: np.ndarray, labels: np.ndarray) -> float:
    """Total within-cluster sum of squares of a labelled point set."""
    x = np.asarray(points, dtype=float)
    if x.ndim == 1:
        x = x[:, None]
    total = 0.0
    for lab in np.unique(labels):
        g = x[labels == lab]
        total += float(((g - g.mean(axis=0)) ** 2).sum())
    return total
