"""Brute-force numpy versions of the clustering rules, for checking the Spark jobs on small inputs."""

from __future__ import annotations

import math

import numpy as np


def sq(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows of a (n x d) and b (m x d), summed in coordinate order."""
    diff = a[:, None, 0] - b[None, :, 0]
    acc = diff * diff
    for i in range(1, a.shape[1]):
        diff = a[:, None, i] - b[None, :, i]
        acc = acc + diff * diff
    return acc


def initial_radius(points: np.ndarray, k: int, z: int) -> float:
    seen, first = set(), []
    for i, p in enumerate(map(tuple, points)):
        if p not in seen:
            seen.add(p)
            first.append(i)
            if len(first) == k + z + 1:
                break
    f = points[first]
    d = sq(f, f)
    pos = d[d > 0]
    return math.sqrt(pos.min()) / 2 if len(pos) else 0.0


def greedy(points: np.ndarray, weights: np.ndarray, k: int, r: float, alpha: float, d2=None):
    """One cover at radius r: (centers as row indices, scores, uncovered weight after each pick)."""
    d2 = sq(points, points) if d2 is None else d2
    small = ((1 + 2 * alpha) * r) ** 2
    big = ((3 + 4 * alpha) * r) ** 2
    unc = np.ones(len(points), dtype=bool)
    centers, scores, left = [], [], []
    while len(centers) < k and (weights * unc).sum() > 0:
        sc = ((d2 <= small) * (weights * unc)[None, :]).sum(axis=1)
        best = int(np.argmax(sc))
        if sc[best] <= 0:
            break
        centers.append(best)
        scores.append(int(sc[best]))
        unc &= ~(d2[best] <= big)
        left.append(int((weights * unc).sum()))
    return centers, scores, left


def cover(points: np.ndarray, weights: np.ndarray, k: int, z: int, alpha: float):
    """(initial radius, final radius, guesses, centers) of the weighted cover with doubling radii."""
    d2 = sq(points, points)
    r0 = initial_radius(points, k, z)
    r, guesses = r0, 0
    while True:
        guesses += 1
        centers, _, left = greedy(points, weights, k, r, alpha, d2)
        if (left[-1] if left else int(weights.sum())) <= z:
            return r0, r, guesses, centers
        r *= 2


def objective(points: np.ndarray, centers: np.ndarray, z: int) -> float:
    d = np.sqrt(sq(points, centers).min(axis=1))
    return float(np.sort(d)[::-1][z])


def traversal(points: np.ndarray, m: int):
    """Farthest-first picks (row indices) and weights; rows in id order."""
    near = sq(points, points[:1])[:, 0]
    picks = [0]
    while len(picks) < m:
        j = int(np.argmax(near))
        if not near[j] > 0:
            break
        picks.append(j)
        near = np.minimum(near, sq(points, points[j:j + 1])[:, 0])
    assign = np.argmin(sq(points, points[picks]), axis=1)
    return picks, np.bincount(assign, minlength=len(picks))
