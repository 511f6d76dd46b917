"""The weighted cover of coresets, each run in one task.

A coreset has at most L (k + z + 1) rows, whatever the size of the table that
it stands for, so one task can hold it.  The rules are those of
:mod:`corespan.operators.kcenter`; runs are covered side by side.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from corespan.functions.geometry import coord_names

PAIRS_AT_ONCE = 50_000


def sq_dists(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices, summed in coordinate order."""
    found = np.subtract.outer(a[:, 0], b[:, 0]) ** 2
    for i in range(1, a.shape[1]):
        found += np.subtract.outer(a[:, i], b[:, i]) ** 2
    return found


def weight_near(points: np.ndarray, others: np.ndarray, weights: np.ndarray, radius: float) -> np.ndarray:
    """For each of ``points`` the weight of ``others`` within ``radius``; only rows close on one axis are compared."""
    by_x = np.argsort(others[:, 0])
    others, weights = others[by_x], weights[by_x]
    order = np.argsort(points[:, 0])
    found = np.zeros(len(points), np.int64)
    step = max(1, min(512, PAIRS_AT_ONCE // max(len(others), 1)))
    slack = radius * (1 + 1e-9)
    for at in range(0, len(points), step):
        rows = order[at:at + step]
        low = np.searchsorted(others[:, 0], points[rows[0], 0] - slack)
        high = np.searchsorted(others[:, 0], points[rows[-1], 0] + slack, side="right")
        found[rows] = (sq_dists(points[rows], others[low:high]) <= radius * radius) @ weights[low:high]
    return found


def hopeless(points: np.ndarray, weights: np.ndarray, reach: float, k: int, z: int) -> bool:
    """Whether the ``9 k`` heaviest cells of side ``reach``, all that k balls can touch, leave more than ``z``."""
    if reach <= 0:
        return False
    cells = np.floor(points[:, :2] / (reach * (1 + 1e-7)))
    _, place = np.unique(cells, axis=0, return_inverse=True)
    sums = np.sort(np.bincount(place.ravel(), weights=weights))[::-1]
    return sums[9 * k:].sum() > z


def greedy(points: np.ndarray, weights: np.ndarray, k: int, radius: float, alpha: float) -> tuple[list[int], int]:
    """Centers as rows in order of selection at one radius, and the weight left."""
    ball, reach = (1 + 2 * alpha) * radius, (3 + 4 * alpha) * radius
    centers, left = [], weights.copy()
    scores = weight_near(points, points, weights, ball)
    while len(centers) < k and left.any():
        best = int(scores.argmax())
        centers.append(best)
        covered = np.flatnonzero((left > 0) & (sq_dists(points, points[best:best + 1])[:, 0] <= reach * reach))
        scores -= weight_near(points, points[covered], left[covered], ball)
        left[covered] = 0
    return centers, int(left.sum())


def cover(points: np.ndarray, weights: np.ndarray, k: int, z: int, alpha: float) -> tuple[float, float, int, list[int], int]:
    """First radius, final radius, guesses, centers as rows in order of selection, and the weight left.

    ``points`` are distinct and in order.
    """
    first = sq_dists(points[:k + z + 1], points[:k + z + 1])
    apart = first[first > 0]
    start = radius = math.sqrt(apart.min()) / 2 if len(apart) else 0.0
    guesses = 1
    while True:
        if not hopeless(points, weights, (3 + 4 * alpha) * radius, k, z):
            centers, left = greedy(points, weights, k, radius, alpha)
            if left <= z:
                return start, radius, guesses, centers, left
        radius *= 2
        guesses += 1


def objective(points: np.ndarray, weights: np.ndarray, centers: list[int], z: int) -> float:
    """The largest distance to the nearest center once the farthest ``z`` of the weight are left out."""
    far = np.sqrt(np.min([sq_dists(points, points[c:c + 1])[:, 0] for c in centers], axis=0))
    order = np.argsort(-far)
    return float(far[order[min(np.searchsorted(np.cumsum(weights[order]), z, side="right"), len(order) - 1)]])


def refined(points: np.ndarray, weights: np.ndarray, k: int, z: int, steps: int = 12) -> list[int]:
    """Centers with the lowest objective among radii around the one that doubling finds."""
    radius, centers = cover(points, weights, k, z, 0.0)[1::2][:2]
    tried = [centers, *[greedy(points, weights, k, radius * 2 ** ((i - steps) / 4), 0.0)[0] for i in range(steps)]]
    return min(tried, key=lambda found: objective(points, weights, found, z))


def cover_runs(rows: DataFrame, runs: dict, dims: dict) -> dict:
    """{run: (radii, guesses, centers ...)} as :func:`cover` gives them, for rows of ``grp, ord, c0.., w``.

    ``runs`` holds k, z and alpha of every run, ``dims`` its number of
    coordinates.  Centers come back as (ord, coordinates).
    """
    names = coord_names(max(dims.values()))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        group = rows["grp"].iloc[0]
        own = names[:dims[group]]
        rows = rows.groupby(own, as_index=False).agg(ord=("ord", "min"), w=("w", "sum")).sort_values("ord")
        points, settings = rows[own].to_numpy(np.float64), runs[group]
        start, radius, guesses, centers, left = cover(points, rows["w"].to_numpy(np.int64), settings.k, settings.z,
                                                      settings.alpha)
        return pd.DataFrame({"grp": [group], "start": start, "radius": radius, "guesses": guesses, "left": left,
                             "total": int(rows["w"].sum()), "orders": [rows["ord"].to_numpy()[centers].tolist()],
                             "points": [points[centers].tolist()]})

    kind = rows.schema["grp"].dataType.simpleString()
    found = rows.groupBy("grp").applyInPandas(
        run, f"grp {kind}, start double, radius double, guesses int, left long, total long, orders array<long>, "
             "points array<array<double>>").collect()
    return {r.grp: r for r in found}
