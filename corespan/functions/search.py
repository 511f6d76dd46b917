"""Nearest rows of one coordinate array for those of another, for use inside tasks."""

from __future__ import annotations

import numpy as np

# Below either number the distances are computed outright.
FEW_CENTERS = 8
FEW_POINTS = 64
# Centers in the smallest boxes of a tree, and points that go down it together.
LEAF_CENTERS = 4
POINTS_AT_ONCE = 4_096


def sq_to(points: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances from every row of ``points`` to ``c``, summed in coordinate order."""
    diff = points[..., 0] - c[..., 0]
    acc = diff * diff
    for i in range(1, points.shape[-1]):
        diff = points[..., i] - c[..., i]
        acc = acc + diff * diff
    return acc


def nearest_rows(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the row of its nearest center (ties to the smaller row) and the squared distance.

    Points are halved along their widest side.  A center stays with a half only
    while it can be nearest to a point in the half's bounding box, so most
    points are compared with few centers.
    """
    found = np.zeros(len(points), dtype=np.int64)
    best = np.full(len(points), np.inf)
    todo = [(np.arange(len(points)), np.arange(len(centers)))] if len(points) and len(centers) else []
    while todo:
        rows, near = todo.pop()
        box, c = points[rows], centers[near]
        low, high = box.min(axis=0), box.max(axis=0)
        closest = (np.maximum(np.maximum(low - c, c - high), 0.0) ** 2).sum(axis=1)
        farthest = (np.maximum(np.abs(c - low), np.abs(c - high)) ** 2).sum(axis=1)
        # The margin covers rounding in the two sums.
        near = near[closest <= farthest.min() * (1 + 1e-9)]
        if len(near) <= FEW_CENTERS or len(rows) <= FEW_POINTS:
            sq = sq_to(box[:, None, :], centers[near][None, :, :])
            first = sq.argmin(axis=1)
            found[rows], best[rows] = near[first], sq[np.arange(len(rows)), first]
            continue
        order = np.argpartition(box[:, int(np.argmax(high - low))], len(rows) // 2)
        todo += [(rows[order[:len(rows) // 2]], near), (rows[order[len(rows) // 2:]], near)]
    return found, best


class CenterTree:
    """One or more centers in nested boxes, to find the nearest one for many points at once.

    Every level halves the boxes of the one above along their widest side.  All
    points go down together and keep the boxes that can hold their nearest
    center, so the work per point grows with the depth, not with the number of
    centers.
    """

    def __init__(self, centers: np.ndarray):
        # Of centers at one place only the first can be found.
        rows = np.sort(np.unique(centers, axis=0, return_index=True)[1])
        depth = max(int(np.ceil(np.log2(len(rows) / LEAF_CENTERS))), 0)
        # Boxes of one level hold equally many places; the last center fills up those left over.
        rows = np.concatenate([rows, np.repeat(rows[-1:], -len(rows) % (1 << depth))])
        self.boxes = []
        for level in range(depth + 1):
            rows = rows.reshape(1 << level, -1)
            places = centers[rows]
            low, high = places.min(axis=1), places.max(axis=1)
            self.boxes.append((low, high))
            if level < depth:
                along = np.take_along_axis(places, (high - low).argmax(axis=1)[:, None, None], axis=2)[:, :, 0]
                rows = np.take_along_axis(rows, along.argsort(axis=1), axis=1)
        self.leaves = rows
        self.places = centers[self.leaves]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the row of its nearest center (ties to the smaller row) and the squared distance."""
        parts = [self._nearest(points[at:at + POINTS_AT_ONCE]) for at in range(0, len(points), POINTS_AT_ONCE)]
        return (np.concatenate([np.zeros(0, np.int64), *[rows for rows, _ in parts]]),
                np.concatenate([np.zeros(0), *[sq for _, sq in parts]]))

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        everyone = np.arange(len(points))
        box = np.zeros(len(points), np.int64)
        for level in range(1, len(self.boxes)):
            box = 2 * box + (self._closest(level, points, 2 * box + 1) < self._closest(level, points, 2 * box))
        # The best center of one box bounds the distance; the margin covers rounding in the sums.
        bound = sq_to(points[:, None, :], self.places[box]).min(axis=1) * (1 + 1e-9)
        owner, box = everyone, np.zeros(len(points), np.int64)
        for level in range(1, len(self.boxes)):
            owner, box = np.repeat(owner, 2), (2 * box[:, None] + [0, 1]).ravel()
            keep = np.flatnonzero(self._closest(level, points[owner], box) <= bound[owner])
            owner, box = owner[keep], box[keep]
        sq = sq_to(points[owner][:, None, :], self.places[box])
        first = np.searchsorted(owner, everyone)
        best = np.minimum.reduceat(sq.min(axis=1), first)
        rows = np.where(sq == best[owner][:, None], self.leaves[box], np.iinfo(np.int64).max).min(axis=1)
        return np.minimum.reduceat(rows, first), best

    def _closest(self, level: int, points: np.ndarray, box: np.ndarray) -> np.ndarray:
        """The squared distance from each point to its box."""
        low, high = self.boxes[level]
        total = np.zeros(len(points))
        for i in range(points.shape[1]):
            x = points[:, i]
            gap = np.maximum(np.maximum(low[:, i].take(box) - x, x - high[:, i].take(box)), 0.0)
            total += gap * gap
        return total
