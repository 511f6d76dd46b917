"""Approximate nearest neighbours by counting collisions on sorted projections.

Vectors are projected on random lines, and each line keeps its values sorted.
A query opens a window around its own value on every line and widens all
windows step by step; a wider window contains the narrower one, so each step
only counts the vectors that it adds.  Vectors that enough windows have met
are verified with their exact similarity.  A query is done once its windows
are wider than the distance of its k-th best vector by a margin that only few
nearer vectors can have escaped, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from corespan.llm.vectors import Vectors, best_first, search

LINES = 64
THRESHOLD = 0.75
FIRST_WIDTH = 0.5
GROWTH = 1.15
# A vector at distance d lies in a window of half-width 1.4 d on 84 of 100 lines, well above the threshold.
MARGIN = 1.4
TOGETHER = 512


def usable(ids: np.ndarray, vectors: np.ndarray) -> Vectors:
    """Vectors with a direction: all but those of length zero (or beyond double precision)."""
    size = np.linalg.norm(vectors, axis=1)
    kept = (size > 0) & np.isfinite(size)
    return ids[kept], vectors[kept]


class CollisionSearch:
    """Indexes each chunk of candidates on its own and answers all queries from it."""

    def __init__(self, queries: Vectors, k: int):
        self.ids, self.vectors = queries
        self.k = k
        self.lines = np.random.default_rng(7).normal(size=(self.vectors.shape[1], LINES))
        self.sizes = np.linalg.norm(self.vectors, axis=1)
        self.places = (self.vectors / self.sizes[:, None]) @ self.lines
        self.kth = np.full(len(self.ids), -np.inf)  # similarity of the k-th best vector of the chunks so far

    def __call__(self, chunk: Vectors) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, vectors = chunk
        sizes = np.linalg.norm(vectors, axis=1)
        projected = ((vectors / sizes[:, None]) @ self.lines).T
        order = projected.argsort(axis=1)
        values = np.take_along_axis(projected, order, axis=1)

        def verify(q: int, met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            met = met[ids[met] != self.ids[q]]
            return ids[met], (vectors[met] @ self.vectors[q]) / (sizes[met] * self.sizes[q])

        for at in range(0, len(self.ids), TOGETHER):
            yield from self.collide(order, values, np.arange(at, min(at + TOGETHER, len(self.ids))), verify)

    def collide(self, order: np.ndarray, values: np.ndarray, queries: np.ndarray,
                verify: Callable[[int, np.ndarray], Vectors]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query, the ids and similarities of the best vectors that enough windows have met."""
        centres = self.places[queries].T
        size = order.shape[1]
        counts = np.zeros((len(queries), size), np.uint8)
        met = np.zeros((len(queries), size), bool)
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        low = np.stack([v.searchsorted(c) for v, c in zip(values, centres)], axis=1)
        high, width, open_ = low, FIRST_WIDTH, np.arange(len(queries))
        while len(open_):
            wider_low = np.stack([v.searchsorted(c - width) for v, c in zip(values, centres)], axis=1)
            wider_high = np.stack([v.searchsorted(c + width, "right") for v, c in zip(values, centres)], axis=1)
            left = []
            for i in open_:
                q = queries[i]
                added = [line[a:b] for line, a, b in zip(order, wider_low[i].tolist(), low[i].tolist())]
                added += [line[a:b] for line, a, b in zip(order, high[i].tolist(), wider_high[i].tolist())]
                counts[i] += np.bincount(np.concatenate(added), minlength=size).astype(np.uint8)
                new = np.flatnonzero((counts[i] >= THRESHOLD * LINES) & ~met[i])
                if len(new):
                    met[i, new] = True
                    found, scores = [np.append(a, b) for a, b in zip(best[i], verify(q, new))]
                    top = best_first(found, scores, self.k)
                    best[i] = found[top], scores[top]
                    if len(top) == self.k:
                        self.kth[q] = max(self.kth[q], scores[top[-1]])
                distance = np.sqrt(max(0.0, 2 - 2 * self.kth[q]))
                if width >= MARGIN * distance or met[i].all():
                    if len(best[i][0]):
                        yield q, *best[i]
                else:
                    left.append(i)
            low, high, width, open_ = wider_low, wider_high, width * GROWTH, left


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` found with the largest cosine.

    Both tables have ``vec_id`` and ``embedding``; further columns are
    ignored.  Every row is indexed.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the exact cosine; ties go to the smaller id, and
    a query with fewer candidates gets them all.  Unusable vectors (null,
    empty, zero, with null or non-finite components) neither ask nor answer.
    """
    return search(vectors, queries, k, usable, CollisionSearch, "double")
