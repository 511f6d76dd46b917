"""Exact search for the highest inner products, pruned by segment statistics.

A vector is cut into segments, and each segment is summed up by its mean and
its deviation from it.  These bound how close two vectors can be: the squared
distance is at least the sum of the squared differences of both, weighted by
segment length, which for vectors of known length bounds the inner product
from above.  Bounds are taken over few long segments first and over more short
ones for what remains; exact products are computed only for the survivors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.llm.vectors import Vectors, best_first, search

SCALE = 1024
SEGMENTS = (4, 16)
LIMIT = 2**63 - 1


def to_integers(ids: np.ndarray, vectors: np.ndarray) -> Vectors:
    """floor(1024 x) of every component."""
    return ids, np.floor(SCALE * vectors)


def products(vectors: np.ndarray, lengths: np.ndarray, query: np.ndarray, length: float) -> np.ndarray:
    """Exact inner products of whole-numbered rows with ``query``; those beyond 64 bits become +-``LIMIT``.

    No partial sum exceeds the product of both lengths, which tells whether
    doubles or 64-bit integers hold them all.
    """
    most = lengths * length
    if (most < 2.0**52).all():
        return (vectors @ query).astype(np.int64)
    scores = np.zeros(len(vectors), np.int64)
    short, fits = most < 2.0**52, most < 2.0**62
    scores[short] = vectors[short] @ query
    whole = fits & ~short
    if whole.any():
        scores[whole] = vectors[whole].astype(np.int64) @ query.astype(np.int64)
    for i in np.flatnonzero(~fits):
        exact = sum(int(a) * int(b) for a, b in zip(vectors[i].tolist(), query.tolist()) if a and b)
        scores[i] = max(-LIMIT, min(LIMIT, exact))
    return scores


def statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their inner products bound those of the vectors."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    spread = [np.linalg.norm(p - m[:, None], axis=1) for p, m in zip(parts, means)]
    return np.stack([m * np.sqrt(p.shape[1]) for p, m in zip(parts, means)] + spread, axis=1)


class ProductSearch:
    """Remembers the k-th best score of each query over the chunks of a task."""

    def __init__(self, queries: Vectors, k: int):
        self.ids, self.vectors = queries
        self.k = k
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.levels = [statistics(self.vectors, s) for s in SEGMENTS]
        self.best = np.full((len(self.ids), k), -LIMIT)

    def __call__(self, chunk: Vectors) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, vectors = chunk
        lengths = np.linalg.norm(vectors, axis=1)
        levels = [statistics(vectors, s) for s in SEGMENTS]
        for q, query in enumerate(self.vectors):
            left = np.flatnonzero(ids != self.ids[q])
            if self.best[q, 0] == -LIMIT:  # exact scores of a few rows give a first bar
                first = left[:8 * self.k]
                before = self.best[q].copy()
                self.remember(q, products(vectors[first], lengths[first], query, self.lengths[q]))
                bar = self.best[q, 0]
                self.best[q] = before
            else:
                bar = self.best[q, 0]
            for own, stats in zip(self.levels, levels):
                rounding = 1e-9 * lengths[left] * self.lengths[q] + 0.5
                left = left[~(stats[left] @ own[q] + rounding < bar)]  # a bound that is no number excludes nothing
            scores = products(vectors[left], lengths[left], query, self.lengths[q])
            near = scores >= bar
            left, scores = left[near], scores[near]
            top = best_first(ids[left], scores, self.k)
            self.remember(q, scores[top])
            if len(top):
                yield q, ids[left[top]], scores[top]

    def remember(self, q: int, scores: np.ndarray) -> None:
        self.best[q] = np.sort(np.concatenate([self.best[q], scores]))[-self.k:]


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest integer inner product.

    Both tables have ``vec_id`` and ``embedding``; further columns are
    ignored.  Components count as floor(1024 x).  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query with fewer candidates gets them all.  Unusable vectors (null, empty,
    with null or non-finite components) neither ask nor answer.  Reading a
    result whose score does not fit 64 bits raises an error.
    """
    found = search(vectors, queries, k, to_integers, ProductSearch, "long")
    fits = F.abs("score") < LIMIT
    return found.withColumn("score", F.when(fits, F.col("score")).otherwise(
        F.raise_error(F.lit("An inner product does not fit 64 bits")).cast("long")))
