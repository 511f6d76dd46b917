"""Searching all vectors of a table for the best matches of a stated set of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corespan.session import write_job_table

QUERY_BLOCK = 20_000
CHUNK = 16_384

Vectors = tuple[np.ndarray, np.ndarray]
Prepare = Callable[[np.ndarray, np.ndarray], Vectors]


def read_vectors(batch: pa.RecordBatch | pa.Table, prepare: Prepare) -> dict[int, Vectors]:
    """Ids and prepared rows of the usable vectors, by their number of components.

    Rows without an id, null or empty vectors and vectors with a null or
    non-finite component are left out; ``prepare`` may leave out more.
    """
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, vector in zip(batch["vec_id"].to_pylist(), batch["embedding"]):
        if i is None or not vector.is_valid or vector.values.null_count or not len(vector.values):
            continue
        values = vector.values.to_numpy().astype(np.float64)
        if np.isfinite(values).all():
            found.setdefault(len(values), []).append((i, values))
    ready = {size: prepare(np.array([i for i, _ in rows], np.int64), np.stack([v for _, v in rows]))
             for size, rows in found.items()}
    return {size: rows for size, rows in ready.items() if len(rows[0])}


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(ids) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search(vectors: DataFrame, queries: DataFrame, k: int, prepare: Prepare,
           searcher: Callable[[Vectors, int], Callable[[Vectors], Iterator[tuple[int, np.ndarray, np.ndarray]]]],
           score_type: str) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best rows.

    Queries travel to the tasks in blocks of about ``QUERY_BLOCK``.  For every
    block and task, ``searcher(queries, k)`` is made once and called with
    chunks of candidates; it yields, for a query's place, the ids and scores
    that may belong to its best.  Only vectors of the same length are compared,
    and rows with the query's own id are no candidates.  If a query id repeats,
    its smallest vector is searched.
    """
    spark = vectors.sparkSession
    asked = write_job_table(queries.where("vec_id is not null").groupBy("vec_id")
                            .agg(F.min("embedding").alias("embedding")), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    parts = []
    for block in range(blocks):
        wanted = read_vectors(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow(), prepare)
        shared = spark.sparkContext.broadcast(wanted)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searchers = {size: searcher(asked, k) for size, asked in shared.value.items()}

            def compare(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
                for size, rows in read_vectors(chunk, prepare).items():
                    if size not in searchers:
                        continue
                    ids = shared.value[size][0]
                    for q, found, scores in searchers[size](rows):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), ids[q])), pa.array(found), pa.array(scores)],
                            names=["query_id", "vec_id", "score"])

            def joined(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
                found = list(compare(chunk))
                if found:
                    yield from pa.Table.from_batches(found).combine_chunks().to_batches()

            held, n = [], 0
            for batch in batches:
                held.append(batch)
                n += len(batch)
                if n >= CHUNK:
                    yield from joined(pa.Table.from_batches(held))
                    held, n = [], 0
            if held:
                yield from joined(pa.Table.from_batches(held))

        rows = vectors.select("vec_id", "embedding")
        parts.append(write_job_table(rows.mapInArrow(run, f"query_id long, vec_id long, score {score_type}"), "matches"))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
