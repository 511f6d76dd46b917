"""Centers of a stream of points, kept current through a summary of bounded size.

Points are summed up in grid cells: each cell keeps its first point and how
many points it stands for.  Whenever there are more cells than allowed, the
cells' side doubles.  Sides are powers of two, so a larger cell consists of
whole smaller ones, and the summary depends only on the points that have
arrived: not on how they were cut into batches, nor on restarts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corespan.operators import smallcover
from corespan.streaming.jobs import _start, dealt
from corespan.streaming.sink import batch_path, write_batch

MOST_CELLS = 10_000
# Cells have sides from 2 ** FINEST_LEVEL to 2 ** COARSEST_LEVEL.
FINEST_LEVEL = -20
COARSEST_LEVEL = 60
SUMMARY_SCHEMA = "level int, point_id bigint, vec array<double>, points bigint"


def _summed(rows: DataFrame, level: int) -> DataFrame:
    cell = F.transform("vec", lambda x: F.floor(x / F.lit(2.0**level)))
    first = F.min(F.struct("point_id", "vec")).alias("first")
    return rows.groupBy(cell).agg(first, F.sum("points").alias("points")).select(
        F.lit(level).alias("level"), "first.point_id", "first.vec", "points")


def summarise(rows: DataFrame, level: int, most: int) -> DataFrame:
    """``rows`` of ``point_id, vec, points`` in the smallest cells, from ``level`` on, of which ``most`` are enough."""
    finest = _summed(rows, level)
    if finest.count() <= most:
        return finest
    low, high = level, COARSEST_LEVEL  # too many cells at the one, few enough at the other
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if _summed(finest, middle).count() <= most else (middle, high)
    return _summed(finest, high)


def center_summary_stream(points: DataFrame, output: str, checkpoint: str, most: int = MOST_CELLS,
                          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Keep a summary of all valid points (``point_id``, ``vec``) that have arrived.

    Each batch reads the summary before it and writes the one after it to its
    own folder, so a batch that runs again gives the same result.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        rows, level = df.select("*", F.lit(1).cast("long").alias("points")), FINEST_LEVEL
        if batch_id:
            before = df.sparkSession.read.schema(SUMMARY_SCHEMA).parquet(batch_path(output, batch_id - 1))
            level = before.agg(F.max("level")).first()[0] or level
            rows = rows.union(before.select(rows.columns))
        rows = _summed(rows, level).persist()
        write_batch(summarise(rows, level, most).coalesce(1), output, batch_id)
        rows.unpersist()

    return _start(dealt(points.select("point_id", "vec")), "append", sink, checkpoint, available_now, name)


def current_centers(spark: SparkSession, output: str, last_batch: int, k: int, z: int) -> DataFrame:
    """Up to ``k`` points, ``point_id`` and ``vec``, as centers of everything summarised up to ``last_batch``."""
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("point_id")
        centers = smallcover.refined(np.stack(rows["vec"]), rows["points"].to_numpy(), k, z)
        return rows.iloc[centers][["point_id", "vec"]]

    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(batch_path(output, last_batch))
    return summary.groupBy("level").applyInPandas(fit, "point_id bigint, vec array<double>")
