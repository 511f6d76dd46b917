"""Farthest-first traversal and weighted coresets per bucket.

Farthest-first traversal (Gonzalez, 1985) inside each bucket: the first pick
is the point with the smallest id; each next pick is the point farthest from
its nearest earlier pick, ties to the smaller id; the traversal stops after
``m`` picks or when the farthest distance is 0, so one location is never
picked twice.  A pick's weight is the number of bucket points whose nearest
pick it is (ties to the earlier pick), itself included, so the weights of a
bucket add up to its size.  The coreset of all buckets feeds the second round
of coreset clustering (Ceccarello, Pietracaprina and Pucci, PVLDB 2019).

Buckets are data (``bucket = point_id mod L``).  Points of a bucket at one
location are first reduced to the smallest id and their number, which leaves
picks and weights as they are.  A bucket's locations are then dealt over as
many tasks as its size asks for, and the traversal advances in steps:

1. every task returns its locations farthest from the picks so far, and the
   best one that it holds back;
2. one task per bucket continues the traversal among these candidates for as
   long as the next pick is farther out than everything held back.  Distances
   only shrink, so such a pick is the farthest of the whole bucket.

Each step yields one pick at least, and usually all that are left, because the
locations far from all picks are few.

The traversal is a prefix of itself: the first m picks of a longer traversal
are the m-pick traversal.  Several runs that differ only in m therefore share
one traversal; each run gets its own weights.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corespan.functions.geometry import coord_names
from corespan.functions.search import nearest_rows, sq_to
from corespan.session import write_job_table

KEYS = ["grp", "bucket"]


def _used(pdf: pd.DataFrame, cs: list[str]) -> list[str]:
    """The coordinates that a group has: points of fewer dimensions leave the last ones null."""
    return [c for c in cs if not pdf[c].isna().all()] or cs[:1]


def _pick_schema(points: DataFrame, dims: int) -> T.StructType:
    return T.StructType([
        T.StructField("grp", points.schema["grp"].dataType), T.StructField("bucket", T.IntegerType()),
        T.StructField("pick", T.IntegerType()), T.StructField("point_id", T.LongType()),
        T.StructField("dist", T.DoubleType()), T.StructField("parts", T.LongType()),
        T.StructField("open", T.BooleanType()), *[T.StructField(n, T.DoubleType()) for n in coord_names(dims)],
    ])


def _parts(locations: DataFrame, buckets: DataFrame) -> DataFrame:
    """The locations of the given buckets, each with the part of its bucket that it falls into."""
    return locations.join(buckets.select(*KEYS, "parts"), KEYS).withColumn(
        "part", F.pmod(F.xxhash64("point_id"), F.col("parts"))).drop("parts")


def _beside(locations: DataFrame, picks: DataFrame):
    """Each part of a bucket's locations together with the bucket's picks."""
    copies = picks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return locations.groupBy(*KEYS, "part").cogroup(copies.groupBy(*KEYS, "part"))


def _candidates(locations: DataFrame, picks: DataFrame, dims: int, merged_rows: int) -> DataFrame:
    """The farthest locations of every part, and the next one after them marked as held back."""
    cs = coord_names(dims)
    schema = T.StructType([*_pick_schema(locations, dims).fields, T.StructField("near", T.DoubleType()),
                           T.StructField("held_back", T.BooleanType())])

    def farthest(pdf: pd.DataFrame, taken: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or taken.empty:
            return pd.DataFrame(columns=schema.names)
        used = _used(pdf, cs)
        _, near = nearest_rows(pdf[used].to_numpy(np.float64), taken[used].to_numpy(np.float64))
        parts = int(taken["parts"].iloc[0])
        wanted = max(1, merged_rows // parts)
        order = np.lexsort((pdf["point_id"].to_numpy(), -near))[:wanted + 1]
        return pdf.iloc[order].assign(pick=len(taken), dist=np.nan, parts=parts, open=False, near=near[order],
                                      held_back=np.arange(len(order)) == wanted)[schema.names]

    return _beside(locations, picks).applyInPandas(farthest, schema)


def _continued(candidates: DataFrame, dims: int, m: int) -> DataFrame:
    """The next picks of every bucket; the last is ``open`` if a location held back may be the pick after it."""
    cs = coord_names(dims)
    schema = T.StructType(candidates.schema.fields[:-2])

    def advance(pdf: pd.DataFrame) -> pd.DataFrame:
        rest = pdf[pdf["held_back"]]
        limit = max(zip(rest["near"], -rest["point_id"]), default=(0.0, 0))
        pdf = pdf[~pdf["held_back"]].sort_values("point_id")
        points, ids = pdf[_used(pdf, cs)].to_numpy(np.float64), pdf["point_id"].to_numpy()
        near, first = pdf["near"].to_numpy(copy=True), int(pdf["pick"].iloc[0])
        rows, dists, stopped = [], [], False
        while first + len(rows) < m:
            j = int(np.argmax(near))
            if (near[j], -ids[j]) <= limit:
                stopped = limit[0] > 0
                break
            if not near[j] > 0:
                break
            rows.append(j)
            dists.append(float(np.sqrt(near[j])))
            near = np.minimum(near, sq_to(points, points[j]))
        last = np.arange(len(rows)) == len(rows) - 1
        return pdf.iloc[rows].assign(pick=first + np.arange(len(rows)), dist=dists, open=last & stopped)[schema.names]

    return candidates.groupBy(*KEYS).applyInPandas(advance, schema)


def _weights(locations: DataFrame, picks: DataFrame, runs: list[tuple[int, int]], dims: int) -> DataFrame:
    """``grp, bucket, run, pick, weight``: the points, copies included, nearest to each pick of each run."""
    cs = coord_names(dims)
    schema = T.StructType([*_pick_schema(locations, dims).fields[:3], T.StructField("run", T.IntegerType()),
                           T.StructField("weight", T.LongType())])

    def counted(pdf: pd.DataFrame, taken: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or taken.empty:
            return pd.DataFrame(columns=schema.names)
        used = _used(pdf, cs)
        points, centers = pdf[used].to_numpy(np.float64), taken.sort_values("pick")[used].to_numpy(np.float64)
        found = []
        for run, m in runs:
            nearest, _ = nearest_rows(points, centers[:m])
            sums = pdf["copies"].groupby(nearest).sum()
            found.append(pd.DataFrame({"grp": pdf["grp"].iloc[0], "bucket": pdf["bucket"].iloc[0], "pick": sums.index,
                                       "run": run, "weight": sums.to_numpy()}))
        return pd.concat(found)[schema.names]

    parts = _beside(locations, picks).applyInPandas(counted, schema)
    return parts.groupBy(*KEYS, "run", "pick").agg(F.sum("weight").alias("weight"))


def farthest_first(points: DataFrame, runs: list[tuple[int, int]], buckets: int, dims: int,
                   weights: bool = True, part_rows: int = 100_000, merged_rows: int = 200_000) -> DataFrame:
    """Picks of every bucket for each run ``(run_id, m)``.

    ``points``: ``grp, point_id, c0..c{dims-1}``; the traversal runs per
    ``(grp, bucket)``.  Coordinates beyond a group's own dimension may be null
    (they are ignored).  Returns ``grp, run, bucket, pick, point_id, dist,
    weight, c0..``; ``weight`` is 0 throughout unless ``weights`` is set.

    A task holds about ``part_rows`` locations, and the task that continues a
    bucket's traversal about ``merged_rows`` candidates (one per part, if a
    bucket has more parts than that).  Neither changes the result.
    """
    if buckets < 1:
        raise ValueError("the number of buckets must be at least 1")
    runs = [(run, m) for run, m in runs if m > 0]
    cs = coord_names(dims)
    bucket = F.pmod(F.col("point_id"), F.lit(buckets)).cast("int").alias("bucket")
    distinct = write_job_table(points.groupBy("grp", bucket, *cs).agg(
        F.min("point_id").alias("point_id"), F.count(F.lit(1)).alias("copies")), "locations")
    schema = _pick_schema(distinct, dims)
    first = distinct.groupBy(*KEYS).agg(
        F.min(F.struct("point_id", *cs)).alias("p"), F.ceil(F.count(F.lit(1)) / part_rows).alias("parts")).select(
        *KEYS, F.lit(0).alias("pick"), "p.point_id", F.lit(None).cast("double").alias("dist"), "parts",
        F.lit(True).alias("open"), *[f"p.{c}" for c in cs])
    steps = [write_job_table(first, "picks")]
    longest = max((m for _, m in runs), default=0)
    while longest > 1:
        found = _candidates(_parts(distinct, steps[-1].filter("open")), reduce(DataFrame.unionByName, steps), dims,
                            merged_rows)
        steps.append(write_job_table(_continued(found, dims, longest), "picks"))
        if steps[-1].filter("open").isEmpty():
            break
    picks = reduce(DataFrame.unionByName, steps).select(*schema.names)
    per_run = F.array(*[F.struct(F.lit(run).alias("run"), F.lit(m).alias("m")) for run, m in runs]) if runs else (
        F.array().cast("array<struct<run:int,m:int>>"))
    out = picks.withColumn("r", F.explode(per_run)).filter(F.col("pick") < F.col("r.m")).withColumn("run", F.col("r.run"))
    if weights and runs:
        out = out.join(_weights(_parts(distinct, steps[0]), picks, runs, dims), [*KEYS, "run", "pick"], "left")
    else:
        out = out.withColumn("weight", F.lit(0))
    return out.select("grp", "run", "bucket", "pick", "point_id", "dist",
                      F.coalesce("weight", F.lit(0)).cast("long").alias("weight"), *cs)
