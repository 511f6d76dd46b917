"""Customers as points, sites beside fixed depots, and scoring with a stored fit, against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corespan.operators.kcenter import RunParams, cover_beside
from corespan.plans import clustering as jobs
from tests import brute
from tests.conftest import data_dir


def test_customers(spark):
    rows = sorted(jobs.customer_kcenter(spark, data_dir("sf0.001")).collect(), key=lambda r: r.customer_id)
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/invoice_lines.parquet").where("quantity > 0").toPandas()
    wanted = lines.groupby("customer_id").agg(products=("product_id", "nunique"), orders=("transaction_id", "nunique"))
    assert [(r.customer_id, r.products, r.orders) for r in rows] == [tuple(map(int, w)) for w in wanted.itertuples()]
    points = wanted.to_numpy(np.float64)
    centers = points[brute.cover(points, np.ones(len(points), np.int64), 5, 10, 0.0)[3]]
    sq = brute.sq(points, centers)
    assert [r.center_idx for r in rows] == sq.argmin(axis=1).tolist()
    assert [r.dist for r in rows] == np.sqrt(sq.min(axis=1)).tolist()
    farthest = sorted(rows, key=lambda r: (-r.dist, r.customer_id))[:10]
    assert {r.customer_id for r in rows if r.is_outlier} == {r.customer_id for r in farthest}


def cover_beside_brute(points, near, k, z):
    r = brute.initial_radius(points, k, z)
    while True:
        weights = (near > (3 * r) ** 2).astype(np.int64)
        centers, _, left = brute.greedy(points, weights, k, r, 0.0)
        if (left[-1] if left else weights.sum()) <= z:
            return r, centers
        r *= 2


@pytest.mark.parametrize("k,z", [(5, 20), (3, 0)])
def test_sites_beside_depots(spark, k, z):
    held = jobs.pickup_points(spark, data_dir("sf0.001")).orderBy("point_id").collect()
    points = np.array([r.vec for r in held])
    near = brute.sq(points, points[[r.weight >= 50 for r in held]]).min(axis=1)
    _, centers = cover_beside_brute(points, near, k, z)
    found = jobs.new_depot_sites(spark, data_dir("sf0.001"), k, z).orderBy("site_idx").collect()
    assert [r.point_id for r in found] == [held[c].point_id for c in centers]
    for i, row in enumerate(found):
        dists = np.minimum(near, brute.sq(points, points[centers[:i + 1]]).min(axis=1))
        assert row.objective == math.sqrt(np.sort(dists)[::-1][z])


def test_no_site_is_needed_where_fixed_centers_cover_all(spark):
    points = spark.createDataFrame([(i, float(i), 0.0, 1, 0.0) for i in range(4)],
                                   "ord long, c0 double, c1 double, w int, near double")
    found = cover_beside(points, RunParams(2, 0), 2)
    assert (found.centers, found.final_radius, found.guesses) == ([], 0.5, 1)


def test_scoring_uses_the_stored_fit(spark):
    folder, z = data_dir("sf0.001"), 20
    fit = jobs.fit_pickups(spark, folder, 4, z, 4)
    limit = fit.first().limit
    old = jobs.score_pickups(jobs.pickup_points(spark, folder), fit)
    assert old.where("is_outlier").count() <= z
    assert old.where(F.col("dist") >= limit).count() > z
    scored = {r.point_id: r for r in jobs.score_new_pickups(spark, folder, 4, z, 4).collect()}
    centers = np.array([r.vec for r in fit.orderBy("center_idx").collect()])
    new = [r for r in spark.read.parquet(f"{folder}/new_pickup_points.parquet").collect()
           if r.vec and len(r.vec) == 2 and all(v is not None and math.isfinite(v) for v in r.vec)]
    sq = brute.sq(np.array([r.vec for r in new]), centers)
    assert len(scored) == len(new)
    for r, row in zip(new, sq):
        s = scored[r.point_id]
        assert (s.center_idx, s.dist, s.is_outlier) == (row.argmin(), math.sqrt(row.min()), math.sqrt(row.min()) > limit)
