import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corespan.operators import coreset as coreset_ops
from corespan.operators import distance, smallcover
from corespan.operators.kcenter import RunParams, cover, greedy_at_radius
from corespan.plans import clustering as jobs
from tests import brute
from tests.conftest import data_dir
from tests.sqlcheck import assert_matches_sql

# Fifteen 2-D points in three tight groups plus three strays, with known cover results.
POINTS15 = [(1.0, 1.0), (1.1, 1.1), (0.9, 0.9), (1.0, 0.9), (4.0, 1.0), (4.1, 1.1), (3.9, 0.9), (4.0, 0.9),
            (1.0, 4.0), (1.1, 4.1), (0.9, 3.9), (1.0, 3.9), (2.0, 2.0), (2.2, 2.0), (4.0, 4.0)]


def frame(spark, pts, weights=None):
    rows = [(i, [float(x) for x in p], 1 if weights is None else weights[i]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "point_id long, vec array<double>, weight long")


def run_cover(spark, pts, k, z, alpha, weights=None):
    dims = len(pts[0])
    df = jobs.cover_input(frame(spark, pts, weights), dims)
    return cover(df, {0: RunParams(k, z, alpha)}, dims)[0]


@pytest.mark.parametrize("z,final,guesses,objective,centers", [
    (0, 1.5999999999999996, 6, 4.242640687119285, [0]),
    (1, 0.7999999999999998, 5, 1.562049935181331, [0, 4, 8]),
    (3, 0.04999999999999999, 1, 0.14142135623730964, [0, 4, 8]),
])
def test_points15_known_results(spark, z, final, guesses, objective, centers):
    res = run_cover(spark, POINTS15, 3, z, 0.0)
    assert res.initial_radius == 0.04999999999999999
    assert (res.final_radius, res.guesses) == (final, guesses)
    assert [o for o, _ in res.centers] == centers
    pts = np.array(POINTS15)
    assert brute.objective(pts, pts[centers], z) == objective


def test_duplicate_locations_keep_their_own_weights(spark):
    res = run_cover(spark, [(0.0,), (10.0,), (0.0,)], 1, 1, 0.0, weights=[5, 3, 0])
    assert (res.final_radius, res.guesses, [o for o, _ in res.centers]) == (5.0, 1, [0])


def test_single_location(spark):
    res = run_cover(spark, [(1.0, 1.0)] * 5, 2, 1, 0.0)
    assert (res.initial_radius, res.final_radius, len(res.centers)) == (0.0, 0.0, 1)


def test_parameters_are_checked(spark):
    with pytest.raises(ValueError):
        run_cover(spark, POINTS15, 0, 1, 0.0)
    with pytest.raises(ValueError):
        run_cover(spark, POINTS15, 2, -1, 0.0)
    with pytest.raises(ValueError):
        run_cover(spark, POINTS15, 2, 1, -1.0)


def small_table(spark):
    pts = jobs.pickup_points(spark, data_dir("sf0.001")).orderBy("point_id").collect()
    return np.array([r["vec"] for r in pts]), np.array([r["weight"] for r in pts]), [r["point_id"] for r in pts]


@pytest.mark.parametrize("k,z,alpha,weighted", [(4, 10, 0.0, True), (6, 30, 0.0, False), (3, 5, 2.0, True)])
def test_cover_matches_brute_force(spark, k, z, alpha, weighted):
    p, w, ids = small_table(spark)
    w = w if weighted else np.ones(len(p), dtype=np.int64)
    r0, r, g, centers = brute.cover(p, w, k, z, alpha)
    res = jobs.fit_weighted(jobs.pickup_points(spark, data_dir("sf0.001")), k, z, alpha, weighted)
    assert (res.initial_radius, res.final_radius, res.guesses) == (r0, r, g)
    assert [o for o, _ in res.centers] == [ids[c] for c in centers]
    start, final, guesses, rows, _ = smallcover.cover(*distinct(p, w), k, z, alpha)
    assert (start, final, guesses) == (r0, r, g)
    assert [tuple(c) for c in distinct(p, w)[0][rows]] == [tuple(p[c]) for c in centers]


def distinct(points, weights):
    """Locations in order of their first point, with their whole weight."""
    held = {}
    for point, weight in zip(map(tuple, points), weights):
        held[point] = held.get(point, 0) + int(weight)
    return np.array(list(held)), np.array(list(held.values()))


def test_large_coresets_are_covered_alike(spark, monkeypatch):
    folder = data_dir("sf0.001")
    one_task = jobs.coreset_kcenter_outliers(spark, folder, k=4, z=10, buckets=4).collect()
    monkeypatch.setattr(jobs, "COVERED_IN_ONE_TASK", 0)
    assert jobs.coreset_kcenter_outliers(spark, folder, k=4, z=10, buckets=4).collect() == one_task


def test_small_point_files_need_no_distributed_rounds(spark, monkeypatch):
    folder = data_dir("sf0.001")
    monkeypatch.setattr(jobs, "COVERED_IN_ONE_TASK", 0)
    in_rounds = jobs.point_file_kcenter_sequential(spark, folder).collect()
    monkeypatch.undo()
    monkeypatch.setattr(jobs, "cover", None)
    assert in_rounds and jobs.point_file_kcenter_sequential(spark, folder).collect() == in_rounds


def test_greedy_trace_matches_brute_force(spark):
    p, w, ids = small_table(spark)
    centers, scores, left = brute.greedy(p, w, 5, 0.01, 0.0)
    pts = jobs.cover_input(jobs.pickup_points(spark, data_dir("sf0.001")), 2)
    trace = greedy_at_radius(pts, {0: RunParams(5, 0, 0.0)}, 0.01, 2)[0]
    assert [(c, s, u) for c, s, u in trace] == [(ids[c], s, u) for c, s, u in zip(centers, scores, left)]


def test_traversal_fixtures(spark):
    src = frame(spark, POINTS15).select(F.lit(0).alias("grp"), "point_id", F.col("vec")[0].alias("c0"),
                                        F.col("vec")[1].alias("c1"))
    got = coreset_ops.farthest_first(src, [(0, 4)], 1, 2).orderBy("pick").collect()
    assert [(r["point_id"], r["weight"]) for r in got] == [(0, 6), (14, 1), (7, 4), (8, 4)]
    short = spark.createDataFrame([(0, 0, 0.0), (0, 1, 0.0), (0, 2, 1.0)], "grp int, point_id long, c0 double")
    got = coreset_ops.farthest_first(short, [(0, 3)], 1, 1).orderBy("pick").collect()
    assert [(r["point_id"], r["weight"]) for r in got] == [(0, 2), (2, 1)]


def test_coreset_matches_brute_force(spark):
    p, _, ids = small_table(spark)
    buckets, m = 4, 20
    core = jobs._coreset(jobs.pickup_points(spark, data_dir("sf0.001")), 4, 15, buckets)
    got = {(r["bucket"], r["pick"]): (r["point_id"], r["weight"]) for r in core.collect()}
    want = {}
    for b in range(buckets):
        rows = [i for i, pid in enumerate(ids) if pid % buckets == b]
        picks, weights = brute.traversal(p[rows], m)
        for j, (pk, wt) in enumerate(zip(picks, weights)):
            want[(b, j)] = (ids[rows[pk]], int(wt))
    assert got == want
    assert sum(v[1] for v in got.values()) == len(ids)


@pytest.mark.parametrize("part_rows, merged_rows", [(40, 60), (1000, 3), (100_000, 200_000)])
def test_traversal_does_not_depend_on_the_parts(spark, part_rows, merged_rows):
    # A coarse lattice has many repeated locations and equal distances.
    points = np.random.default_rng(5).integers(0, 12, size=(400, 2)) / 4
    src = frame(spark, [tuple(map(float, p)) for p in points]).select(
        F.lit(0).alias("grp"), "point_id", F.col("vec")[0].alias("c0"), F.col("vec")[1].alias("c1"))
    got = coreset_ops.farthest_first(src, [(0, 12), (1, 5)], 1, 2, part_rows=part_rows,
                                     merged_rows=merged_rows).collect()
    for run, m in ((0, 12), (1, 5)):
        picks, weights = brute.traversal(points, m)
        mine = sorted((r for r in got if r["run"] == run), key=lambda r: r["pick"])
        assert [(r["point_id"], r["weight"]) for r in mine] == list(zip(picks, weights))
        for r in mine[1:]:
            assert r["dist"] == np.sqrt(brute.sq(points[[r["point_id"]]], points[picks[:r["pick"]]]).min())
        assert mine[0]["dist"] is None


def test_traversal_of_no_points(spark):
    none = spark.createDataFrame([], "grp int, point_id long, c0 double")
    assert coreset_ops.farthest_first(none, [(0, 3)], 4, 1).collect() == []


def test_coreset_report_is_consistent(spark):
    folder = data_dir("sf0.001")
    report = jobs.coreset_kcenter_report(spark, folder, k=4, z=10, buckets=4).first()
    assert report["n"] == jobs.pickup_points(spark, folder).count()
    assert report["final_radius"] == report["initial_radius"] * 2 ** (report["guesses"] - 1)
    centers = jobs.coreset_kcenter_outliers(spark, folder, k=4, z=10, buckets=4).collect()
    assert 1 <= len(centers) <= 4
    p, _, ids = small_table(spark)
    cpts = np.array([r["vec"] for r in centers])
    assert report["objective"] == brute.objective(p, cpts, 10)


def test_inclusive_radius_and_ties(spark):
    pts = frame(spark, [(0.0, 0.0), (3.0, 4.0)])
    pairs = distance.within(pts, pts, 5.0, 2).collect()
    assert len(pairs) == 4
    one = frame(spark, [(1.0,)])
    centers = spark.createDataFrame([(0, 10, [0.0]), (1, 11, [2.0])], "center_idx int, center_id long, vec array<double>")
    assert distance.nearest(one, centers, 1).first()["center_idx"] == 0


def test_grid_nearest_equals_broadcast_nearest(spark, monkeypatch):
    pts = jobs.pickup_points(spark, data_dir("sf0.001"))
    centers = jobs.depots(pts)
    a = {r["point_id"]: (r["center_idx"], r["sq_dist"]) for r in distance.nearest(pts, centers, 2).collect()}
    monkeypatch.setattr(distance, "BROADCAST_CENTERS_MAX", 0)
    b = {r["point_id"]: (r["center_idx"], r["sq_dist"]) for r in distance.nearest(pts, centers, 2).collect()}
    assert a == b


CASES = [
    (jobs.pairwise_distances, jobs.PAIRWISE_DISTANCES_SQL),
    (jobs.radius_join, jobs.RADIUS_JOIN_SQL),
    (jobs.nearest_center, jobs.NEAREST_CENTER_SQL),
    (jobs.uncovered_points, jobs.UNCOVERED_POINTS_SQL),
    (jobs.farthest_points, jobs.FARTHEST_POINTS_SQL),
    (jobs.center_weights, jobs.CENTER_WEIGHTS_SQL),
    (jobs.kcenter_objective, jobs.KCENTER_OBJECTIVE_SQL),
    (jobs.ball_weights, jobs.BALL_WEIGHTS_SQL),
    (jobs.initial_radius, jobs.INITIAL_RADIUS_SQL),
    (jobs.repartition_balanced, jobs.REPARTITION_BALANCED_SQL),
    (jobs.load_point_feed, jobs.LOAD_POINT_FEED_SQL),
    (jobs.invalid_point_rows, jobs.INVALID_POINT_ROWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


def test_bad_point_lines(spark):
    # Made-up point-file lines of a 2-D file, three of them broken.
    lines = ["1,2", "1,x", "nan,1", "1,2,3", " 1e3 ,-2.5"]
    df = spark.createDataFrame([(i, "cloud-d2.txt", i, s) for i, s in enumerate(lines)],
                               "line_id long, file_name string, line_no long, line string")
    from corespan.sources.point_feed import invalid_point_lines, parse_point_lines

    bad = {r["line_no"]: r["reason"] for r in invalid_point_lines(df).collect()}
    assert bad == {1: "value", 2: "value", 3: "dimension"}
    good = {r["point_id"]: r["vec"] for r in parse_point_lines(df).collect()}
    assert good == {0: [1.0, 2.0], 4: [1000.0, -2.5]}
    assert math.isfinite(good[4][0])


def test_labels_and_outliers_of_the_weighted_cover(spark):
    p, w, ids = small_table(spark)
    sq = brute.sq(p, p[brute.cover(p, w, 4, 20, 0.0)[3]])
    dist = np.sqrt(sq.min(axis=1))
    far = sorted(range(len(ids)), key=lambda i: (-dist[i], ids[i]))[:20]
    found = jobs.kcenter_assignments_weighted(spark, data_dir("sf0.001"), k=4, z=20).orderBy("point_id").collect()
    assert [tuple(r) for r in found] == [(ids[i], sq[i].argmin(), dist[i], i in far) for i in range(len(ids))]


def test_size_sweep_agrees_with_single_runs(spark):
    folder = data_dir("sf0.001")
    rows = jobs.coreset_size_sweep(spark, folder, (1, 4), k=4, z=20).collect()
    assert [r.buckets for r in rows] == [1, 4]
    one = jobs.coreset_kcenter_report(spark, folder, k=4, z=20, buckets=4).first()
    for name in ("coreset_size", "initial_radius", "final_radius", "guesses", "objective"):
        assert rows[1][name] == one[name]
    assert all(r.round1_ms >= 0 and r.round2_ms >= 0 for r in rows)
