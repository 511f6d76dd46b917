"""Clustering that starts from files or from a stream, against brute force."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from corespan.plans import clustering as jobs
from corespan.streaming import centers
from corespan.streaming.sink import batch_path
from tests import brute
from tests.conftest import data_dir


def test_files_of_one_dimension_are_one_point_set(spark, tmp_path):
    draw = np.random.default_rng(3)
    k, z, buckets = 3, 4, 2
    sets = {2: draw.normal(size=(60, 2)).round(2), 3: draw.normal(size=(40, 3)).round(1)}
    for name, rows in [("b-d2.txt", sets[2][30:]), ("a-d2.txt", sets[2][:30]), ("c-d3.txt", sets[3]),
                       ("d-d1.txt", np.zeros((3, 1)))]:
        (tmp_path / name).write_text("x,broken\n" + "".join(",".join(map(str, r)) + "\n" for r in rows.tolist()))
    found = {r.dims: r for r in jobs.kcenter_from_files(spark, str(tmp_path), k, z, buckets).collect()}
    assert set(found) == {2, 3}
    for dims, points in sets.items():
        core, weights = [], []
        for b in range(buckets):
            picks, own = brute.traversal(points[b::buckets], k + z + 1)
            core += points[b::buckets][picks].tolist()
            weights += own.tolist()
        first, final, guesses, rows = brute.cover(np.array(core), np.array(weights), k, z, 2.0)
        r = found[dims]
        assert (r.n, r.coreset_size, r.guesses, r.centers) == (len(points), len(core), guesses, len(rows))
        assert (r.initial_radius, r.final_radius) == (first, final)
        assert r.objective == brute.objective(points, np.array(core)[rows], z)


@pytest.mark.parametrize("most", [50, 10_000])
def test_streamed_centers_do_not_depend_on_batches(spark, tmp_path, most):
    points = jobs.pickup_points(spark, data_dir("sf0.001")).select("point_id", "vec")
    k, z = 4, 20
    found = []
    for cuts in [[1.0], [0.1, 0.5, 1.0]]:
        source, out = tmp_path / f"in{len(cuts)}", str(tmp_path / f"out{len(cuts)}")
        share, before = F.percent_rank().over(Window.orderBy("point_id")), -1.0
        ranked = points.withColumn("share", share).cache()
        for i, cut in enumerate(cuts):  # a new run for each part: every run but the first is a restart
            ranked.where((F.col("share") > before) & (F.col("share") <= cut)).drop("share").write.parquet(f"{source}/{i}")
            before = cut
            stream = spark.readStream.schema(points.schema).parquet(f"{source}/*")
            query = centers.center_summary_stream(stream, out, f"{out}-state", most)
            query.awaitTermination()
        last = query.lastProgress["batchId"]
        summary = spark.read.parquet(batch_path(out, last))
        assert summary.count() <= most and summary.agg(F.sum("points")).first()[0] == points.count()
        found.append(sorted((r.point_id, tuple(r.vec)) for r in centers.current_centers(spark, out, last, k, z).collect()))
    assert found[0] == found[1] and 1 <= len(found[0]) <= k
    held = {r.point_id: tuple(r.vec) for r in points.collect()}
    assert all(held[i] == vec for i, vec in found[0])
    p = np.array(list(held.values()))
    best = brute.objective(p, p[brute.cover(p, np.ones(len(p), np.int64), k, z, 0.0)[3]], z)
    assert brute.objective(p, np.array([vec for _, vec in found[0]]), z) <= 2 * best
