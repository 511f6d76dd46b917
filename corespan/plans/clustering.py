"""k-center jobs over ``pickup_points`` (typed 2-D locations) and ``point_feed`` (raw point files).

Valid pickup points have a non-null ``vec`` of exactly two finite elements.
Depots are valid points with weight >= 50; as a center set they are numbered
``center_idx`` = 0.. in ascending point id.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corespan.functions.geometry import coord_names, sq_dist_to_point, with_coords
from corespan.operators import coreset as cs_ops
from corespan.operators import distance
from corespan.operators.kcenter import (RunParams, cover, cover_beside, cover_coresets, greedy_at_radius, initial_radii,
                                        locations)
from corespan.operators.ranking import top_k, top_k_per_group, with_position
from corespan.operators.retail import customer_breadth
from corespan.plans.checks import report
from corespan.session import new_folder, read_table, spread, write_job_table, write_table
from corespan.sources.point_feed import parse_point_lines
from corespan.sources.points import bucket_counts, bucketize, valid_points
from corespan.sources.text_files import read_lines

log = logging.getLogger("corespan")

DEPOT_MIN_WEIGHT = 50
DIMS = 2
# Coresets up to this size are covered in one task each; k, z and L, not the table, decide how large one is.
COVERED_IN_ONE_TASK = 50_000


# ---------------------------------------------------------------- inputs

def pickup_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pickup points: ``point_id, vec, weight``."""
    pts = valid_points(read_table(spark, data_dir, "pickup_points"), DIMS).select("point_id", "vec", "weight")
    return spread(pts)


def depots(points: DataFrame) -> DataFrame:
    """Depots as a center set: ``center_idx, center_id, point_id, vec, weight``."""
    d = points.filter(F.col("weight") >= DEPOT_MIN_WEIGHT)
    return with_position(d, [F.asc("point_id")], "pos").select(
        (F.col("pos") - 1).cast("int").alias("center_idx"), F.col("point_id").alias("center_id"),
        "point_id", "vec", "weight")


def cover_input(points: DataFrame, dims: int, grp=None, weighted: bool = True, ord_col: str = "point_id") -> DataFrame:
    """``grp, ord, c0.., w`` as the cover expects."""
    g = F.lit(0) if grp is None else F.col(grp)
    w = F.col("weight").cast("long") if weighted else F.lit(1).cast("long")
    df = with_coords(points, dims)
    return df.select(g.alias("grp"), F.col(ord_col).alias("ord"), *coord_names(dims), w.alias("w"))


def _vec(cs_values) -> list[float]:
    return [float(v) for v in cs_values if v is not None]


# ---------------------------------------------------------------- distance jobs

def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared and plain distance between every valid point and every depot."""
    pts = pickup_points(spark, data_dir)
    dep = pts.filter(F.col("weight") >= DEPOT_MIN_WEIGHT)
    return distance.pairwise(pts, dep, DIMS, "point_id", "depot_id")


def radius_join(spark: SparkSession, data_dir: str, radius: float = 0.0001) -> DataFrame:
    """All ordered pairs of valid points within ``radius`` (inclusive), self-pairs included."""
    pts = pickup_points(spark, data_dir)
    return distance.within(pts, pts, radius, DIMS).select("left_id", "right_id", F.sqrt("sq_dist").alias("dist"))


def _nearest_depot(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pts = pickup_points(spark, data_dir)
    dep = depots(pts)
    return pts, distance.nearest(pts, dep, DIMS, keep=("weight",))


def nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid point's nearest depot (ties to the lowest index) and the distance."""
    _, near = _nearest_depot(spark, data_dir)
    return near.select("point_id", "center_idx", "center_id", F.sqrt("sq_dist").alias("dist"))


def uncovered_points(spark: SparkSession, data_dir: str, radius: float = 0.02) -> DataFrame:
    """Valid points farther than ``radius`` from every depot, with their weights."""
    pts = pickup_points(spark, data_dir)
    dep = pts.filter(F.col("weight") >= DEPOT_MIN_WEIGHT)
    return distance.uncovered(pts, dep, radius, DIMS)


def farthest_points(spark: SparkSession, data_dir: str, m: int = 200) -> DataFrame:
    """The ``m`` valid points farthest from their nearest depot (ties by id), ranked."""
    _, near = _nearest_depot(spark, data_dir)
    d = near.select("point_id", F.sqrt("sq_dist").alias("dist"))
    return top_k(d, m, [F.desc("dist"), F.asc("point_id")]).select("rank", "point_id", "dist")


def center_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per depot: points and weight that have it as nearest depot (zero when unused)."""
    pts = pickup_points(spark, data_dir)
    dep = depots(pts)
    near = distance.nearest(pts, dep, DIMS, keep=("weight",))
    agg = near.groupBy("center_idx").agg(F.count(F.lit(1)).alias("points"), F.sum("weight").alias("weight_sum"))
    return dep.join(agg, "center_idx", "left").select(
        "center_idx", "center_id", F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        F.coalesce("weight_sum", F.lit(0)).cast("long").alias("weight_sum"))


def objective_value(sq_dists: DataFrame, z: int, n: int | None = None) -> float:
    """The (z+1)-th largest distance over rows of ``sq_dist`` (equal values count separately).

    Only the z+1 largest values are kept (a bounded top-k), never a full sort.
    """
    if z < 0:
        raise ValueError("z must not be negative")
    if n is None:
        n = sq_dists.count()
    if z >= n:
        raise ValueError("z must be smaller than the number of points")
    top = sq_dists.select("sq_dist").orderBy(F.desc("sq_dist")).limit(z + 1)
    return float(top.agg(F.sqrt(F.min("sq_dist"))).first()[0])


def kcenter_objective(spark: SparkSession, data_dir: str, z: int = 200) -> DataFrame:
    """The k-center-with-outliers objective of the depots: (z+1)-th largest nearest-depot distance."""
    pts, near = _nearest_depot(spark, data_dir)
    value = objective_value(near, z, pts.count())
    return spark.createDataFrame([(value,)], "objective double")


def ball_weights(spark: SparkSession, data_dir: str, radius: float = 0.0002) -> DataFrame:
    """For each valid point, the total weight of valid points within ``radius`` (itself included)."""
    pts = pickup_points(spark, data_dir)
    loc = locations(cover_input(pts, DIMS), DIMS)
    params = spark.createDataFrame([(0, float(radius), float(radius) * float(radius))],
                                   "grp int, radius double, sq_radius double")
    sums = distance.ball_sums(loc.withColumn("cid", F.col("ord")), loc, params, DIMS, m=1, cid="cid")
    pc = with_coords(pts, DIMS)
    return pc.join(sums.select(*coord_names(DIMS), "s"), coord_names(DIMS)).select(
        "point_id", F.col("s").cast("long").alias("ball_weight"))


def repartition_balanced(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Store valid points by bucket = id mod L for reuse; report rows per bucket."""
    pts = bucketize(pickup_points(spark, data_dir), buckets)
    stored = write_job_table(pts.repartitionById(buckets, "bucket"), "bucketed-points")
    return bucket_counts(stored.drop("bucket"), buckets)


# ---------------------------------------------------------------- cover jobs

def _validate(k: int, z: int, alpha: float, n: int) -> None:
    RunParams(k, z, alpha).validate()
    if z >= n:
        raise ValueError("z must be smaller than the number of valid points")


def initial_radius(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200) -> DataFrame:
    pts = pickup_points(spark, data_dir)
    loc = locations(cover_input(pts, DIMS), DIMS)
    r0 = initial_radii(loc, {0: k + z + 1}, DIMS)[0]
    return spark.createDataFrame([(float(r0),)], "initial_radius double")


def greedy_cover(spark: SparkSession, data_dir: str, radius: float = 0.005, alpha: float = 0.0,
                 k: int = 12) -> DataFrame:
    """Greedy picks at a fixed radius: one row per round with score and uncovered weight after it."""
    pts = pickup_points(spark, data_dir)
    trace = greedy_at_radius(cover_input(pts, DIMS), {0: RunParams(k, 0, alpha)}, radius, DIMS)[0]
    rows = [(i + 1, int(c), int(s), int(u)) for i, (c, s, u) in enumerate(trace)]
    return spark.createDataFrame(rows, "round int, center_id bigint, score bigint, uncovered_weight bigint")


def _centers_frame(spark: SparkSession, res, id_of=None, extra=()) -> DataFrame:
    rows = []
    for i, (o, c) in enumerate(res.centers):
        pid = id_of[o] if id_of is not None else o
        rows.append((i, int(pid), _vec(c), float(res.final_radius), int(res.guesses), *extra))
    return spark.createDataFrame(
        rows, "center_idx int, point_id bigint, vec array<double>, final_radius double, guesses int")


def fit_weighted(points: DataFrame, k: int, z: int, alpha: float, weighted: bool, n: int | None = None):
    """Sequential-style cover on a whole valid point table; returns the CoverResult."""
    if n is None:
        n = points.count()
    _validate(k, z, alpha, n)
    return cover(cover_input(points, DIMS, weighted=weighted), {0: RunParams(k, z, alpha)}, DIMS)[0]


def weighted_kcenter_outliers(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200,
                              alpha: float = 0.0) -> DataFrame:
    """Weighted k-center with z outliers over all valid points with the table's weights: the centers."""
    pts = pickup_points(spark, data_dir)
    res = fit_weighted(pts, k, z, alpha, weighted=True)
    return _centers_frame(spark, res)


def _centers_df(spark: SparkSession, res, dims: int = DIMS) -> DataFrame:
    rows = [(i, int(o), _vec(c)) for i, (o, c) in enumerate(res.centers)]
    return spark.createDataFrame(rows, "center_idx int, center_id bigint, vec array<double>")


def _summary_objective(spark: SparkSession, pts: DataFrame, res, z: int, n: int) -> float:
    near = distance.nearest(pts, _centers_df(spark, res), DIMS)
    return objective_value(near, z, n)


def kcenter_outliers_report(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200,
                            alpha: float = 0.0) -> DataFrame:
    """End-to-end cover with unit weights on all valid points, with its objective."""
    pts = pickup_points(spark, data_dir).persist()
    n = pts.count()
    res = fit_weighted(pts, k, z, alpha, weighted=False, n=n)
    log.info("centers in selection order: %s", [o for o, _ in res.centers])
    obj = _summary_objective(spark, pts, res, z, n)
    pts.unpersist()
    return spark.createDataFrame(
        [(n, k, z, float(res.initial_radius), float(res.final_radius), int(res.guesses), obj)],
        "n bigint, k int, z int, initial_radius double, final_radius double, guesses int, objective double")


def kcenter_summary_weighted(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200,
                             alpha: float = 0.0) -> DataFrame:
    """One-row summary of the weighted run, with the unweighted objective."""
    pts = pickup_points(spark, data_dir).persist()
    n, total = pts.agg(F.count(F.lit(1)), F.sum("weight")).first()
    res = fit_weighted(pts, k, z, alpha, weighted=True, n=n)
    obj = _summary_objective(spark, pts, res, z, n)
    pts.unpersist()
    return spark.createDataFrame(
        [(n, int(total), k, z, float(res.initial_radius), float(res.final_radius), int(res.guesses),
          len(res.centers), obj)],
        "n bigint, total_weight bigint, k int, z int, initial_radius double, final_radius double, "
        "guesses int, centers int, objective double")


# ---------------------------------------------------------------- coreset jobs

def _picks(points: DataFrame, runs: list[tuple[int, int]], buckets: int, dims: int, grp=None) -> DataFrame:
    g = F.lit(0) if grp is None else F.col(grp)
    src = with_coords(points, dims).select(g.alias("grp"), "point_id", *coord_names(dims))
    out = cs_ops.farthest_first(src, runs, buckets, dims)
    return out.withColumn("dist", F.when(F.col("pick") == 0, F.lit(None).cast("double")).otherwise(F.col("dist")))


def farthest_first_centers(spark: SparkSession, data_dir: str, buckets: int = 16, m: int = 15) -> DataFrame:
    """Per bucket (id mod L) of valid points: m farthest-first picks with their distances."""
    pts = pickup_points(spark, data_dir)
    return _picks(pts, [(0, m)], buckets, DIMS, ).select("bucket", "pick", "point_id", "dist")


def _coreset(pts: DataFrame, k: int, z: int, buckets: int, dims: int = DIMS, grp=None) -> DataFrame:
    RunParams(k, z).validate()
    return _picks(pts, [(0, k + z + 1)], buckets, dims, grp)


def weighted_coreset(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200, buckets: int = 16) -> DataFrame:
    """Each bucket shrunk to k+z+1 farthest-first picks, weighted by the points nearest to them."""
    pts = pickup_points(spark, data_dir)
    c = _coreset(pts, k, z, buckets)
    return c.select("bucket", "pick", "point_id", F.array(*coord_names(DIMS)).alias("vec"), "weight")


def _fit_coreset(core: DataFrame, k: int, z: int, alpha: float, picks_per_bucket: int, dims: int = DIMS,
                 group_runs: dict | None = None, padded: bool = False, group_dims: dict | None = None):
    """Weighted cover on a coreset in (bucket, pick) order; returns ({grp: result}, ord -> point_id lookup)."""
    stride = picks_per_bucket
    pts = core.select("grp", (F.col("bucket").cast("long") * F.lit(stride) + F.col("pick")).alias("ord"),
                      *coord_names(dims), F.col("weight").alias("w"), "point_id")
    runs = group_runs or {0: RunParams(k, z, alpha)}
    rows = pts.drop("point_id")
    if max(r["count"] for r in rows.groupBy("grp").count().collect()) <= COVERED_IN_ONE_TASK:
        res = cover_coresets(rows, runs, dims, group_dims)
    else:
        res = cover(rows, runs, dims, padded=padded, group_dims=group_dims)
    ids = {}
    wanted = {(g, o) for g, r in res.items() for o, _ in r.centers}
    if wanted:
        lookup = pts.join(F.broadcast(core.sparkSession.createDataFrame(
            list(wanted), _pair_schema(core))), ["grp", "ord"]).select("grp", "ord", "point_id")
        ids = {(r["grp"], r["ord"]): r["point_id"] for r in lookup.collect()}
    return res, ids


def _pair_schema(core: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("grp", core.schema["grp"].dataType, False),
                         T.StructField("ord", T.LongType(), False)])


def _write_coreset(core: DataFrame) -> DataFrame:
    return write_job_table(core, "coreset")


def coreset_kcenter_outliers(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200, buckets: int = 16,
                             alpha: float = 2.0) -> DataFrame:
    """Two-round coreset k-center with outliers: the chosen centers (original ids) in selection order."""
    pts = pickup_points(spark, data_dir)
    core = _write_coreset(_coreset(pts, k, z, buckets))
    res, ids = _fit_coreset(core, k, z, alpha, k + z + 1)
    r = res[0]
    rows = [(i, int(ids[(0, o)]), _vec(c), float(r.final_radius), int(r.guesses)) for i, (o, c) in enumerate(r.centers)]
    return spark.createDataFrame(
        rows, "center_idx int, point_id bigint, vec array<double>, final_radius double, guesses int")


def _coreset_run(spark: SparkSession, pts: DataFrame, k: int, z: int, buckets: int, alpha: float, n: int):
    """The cover of a fresh coreset, the coreset's size, and the seconds that each of the two rounds took."""
    _validate(k, z, alpha, n)
    if buckets < 1:
        raise ValueError("the number of buckets must be at least 1")
    start = time.monotonic()
    core = _write_coreset(_coreset(pts, k, z, buckets))
    size = core.count()
    built = time.monotonic()
    log.info("round 1 (coresets): %.2fs, %d rows", built - start, size)
    res, ids = _fit_coreset(core, k, z, alpha, k + z + 1)
    fitted = time.monotonic()
    log.info("round 2 (weighted cover): %.2fs", fitted - built)
    r = res[0]
    log.info("centers in selection order: %s", [ids[(0, o)] for o, _ in r.centers])
    return r, size, (built - start, fitted - built)


def coreset_kcenter_report(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200, buckets: int = 16,
                           alpha: float = 2.0) -> DataFrame:
    """End-to-end coreset clustering with its unweighted objective over all valid points."""
    pts = pickup_points(spark, data_dir).persist()
    n = pts.count()
    r, size, _ = _coreset_run(spark, pts, k, z, buckets, alpha, n)
    obj = _summary_objective(spark, pts, r, z, n)
    pts.unpersist()
    return spark.createDataFrame(
        [(n, k, z, buckets, size, float(r.initial_radius), float(r.final_radius), int(r.guesses), obj)],
        "n bigint, k int, z int, buckets int, coreset_size bigint, initial_radius double, final_radius double, "
        "guesses int, objective double")


def coreset_size_sweep(spark: SparkSession, data_dir: str, bucket_counts=(1, 2, 4, 8, 16), k: int = 12,
                       z: int = 200, alpha: float = 2.0) -> DataFrame:
    """One coreset run per number of buckets, to weigh accuracy against the time of either round."""
    pts = pickup_points(spark, data_dir).persist()
    n = pts.count()
    rows = []
    for buckets in bucket_counts:
        r, size, seconds = _coreset_run(spark, pts, k, z, buckets, alpha, n)
        rows.append((buckets, size, float(r.initial_radius), float(r.final_radius), int(r.guesses), len(r.centers),
                     _summary_objective(spark, pts, r, z, n), *[1000 * s for s in seconds]))
    pts.unpersist()
    return spark.createDataFrame(
        rows, "buckets int, coreset_size bigint, initial_radius double, final_radius double, guesses int, "
              "centers int, objective double, round1_ms double, round2_ms double")


def label_points(points: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """Write every point with its nearest center, its distance, and whether it is one of the z farthest."""
    near = distance.nearest(points, centers, DIMS).select("point_id", "center_idx", F.sqrt("sq_dist").alias("dist"))
    labelled = write_job_table(near, "nearest-center")
    outliers = labelled.orderBy(F.desc("dist"), F.asc("point_id")).limit(z).select(
        "point_id", F.lit(True).alias("is_outlier"))
    return write_job_table(labelled.join(outliers, "point_id", "left").select(
        "point_id", "center_idx", "dist", F.coalesce("is_outlier", F.lit(False)).alias("is_outlier")), "labelled-points")


def kcenter_assignments(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200, buckets: int = 16,
                        alpha: float = 2.0) -> DataFrame:
    """Every valid point labelled with its nearest fitted center; the z farthest are outliers."""
    pts = pickup_points(spark, data_dir).persist()
    r, _, _ = _coreset_run(spark, pts, k, z, buckets, alpha, pts.count())
    result = label_points(pts, _centers_df(spark, r), z)
    pts.unpersist()
    return result


def kcenter_assignments_weighted(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200,
                                 alpha: float = 0.0) -> DataFrame:
    """The same labels for the centers of the weighted cover; outliers count rows, not weight."""
    pts = pickup_points(spark, data_dir).persist()
    result = label_points(pts, _centers_df(spark, fit_weighted(pts, k, z, alpha, weighted=True)), z)
    pts.unpersist()
    return result


def fit_pickups(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200, buckets: int = 16,
                alpha: float = 2.0) -> DataFrame:
    """Fit centers on ``pickup_points`` and store them for later days: ``center_idx, center_id, vec, limit``.

    ``limit`` is the objective of the fit, the largest distance that it explains.
    """
    pts = pickup_points(spark, data_dir).persist()
    n = pts.count()
    r, _, _ = _coreset_run(spark, pts, k, z, buckets, alpha, n)
    limit = _summary_objective(spark, pts, r, z, n)
    pts.unpersist()
    return write_job_table(_centers_df(spark, r).withColumn("limit", F.lit(limit)), "fitted-centers")


def score_pickups(points: DataFrame, fit: DataFrame) -> DataFrame:
    """Each point's nearest center of a stored ``fit``; outliers lie beyond the limit of the fit."""
    limit = fit.select("limit").first()[0]
    near = distance.nearest(points, fit, DIMS).select("point_id", "center_idx", F.sqrt("sq_dist").alias("dist"))
    return near.withColumn("is_outlier", F.col("dist") > F.lit(limit))


def score_new_pickups(spark: SparkSession, data_dir: str, k: int = 12, z: int = 200, buckets: int = 16,
                      alpha: float = 2.0) -> DataFrame:
    """A later day's valid locations (``new_pickup_points``) labelled with the centers of the earlier day.

    Reports the (z+1)-th largest distance of the new points beside the limit
    of the fit: a much larger one says that the centers have aged.
    """
    fit = fit_pickups(spark, data_dir, k, z, buckets, alpha)
    new = spread(valid_points(read_table(spark, data_dir, "new_pickup_points"), DIMS).select("point_id", "vec"))
    scored = write_job_table(score_pickups(new, fit), "scored-pickups")
    report("limit of the fit", fit.select("limit").first()[0])
    farthest = scored.select("dist").orderBy(F.desc("dist")).limit(z + 1).agg(F.count("*"), F.min("dist")).first()
    report("same distance of the new points", farthest[1] if farthest[0] > z else None)
    return scored


def customer_kcenter(spark: SparkSession, data_dir: str, k: int = 5, z: int = 10, alpha: float = 0.0) -> DataFrame:
    """Customers grouped by how many products and orders they bought; the ``z`` most unusual are outliers.

    The labelled customers are written and read back.
    """
    customers = write_job_table(customer_breadth(read_table(spark, data_dir, "invoice_lines")), "customer-breadth")
    pts = customers.select(F.col("customer_id").alias("point_id"),
                           F.array(F.col("products").cast("double"), F.col("orders").cast("double")).alias("vec"))
    res = fit_weighted(pts, k, z, alpha, weighted=False)
    report("centers in selection order", [o for o, _ in res.centers])
    labels = label_points(pts, _centers_df(spark, res), z).withColumnRenamed("point_id", "customer_id")
    return write_job_table(customers.join(labels, "customer_id"), "labelled-customers")


def new_depot_sites(spark: SparkSession, data_dir: str, k: int = 5, z: int = 200, alpha: float = 0.0) -> DataFrame:
    """Up to ``k`` sites that best complement the depots, each with the objective that it leads to.

    Depots stay open: what they cover at a radius needs no new site.
    """
    pts = pickup_points(spark, data_dir)
    dep = depots(pts)
    if dep.isEmpty():
        served = pts.select("point_id", "vec", F.lit(float("inf")).alias("near"))
    else:
        served = distance.nearest(pts, dep, DIMS, keep=("vec",)).select("point_id", "vec", F.col("sq_dist").alias("near"))
    served = write_job_table(with_coords(served, DIMS), "depot-distances")
    _validate(k, z, alpha, served.count())
    own = served.select(F.col("point_id").alias("ord"), *coord_names(DIMS), F.lit(1).alias("w"), "near")
    sites = cover_beside(own, RunParams(k, z, alpha), DIMS).centers
    return _site_gains(served, sites, z)


def _site_gains(served: DataFrame, sites: list, z: int) -> DataFrame:
    """``site_idx, point_id, vec, objective``: the (z+1)-th largest distance once each site and those before it are open."""
    schema = "site_idx int, point_id bigint, vec array<double>"
    rows = served.sparkSession.createDataFrame([(i, int(o), _vec(c)) for i, (o, c) in enumerate(sites)], schema)
    if not sites:
        return rows.withColumn("objective", F.lit(None).cast("double"))
    cs = [F.col(c) for c in coord_names(DIMS)]
    to_sites = [sq_dist_to_point(cs, c) for _, c in sites]
    after = [F.struct(F.lit(i).alias("site_idx"), F.least("near", *to_sites[:i + 1]).alias("sq_dist"))
             for i in range(len(sites))]
    dists = served.select(F.inline(F.array(*after)))
    last = top_k_per_group(dists, z + 1, ["site_idx"], [F.desc("sq_dist")]).where(F.col("rank") == z + 1)
    return rows.join(last.select("site_idx", F.sqrt("sq_dist").alias("objective")), "site_idx")


def _objectives(points: DataFrame, results: dict, zs: dict, dims: int, group_col: str | None = None,
                padded: bool = False) -> dict:
    """Per run: (z+1)-th largest distance from a point of its group to the run's nearest center.

    Centers of all runs (at most k each) travel as one small table; each point
    meets the runs of its own group only.
    """
    spark = points.sparkSession
    gtype = points.schema[group_col].dataType if group_col else T.IntegerType()
    point_t = T.StructType([T.StructField(c, T.DoubleType(), True) for c in coord_names(dims)])
    schema = T.StructType([T.StructField("run", T.IntegerType(), False), T.StructField("g", gtype, True),
                           T.StructField("zz", T.IntegerType(), False), T.StructField("cs", T.ArrayType(point_t))])
    keys = list(results)
    rows = [(i, results[key][0], zs[key], [tuple(list(c) + [None] * (dims - len(c))) for _, c in results[key][1].centers])
            for i, key in enumerate(keys)]
    runs_df = spark.createDataFrame(rows, schema)
    p = with_coords(points, dims)
    key = F.col(group_col) if group_col else F.lit(None).cast(gtype)
    p = p.select(key.alias("g"), *coord_names(dims))
    cond = F.col("g").eqNullSafe(F.col("rg"))
    j = p.join(F.broadcast(runs_df.withColumnRenamed("g", "rg")), cond)
    from corespan.functions.geometry import sq_dist_cols

    near = F.aggregate("cs", F.lit(float("inf")), lambda acc, c: F.least(
        acc, sq_dist_cols([F.col(x) for x in coord_names(dims)], [c[x] for x in coord_names(dims)], padded=padded)))
    d = j.select("run", "zz", near.alias("sq_dist"))
    zmax = max(zs.values()) + 1
    from pyspark.sql import Window

    w = Window.partitionBy("run").orderBy(F.desc("sq_dist"))
    top = d.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= zmax).filter(F.col("rn") == F.col("zz") + 1)
    return {keys[r["run"]]: float(r["v"]) for r in top.select("run", F.sqrt("sq_dist").alias("v")).collect()}


def kcenter_parameter_sweep(spark: SparkSession, data_dir: str, ks=(6, 12, 18), zs=(0, 200, 1000),
                            buckets: int = 16, alpha: float = 2.0) -> DataFrame:
    """Coreset clustering for every (k, z) with z < n: one summary row per run.

    All runs share one farthest-first traversal per bucket (a run's picks are a
    prefix of the longest traversal) and move through the cover together.
    """
    pts = pickup_points(spark, data_dir).persist()
    n = pts.count()
    grid_runs = [(k, z) for k in ks for z in zs if z < n]
    if not grid_runs:
        return spark.createDataFrame([], "k int, z int, initial_radius double, final_radius double, guesses int, "
                                         "centers int, objective double")
    for k, z in grid_runs:
        _validate(k, z, alpha, n)
    spec = [(i, k + z + 1) for i, (k, z) in enumerate(grid_runs)]
    core = write_job_table(_picks(pts, spec, buckets, DIMS), "coresets")
    core = core.withColumn("grp", F.col("run"))
    stride = max(m for _, m in spec)
    runs = {i: RunParams(k, z, alpha) for i, (k, z) in enumerate(grid_runs)}
    res, _ = _fit_coreset(core, 0, 0, alpha, stride, group_runs=runs)
    objs = _objectives(pts, {i: (None, res[i]) for i in res}, {i: grid_runs[i][1] for i in res}, DIMS)
    rows = [(k, z, float(res[i].initial_radius), float(res[i].final_radius), int(res[i].guesses),
             len(res[i].centers), objs[i]) for i, (k, z) in enumerate(grid_runs)]
    pts.unpersist()
    return spark.createDataFrame(rows, "k int, z int, initial_radius double, final_radius double, guesses int, "
                                       "centers int, objective double")


# ---------------------------------------------------------------- point-file jobs

def point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid points of every raw point file: ``file_name, point_id, vec, weight``."""
    return parse_point_lines(read_table(spark, data_dir, "point_feed"))


def _cover_groups(spark: SparkSession, pts: DataFrame, group: str, k: int, z: int, alpha: float,
                  buckets: int | None) -> list[tuple]:
    """Cluster the points of every ``group`` with more than ``z`` on their own, each in its own dimension.

    Without ``buckets`` the cover runs on all points, otherwise on coresets.
    One tuple per group: name, dimension, number of points, coreset size,
    first and final radius, guesses, number of centers and objective.
    """
    RunParams(k, z, alpha).validate()
    stats = pts.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vec")).alias("d")).collect()
    groups = {r[group]: (int(r["n"]), int(r["d"])) for r in stats if r["n"] > z}
    if not groups:
        return []
    dmax = max(d for _, d in groups.values())
    padded = len({d for _, d in groups.values()}) > 1
    mine = pts.filter(F.col(group).isin(list(groups)))
    gdims = {g: d for g, (_, d) in groups.items()}
    runs = {g: RunParams(k, z, alpha) for g in groups}
    sizes: dict = {}
    start = time.monotonic()
    if buckets is None:
        res = _cover_by_size(cover_input(mine, dmax, grp=group), runs, {g: n for g, (n, _) in groups.items()}, dmax, padded,
                             gdims)
    else:
        src = with_coords(mine, dmax).select(F.col(group).alias("grp"), "point_id", *coord_names(dmax))
        core = write_job_table(cs_ops.farthest_first(src, [(0, k + z + 1)], buckets, dmax), "coresets")
        sizes = {r["grp"]: r["count"] for r in core.groupBy("grp").count().collect()}
        log.info("round 1 (coresets): %.2fs", time.monotonic() - start)
        start = time.monotonic()
        res, _ = _fit_coreset(core, k, z, alpha, k + z + 1, dims=dmax, group_runs=runs, padded=padded,
                              group_dims=gdims)
    log.info("cover: %.2fs", time.monotonic() - start)
    start = time.monotonic()
    objs = _objectives(mine, {g: (g, res[g]) for g in res}, {g: z for g in res}, dmax, group_col=group, padded=padded)
    log.info("scoring: %.2fs", time.monotonic() - start)
    for g, r in res.items():
        log.info("centers of %s in selection order: %s", g, [_vec(c) for _, c in r.centers])
    return [(g, gdims[g], groups[g][0], sizes.get(g), float(res[g].initial_radius), float(res[g].final_radius),
             int(res[g].guesses), len(res[g].centers), objs[g]) for g in res]


def _cover_by_size(rows: DataFrame, runs: dict, sizes: dict, dims: int, padded: bool, group_dims: dict) -> dict:
    """The cover of every group: side by side in one task each where the points are few, by distributed rounds where not."""
    small = {g: p for g, p in runs.items() if sizes[g] <= COVERED_IN_ONE_TASK}
    large = {g: p for g, p in runs.items() if g not in small}
    found = {}
    if small:
        found |= cover_coresets(rows.where(F.col("grp").isin(list(small))), small, dims, group_dims)
    if large:
        found |= cover(rows, large, dims, padded=padded, group_dims=group_dims)
    return found


def _per_file(spark: SparkSession, data_dir: str, k: int, z: int, alpha: float, buckets: int | None) -> DataFrame:
    pts = write_job_table(point_files(spark, data_dir), "file-points")
    rows = [(name, d, n, *rest) for name, d, n, _, *rest in _cover_groups(spark, pts, "file_name", k, z, alpha, buckets)]
    return spark.createDataFrame(rows, "file_name string, dims int, n bigint, initial_radius double, "
                                       "final_radius double, guesses int, centers int, objective double")


def kcenter_from_files(spark: SparkSession, folder: str, k: int = 9, z: int = 200, buckets: int = 16,
                       alpha: float = 2.0) -> DataFrame:
    """Coreset clustering of a folder of point text files; all files of one dimension are one point set.

    A file's dimension stands in its name after the last ``-d``.  The valid
    lines of a set are numbered by file name and position, however the files
    are split for reading.
    """
    start = time.monotonic()
    lines = read_lines(spark, folder)
    if "file_name" not in lines.columns:
        lines = lines.withColumn("file_name", F.col("file_path"))
    valid = parse_point_lines(lines).withColumn("dims", F.size("vec"))
    placed = write_job_table(with_position(valid, [F.asc("dims"), F.asc("file_name"), F.asc("point_id")], "place"),
                             "numbered-points")
    firsts = placed.groupBy("dims").agg(F.min("place").alias("first"))
    pts = placed.join(firsts, "dims").select("dims", (F.col("place") - F.col("first")).alias("point_id"), "vec", "weight")
    log.info("reading: %.2fs", time.monotonic() - start)
    rows = [(d, *rest) for d, _, *rest in _cover_groups(spark, pts, "dims", k, z, alpha, buckets)]
    return spark.createDataFrame(rows, "dims int, n bigint, coreset_size bigint, initial_radius double, "
                                       "final_radius double, guesses int, centers int, objective double")


def point_file_kcenter(spark: SparkSession, data_dir: str, k: int = 5, z: int = 10, buckets: int = 4,
                       alpha: float = 2.0) -> DataFrame:
    """Coreset clustering of every raw point file on its own, in its own dimension."""
    return _per_file(spark, data_dir, k, z, alpha, buckets)


def point_file_kcenter_sequential(spark: SparkSession, data_dir: str, k: int = 5, z: int = 10,
                                  alpha: float = 0.0) -> DataFrame:
    """The weighted cover with unit weights on every raw point file, in its own dimension."""
    return _per_file(spark, data_dir, k, z, alpha, None)


def load_point_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed points of every valid line by file, and the invalid lines apart; return the points."""
    return load_point_feed_tables(spark, data_dir)[0]


def load_point_feed_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the points, in one folder per file, and the invalid lines; return both read back."""
    points = point_files(spark, data_dir)
    folder = new_folder(spark, "points-by-file")
    log.info("points by file: %s", folder)
    stored = write_table(points.withColumn("file", F.col("file_name")), folder, ["file"]).select(points.columns)
    return stored, write_job_table(invalid_point_rows(spark, data_dir), "invalid-point-lines")


def invalid_point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point-file line that is not a valid point of its file's dimension, with the reason."""
    from corespan.sources.point_feed import invalid_point_lines

    return invalid_point_lines(read_table(spark, data_dir, "point_feed"))


# Reference SQL (DuckDB dialect, tables registered as views under their names),
# used by the tests to check the jobs above.

_VALID_POINTS = """
SELECT point_id, vec, weight, vec[1] AS x, vec[2] AS y FROM pickup_points
WHERE vec IS NOT NULL AND len(vec) = 2 AND vec[1] IS NOT NULL AND vec[2] IS NOT NULL
  AND isfinite(vec[1]) AND isfinite(vec[2])
"""

_DEPOTS = f"""
SELECT CAST(row_number() OVER (ORDER BY point_id) - 1 AS INTEGER) AS center_idx, point_id AS center_id, x, y
FROM ({_VALID_POINTS}) WHERE weight >= 50
"""

_SQ = "((p.x - d.x) * (p.x - d.x) + (p.y - d.y) * (p.y - d.y))"

PAIRWISE_DISTANCES_SQL = f"""
SELECT p.point_id, d.center_id AS depot_id, {_SQ} AS sq_dist, sqrt({_SQ}) AS dist
FROM ({_VALID_POINTS}) p, ({_DEPOTS}) d
"""

RADIUS_JOIN_SQL = f"""
SELECT p.point_id AS left_id, d.point_id AS right_id, sqrt({_SQ}) AS dist
FROM ({_VALID_POINTS}) p JOIN ({_VALID_POINTS}) d
  ON d.x BETWEEN p.x - 0.001 AND p.x + 0.001 AND d.y BETWEEN p.y - 0.001 AND p.y + 0.001
WHERE {_SQ} <= CAST(0.0001 AS DOUBLE) * CAST(0.0001 AS DOUBLE)
"""

_NEAREST = f"""
SELECT point_id, weight, center_idx, center_id, sq FROM (
  SELECT p.point_id, p.weight, d.center_idx, d.center_id, {_SQ} AS sq,
         row_number() OVER (PARTITION BY p.point_id ORDER BY {_SQ}, d.center_idx) AS rn
  FROM ({_VALID_POINTS}) p, ({_DEPOTS}) d) WHERE rn = 1
"""

NEAREST_CENTER_SQL = f"SELECT point_id, center_idx, center_id, sqrt(sq) AS dist FROM ({_NEAREST})"

UNCOVERED_POINTS_SQL = f"""
SELECT p.point_id, p.weight FROM ({_VALID_POINTS}) p
WHERE NOT EXISTS (SELECT 1 FROM ({_DEPOTS}) d WHERE {_SQ} <= CAST(0.02 AS DOUBLE) * CAST(0.02 AS DOUBLE))
"""

FARTHEST_POINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sqrt(sq) DESC, point_id) AS INTEGER) AS rank, point_id, sqrt(sq) AS dist
FROM ({_NEAREST}) ORDER BY sqrt(sq) DESC, point_id LIMIT 200
"""

CENTER_WEIGHTS_SQL = f"""
SELECT d.center_idx, d.center_id, CAST(coalesce(a.points, 0) AS BIGINT) AS points,
       CAST(coalesce(a.weight_sum, 0) AS BIGINT) AS weight_sum
FROM ({_DEPOTS}) d LEFT JOIN (SELECT center_idx, count(*) AS points, sum(weight) AS weight_sum
                              FROM ({_NEAREST}) GROUP BY center_idx) a ON d.center_idx = a.center_idx
"""

KCENTER_OBJECTIVE_SQL = f"SELECT sqrt(sq) AS objective FROM ({_NEAREST}) ORDER BY sq DESC LIMIT 1 OFFSET 200"

BALL_WEIGHTS_SQL = f"""
SELECT p.point_id, CAST(sum(d.weight) AS BIGINT) AS ball_weight
FROM ({_VALID_POINTS}) p JOIN ({_VALID_POINTS}) d
  ON d.x BETWEEN p.x - 0.001 AND p.x + 0.001 AND d.y BETWEEN p.y - 0.001 AND p.y + 0.001
WHERE {_SQ} <= CAST(0.0002 AS DOUBLE) * CAST(0.0002 AS DOUBLE)
GROUP BY p.point_id
"""

REPARTITION_BALANCED_SQL = f"""
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM range(16) b(bucket) LEFT JOIN (
  SELECT ((point_id % 16) + 16) % 16 AS bucket, count(*) AS n FROM ({_VALID_POINTS}) GROUP BY 1) c
ON b.bucket = c.bucket
"""

INITIAL_RADIUS_SQL = f"""
WITH first AS (SELECT x, y, min(point_id) AS o FROM ({_VALID_POINTS}) GROUP BY x, y ORDER BY o LIMIT 213)
SELECT coalesce(sqrt(min((p.x - d.x) * (p.x - d.x) + (p.y - d.y) * (p.y - d.y))) / 2, 0.0) AS initial_radius
FROM first p JOIN first d ON p.o < d.o
"""

_POINT_LINES = r"""
SELECT line_id, file_name, line_no, string_split(line, ',') AS f,
       TRY_CAST(regexp_extract(file_name, '^.*-d([0-9]+)', 1) AS INTEGER) AS dims
FROM point_feed
"""

_NUM = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_POINT_CHECKED = f"""
SELECT *, CASE
    WHEN dims IS NULL OR len(f) <> dims THEN 'dimension'
    WHEN NOT coalesce(list_bool_and(list_transform(f, lambda x:
         regexp_matches(trim(x, ' \t'), {_NUM}) AND coalesce(isfinite(TRY_CAST(trim(x, ' \t') AS DOUBLE)), false))),
         false) THEN 'value'
  END AS reason
FROM ({_POINT_LINES})
"""

LOAD_POINT_FEED_SQL = f"""
SELECT file_name, line_no AS point_id, list_transform(f, lambda x: CAST(trim(x, ' \t') AS DOUBLE)) AS vec,
       CAST(1 AS BIGINT) AS weight
FROM ({_POINT_CHECKED}) WHERE reason IS NULL
"""

INVALID_POINT_ROWS_SQL = f"SELECT line_id, file_name, line_no, reason FROM ({_POINT_CHECKED}) WHERE reason IS NOT NULL"
