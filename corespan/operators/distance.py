"""Distance joins between point tables.

Point tables carry ``point_id`` and ``vec`` (array<double>), plus ``weight``
where it matters.  Internally coordinates become columns ``c0..c{d-1}``.

* :func:`pairwise`    -- every (point, center) pair with its distance; quadratic by definition
* :func:`within`      -- radius (range) join via grid cells, exact and inclusive
* :func:`ball_sums`   -- per candidate, the total weight of targets within a radius
* :func:`nearest`     -- each point's nearest center (ties to the lowest center index)
* :func:`uncovered`   -- points farther than a radius from every center
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.functions.geometry import coord_names, sq_dist_cols, with_coords
from corespan.functions.search import CenterTree
from corespan.operators import grid
from corespan.session import storage_root

# Largest center set shared with every task, about 100 bytes a center.  Above it
# the nearest-center search runs as a grid join instead.
BROADCAST_CENTERS_MAX = 500_000


def _coords(prefix: str, dims: int):
    return [F.col(n) for n in coord_names(dims, prefix)]


def pairwise(points: DataFrame, centers: DataFrame, dims: int,
             left_id: str = "point_id", right_id: str = "depot_id") -> DataFrame:
    """``left_id, right_id, sq_dist, dist`` for every point and every center.

    The output has |points| x |centers| rows by definition.  Spark chooses
    between a broadcast and a partitioned product.
    """
    p = with_coords(points.select(F.col("point_id").alias("_pid"), "vec"), dims, prefix="p")
    c = with_coords(centers.select(F.col("point_id").alias("_cid"), "vec"), dims, prefix="q")
    pc = p.drop("vec").crossJoin(c.drop("vec"))
    sq = sq_dist_cols(_coords("p", dims), _coords("q", dims))
    return pc.select(F.col("_pid").alias(left_id), F.col("_cid").alias(right_id), sq.alias("sq_dist")).withColumn(
        "dist", F.sqrt("sq_dist"))


def within(left: DataFrame, right: DataFrame, radius: float, dims: int,
           left_id: str = "left_id", right_id: str = "right_id") -> DataFrame:
    """All pairs with squared distance <= radius * radius (inclusive), via neighbouring grid cells."""
    side = grid.cell_side(radius)
    kd = grid.key_dims(dims)
    sq_r = float(radius) * float(radius)
    lt = grid.with_cell(with_coords(left.select(F.col("point_id").alias("_l"), "vec"), dims, prefix="a"),
                        F.lit(side), kd, prefix="a").drop("vec")
    rt = grid.with_cell(with_coords(right.select(F.col("point_id").alias("_r"), "vec"), dims, prefix="b"),
                        F.lit(side), kd, prefix="b", out=("m0", "m1")).drop("vec")
    _, boundary = grid.offsets(1, kd, exact_all_dims=False)
    le = grid.expand(lt, boundary)
    joined = le.join(rt, (F.col("n0") == F.col("m0")) & (F.col("n1") == F.col("m1")))
    sq = sq_dist_cols(_coords("a", dims), _coords("b", dims))
    return joined.select(F.col("_l").alias(left_id), F.col("_r").alias(right_id), sq.alias("sq_dist")).filter(
        F.col("sq_dist") <= F.lit(sq_r))


def ball_sums(cands: DataFrame, targets: DataFrame, params: DataFrame, dims: int, m: int = 1,
              group: str = "grp", cid: str = "cid", keep_all: bool = True, padded: bool = False) -> DataFrame:
    """For each candidate, the sum of target weights within a per-group radius.

    ``cands``: ``group, cid, c0..`` (other columns are carried along);
    ``targets``: ``group, c0.., w``; ``params``: ``group, radius, sq_radius``,
    one small row per group.  A target counts when its squared distance is at
    most ``sq_radius``.  The result is ``cands`` plus ``s`` (0 when nothing is
    in range, or only candidates with s > 0 unless ``keep_all``).
    """
    kd = grid.key_dims(dims)
    use_interior = dims <= 2 and m > 1
    interior, boundary = grid.offsets(m, kd, exact_all_dims=dims <= 2)
    if not use_interior:
        boundary = boundary + interior
        interior = []
    p = F.broadcast(params.select(group, (F.when(F.col("radius") > 0, F.col("radius") * F.lit(1 + grid.SIDE_MARGIN) / F.lit(m))
                                          .otherwise(F.lit(1.0))).alias("_side"), "sq_radius"))
    c = grid.with_cell(cands.join(p, group), F.col("_side"), kd)
    t_cols = [F.col(group).alias("_tg")] + [F.col(n).alias(f"t{i}") for i, n in enumerate(coord_names(dims))] + [
        F.col("w").alias("_tw")]
    t = grid.with_cell(targets.join(p, group).select(*t_cols, "_side"), F.col("_side"), kd, prefix="t",
                       out=("m0", "m1")).drop("_side")
    cand_cols = [x for x in cands.columns]
    b = grid.expand(c.select(group, cid, *coord_names(dims), "k0", "k1", "sq_radius"), boundary)
    bj = b.join(t, (F.col(group) == F.col("_tg")) & (F.col("n0") == F.col("m0")) & (F.col("n1") == F.col("m1")))
    sq = sq_dist_cols(_coords("c", dims), _coords("t", dims), padded=padded)
    bsum = bj.filter(sq <= F.col("sq_radius")).groupBy(group, cid).agg(F.sum("_tw").alias("_sb"))
    out = c.select(*cand_cols, "k0", "k1").join(bsum, [group, cid], "left" if keep_all or interior else "inner")
    total = F.coalesce(F.col("_sb"), F.lit(0))
    if interior:
        tcell = t.groupBy("_tg", "m0", "m1").agg(F.sum("_tw").alias("_cw"))
        ccell = c.select(group, "k0", "k1").distinct()
        ij = grid.expand(ccell, interior).join(
            tcell, (F.col(group) == F.col("_tg")) & (F.col("n0") == F.col("m0")) & (F.col("n1") == F.col("m1")))
        isum = ij.groupBy(group, "k0", "k1").agg(F.sum("_cw").alias("_si"))
        out = out.join(isum, [group, "k0", "k1"], "left")
        total = total + F.coalesce(F.col("_si"), F.lit(0))
    out = out.withColumn("s", total.cast("long")).select(*cand_cols, "s")
    return out if keep_all else out.filter(F.col("s") > 0)


def nearest(points: DataFrame, centers: DataFrame, dims: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``point_id, center_idx, center_id, sq_dist`` (plus ``keep``) for each point's nearest center.

    ``centers`` has ``center_idx, center_id, vec``.  Ties go to the lowest
    center index.  Up to :data:`BROADCAST_CENTERS_MAX` centers are shared with
    all tasks as a tree of boxes, and each point is looked up there without a
    shuffle; larger center sets use an expanding grid search.  With no centers
    the result is empty.
    """
    listed = with_coords(centers, dims).select("center_idx", "center_id", *coord_names(dims))
    few = listed.limit(BROADCAST_CENTERS_MAX + 1).toArrow().sort_by("center_idx").combine_chunks()
    if len(few) > BROADCAST_CENTERS_MAX:
        return _nearest_grid(points, centers, dims, keep)
    shared = None
    if len(few):
        places = np.column_stack([few[name].to_numpy() for name in coord_names(dims)])
        labels = [few["center_idx"].cast(pa.int32()).combine_chunks(), few["center_id"].cast(pa.int64()).combine_chunks()]
        shared = points.sparkSession.sparkContext.broadcast((CenterTree(places), labels))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            tree, (idx, ids) = shared.value
            rows, sq = tree.nearest(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.flatten()]))
            rows = pa.array(rows)
            yield pa.StructArray.from_arrays([idx.take(rows), ids.take(rows), pa.array(sq)],
                                             names=["center_idx", "center_id", "sq_dist"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    find = F.arrow_udf(run, "center_idx int, center_id bigint, sq_dist double")
    p = with_coords(points if shared else points.where(F.lit(False)), dims, prefix="p")
    return p.select("point_id", *keep, find(F.struct(*_coords("p", dims))).alias("_b")).select("point_id", *keep, "_b.*")


def _nearest_grid(points: DataFrame, centers: DataFrame, dims: int, keep: tuple[str, ...]) -> DataFrame:
    """Exact nearest centers for large center sets.

    Round by round the cell side doubles.  A point whose best center among the
    3x3 neighbouring cells lies within one side is final: every center outside
    those cells is farther than one side.  The other points go to the next
    round, which is read from a checkpoint so that lineage stays flat.
    """
    storage_root(points.sparkSession)
    kd = grid.key_dims(dims)
    c = with_coords(centers.select("center_idx", "center_id", "vec"), dims, prefix="q").drop("vec")
    p = with_coords(points.select("point_id", "vec", *keep), dims, prefix="p").drop("vec")
    stats = c.agg(*[F.min(f"q{i}").alias(f"lo{i}") for i in range(kd)],
                  *[F.max(f"q{i}").alias(f"hi{i}") for i in range(kd)], F.count(F.lit(1)).alias("n")).first()
    extent = max(stats[f"hi{i}"] - stats[f"lo{i}"] for i in range(kd)) or 1.0
    side = extent / max(stats["n"] ** (1.0 / kd), 1.0)
    _, boundary = grid.offsets(1, kd, exact_all_dims=False)
    sq = sq_dist_cols(_coords("p", dims), _coords("q", dims))
    done = []
    pending = p
    while True:
        pc = grid.with_cell(pending, F.lit(side), kd, prefix="p")
        qc = grid.with_cell(c, F.lit(side), kd, prefix="q", out=("m0", "m1"))
        j = grid.expand(pc, boundary).join(qc, (F.col("n0") == F.col("m0")) & (F.col("n1") == F.col("m1")))
        best = j.groupBy("point_id").agg(F.min(F.struct(sq.alias("d"), F.col("center_idx").alias("idx"),
                                                          F.col("center_id").alias("id"))).alias("_b"))
        res = pending.join(best, "point_id", "left")
        sure = F.col("_b.d") <= F.lit(side * side * (1.0 - 1e-6))
        done.append(res.filter(sure).select(
            "point_id", *keep, F.col("_b.idx").cast("int").alias("center_idx"),
            F.col("_b.id").alias("center_id"), F.col("_b.d").alias("sq_dist")))
        cached = res.filter(F.col("_b").isNull() | ~sure).drop("_b").persist()
        pending = cached.checkpoint(eager=True)
        cached.unpersist()
        if pending.limit(1).count() == 0:
            break
        side *= 2
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def uncovered(points: DataFrame, centers: DataFrame, radius: float, dims: int,
              keep: tuple[str, ...] = ("weight",)) -> DataFrame:
    """Points whose squared distance to every center exceeds radius * radius.

    A grid anti join: each point meets only the centers in its neighbouring
    cells, so the work does not grow with the number of centers.
    """
    side = grid.cell_side(radius)
    kd = grid.key_dims(dims)
    sq_r = float(radius) * float(radius)
    p = grid.with_cell(with_coords(points.select("point_id", "vec", *keep), dims, prefix="p"), F.lit(side), kd,
                       prefix="p")
    c = grid.with_cell(with_coords(centers.select("vec"), dims, prefix="q"), F.lit(side), kd, prefix="q",
                       out=("m0", "m1")).drop("vec")
    _, boundary = grid.offsets(1, kd, exact_all_dims=False)
    ce = grid.expand(c, boundary, keys=("m0", "m1"), out=("n0", "n1"))
    sq = sq_dist_cols(_coords("p", dims), _coords("q", dims))
    cond = (F.col("k0") == F.col("n0")) & (F.col("k1") == F.col("n1")) & (sq <= F.lit(sq_r))
    return p.join(ce, cond, "left_anti").select("point_id", *keep)
