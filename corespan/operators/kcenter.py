"""Weighted k-center with z outliers, run as Spark jobs.

The cover follows the greedy scheme of Charikar, Khuller, Mount and
Narasimhan (SODA 2001) with the weighted, slack-``alpha`` radii used for
coreset clustering:

1. ``r0`` is half the smallest positive distance among the first k+z+1
   distinct locations in order (0 when there is only one location).
2. For r = r0, 2 r0, 4 r0, ...: start with every point uncovered and no
   centers.  Repeat until k centers are chosen or no uncovered weight is left:
   every point, covered or not, scores the uncovered weight within
   (1 + 2 alpha) r (inclusive); the best score becomes a center (ties to the
   first point in order); uncovered points within (3 + 4 alpha) r of it become
   covered.
3. Stop at the first r whose uncovered weight is at most z.

Radii are scaled first and squared after, and every test compares squared
distances.

Execution.  Points at one location share every score and every coverage
decision, so the cover runs on distinct locations (weight summed, order = the
first point there).

A single run over points on a line or in a plane searches a hierarchy of grid
cells for each center (:mod:`corespan.operators.cellsearch`).  A coreset, whose
size the parameters bound, is covered in one task
(:mod:`corespan.operators.smallcover`).  What follows is for other inputs:
points of more dimensions, and several runs over large tables.  Several independent runs -- one per ``grp`` value -- move
through their guesses together, so a parameter sweep or a per-file job costs
the same number of Spark jobs as a single run; on small inputs a few
consecutive radii of each run are also tried together.  Per guess:

* a cheap exact test first: with cells of side (3 + 4 alpha) r, no center can
  cover more than the weight of its 3x3 cell block, so if the uncovered weight
  left by the k best blocks still exceeds z the guess fails without a cover;
* otherwise the ball weight of every location is computed once by a grid join
  (:func:`corespan.operators.distance.ball_sums`);
* the locations are laid out in tiles with halos, and each round is one scan
  in which every tile rescores only its locations near a chosen center -- the
  only ones whose score can have dropped -- and reports its uncovered weight
  and best candidates.  Centers (at most k per run) are the only state kept on
  the driver.
"""

from __future__ import annotations

import logging
import math
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corespan.functions.geometry import coord_names, sq_dist_cols
from corespan.operators import cellsearch, grid, smallcover
from corespan.operators.distance import ball_sums
from corespan.session import storage_root, write_job_table

log = logging.getLogger("corespan")

REACH_MARGIN = 1e-6

# Radii tried together per run: each guess starts afresh, so the first
# successful one of a batch is the first successful one overall.  Batching
# saves job overhead on small inputs; on large ones the larger radii of a
# batch cost more than the overhead they save.
GUESS_BATCH = 3
GUESS_BATCH_MAX_LOCATIONS = 25_000


@dataclass(frozen=True)
class RunParams:
    k: int
    z: int
    alpha: float = 0.0

    def validate(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")
        if self.z < 0:
            raise ValueError("z must not be negative")
        if self.alpha < 0 or math.isnan(self.alpha):
            raise ValueError("alpha must not be negative")


@dataclass
class CoverResult:
    initial_radius: float
    final_radius: float = float("nan")
    guesses: int = 0
    centers: list[tuple[int, tuple[float, ...]]] = field(default_factory=list)
    uncovered_weight: int = 0
    total_weight: int = 0


def _coords(prefix: str, dims: int):
    return [F.col(n) for n in coord_names(dims, prefix)]


def locations(points: DataFrame, dims: int) -> DataFrame:
    """``grp, ord, c0.., w``: one row per distinct location of each run."""
    cs = coord_names(dims)
    return points.groupBy("grp", *cs).agg(F.min("ord").alias("ord"), F.sum("w").cast("long").alias("w"))


def initial_radii(loc: DataFrame, sizes: dict, dims: int, padded: bool = False) -> dict:
    """Per run: half the smallest positive distance among its first ``sizes[grp]`` locations."""
    spark = loc.sparkSession
    cap = max(sizes.values())
    limits = spark.createDataFrame([(g, int(n)) for g, n in sizes.items()], _grp_schema(loc, [("lim", T.LongType())]))
    w = Window.partitionBy("grp").orderBy("ord")
    first = (loc.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= cap)
             .join(F.broadcast(limits), "grp").filter(F.col("rn") <= F.col("lim")))
    a = first.select("grp", "rn", *[F.col(c).alias(f"a{i}") for i, c in enumerate(coord_names(dims))])
    b = first.select(F.col("grp").alias("bg"), F.col("rn").alias("brn"),
                     *[F.col(c).alias(f"b{i}") for i, c in enumerate(coord_names(dims))])
    pairs = a.join(b, (F.col("grp") == F.col("bg")) & (F.col("rn") < F.col("brn")))
    sq = sq_dist_cols(_coords("a", dims), _coords("b", dims), padded=padded)
    mins = pairs.select("grp", sq.alias("sq")).filter(F.col("sq") > 0).groupBy("grp").agg(F.min("sq").alias("m"))
    found = {r["grp"]: r["m"] for r in mins.collect()}
    return {g: (math.sqrt(found[g]) / 2 if g in found else 0.0) for g in sizes}


def _grp_schema(df: DataFrame, extra: list[tuple[str, T.DataType]]) -> T.StructType:
    gtype = df.schema["grp"].dataType
    return T.StructType([T.StructField("grp", gtype, False)] + [T.StructField(n, t, True) for n, t in extra])


def _choose_m(rho: float, dims: int) -> int:
    """Grid subdivisions for ball sums, from the mean points per ball-sized cell seen by a point."""
    if dims > 2 or rho < 3:
        return 1
    return int(max(1, min(8, round((2.5 * rho * rho) ** 0.2))))


def _fails_by_bound(loc: DataFrame, runs: dict, state: dict, dims: int) -> tuple[set, float]:
    """Runs whose current guess must fail: the k heaviest 3x3 cell blocks leave more than z.

    Also returns the mean number of locations per cover-sized cell seen by a
    location (for choosing grid subdivisions).
    """
    spark = loc.sparkSession
    kd = grid.key_dims(dims)
    rows = []
    for g in state:
        p = runs[g]
        rc = (3 + 4 * p.alpha) * state[g].final_radius
        rows.append((g, grid.cell_side(rc), p.k))
    params = spark.createDataFrame(rows, _grp_schema(loc, [("side", T.DoubleType()), ("k", T.LongType())]))
    cells = (grid.with_cell(loc.join(F.broadcast(params), "grp"), F.col("side"), kd)
             .groupBy("grp", "k0", "k1").agg(F.sum("w").alias("cw"), F.count(F.lit(1)).alias("nloc")))
    _, block = grid.offsets(1, kd, exact_all_dims=False)
    nb = cells.select(F.col("grp").alias("g2"), F.col("k0").alias("m0"), F.col("k1").alias("m1"), F.col("cw").alias("ncw"))
    ub = (grid.expand(cells, block)
          .join(nb, (F.col("grp") == F.col("g2")) & (F.col("n0") == F.col("m0")) & (F.col("n1") == F.col("m1")))
          .groupBy("grp", "k0", "k1", "nloc").agg(F.sum("ncw").alias("ub")))
    kmax = max(runs[g].k for g in state)
    top = ub.withColumn("rn", F.row_number().over(Window.partitionBy("grp").orderBy(F.desc("ub"), "k0", "k1"))).filter(
        F.col("rn") <= kmax)
    dens = cells.groupBy("grp").agg((F.sum(F.col("nloc") * F.col("nloc")) / F.sum("nloc")).alias("rho"))
    tops: dict = {}
    for r in top.select("grp", "rn", "ub", "nloc").collect():
        tops.setdefault(r["grp"], []).append((r["rn"], r["ub"], r["nloc"]))
    rho = max([r["rho"] for r in dens.collect()] or [1.0])
    failing = set()
    for g in state:
        p = runs[g]
        left, bound = p.k, 0
        for _, u, n in sorted(tops.get(g, [])):
            take = min(n, left)
            bound += take * u
            left -= take
            if left == 0:
                break
        if state[g].total_weight - bound > p.z:
            failing.add(g)
    return failing, rho


def _state_frame(spark: SparkSession, loc: DataFrame, live: list, centers: dict, runs: dict, radius: dict,
                 dims: int) -> DataFrame:
    """One row per live run: its centers so far and the squared radii of this guess."""
    point_t = T.StructType([T.StructField(n, T.DoubleType(), True) for n in coord_names(dims)])
    schema = _grp_schema(loc, [
        ("cs", T.ArrayType(point_t)), ("sc", T.DoubleType()), ("reach2", T.DoubleType()),
        ("radius", T.DoubleType()), ("sq_radius", T.DoubleType())])
    rows = []
    for g in live:
        p, r = runs[g], radius[g]
        rb, rc = (1 + 2 * p.alpha) * r, (3 + 4 * p.alpha) * r
        reach = (rb + rc) * (1 + REACH_MARGIN)
        pts = [tuple(list(c) + [None] * (dims - len(c))) for _, c in centers[g]]
        rows.append((g, pts, rc * rc, reach * reach, rb, rb * rb))
    return spark.createDataFrame(rows, schema)


def _near_any(cs: str, dims: int, limit: str, padded: bool):
    return F.exists(F.col(cs), lambda c: sq_dist_cols(_coords("c", dims), [c[n] for n in coord_names(dims)],
                                                      padded=padded) <= F.col(limit))


def cover(points: DataFrame, runs: dict, dims: int, padded: bool = False, group_dims: dict | None = None) -> dict:
    """Run the weighted cover for every run ``grp`` in ``runs`` ({grp: RunParams}).

    ``points``: ``grp, ord, c0..c{dims-1}, w`` with a unique ``ord`` per run
    giving the order; weights are non-negative integers.  With ``padded``
    runs may differ in dimension: ``group_dims`` gives each run's own, and
    coordinates past it are null.  Returns
    {grp: CoverResult}; centers are (ord, coordinates) in selection order.
    """
    for p in runs.values():
        p.validate()
    spark = points.sparkSession
    storage_root(spark)
    # Persisted first so that writing the checkpoint does not recompute the aggregation.
    cached = locations(points.filter(F.col("grp").isin(list(runs))), dims).persist()
    loc = cached.checkpoint(eager=True)
    cached.unpersist()
    totals = {r["grp"]: (r["W"], r["n"], r["neg"]) for r in
              loc.groupBy("grp").agg(F.sum("w").alias("W"), F.count(F.lit(1)).alias("n"),
                                     F.sum(F.when(F.col("w") < 0, 1).otherwise(0)).alias("neg")).collect()}
    if any(v[2] for v in totals.values()):
        raise ValueError("weights must not be negative")
    runs = {g: p for g, p in runs.items() if g in totals}
    r0 = initial_radii(loc, {g: p.k + p.z + 1 for g, p in runs.items()}, dims, padded)
    if len(runs) == 1 and dims <= 2:
        [(g, p)] = runs.items()
        return {g: _search_cover(loc, p, r0[g], totals[g], dims)}
    state = {g: CoverResult(initial_radius=r0[g], final_radius=r0[g], total_weight=int(totals[g][0]))
             for g in runs}
    active = [g for g in runs]
    batch = GUESS_BATCH if sum(v[1] for v in totals.values()) <= GUESS_BATCH_MAX_LOCATIONS else 1
    map_schema = T.StructType([T.StructField("grp", loc.schema["grp"].dataType, False),
                               T.StructField("ig", T.IntegerType(), False)])
    while active:
        # Internal runs: the next GUESS_BATCH radii of every open run, evaluated together.
        iruns, istate, owner, idims = {}, {}, {}, {}
        for g in active:
            r = state[g].final_radius
            for j in range(batch):
                ig = len(iruns)
                iruns[ig] = runs[g]
                istate[ig] = CoverResult(initial_radius=r0[g], final_radius=r, total_weight=state[g].total_weight)
                owner[ig] = (g, j)
                idims[ig] = (group_dims or {}).get(g, dims)
                r = r * 2
        mapping = spark.createDataFrame([(g, ig) for ig, (g, _) in owner.items()], map_schema)
        iloc = loc.join(F.broadcast(mapping), "grp").select(F.col("ig").alias("grp"), *[c for c in loc.columns
                                                                                        if c != "grp"])
        t0 = time.time()
        failing, rho = _fails_by_bound(iloc, iruns, istate, dims)
        log.info("bound test %.2fs: %d of %d guesses fail", time.time() - t0, len(failing), len(istate))
        greedy = [ig for ig in iruns if ig not in failing]
        wz, centers = {}, {}
        if greedy:
            alpha_scale = max(((1 + 2 * iruns[ig].alpha) / (3 + 4 * iruns[ig].alpha)) ** 2 for ig in greedy)
            m = _choose_m(rho * alpha_scale, dims)
            t0 = time.time()
            wz, centers, _ = _greedy_round_set(spark, iloc, greedy, iruns, istate, dims, m, padded,
                                               group_dims=idims)
            log.info("greedy %.2fs with m=%d for %d guesses", time.time() - t0, m, len(greedy))
        still = []
        for g in active:
            mine = sorted((j, ig) for ig, (gg, j) in owner.items() if gg == g)
            done = False
            for j, ig in mine:
                st = state[g]
                st.guesses += 1
                if ig in wz and wz[ig] <= runs[g].z:
                    st.final_radius = istate[ig].final_radius
                    st.centers = centers[ig]
                    st.uncovered_weight = wz[ig]
                    done = True
                    break
            if not done:
                state[g].final_radius = istate[mine[-1][1]].final_radius * 2
                still.append(g)
        active = still
        log.info("cover: %d runs still open", len(active))
    return state


def cover_beside(points: DataFrame, p: RunParams, dims: int) -> CoverResult:
    """The cover of one run whose points may already be served by fixed centers, in at most two dimensions.

    ``points``: ``ord, c0.., w`` and ``near``, the squared distance to the
    nearest fixed center (infinite without one).  At every radius the points
    that a fixed center covers count as covered from the start; fixed centers
    are not among the ``k``.
    """
    p.validate()
    found = points.groupBy(*coord_names(dims)).agg(F.min("ord").alias("ord"), F.sum("w").cast("long").alias("w"),
                                                   F.min("near").alias("near"))
    loc = write_job_table(found.withColumn("grp", F.lit(0)), "locations")
    first_radius = initial_radii(loc, {0: p.k + p.z + 1}, dims)[0]
    return _search_cover(loc, p, first_radius, loc.agg(F.sum("w")).first(), dims)


def _search_cover(loc: DataFrame, p: RunParams, first_radius: float, totals: tuple, dims: int) -> CoverResult:
    """The cover of one run in at most two dimensions, center by center through the cells that can hold it.

    Locations whose squared distance ``near`` to a fixed center is within reach keep no weight of their own.
    """
    result = CoverResult(initial_radius=first_radius, final_radius=first_radius, total_weight=int(totals[0]))
    fixed = ["near"] if "near" in loc.columns else []
    stored = loc.select("ord", "c0", (F.col("c1") if dims == 2 else F.lit(0.0)).alias("c1"), "w", *fixed).persist()
    while True:
        result.guesses += 1
        ball, reach = (1 + 2 * p.alpha) * result.final_radius, (3 + 4 * p.alpha) * result.final_radius
        started = time.time()
        plane = stored
        if fixed:
            plane = stored.withColumn("w", F.when(F.col("near") <= reach * reach, 0).otherwise(F.col("w"))).drop("near")
        cells = cellsearch.heaviest_cells(plane, reach, p.k, p.z)
        if cells == []:
            centers, left = [], 0
            break
        if cells is not None:
            near = cellsearch.near_weight(plane, cells, reach).persist()
            centers, _, left = cellsearch.greedy(near, ball, reach, p.k)
            near.unpersist()
            log.info("radius %g: %d centers leave %d in %.1fs", result.final_radius, len(centers), left,
                     time.time() - started)
            if left <= p.z:
                break
        result.final_radius *= 2
    stored.unpersist()
    result.centers = [(order, point[:dims]) for order, point in centers]
    result.uncovered_weight = left
    return result


def cover_coresets(points: DataFrame, runs: dict, dims: int, group_dims: dict | None = None) -> dict:
    """The same results as :func:`cover` for runs that are small enough to be covered in one task each."""
    found = smallcover.cover_runs(points, runs, group_dims or dict.fromkeys(runs, dims))
    return {g: CoverResult(r.start, r.radius, r.guesses, [(o, tuple(p)) for o, p in zip(r.orders, r.points)], r.left,
                           r.total) for g, r in found.items()}


def _sq_py(a, b) -> float:
    acc = 0.0
    for x, y in zip(a, b):
        if x is None or y is None:
            continue
        d = x - y
        acc = acc + d * d
    return acc


TILE_FACTOR = 6.0
PAIRS_PER_CHUNK = 4_000_000


def _tiles(base: DataFrame, groups, runs, radius, dims) -> DataFrame:
    """Locations keyed by square tiles, each tile with a halo of its neighbours' points.

    A tile holds its own locations (``home``) plus every location within the
    ball radius of the tile (on the first two coordinates), so the exact
    score of any home location can be computed from the tile alone.  Tiles
    are ``TILE_FACTOR`` ball radii wide, so the halo adds a bounded share of
    rows; tiles are hashed over a fixed number of partitions.
    """
    spark = base.sparkSession
    kd = grid.key_dims(dims)
    rows = []
    for g in groups:
        rb = (1 + 2 * runs[g].alpha) * radius[g]
        side = TILE_FACTOR * rb
        rows.append((g, side if side > 0 else 1.0, rb * (1 + REACH_MARGIN)))
    params = F.broadcast(spark.createDataFrame(
        rows, _grp_schema(base, [("tside", T.DoubleType()), ("halo", T.DoubleType())])))
    t = grid.with_cell(base.join(params, "grp"), F.col("tside"), kd, out=("tx", "ty"))
    offs = [(dx, dy) for dx in (-1, 0, 1) for dy in ((-1, 0, 1) if kd == 2 else (0,))]
    t = grid.expand(t, offs, keys=("tx", "ty"), out=("ux", "uy"))
    # Distance from the point to tile (ux, uy) on the key coordinates; 0 for its own tile.
    gap_x = F.greatest(F.col("ux") * F.col("tside") - F.col("c0"),
                       F.col("c0") - (F.col("ux") + 1) * F.col("tside"), F.lit(0.0))
    gap = gap_x * gap_x
    if kd == 2:
        c1 = F.coalesce(F.col("c1"), F.lit(0.0))
        gap_y = F.greatest(F.col("uy") * F.col("tside") - c1, c1 - (F.col("uy") + 1) * F.col("tside"), F.lit(0.0))
        gap = gap + gap_y * gap_y
    home = (F.col("ux") == F.col("tx")) & (F.col("uy") == F.col("ty"))
    t = t.filter(home | (gap <= F.col("halo") * F.col("halo"))).withColumn("home", home)
    cs = coord_names(dims)
    parts = max(8, 2 * spark.sparkContext.defaultParallelism)
    return t.select("grp", F.col("ux").alias("tx"), F.col("uy").alias("ty"), "home", "ord", *cs, "w", "s").repartition(
        parts, "grp", "tx", "ty")


def _tile_kernel(groups_info: dict, dims: int):
    """Per-partition scoring for one round: uncovered weight and top candidates of each run.

    A partition holds whole tiles.  Halo copies are dropped by location (``ord``)
    before targets are summed, so every target counts once, and every target
    within the ball of a home location is present.
    """
    import numpy as np
    import pandas as pd

    cs = coord_names(dims)

    def sq_many(pts, c, d):
        diff = pts[:, 0] - c[0]
        acc = diff * diff
        for i in range(1, d):
            diff = pts[:, i] - c[i]
            acc = acc + diff * diff
        return acc

    def ball_sums_local(cand, tp, tw, sq_limit, side, d):
        """Per candidate, the weight of targets within the radius: a grid join on 2-D cells.

        Targets are sorted by cell; each candidate meets only the targets of
        its 3x3 neighbouring cells, so the work follows the number of nearby
        pairs rather than candidates x targets.
        """
        out = np.zeros(len(cand), dtype=np.int64)
        if not len(cand) or not len(tp):
            return out
        kd = 2 if d >= 2 else 1

        def cells(pts):
            cx = np.floor(pts[:, 0] / side).astype(np.int64)
            cy = np.floor(pts[:, 1] / side).astype(np.int64) if kd == 2 else np.zeros(len(pts), dtype=np.int64)
            return cx, cy

        tx, ty = cells(tp)
        key = tx * (1 << 32) + ty
        order = np.argsort(key, kind="stable")
        skey, stp, stw = key[order], tp[order], tw[order]
        cx, cy = cells(cand)
        for dx in (-1, 0, 1):
            for dy in ((-1, 0, 1) if kd == 2 else (0,)):
                k = (cx + dx) * (1 << 32) + (cy + dy)
                lo = np.searchsorted(skey, k, side="left")
                hi = np.searchsorted(skey, k, side="right")
                n = hi - lo
                total = int(n.sum())
                if total == 0:
                    continue
                ends = np.cumsum(n)
                s0 = 0
                while s0 < len(cand):
                    # Bound the pairs expanded at once, whatever the cell populations.
                    base_n = ends[s0 - 1] if s0 else 0
                    e = int(np.searchsorted(ends, base_n + PAIRS_PER_CHUNK, side="right"))
                    e = max(e, s0 + 1)
                    nn = n[s0:e]
                    seg = (s0, e)
                    s0 = e
                    if not nn.sum():
                        continue
                    owner = np.repeat(np.arange(seg[0], seg[1]), nn)
                    starts = np.repeat(lo[seg[0]:seg[1]], nn)
                    offs = np.arange(len(owner)) - np.repeat(np.cumsum(nn) - nn, nn)
                    tj = starts + offs
                    diff = cand[owner, 0] - stp[tj, 0]
                    acc = diff * diff
                    for i in range(1, d):
                        diff = cand[owner, i] - stp[tj, i]
                        acc = acc + diff * diff
                    hit = acc <= sq_limit
                    out += np.bincount(owner[hit], weights=stw[tj[hit]], minlength=len(cand)).astype(np.int64)
        return out

    def near_any(pts, centers, d, limit):
        hit = np.zeros(len(pts), dtype=bool)
        for c in centers:
            hit |= sq_many(pts, c, d) <= limit
        return hit

    def run(batches):
        frames = [b for b in batches]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        results = []
        for g, part in pdf.groupby("grp", sort=False):
            info = groups_info[g]
            d = info["dims"]
            home = part[part["home"].to_numpy(dtype=bool)]
            hp = home[cs[:d]].to_numpy(dtype=np.float64)
            hw = home["w"].to_numpy()
            covered = near_any(hp, info["centers"], d, info["sc"])
            score = home["s"].to_numpy().astype(np.int64).copy()
            aff = np.nonzero(near_any(hp, info["centers"], d, info["reach2"]))[0]
            if len(aff):
                tg = part.drop_duplicates("ord")
                tp = tg[cs[:d]].to_numpy(dtype=np.float64)
                tw = tg["w"].to_numpy()
                keep = (tw > 0) & ~near_any(tp, info["centers"], d, info["sc"]) & near_any(
                    tp, info["centers"], d, info["reach_t2"])
                tp, tw = tp[keep], tw[keep]
                sums = ball_sums_local(hp[aff], tp, tw, info["sb"], info["side"], d)
                score[aff] = sums
            ords = home["ord"].to_numpy()
            hs = np.nonzero(score > 0)[0]
            order = hs[np.lexsort((ords[hs], -score[hs]))][: info["q"]]
            results.append(pd.DataFrame({"grp": [g], "rn": [0], "wz": [int(np.where(covered, 0, hw).sum())],
                                         "score": [-1], "ord": [-1], **{c: [np.nan] for c in cs}}))
            if len(order):
                results.append(pd.DataFrame({
                    "grp": g, "rn": np.arange(1, len(order) + 1), "wz": 0,
                    "score": score[order], "ord": ords[order],
                    **{c: home[c].to_numpy(dtype=np.float64)[order] for c in cs}}))
        if results:
            yield pd.concat(results, ignore_index=True)[["grp", "rn", "wz", "score", "ord", *cs]]
    return run


def _greedy_round_set(spark, loc, groups, runs, state, dims, m, padded, batch=True, group_dims=None):
    """Greedy picks at the current radius of each run in ``groups``.

    Returns (uncovered weight, centers, trace).  The ball weight of every
    location is computed once by a grid join; the locations are then laid out
    in tiles with halos (:func:`_tiles`) and checkpointed, so that each round is
    a single scan in which every tile scores its own candidates exactly: a
    candidate farther than (1+2 alpha) r + (3+4 alpha) r from every center
    keeps its ball weight, a nearer one is rescored against the uncovered
    points of its tile.  Each tile returns its uncovered weight and best
    candidates; the driver keeps only the centers.

    With ``batch`` one scan may yield several picks: after the best candidate
    is taken, the next one in the exact ranking is still the best if no
    accepted pick lies within (1+2 alpha) r + (3+4 alpha) r of it, because
    only candidates that close can lose score.
    """
    radius = {g: state[g].final_radius for g in groups}
    cs = coord_names(dims)
    sel = _state_frame(spark, loc, groups, {g: [] for g in groups}, runs, radius, dims)
    params = sel.select("grp", "radius", "sq_radius")
    mine = loc.join(F.broadcast(sel.select("grp")), "grp")
    base = ball_sums(mine.withColumn("cid", F.col("ord")), mine, params, dims, m=m, cid="cid",
                     padded=padded).drop("cid")
    t0 = time.time()
    tiles = _tiles(base, groups, runs, radius, dims).persist()
    tiles.count()
    log.info("ball weights and tiles %.2fs", time.time() - t0)
    out_schema = T.StructType([
        T.StructField("grp", loc.schema["grp"].dataType), T.StructField("rn", T.IntegerType()),
        T.StructField("wz", T.LongType()), T.StructField("score", T.LongType()), T.StructField("ord", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in cs]])
    centers = {g: [] for g in groups}
    trace: dict = {g: [] for g in groups}
    wz: dict = {}
    live = list(groups)
    while live:
        info = {}
        for g in live:
            p, rr = runs[g], radius[g]
            rb, rc = (1 + 2 * p.alpha) * rr, (3 + 4 * p.alpha) * rr
            reach = (rb + rc) * (1 + REACH_MARGIN)
            reach_t = (2 * rb + rc) * (1 + REACH_MARGIN)
            info[g] = {"centers": [c for _, c in centers[g]], "sc": rc * rc, "sb": rb * rb,
                       "side": grid.cell_side(rb),
                       "reach2": reach * reach, "reach_t2": reach_t * reach_t, "q": max(p.k - len(centers[g]), 1) if batch else 1,
                       "dims": (group_dims or {}).get(g, dims)}
        t0 = time.time()
        got_rows = tiles.filter(F.col("grp").isin(live)).mapInPandas(_tile_kernel(info, dims), out_schema).collect()
        log.info("round with %d centers: %.2fs", sum(len(centers[g]) for g in live), time.time() - t0)
        rows: dict = {}
        left_of: dict = {}
        for r in got_rows:
            if r["rn"] == 0:
                left_of[r["grp"]] = left_of.get(r["grp"], 0) + int(r["wz"])
            else:
                rows.setdefault(r["grp"], []).append(r)
        still = []
        for g in live:
            left = left_of.get(g, 0)
            cands = sorted(rows.get(g, []), key=lambda r: (-r["score"], r["ord"]))
            if trace[g]:
                trace[g][-1][2] = left
            if left == 0 or len(centers[g]) >= runs[g].k or not cands:
                wz[g] = left
                continue
            p, rr = runs[g], radius[g]
            reach = ((1 + 2 * p.alpha) * rr + (3 + 4 * p.alpha) * rr) * (1 + REACH_MARGIN)
            accepted = []
            for c in cands[: info[g]["q"]]:
                if len(centers[g]) >= p.k:
                    break
                pt = tuple(c[x] for x in cs)
                if any(_sq_py(pt, a) <= reach * reach for a in accepted):
                    break
                centers[g].append((int(c["ord"]), pt))
                trace[g].append([int(c["ord"]), int(c["score"]), None])
                accepted.append(pt)
            still.append(g)
        live = still
    tiles.unpersist()
    return wz, centers, trace


def greedy_at_radius(points: DataFrame, runs: dict, radius: float, dims: int, padded: bool = False) -> dict:
    """One greedy cover at a fixed radius for every run.

    Returns {grp: [(center_ord, score, uncovered_weight_after), ...]} in round order.
    """
    for p in runs.values():
        p.validate()
    spark = points.sparkSession
    loc = locations(points.filter(F.col("grp").isin(list(runs))), dims).persist()
    try:
        present = [r["grp"] for r in loc.select("grp").distinct().collect()]
        groups = [g for g in runs if g in present]
        state = {g: CoverResult(initial_radius=radius, final_radius=radius) for g in groups}
        _, _, trace = _greedy_round_set(spark, loc, groups, runs, state, dims, 1, padded, batch=False)
    finally:
        loc.unpersist()
    return {g: [tuple(t) for t in trace.get(g, [])] for g in runs}
