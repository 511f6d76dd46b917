"""The greedy cover of weighted k-center with outliers, searched through cells of a grid.

A cell's weight is an upper bound for what any ball can collect from it.  Sums
over whole cells therefore bound the score of every point of a cell from both
sides, and only points of cells that can hold the best center are looked at.

* A ball of the covering radius touches at most nine cells of that side.  If
  all but the heaviest ``9 k`` cells hold more weight than may stay uncovered,
  no k centers can do, and the radius is given up without a cover.
* Otherwise at most ``9 k + z`` cells hold weight.  Their subdivisions are as
  many as the parameters allow, not the data, and travel to the driver as one
  summary: uncovered weight, number of points, and the first point in order.
* A pick compares the bounds of all cells.  Where both bounds agree, the cell's
  score is known, and so it is where all cells in question hold one location
  each.  Cells that stay in doubt are divided further while they hold
  many points; their last points are scored exactly by a join with the cells
  that the edge of the ball crosses.
* After a pick only the cells on the edge of the covered area are summed again.

Points stay in Spark throughout.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corespan.operators import grid

# Cells to a ball's radius: as fine as fits in a summary of SUMMARY_CELLS, else the coarsest.
DIVISIONS = (64, 16)
SUMMARY_CELLS = 100_000
FINER = 4
FINEST = 512
POINTS_SCORED = 2_000
ROUNDING = 1e-9


def _sq_to(x, y, point) -> Column:
    dx, dy = x - F.lit(float(point[0])), y - F.lit(float(point[1]))
    return dx * dx + dy * dy


@dataclass
class Cells:
    """Cells in row order: uncovered weight, number of points, whether these may become centers, the first point."""

    side: float
    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray
    points: np.ndarray
    asked: np.ndarray
    first: np.ndarray
    first_x: np.ndarray
    first_y: np.ndarray

    @classmethod
    def read(cls, located: DataFrame, side: float, uncovered: Column, candidate: Column,
             most: int | None = None) -> Cells:
        """Sum up the cells of ``located``, or some of them if there are more than ``most``."""
        found = (located.groupBy(_cell("c0", side).alias("x"), _cell("c1", side).alias("y"))
                 .agg(F.sum(F.when(uncovered, F.col("w")).otherwise(0)).alias("weight"), F.count("*").alias("points"),
                      F.max(F.when(candidate, 1).otherwise(0)).alias("asked"), F.min(F.struct("ord", "c0", "c1")).alias("first"))
                 .select("x", "y", "weight", "points", "asked", "first.*"))
        found = (found.limit(most + 1) if most else found).toArrow()
        columns = [found[name].to_numpy() for name in found.column_names]
        order = np.lexsort((columns[0], columns[1]))
        return cls(side, *[c[order] for c in columns])

    def spans(self, divisions: int) -> tuple[np.ndarray, np.ndarray]:
        """For each cell with candidates, where the cells inside its balls and those touched begin and end here."""
        inside, edge = grid.offsets(divisions, 2, exact_all_dims=True)
        width = int(self.x.max() - self.x.min()) + 4 * divisions + 8
        key = (self.y - self.y.min()) * width + self.x - self.x.min()

        asked = key[self.asked > 0]

        def rows(offsets: list[tuple[int, int]]) -> np.ndarray:
            reach: dict[int, int] = {}
            for dx, dy in offsets:
                reach[dy] = max(reach.get(dy, 0), dx)
            return np.array([[np.searchsorted(key, asked + dy * width - dx),
                              np.searchsorted(key, asked + dy * width + dx, "right")]
                             for dy, dx in reach.items()], dtype=np.int32).reshape(-1, 2, len(asked))

        return rows(inside), rows(inside + edge)

    def bounds(self, spans: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The least and the most weight that a ball around any point of each cell collects."""
        sums = np.append(0, np.cumsum(self.weight))
        found = np.zeros((2, len(self.x)), np.int64)
        found[:, self.asked > 0] = [(sums[s[:, 1]] - sums[s[:, 0]]).sum(axis=0) for s in spans]
        return found


def _cell(name: str, side: float) -> Column:
    return F.floor(F.col(name) / F.lit(side)).cast("long")


def heaviest_cells(loc: DataFrame, reach: float, k: int, z: int) -> list[tuple[int, int, int]] | None:
    """All cells of side ``reach`` that hold weight, or None if no k balls of that radius leave ``z`` or less."""
    side = grid.cell_side(reach)
    rows = (loc.where("w > 0").groupBy(_cell("c0", side).alias("x"), _cell("c1", side).alias("y"))
            .agg(F.sum("w").alias("weight")).orderBy(F.desc("weight")).limit(9 * k + z + 1).collect())
    if len(rows) > 9 * k + z or sum(r.weight for r in rows[9 * k:]) > z:
        return None
    return [(r.x, r.y, r.weight) for r in rows]


class Search:
    """One cover at a fixed radius over ``loc``: rows of ``ord, c0, c1, w``, one per location.

    ``ball`` is the radius that scores a center, ``reach`` the one that it covers.
    """

    def __init__(self, loc: DataFrame, ball: float, reach: float):
        self.ball, self.reach = ball, reach
        self.loc = loc
        self.centers: list[tuple[int, tuple[float, float]]] = []
        for self.divisions in DIVISIONS:
            most = SUMMARY_CELLS if self.divisions > DIVISIONS[-1] else None
            self.cells = Cells.read(loc, grid.cell_side(ball, self.divisions), F.lit(True), F.lit(True), most)
            if most is None or len(self.cells.x) <= most:
                break
        self.spans = self.cells.spans(self.divisions)

    def uncovered(self) -> Column:
        """Whether a location is farther than ``reach`` from every center."""
        far = F.lit(True)
        for _, point in self.centers:
            far = far & (_sq_to(F.col("c0"), F.col("c1"), point) > F.lit(self.reach * self.reach))
        return far

    def left(self) -> int:
        return int(self.cells.weight.sum())

    def pick(self) -> tuple[int, int, tuple[float, float]]:
        """Score, order and place of the best next center; ties go to the first in order."""
        cells, spans, divisions = self.cells, self.spans, self.divisions
        known: list[tuple[int, int, tuple[float, float]]] = []
        least = 1
        while True:
            low, high = cells.bounds(spans)
            least = max(least, int(low.max()))
            settled = np.flatnonzero((low == high) & (low >= least))
            known += [(int(low[i]), int(cells.first[i]), (float(cells.first_x[i]), float(cells.first_y[i])))
                      for i in settled[np.argsort(cells.first[settled])[:1]]]
            doubtful = np.flatnonzero((low < high) & (high >= least))
            if len(doubtful):
                found, doubtful = self.settle(cells, doubtful, low[doubtful], divisions)
                known += found
                least = max([least, *[score for score, _, _ in found]])
                doubtful = doubtful[high[doubtful] >= least]
            if not len(doubtful):
                break
            if cells.points[doubtful].sum() <= POINTS_SCORED or divisions * FINER > FINEST:
                known += self.score(cells, doubtful, low[doubtful], divisions)
                break
            divisions *= FINER
            cells = self.divide(cells, doubtful, divisions)
            spans = cells.spans(divisions)
        return min(known, key=lambda found: (-found[0], found[1]))

    def _table(self, **columns: np.ndarray) -> DataFrame:
        return F.broadcast(self.loc.sparkSession.createDataFrame(pa.table(columns)))

    def divide(self, cells: Cells, doubtful: np.ndarray, divisions: int) -> Cells:
        """Finer cells for everything within a ball of the doubtful cells; only points in these stay candidates."""
        near = int(np.ceil(self.ball / cells.side)) + 1
        blocks = np.unique(np.stack([cells.x[doubtful] // near, cells.y[doubtful] // near]), axis=1)
        around = np.unique(np.concatenate([blocks + [[dx], [dy]] for dx in (-1, 0, 1) for dy in (-1, 0, 1)], axis=1), axis=1)
        located = self.loc.withColumn("x", _cell("c0", cells.side)).withColumn("y", _cell("c1", cells.side))
        region = self._table(bx=around[0], by=around[1])
        asked = self._table(x=cells.x[doubtful], y=cells.y[doubtful]).withColumn("asked", F.lit(True))
        located = (located.join(region, (F.floor(F.col("x") / near) == F.col("bx")) & (F.floor(F.col("y") / near) == F.col("by")))
                   .join(asked, ["x", "y"], "left"))
        return Cells.read(located, grid.cell_side(self.ball, divisions), self.uncovered(), F.col("asked"))

    @staticmethod
    def edges(cells: Cells, doubtful: np.ndarray, divisions: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a doubtful cell (its number among them) and a cell with weight that the edge of its balls crosses."""
        _, edge = grid.offsets(divisions, 2, exact_all_dims=True)
        ahead = np.array(edge)
        weighted = np.flatnonzero(cells.weight)
        width = int(cells.x.max() - cells.x.min()) + 4 * divisions + 8
        key = (cells.y[weighted] - cells.y.min()) * width + cells.x[weighted] - cells.x.min()
        wanted = ((cells.y[doubtful] - cells.y.min()) * width + cells.x[doubtful] - cells.x.min())[:, None] + (
            ahead[:, 1] * width + ahead[:, 0])
        at = np.searchsorted(key, wanted)
        owner, place = np.nonzero(np.append(key, -(1 << 62))[at] == wanted)
        return owner, weighted[at[owner, place]]

    def settle(self, cells: Cells, doubtful: np.ndarray, inside: np.ndarray, divisions: int):
        """The best doubtful cell whose score follows from single locations, and the cells that stay in doubt."""
        owner, other = self.edges(cells, doubtful, divisions)
        single = cells.points == 1
        open_ = ~single[doubtful]
        open_[owner[~single[other]]] = True
        dx = cells.first_x[doubtful[owner]] - cells.first_x[other]
        dy = cells.first_y[doubtful[owner]] - cells.first_y[other]
        met = np.where(dx * dx + dy * dy <= self.ball * self.ball, cells.weight[other], 0)
        scores = inside + np.bincount(owner, met, len(doubtful)).astype(np.int64)
        sure = np.flatnonzero(~open_)
        best = sure[np.lexsort((cells.first[doubtful[sure]], -scores[sure]))[:1]]
        return [(int(scores[i]), int(cells.first[doubtful[i]]),
                 (float(cells.first_x[doubtful[i]]), float(cells.first_y[doubtful[i]]))) for i in best], doubtful[open_]

    def score(self, cells: Cells, doubtful: np.ndarray, inside: np.ndarray, divisions: int):
        """The best point of the doubtful cells, by a join with the points on the edge of their balls."""
        located = self.loc.withColumn("x", _cell("c0", cells.side)).withColumn("y", _cell("c1", cells.side))
        asked = self._table(x=cells.x[doubtful], y=cells.y[doubtful], inside=inside)
        candidates = located.join(asked, ["x", "y"]).select(
            F.col("ord").alias("id"), F.col("c0").alias("a0"), F.col("c1").alias("a1"), "inside", "x", "y")
        # Points meet only along these pairs of a doubtful cell and a cell on its edge.
        owner, other = self.edges(cells, doubtful, divisions)
        links = self._table(px=cells.x[doubtful[owner]], py=cells.y[doubtful[owner]], x=cells.x[other], y=cells.y[other])
        targets = located.where((F.col("w") > 0) & self.uncovered()).join(links, ["x", "y"]).select(
            "c0", "c1", "w", "px", "py")
        dx, dy = F.col("a0") - F.col("c0"), F.col("a1") - F.col("c1")
        met = F.when(dx * dx + dy * dy <= F.lit(self.ball * self.ball), F.col("w")).otherwise(0)
        few = cells.points[doubtful].sum() <= POINTS_SCORED
        pairs = targets.join(F.broadcast(candidates) if few else candidates,
                             (F.col("x") == F.col("px")) & (F.col("y") == F.col("py")))
        scored = (pairs.select("id", "a0", "a1", "inside", met.alias("met"))
                  .union(candidates.select("id", "a0", "a1", "inside", F.lit(0)))
                  .groupBy("id", "a0", "a1", "inside").agg(F.sum("met").alias("met")))
        best = scored.select((F.col("inside") + F.col("met")).alias("score"), "id", "a0", "a1").orderBy(
            F.desc("score"), "id").limit(1).collect()
        return [(int(r.score), int(r.id), (r.a0, r.a1)) for r in best]

    def take(self, order: int, point: tuple[float, float]) -> None:
        """Make a point a center and update what its reach covers."""
        self.centers.append((order, point))
        cells, side = self.cells, self.cells.side
        low = np.stack([cells.x * side - point[0], cells.y * side - point[1]])
        high = low + side
        nearest = (np.maximum(np.maximum(low, -high), 0) ** 2).sum(axis=0)
        farthest = (np.maximum(abs(low), abs(high)) ** 2).sum(axis=0)
        limit = self.reach * self.reach
        weight = np.where(farthest < limit * (1 - ROUNDING), 0, cells.weight)
        edge = np.flatnonzero((weight > 0) & (nearest <= limit * (1 + ROUNDING)))
        if len(edge):
            asked = self._table(x=cells.x[edge], y=cells.y[edge], place=edge)
            located = self.loc.withColumn("x", _cell("c0", side)).withColumn("y", _cell("c1", side))
            sums = located.where(self.uncovered()).join(asked, ["x", "y"]).groupBy("place").agg(F.sum("w").alias("left"))
            weight[edge] = 0
            for r in sums.collect():
                weight[r.place] = r.left
        self.cells = replace(cells, weight=weight)


def greedy(loc: DataFrame, ball: float, reach: float, k: int) -> tuple[list, list[tuple[int, int, int]], int]:
    """Up to ``k`` centers, the (order, score, weight left after it) of each, and the weight left in the end."""
    search = Search(loc, ball, reach)
    trace = []
    while len(search.centers) < k and search.left() > 0:
        score, order, point = search.pick()
        search.take(order, point)
        trace.append((order, score, search.left()))
    return search.centers, trace, search.left()


def near_weight(loc: DataFrame, cells: list[tuple[int, int, int]], reach: float) -> DataFrame:
    """The locations that lie in or next to ``cells``: all others hold no weight and collect none."""
    side = grid.cell_side(reach)
    around = {(x + dx, y + dy) for x, y, _ in cells for dx in (-1, 0, 1) for dy in (-1, 0, 1)}
    near = loc.sparkSession.createDataFrame(sorted(around), "nx long, ny long")
    return loc.join(F.broadcast(near), (_cell("c0", side) == F.col("nx")) & (_cell("c1", side) == F.col("ny"))).select(
        loc.columns)
