"""Grid keys for exact distance joins.

Points are keyed by the cell of their first one or two coordinates.  Dropping
coordinates never increases a distance, so two points within radius R of each
other always fall in neighbouring cells of side >= R, in any dimension.  A join
on neighbouring cells followed by the exact distance test is therefore exact,
while comparing only pairs that can possibly match.

With ``m`` subdivisions the side is about R/m and the neighbourhood is split
into offsets that are

* *exterior*: every pair across them is farther than R (skipped),
* *interior*: every pair across them is within R (2-D only; summed per cell),
* *boundary*: anything else (tested pair by pair).

Cell sides carry a relative margin so that rounding in ``floor(x / side)``
cannot move a pair across a class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE_MARGIN = 1e-7


def cell_side(radius: float, m: int = 1) -> float:
    """Side of a grid cell for a search radius; radius 0 uses unit cells (exact matches only)."""
    if radius <= 0:
        return 1.0
    return radius * (1.0 + SIDE_MARGIN) / m


def key_dims(dims: int) -> int:
    return 1 if dims == 1 else 2


def offsets(m: int, kdims: int, exact_all_dims: bool) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(interior, boundary) cell offsets for ``m`` subdivisions.

    ``exact_all_dims`` says the key dimensions are all the dimensions, which is
    required for an interior class.
    """
    interior, boundary = [], []
    span = range(-m - 1, m + 2)
    dys = span if kdims == 2 else [0]
    for dx in span:
        for dy in dys:
            a, b = max(abs(dx) - 1, 0), max(abs(dy) - 1, 0)
            if a * a + b * b >= m * m:
                continue
            far = (abs(dx) + 1) ** 2 + ((abs(dy) + 1) ** 2 if kdims == 2 else 0)
            if exact_all_dims and m > 1 and far < m * m:
                interior.append((dx, dy))
            else:
                boundary.append((dx, dy))
    return interior, boundary


def offsets_column(offs: list[tuple[int, int]]) -> Column:
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offs])


def with_cell(df: DataFrame, side: Column, kdims: int, prefix: str = "c", out: tuple[str, str] = ("k0", "k1")) -> DataFrame:
    """Add integer cell keys of the first ``kdims`` coordinates for a (per-row) cell side."""
    k0 = F.floor(F.col(f"{prefix}0") / side).cast("long")
    k1 = (F.coalesce(F.floor(F.col(f"{prefix}1") / side).cast("long"), F.lit(0).cast("long"))
          if kdims == 2 else F.lit(0).cast("long"))
    return df.withColumn(out[0], k0).withColumn(out[1], k1)


def expand(df: DataFrame, offs: list[tuple[int, int]], keys: tuple[str, str] = ("k0", "k1"),
           out: tuple[str, str] = ("n0", "n1")) -> DataFrame:
    """One row per (row, offset) with the neighbour cell keys ``n0, n1``."""
    off = F.explode(offsets_column(offs)).alias("_off")
    return df.select("*", off).select(
        "*", (F.col(keys[0]) + F.col("_off.dx")).alias(out[0]),
        (F.col(keys[1]) + F.col("_off.dy")).alias(out[1])).drop("_off")
