"""Distance expressions over coordinate columns.

Points carry their coordinates either as an ``array<double>`` column ``vec`` or,
inside the operators, as one double column per dimension (``c0``, ``c1``, ...).
Per-dimension columns keep distance arithmetic inside whole-stage code
generation; higher-order array functions fall outside it.

Squared distances are always accumulated in coordinate order, starting from the
first squared difference, in double precision.  That order is part of the
result: a single differing bit can change an arg-max.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coord_names(dims: int, prefix: str = "c") -> list[str]:
    return [f"{prefix}{i}" for i in range(dims)]


def with_coords(df: DataFrame, dims: int, vec_col: str = "vec", prefix: str = "c") -> DataFrame:
    """Add ``c0..c{dims-1}`` taken from the array column (null past its end)."""
    return df.select("*", *[F.get(F.col(vec_col), i).alias(n) for i, n in enumerate(coord_names(dims, prefix))])


def sq_dist_cols(left: list[Column], right: list[Column], padded: bool = False) -> Column:
    """Squared Euclidean distance between two coordinate lists, left to right.

    With ``padded`` a term whose coordinates are both missing adds nothing, so
    points of different dimension can share one set of columns as long as a
    pair always has equal dimension.
    """
    terms = []
    for a, b in zip(left, right):
        diff = a - b
        term = diff * diff
        terms.append(F.coalesce(term, F.lit(0.0)) if padded else term)
    return reduce(lambda s, t: s + t, terms)


def sq_dist_arrays(a: Column, b: Column) -> Column:
    """Squared Euclidean distance between two ``array<double>`` columns of any dimension."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x - y) * (x - y)),
        F.lit(0.0).cast("double"),
        lambda s, t: s + t,
    )


def sq_dist_to_point(cols: list[Column], point: list[float]) -> Column:
    """Squared distance from coordinate columns to a fixed point (literal)."""
    return sq_dist_cols(cols, [F.lit(float(v)) for v in point])


def cell_of(value: Column, side: float) -> Column:
    """Grid cell index of one coordinate for a cell side length."""
    return F.floor(value / F.lit(float(side))).cast("long")


def valid_vector(vec: Column, dims: int) -> Column:
    """True when ``vec`` is non-null with exactly ``dims`` finite, non-null elements."""
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vec.isNotNull() & (F.size(vec) == F.lit(dims)) & ~bad
