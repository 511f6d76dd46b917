"""Consistency checks between two computations of the same table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("corespan")


def assert_same_table(a: DataFrame, b: DataFrame, keys: list[str], value: str, what: str) -> None:
    """Fail unless ``a`` and ``b`` hold the same ``value`` for the same ``keys``."""
    joined = a.select(*keys, F.col(value).alias("_a")).join(
        b.select(*keys, F.col(value).alias("_b")), keys, "full_outer")
    bad = joined.filter(~F.col("_a").eqNullSafe(F.col("_b"))).limit(1).count()
    if bad:
        raise AssertionError(f"{what}: the two computations disagree")
    log.info("%s: both computations agree", what)


def report(name: str, value) -> None:
    log.info("%s = %s", name, value)
