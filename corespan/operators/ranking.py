"""Top-k with a total order, globally or per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corespan.session import write_job_table


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition; the full input is never sorted.
    """
    if k < 1:
        raise ValueError("k must be positive")
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, k: int, group: list[str], order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k within the group.

    A ``row_number() <= k`` filter is planned with a partial group limit before
    the shuffle, so a hot group sends at most k rows per input partition.
    """
    if k < 1:
        raise ValueError("k must be positive")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def with_position(df: DataFrame, order: list[Column], col: str = "position") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them to one partition.

    A range-partitioned sort gives each partition a contiguous slice.  The
    slices are stored with their partition number before anything is counted:
    sorting twice could draw other boundaries, and local numbers and offsets
    would no longer fit together.
    """
    slices = write_job_table(df.orderBy(*order).withColumn("_part", F.spark_partition_id()), "sorted-slices")
    counts = slices.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return slices.withColumn("_local", local).join(offsets, "_part").select(
        *[c for c in df.columns], (F.col("_offset") + F.col("_local")).cast("long").alias(col))
