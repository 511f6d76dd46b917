"""Typed point tables: validity filter and bucket assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corespan.functions.geometry import valid_vector


def valid_points(points: DataFrame, dims: int = 2, vec_col: str = "vec") -> DataFrame:
    """Rows whose vector is non-null with exactly ``dims`` finite, non-null elements."""
    return points.filter(valid_vector(F.col(vec_col), dims))


def bucketize(points: DataFrame, buckets: int, id_col: str = "point_id") -> DataFrame:
    """Add ``bucket = id mod buckets``.  The bucket is data; placement only affects speed."""
    if buckets < 1:
        raise ValueError("the number of buckets must be at least 1")
    return points.withColumn("bucket", F.pmod(F.col(id_col), F.lit(buckets)).cast("int"))


def bucket_counts(points: DataFrame, buckets: int, id_col: str = "point_id") -> DataFrame:
    """Rows per bucket ``0..buckets-1``, empty buckets included with 0."""
    spark = points.sparkSession
    counts = bucketize(points, buckets, id_col).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return all_buckets.join(F.broadcast(counts) if buckets <= 100_000 else counts, "bucket", "left").select(
        "bucket", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
