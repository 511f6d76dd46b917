"""Splittable text input with exact per-file line numbers.

Spark reads large files in byte-range splits, and several splits can share a
task.  Lines are numbered in two steps: the position of a line inside its
split (from ``monotonically_increasing_id``, which is stable under retries
because it depends only on the partition and row position), plus the number of
lines in earlier splits of the same file (a small table with one row per split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, strip_cr: bool = True) -> DataFrame:
    """One row per line: ``file_path``, ``line_no`` (0-based), ``line`` and any partition columns.

    Only a newline ends a line.  With ``strip_cr`` one carriage return right
    before the newline is treated as part of the line ending and removed.
    Blank lines are rows.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    part_cols = [c for c in raw.columns if c != "value"]
    rows = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
        *part_cols,
    )
    splits = rows.groupBy("file_path", "block_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    by_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "block_start", "_first",
        F.coalesce(F.sum("_n").over(by_file), F.lit(0)).alias("_offset"))
    line = F.regexp_replace("line", r"\r\z", "") if strip_cr else F.col("line")
    return rows.join(F.broadcast(offsets), ["file_path", "block_start"]).select(
        "file_path",
        (F.col("_offset") + F.col("_row") - F.col("_first")).alias("line_no"),
        line.alias("line"),
        *part_cols,
    )
