"""Row counts of stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corespan.session import read_table


def row_counts(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    """One row per table: ``table_name`` and the number of stored rows.

    Nothing is filtered or deduplicated; each count is a metadata-only scan.
    """
    parts = [
        read_table(spark, data_dir, name).select(F.lit(name.lower()).alias("table_name"), F.lit(1).alias("one"))
        .groupBy("table_name").agg(F.count("one").cast("long").alias("rows"))
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)
