"""Idempotent micro-batch output and reading the current state back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def batch_path(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(output, batch_id))


def earlier_batches(spark: SparkSession, output: str, schema: StructType, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote, with the batch column."""
    columns = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    return spark.read.schema(columns).parquet(output).where(F.col(BATCH_COLUMN) < batch_id)


def write_totals(counts: DataFrame, output: str, batch_id: int, concerned: Column | None = None) -> None:
    """Add ``counts``, a number in the last column, to the totals of earlier batches and write those that changed.

    Keys may repeat in ``counts``: their numbers are added up in the same shuffle.  ``concerned`` tells
    which earlier totals can change, so that the others are not read.  Only earlier batches are read,
    so a batch that runs again writes the same totals.
    """
    *keys, value = counts.columns
    rows = counts.withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
    if batch_id:
        before = earlier_batches(counts.sparkSession, output, counts.schema, batch_id)
        rows = rows.unionByName(before if concerned is None else before.where(concerned))
    added = F.sum(F.when(F.col(BATCH_COLUMN).isNull(), F.col(value))).alias("_added")
    before = F.coalesce(F.max_by(value, BATCH_COLUMN), F.lit(0)).alias("_before")
    totals = rows.groupBy(*keys).agg(added, before).where("_added is not null")
    write_batch(totals.select(*keys, (F.col("_added") + F.col("_before")).alias(value)), output, batch_id)


def read_appended(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All rows written so far by an append-style job (without the batch column)."""
    df = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(output)
    return df.drop(BATCH_COLUMN)


def read_latest(spark: SparkSession, output: str, schema: str, keys: list[str]) -> DataFrame:
    """The most recent row per key written by an update-mode aggregation."""
    df = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(output)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    return df.groupBy(*keys).agg(*[F.max_by(c, BATCH_COLUMN).alias(c) for c in values])
