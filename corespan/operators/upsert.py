"""Keyed merge of delivered rows into a persistent parquet table.

The table keeps, per key, the row with the latest ordering value (for order
lines: the latest ``ingest_ts`` per ``line_id``).  Rows are spread over
``buckets`` hash buckets of the key.  A merge writes a fresh folder and then
records it for the buckets that it changes in a small commit table.  New keys
are added beside a bucket's earlier folders; a bucket in which rows are
replaced, or that has many folders, is written anew and leaves them behind.
Changes go straight from the comparison to their files, and what they touch is
noted on the way.  A merge that would change nothing writes no file, so
repeating a delivery is a no-op, and an interrupted merge leaves only an
unreferenced folder behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
DATA = "data"
COMMIT_SCHEMA = "version int, bucket int, folder string, added boolean"
# A bucket spread over this many folders is written into one again.
MOST_FOLDERS = 16


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, target: str) -> list:
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{target}/{COMMITS}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # nothing was merged yet
    return rows


def current_folders(spark: SparkSession, target: str) -> tuple[int, dict]:
    """(last version, {bucket: folders}) of the table's newest state."""
    latest: dict = {}
    version = 0
    for r in sorted(_commits(spark, target), key=lambda r: r["version"]):
        latest[r["bucket"]] = (latest.get(r["bucket"], []) if r["added"] else []) + [r["folder"]]
        version = max(version, r["version"])
    return version, latest


def read_table(spark: SparkSession, target: str, schema: T.StructType | str) -> DataFrame:
    """The table's current rows (empty with ``schema`` before the first merge)."""
    return _stored(spark, current_folders(spark, target)[1], schema)


def _stored(spark: SparkSession, folders: dict, schema: T.StructType | str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{folder}/bucket={b}" for b, own in sorted(folders.items()) for folder in own]
    return spark.read.schema(schema).parquet(*paths)


def _write(rows: DataFrame, folder: str) -> None:
    """Add ``rows`` to the buckets in ``folder``; without rows no file is written."""
    rows.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy(
        "bucket").parquet(folder)


def merge_latest(spark: SparkSession, target: str, batch: DataFrame, key: str, order: str,
                 buckets: int = 64) -> int:
    """Merge ``batch`` into the table at ``target``; return the number of rows inserted or replaced.

    A key not yet present is inserted; a present key is replaced when the
    incoming row's ``order`` is later, else kept.  Within the batch the row
    with the latest ``order`` per key wins.
    """
    cols = batch.columns
    version, folders = current_folders(spark, target)
    current = _stored(spark, folders, batch.schema)
    # Of the stored rows only the key and the order move.
    rows = batch.withColumn("_stored", F.lit(False)).unionByName(
        current.select(key, order, F.lit(True).alias("_stored")), allowMissingColumns=True)
    newest = F.max_by(F.struct(*cols), F.when(~F.col("_stored"), F.struct(order))).alias("_r")
    stored = F.max(F.when(F.col("_stored"), F.col(order))).alias("_order")
    merged = rows.groupBy(key).agg(newest, F.max("_stored").alias("_replaces"), stored).where(
        F.col("_r").isNotNull() & (~F.col("_replaces") | (F.col(f"_r.{order}") > F.col("_order"))))
    bucket = _bucket(key, buckets)
    changes = merged.select("_r.*", "_replaces").repartition(bucket).withColumn("bucket", bucket)
    found = Observation()
    folder = f"{target}/{DATA}/v{version + 1:08d}-{uuid.uuid4().hex[:8]}"
    _write(changes.observe(found, F.count("*").alias("rows"), F.collect_set("bucket").alias("touched"),
                           F.collect_set(F.when(F.col("_replaces"), F.col("bucket"))).alias("replaced")).drop("_replaces"), folder)
    touched, replaced = sorted(found.get["touched"]), set(found.get["replaced"])
    anew = {b: folders[b] for b in touched if b in replaced or len(folders.get(b, [])) >= MOST_FOLDERS}
    if anew:
        changed = _stored(spark, {b: [folder] for b in anew}, batch.schema).select(key)
        kept = _stored(spark, anew, batch.schema).join(changed, key, "left_anti")
        _write(kept.repartition(bucket).withColumn("bucket", bucket), folder)
    if touched:
        commit = spark.createDataFrame([(version + 1, b, folder, b not in anew) for b in touched], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{target}/{COMMITS}")
    return found.get["rows"]
