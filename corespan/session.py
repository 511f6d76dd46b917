"""Session helpers: table access and job-private storage folders.

Intermediate tables that cut lineage, and tables a job is asked to write, live
under the folder named by ``spark.checkpoint.dir`` -- the shared location a
cluster provides.  When that setting is missing and Spark runs in local mode
(tests, laptops) a fresh private folder is created and registered instead.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("corespan")

_LOCAL_ROOTS: dict[int, str] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for this session's intermediate and output tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="corespan-")
        spark.sparkContext.setCheckpointDir(root)
        _LOCAL_ROOTS[key] = spark.sparkContext.getCheckpointDir() or root
    return _LOCAL_ROOTS[key].rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the storage root (not yet created)."""
    return f"{storage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back.

    Reading back gives a plan that starts at the stored files, so later stages
    neither recompute ``df`` nor carry its lineage.  An empty partitioned
    table has no file to tell its columns, so these are taken from ``df``.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read.schema(df.schema) if partition_by else df.sparkSession.read
    return reader.parquet(path)


def write_job_table(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder named after ``label`` and read it back.

    The folder is logged, so a table that a job keeps can be found again.
    """
    folder = new_folder(df.sparkSession, label)
    log.info("%s: %s", label, folder)
    return write_table(df, folder, partition_by)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and are returned unchanged;
    a small file with one row group would otherwise put all per-row work of
    the following stages into one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
