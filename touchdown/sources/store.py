"""Where jobs keep their tables, and how a table is replaced safely.

Every write goes to a fresh version folder under ``<root>/<table>/``; Spark
marks a finished write with ``_SUCCESS``.  Readers take the newest finished
version, so a failed run leaves the previous table readable, and a rerun on
unchanged input writes an identical new version.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.touchdown.warehouse"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder.  Only a local session without one gets a
    fresh private folder; a cluster must name a shared one."""
    found = checkpoint_dir(spark)
    if found:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(found)
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="touchdown-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def warehouse(spark: SparkSession) -> str:
    """Root folder of the tables the jobs write: ``spark.touchdown.warehouse``,
    else a folder beside the session's checkpoints."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    root = ensure_checkpoint_dir(spark).rstrip("/") + "/touchdown-warehouse"
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _fs(spark, path)
    return bool(fs.exists(found))


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, *, sort_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of table ``name`` and return its folder."""
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/{version}"
        if sort_by:
            df = df.orderBy(*sort_by)
        df.write.mode("errorifexists").parquet(target)
        return target

    def exists(self, name: str) -> bool:
        return folder_exists(self.spark, self.path(name))

    def latest(self, name: str) -> str | None:
        fs, base = _fs(self.spark, self.path(name))
        if not fs.exists(base):
            return None
        versions = sorted(
            (st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()),
            reverse=True,
        )
        for v in versions:
            if v.startswith("v") and fs.exists(
                self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                    f"{self.path(name)}/{v}/_SUCCESS"
                )
            ):
                return f"{self.path(name)}/{v}"
        return None

    def read(self, name: str) -> DataFrame:
        found = self.latest(name)
        if found is None:
            raise FileNotFoundError(f"table {name} has no finished version under {self.root}")
        return self.spark.read.parquet(found)

    def write_and_read(self, name: str, df: DataFrame, *, sort_by: list[str] | None = None) -> DataFrame:
        return self.spark.read.parquet(self.write(name, df, sort_by=sort_by))


def store_for(spark: SparkSession, folder: str, job: str) -> TableStore:
    """The tables that one job maintains for one input folder."""
    key = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{warehouse(spark)}/{job}/{key}")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder, unique to this call, beside the session's checkpoints."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/touchdown-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet into a new folder
    beside the session's checkpoints and reading it back.  Later stages
    restart from it after a lost executor, and their plans stay small instead
    of repeating every upstream step.  Unlike ``checkpoint()``, the rows are
    computed once and stored columnar and compressed.  The folders are scratch
    space: the job never deletes them, the cluster's retention does."""
    path = scratch_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a small table at least the session's default parallelism before
    CPU-heavy per-row work (such as parsing whole documents).  A large table
    already has one partition per file split and is left alone, so its rows
    are not shuffled."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
