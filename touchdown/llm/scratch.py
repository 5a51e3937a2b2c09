"""Intermediate tables of one job, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.sources.store import scratch_folder

#: Rows of one or two numbers each that every executor may be sent: some 32 MB.
SENT_ROWS = 1_000_000
#: Makes Spark delete the shuffle files of a query once it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sent_if_small(keys: DataFrame, rows: int) -> DataFrame:
    """``keys``, a table of one or two numbers per row, to be broadcast if its
    ``rows`` are few enough; otherwise both sides of its join are shuffled."""
    return F.broadcast(keys) if rows <= SENT_ROWS else keys


class Scratch:
    """Writes intermediate tables as Parquet beside the session's checkpoints.

    A written table cuts the lineage: after a lost executor, later steps
    restart from it, so what was shuffled to make it is deleted at once, not when
    the session happens to collect garbage.  ``drop`` removes a table once nothing reads it any more,
    so that a job holds only what it still needs.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_folder(spark, purpose)
        self._names: set[str] = set()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        if name in self._names:
            raise ValueError(f"{name} was written before")
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(f"{self.root}/{name}")
        finally:
            self.spark.conf.set(CLEANUP, before)
        self._names.add(name)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote itself."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            self._names.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def drop_others(self, *kept: str) -> None:
        """Delete all tables that this object wrote but those ``kept``."""
        self.drop(*(self._names - set(kept)))
