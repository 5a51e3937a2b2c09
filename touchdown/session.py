"""A Spark session configured the way the jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (runtime
# broadcast of small join sides, skew-join splitting, partition coalescing).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "touchdown", **conf: str) -> SparkSession:
    """Create or reuse a session with ``JOB_SETTINGS`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Set the session-level settings on an existing session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark
