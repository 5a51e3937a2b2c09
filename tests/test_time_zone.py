"""Results do not depend on the session time zone."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from touchdown.plans import analytical_jobs, inputs, state_jobs


def _rows(df):
    # Compare instants as epoch seconds, which no zone setting changes.
    cols = [F.unix_seconds(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_weather_and_analytical_ignore_session_zone(spark):
    folder = data_dir("sf0.01")
    jobs = [
        lambda: inputs.weather(spark, folder),
        lambda: state_jobs.daily_profile(spark, folder),
        lambda: analytical_jobs.analytical(spark, folder),
    ]
    utc = [_rows(j()) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [_rows(j()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
