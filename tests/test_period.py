"""A backfill of some days gives exactly the full-history rows of those days."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from touchdown.functions.columns import utc_day
from touchdown.plans import approach_jobs
from touchdown.schemas import APPROACH_COLUMNS, DEFAULT_AIRPORT
from touchdown.sources.store import store_for


def test_period_rows_equal_full_history_rows(spark):
    folder = data_dir("sf0.01")
    got = approach_jobs.approaches_for_period(spark, folder, "2026-08-10", "2026-08-12")
    stages = approach_jobs.lisbon_stages(spark, folder)
    full = approach_jobs.approaches(spark, folder)
    days = stages.landings.select("icao24", "callsign", "session", utc_day("snapshot_time").alias("day"))
    want = full.join(days, ["icao24", "callsign", "session"]).where(
        F.col("day").between(F.lit("2026-08-10").cast("date"), F.lit("2026-08-12").cast("date"))
    ).select(*APPROACH_COLUMNS)
    assert got.count() == want.count() > 0
    assert got.select(*APPROACH_COLUMNS).exceptAll(want).count() == 0


def test_backfill_removes_stored_approaches_that_no_longer_exist(spark):
    folder = data_dir("sf0.001")
    full = approach_jobs.build_approaches(spark, folder)
    store = store_for(spark, folder, "approaches")
    stored = store.read(DEFAULT_AIRPORT)
    gone = stored.limit(1).withColumn("session", F.lit(999).cast("bigint"))
    store.write(DEFAULT_AIRPORT, stored.unionByName(gone))
    approach_jobs.approaches_for_period(spark, folder)
    after = store.read(DEFAULT_AIRPORT).select(*APPROACH_COLUMNS)
    assert after.count() == full.count() and after.exceptAll(full).isEmpty()
