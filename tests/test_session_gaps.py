"""The gap profile agrees with the sessions it describes."""

from tests.conftest import data_dir
from touchdown.plans import analytical_jobs, approach_jobs


def test_gap_profile_matches_sessions(spark):
    folder = data_dir("sf0.001")
    rows = [r for r in approach_jobs.session_gap_profile(spark, folder).collect() if r.airport == "LIS"]
    rows.sort(key=lambda r: r.gap_minutes)
    assert rows[-1].share == 1.0
    assert [r for r in rows if r.gap_minutes <= 60][-1].sessions == approach_jobs.track_sessions(spark, folder).count()


def test_weather_bands_count_every_approach(spark):
    folder = data_dir("sf0.001")
    bands = analytical_jobs.approach_weather_bands(spark, folder).collect()
    assert sum(r.approaches for r in bands) == approach_jobs.approaches(spark, folder).count()
