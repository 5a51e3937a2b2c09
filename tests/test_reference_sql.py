"""Spark jobs against the reference SQL run in DuckDB over the same tables."""

import datetime
import math

import duckdb
import pytest

from tests.conftest import data_dir
from touchdown.operators import weather as wx
from touchdown.plans import inputs, state_jobs, weather_jobs
from touchdown.plans.oracles import reference_sql

JOBS = {
    "states_in_bbox": state_jobs.states_in_bbox,
    "profile_states": state_jobs.profile_states,
    "daily_profile": state_jobs.daily_profile,
    "callsign_forms": state_jobs.callsign_forms,
    "duplicate_states": state_jobs.duplicate_states,
    "build_weather": inputs.weather,
    "weather_airports": weather_jobs.weather_airports,
    "weather_for_airport": weather_jobs.weather_for_airport,
    "build_weather_sentinel_null": lambda spark, folder: wx.clean_sentinels(inputs.weather(spark, folder)),
    "weather_sentinel_counts": weather_jobs.weather_sentinel_counts,
}


def _norm(v):
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # pandas turns nullable integer columns into floats; compare integral values as ints.
        return int(v) if v.is_integer() else round(v, 9)
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    con = duckdb.connect()
    for table in ("aircraft_states", "airports", "weather_captures"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want_df = con.execute(reference_sql()[name]).fetchdf()
    got_df = JOBS[name](spark, folder).toPandas()
    cols = list(got_df.columns)
    assert sorted(cols) == sorted(want_df.columns)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    want = sorted((tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) else x) for x in row)
                   for row in want_df[cols].astype(object).where(want_df[cols].notna(), None).itertuples(index=False)), key=key)
    got = sorted((tuple(_norm(x) for x in row)
                  for row in got_df[cols].astype(object).where(got_df[cols].notna(), None).itertuples(index=False)), key=key)
    assert len(got) == len(want)
    assert [tuple(str(x) for x in r) for r in got] == [tuple(str(x) for x in r) for r in want]
