"""The approach job against a brute-force version of its rules, on the whole
state table and on the copy with nulls and repeated keys."""

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.brute_force import approaches as brute_approaches
from tests.conftest import data_dir
from touchdown.plans import approach_jobs

INT_COLS = ["approach_id", "session", "start_time", "landing_time", "duration_seconds", "points", "airborne_points"]
FLOAT_COLS = ["start_distance", "min_distance", "start_altitude", "last_airborne_altitude",
              "start_velocity", "last_airborne_velocity", "mean_vertical_rate"]


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approaches_match_brute_force(spark, scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    states = pd.DataFrame(pq.read_table(f"{folder}/aircraft_states.parquet").to_pylist(), dtype=object)
    lis = [r for r in pq.read_table(f"{folder}/airports.parquet").to_pylist() if r["airport"] == "LIS"][0]
    want = brute_approaches(states, lis["latitude"], lis["longitude"])
    got = approach_jobs.approaches(spark, folder).toPandas()
    assert len(got) == len(want) > 0
    key = ["icao24", "callsign", "session"]
    want = want.sort_values(key).reset_index(drop=True)
    got = got.sort_values(key).reset_index(drop=True)
    for col in key + INT_COLS:
        assert [int(x) if col in INT_COLS else x for x in got[col]] == [int(x) if col in INT_COLS else x for x in want[col]], col
    for col in FLOAT_COLS:
        bad = [(i, a, b) for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())) if not _close(a, b)]
        assert not bad, (col, bad[:5])
    assert sorted(got["approach_id"]) == list(range(1, len(got) + 1))
