"""Validation and parsing of poll and weather documents.  Every body below is
made up for the test, including the deliberately broken ones."""

import datetime

from pyspark.sql import functions as F

from touchdown.operators.weather import earliest_observations
from touchdown.sources.snapshots import flatten_states, parse_snapshot_files
from touchdown.sources.weather_docs import parse_weather_documents, weather_entries

STATE = '{"icao24": "abc123", "callsign": "TST1    ", "latitude": 38, "longitude": -9.1, "on_ground": false, "extra": 1}'
SNAPSHOTS = [
    ("ok.json", f'  {{"timestamp": 100, "aircraft_count": 1, "states": [{STATE}]}}\n', None),
    ("empty.json", '{"timestamp": 101, "aircraft_count": 0, "states": []}', None),
    ("truncated.json", '{"timestamp": 102, "states": [{"icao24": "a"', "unparseable"),
    ("trailing.json", '{"timestamp": 103, "states": []} {"x": 1}', "unparseable"),
    ("closing.json", '{"timestamp": 104, "states": []}]}', "unparseable"),
    ("array.json", "[1, 2]", "unparseable"),
    ("ts_text.json", '{"timestamp": "105", "states": []}', "bad_timestamp"),
    ("ts_frac.json", '{"timestamp": 105.5, "states": []}', "bad_timestamp"),
    ("no_states.json", '{"timestamp": 106}', "bad_states"),
    ("bad_elem.json", '{"timestamp": 107, "states": [1]}', "bad_states"),
    ("null_elem.json", f'{{"timestamp": 108, "states": [{STATE}, null]}}', "bad_states"),
    ("mismatch.json", f'{{"timestamp": 109, "aircraft_count": 5, "states": [{STATE}]}}', "count_mismatch"),
]


def test_snapshot_reasons_and_flattening(spark):
    df = spark.createDataFrame([(n, datetime.datetime(2026, 8, 1), b) for n, b, _ in SNAPSHOTS],
                               "file_name string, received_at timestamp, body string")
    parsed = parse_snapshot_files(df)
    reasons = {r.file_name: r.reason for r in parsed.select("file_name", "reason").collect()}
    assert reasons == {n: r for n, _, r in SNAPSHOTS}
    states = flatten_states(parsed).collect()
    # ok.json and mismatch.json are accepted (a count mismatch is only reported).
    assert sorted(r.file_name for r in states) == ["mismatch.json", "ok.json"]
    ok = [r for r in states if r.file_name == "ok.json"][0]
    assert ok.position == 0 and ok.snapshot_time == 100 and ok.latitude == 38.0
    assert ok.callsign == "TST1    " and ok.on_ground is False and ok.category is None


# The two captures of the weather fixture, made up for the test.
CAPTURE_A = ('{"2026-08-18T11:00": {"LIS": {}}, "2026-08-18T10:00": {"LIS": {"temperatura": 25.0, '
             '"radiacao": -99.0}, "OPO": null}, "2026-08-18T12:00": {}}')
CAPTURE_B = '{"2026-08-18T10:00": {"LIS": {"temperatura": 26.0}, "OPO": {"temperatura": 21.0}}, "2026-08-18T20:00": {"FAO": {"temperatura": 23.0}}}'
BROKEN = [
    ("c.json", '{"2026-13-01T00:00": {}}', "bad_hour"),
    ("d.json", '{"2026-08-18T10:00": 5}', "bad_hour"),
    ("e.json", '{"2026-08-18T10:00": {"LIS": 3}}', "bad_observation"),
    ("f.json", '{"2026-08-18T10:00": {"LIS": {}}', "unparseable"),
]


def test_weather_fixture(spark):
    rows = [("a.json", CAPTURE_A), ("b.json", CAPTURE_B)] + [(n, b) for n, b, _ in BROKEN]
    df = spark.createDataFrame(rows, "file_name string, body string")
    parsed = parse_weather_documents(df)
    reasons = {r.file_name: r.reason for r in parsed.select("file_name", "reason").collect()}
    assert reasons == {"a.json": None, "b.json": None, **{n: r for n, _, r in BROKEN}}
    entries = weather_entries(parsed, keep=["file_name"])
    assert entries.where(F.col("observation_null")).count() == 1
    got = {
        (r.airport, r.weather_time.strftime("%H:%M") if r.weather_time else None): (r.temperatura, r.radiacao)
        for r in earliest_observations(entries, ["file_name"]).collect()
    }
    assert got == {
        ("FAO", "20:00"): (23.0, None),
        ("LIS", "10:00"): (25.0, -99.0),
        ("LIS", "11:00"): (None, None),
        ("OPO", "10:00"): (21.0, None),
    }
