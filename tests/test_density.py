"""Traffic near airports on made-up positions, and how its scans and joins are planned."""

import re

from tests.conftest import data_dir
from touchdown.operators import quality
from touchdown.operators.tracks import approach_points, in_airport_boxes

# One hundredth of a degree of latitude is about 1.11 km here.
LIS = (38.7742, -9.1342)
STATES = [
    (1, 0.05, False), (2, 0.1, False), (3, 0.2, False), (4, 0.5, False),
    (5, 0.05, True), (6, 0.05, None), (7, None, False),
]


def _tables(spark):
    rows = [(i, None if d is None else LIS[0] + d, None if d is None else LIS[1], g) for i, d, g in STATES]
    states = spark.createDataFrame(rows, "record_id bigint, latitude double, longitude double, on_ground boolean")
    airports = spark.createDataFrame([("LIS", *LIS), ("FAO", 37.0144, -7.9659)], "airport string, latitude double, longitude double")
    return states, airports


def test_airborne_records_within_each_radius(spark):
    states, airports = _tables(spark)
    assert {r.record_id for r in quality.airborne_positioned(states).collect()} == {1, 2, 3, 4}
    near = quality.proximity(states, airports, (10, 20, 40)).collect()
    assert sorted((r.record_id, r.airport, r.radius_km, round(r.distance_km, 1)) for r in near) == [
        (1, "LIS", 10, 5.6), (1, "LIS", 20, 5.6), (1, "LIS", 40, 5.6), (2, "LIS", 20, 11.1), (2, "LIS", 40, 11.1), (3, "LIS", 40, 22.2),
    ]
    counts = {(r.airport, r.radius_km): r.records for r in quality.density(states, airports, (10, 20, 40)).collect()}
    assert counts == {("LIS", 10): 1, ("LIS", 20): 2, ("LIS", 40): 3, ("FAO", 10): 0, ("FAO", 20): 0, ("FAO", 40): 0}


def test_airport_box_reaches_the_scan(spark):
    _, airports = _tables(spark)
    states = spark.read.parquet(f"{data_dir('sf0.001')}/aircraft_states.parquet")
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        plan = in_airport_boxes(states, airports, ["LIS"], 40.0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", plan).group(1)
    assert "latitude,38." in pushed and "longitude,-9." in pushed


def test_points_of_one_session_are_spread_by_hour(spark):
    keys = "airport string, icao24 string, callsign string, session bigint, snapshot_time bigint"
    hours = spark.createDataFrame([("LIS", "a", "b", 1, 3600 * h) for h in range(5)], keys)
    landed = spark.createDataFrame([("LIS", "a", "b", 1, 3 * 3600)], keys)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        points = approach_points(hours, landed)
        plan = points._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.snapshot_time for r in points.collect()) == [0, 3600, 7200, 10800]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"SortMergeJoin \[[^\]]*__hour", plan)
