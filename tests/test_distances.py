"""Radius searches over long distances, across the 180th meridian and for many airports."""

import uuid

import numpy as np
from pyspark.sql import functions as F

from touchdown.functions.geodesy import with_geodesic_km
from touchdown.operators.tracks import airport_points, in_airport_boxes, near_airports
from touchdown.plans import approach_jobs

AIRPORTS = "airport string, latitude double, longitude double"


def _grid(spark, lat, lon, step, n):
    """Positions on a square grid around a point, longitudes within -180..180."""
    side = spark.range(-n, n + 1)
    around = side.select((lat + F.col("id") * step).alias("latitude")).join(
        side.select(((lon + F.col("id") * step + 540) % 360 - 180).alias("longitude"))
    )
    return around.where("latitude between -90 and 90").withColumn("record_id", F.xxhash64("latitude", "longitude"))


def _check(spark, lat, lon, radius, step, n):
    rows = _grid(spark, lat, lon, step, n)
    airports = spark.createDataFrame([("AAA", lat, lon)], AIRPORTS)
    near = near_airports(in_airport_boxes(rows, airports, ["AAA"], radius), airport_points(airports), radius)
    want = with_geodesic_km(rows, "km", "latitude", "longitude", lat, lon).select("record_id", "km")
    got = {r.record_id for r in near.select("record_id").collect()}
    assert got == {r.record_id for r in want.collect() if r.km <= radius}
    assert 0 < len(got) < rows.count()


def test_radius_of_2000_km(spark):
    _check(spark, 38.77, -9.13, 2000.0, 0.5, 60)


def test_radius_across_the_180th_meridian(spark):
    _check(spark, -17.75, 179.95, 40.0, 0.02, 30)


def test_radius_over_a_pole(spark):
    _check(spark, 89.8, 10.0, 40.0, 0.5, 100)


def test_every_state_meets_every_one_of_300_airports(spark, tmp_path):
    folder = str(tmp_path / uuid.uuid4().hex)
    spark.range(300).select(
        F.format_string("A%03d", "id").alias("airport"), (F.col("id") / 10).alias("latitude"), F.lit(-9.0).alias("longitude")
    ).write.parquet(f"{folder}/airports.parquet")
    spark.createDataFrame([(1, 38.0, -9.0), (2, None, None)], "record_id bigint, latitude double, longitude double").write.parquet(
        f"{folder}/aircraft_states.parquet"
    )
    found = approach_jobs.geodesic_distances(spark, folder)
    assert found.count() == found.select("airport").distinct().count() == 300


def _along_a_course(lat, course, way):
    """Where a geodesic from (lat, 0) ends after an arc ``way`` on the auxiliary
    sphere, and its length in km: both by many small steps, apart from the code under test."""
    a, f = 6378.137, 1 / 298.257223563
    beta, alpha = np.arctan((1 - f) * np.tan(np.radians(lat))), np.radians(course)
    sin0 = np.sin(alpha) * np.cos(beta)
    second = (2 * f - f * f) / (1 - f) ** 2 * (1 - sin0**2)
    start = np.arctan2(np.sin(beta), np.cos(alpha) * np.cos(beta))
    steps = 20_000
    sigma = start + np.radians(way) * (np.arange(steps) + 0.5) / steps
    root = np.sqrt(1 + second * np.sin(sigma) ** 2)
    end = start + np.radians(way)
    turn = ((2 - f) / (1 + (1 - f) * root)).mean() * np.radians(way)
    omega = np.arctan2(sin0 * np.sin(end), np.cos(end)) - np.arctan2(sin0 * np.sin(start), np.cos(start))
    cos0 = np.sqrt(1 - sin0**2)
    reduced = np.arctan2(cos0 * np.sin(end), np.hypot(sin0, cos0 * np.cos(end)))
    lat2 = np.degrees(np.arctan(np.tan(reduced) / (1 - f)))
    lon2 = (np.degrees(omega - f * sin0 * turn) + 540) % 360 - 180
    return float(lat2), float(lon2), float(a * (1 - f) * root.mean() * np.radians(way))


def test_distances_over_the_whole_globe(spark):
    """Lengths of geodesics laid out from their start, up to where they stop being the shortest way."""
    rows = [(lat, *_along_a_course(lat, course, way)) for lat in (-80.0, -38.7, -1.0, 20.0, 65.0) for course in (3.0, 50.0, 88.0, 140.0, 177.0) for way in (1.0, 60.0, 120.0, 158.0, 165.0, 175.0, 178.5)]
    got = with_geodesic_km(spark.createDataFrame(rows, "lat double, lat2 double, lon2 double, want double"), "km", "lat2", "lon2", "lat", 0.0).collect()
    assert max(abs(r.km / r.want - 1) for r in got) < 1e-9


def test_distances_between_opposite_points(spark):
    half = 20003.931458625  # half a meridian, the longest way there is
    rows = [(0.0, 0.0, 180.0, half), (30.0, -30.0, 180.0, half), (-90.0, 90.0, 0.0, half), (0.0, 0.0, 179.0, 6378.137 * np.pi * 179 / 180), (38.7742, -38.7742, -180.0, half)]
    got = with_geodesic_km(spark.createDataFrame(rows, "lat double, lat2 double, lon2 double, want double"), "km", "lat2", "lon2", "lat", 0.0).collect()
    assert all(abs(r.km / r.want - 1) < 1e-9 for r in got)
