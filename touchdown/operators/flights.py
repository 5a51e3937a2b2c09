"""Whole tracks over the region: flights from airport to airport, and positions
on a common grid of minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.columns import strip_whitespace
from touchdown.functions.geodesy import real_position, with_geodesic_km
from touchdown.operators.tracks import airport_points, near_airports, sessionize
from touchdown.schemas import LANDING_RADIUS_KM
from touchdown.sources.store import materialize

TRACK = ["icao24", "callsign"]
#: Longest silence, in seconds, over which a position is interpolated.
SILENCE_SECONDS = 300


def tracked(states: DataFrame) -> DataFrame:
    """Records of a named track at a usable position, callsigns trimmed, NaN
    altitudes null."""
    named = F.col("icao24").isNotNull() & F.col("callsign").isNotNull()
    return states.where(named & real_position()).select(
        "icao24", strip_whitespace("callsign").alias("callsign"), "record_id", "snapshot_time", "latitude", "longitude",
        F.nanvl("baro_altitude", F.lit(None).cast("double")).alias("baro_altitude"), "on_ground",
    )


def flights(states: DataFrame, airports: DataFrame, airport_km: float = LANDING_RADIUS_KM) -> DataFrame:
    """One row per flight: a longest run of airborne records within a session,
    with the nearest airport within ``airport_km`` of the ground record just
    before it and of the one just after.

    Runs are first summed up per track and hour.  Only those short rows are put in
    order along the whole track, so one that reports all day is never in one task."""
    rows = sessionize(tracked(states).where("on_ground is not null"), TRACK, previous=("on_ground", "latitude", "longitude"))
    airborne, flying = ~F.col("on_ground"), F.coalesce(~F.col("previous_on_ground"), F.lit(False))
    # The record that ends a flight tells where it ended.
    rows = rows.where(airborne | flying).withColumns({
        "starts": (airborne & ~flying).cast("int"),
        "left_latitude": F.when(airborne & flying, F.col("previous_latitude")),
        "hour": F.floor(F.col("snapshot_time") / 3600),
    })
    rows = with_geodesic_km(rows, "km", "left_latitude", "previous_longitude", "latitude", "longitude")
    so_far = Window.partitionBy(*TRACK, "hour").orderBy("snapshot_time", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    place = lambda lat, lon: F.struct(F.col(lat).alias("latitude"), F.col(lon).alias("longitude"))
    pieces = rows.withColumn("run", F.sum("starts").over(so_far)).groupBy(*TRACK, "hour", "run").agg(
        F.max("starts").alias("starts"),
        F.min(F.when(airborne, F.struct("snapshot_time", "record_id"))).alias("first"),
        F.max(F.when(airborne, F.col("snapshot_time"))).alias("end_time"),
        F.count(F.when(airborne, 1)).alias("points"),
        # Exact decimals add up the same however rows are split over tasks.
        F.sum(F.col("km").cast("decimal(28,18)")).alias("km"),
        F.max(F.when(airborne, F.col("baro_altitude"))).alias("max_altitude"),
        F.max(F.when((F.col("starts") == 1) & F.col("previous_on_ground"), place("previous_latitude", "previous_longitude"))).alias("origin"),
        F.max(F.when(~airborne, place("latitude", "longitude"))).alias("destination"),
    )
    along = Window.partitionBy(*TRACK).orderBy("hour", "run")
    whole = materialize(
        pieces.withColumn("flight", F.sum("starts").over(along)).groupBy(*TRACK, "flight").agg(
            F.min("first").alias("first"), F.max("end_time").alias("end_time"), F.sum("points").alias("points"),
            F.coalesce(F.sum("km").cast("double"), F.lit(0.0)).alias("distance_km"),
            F.max("max_altitude").alias("max_altitude"), F.max("origin").alias("origin"), F.max("destination").alias("destination"),
        )
    )
    flight = [*TRACK, "flight"]
    ends = [whole.where(f"{end} is not null").select(*flight, F.lit(end).alias("end"), f"{end}.*") for end in ("origin", "destination")]
    near = near_airports(ends[0].unionAll(ends[1]), airport_points(airports), airport_km, distance="away")
    nearest = lambda end: F.min_by("airport", F.when(F.col("end") == end, F.struct("away", "airport"))).alias(end)
    named = near.groupBy(*flight).agg(nearest("origin"), nearest("destination"))
    return whole.drop("origin", "destination").join(named, flight, "left").select(
        F.col("first.record_id").alias("first_record_id"), *TRACK, F.col("first.snapshot_time").alias("start_time"),
        "end_time", "points", "distance_km", "max_altitude", "origin", "destination",
    )


def positions_by_minute(states: DataFrame, silence: int = SILENCE_SECONDS) -> DataFrame:
    """Each track at every whole minute at which it reported, or that lies between
    two reports at most ``silence`` seconds apart; those positions and altitudes lie
    on the straight line between the two.  Of reports at the same time, the first counts.

    Tracks are spread by hour.  The first reports of an hour also stand in the hour
    before, where the last report finds its successor, so one shuffle does."""
    time, hour = F.col("snapshot_time"), F.floor(F.col("snapshot_time") / 3600)
    part = [*TRACK, "hour"]
    hours = F.sequence(F.floor((time - silence) / 3600), hour)
    rows = tracked(states).withColumn("hour", F.explode(hours)).repartition(*part)
    values = F.struct("latitude", "longitude", "baro_altitude", "on_ground")
    reports = rows.groupBy(*part, "snapshot_time").agg(F.min_by(values, "record_id").alias("here"))
    following = F.lead(F.struct("snapshot_time", "here")).over(Window.partitionBy(*part).orderBy("snapshot_time"))
    reports = reports.withColumn("next", following).where(F.col("hour") == hour)

    until = F.when(F.col("next.snapshot_time") - time <= silence, F.col("next.snapshot_time") - 1).otherwise(time)
    start = F.ceil(time / 60) * 60
    minutes = reports.withColumn("minute", F.explode(F.when(start <= until, F.sequence(start, until, F.lit(60).cast("bigint")))))
    measured = F.col("minute") == time
    share = (F.col("minute") - time) / (F.col("next.snapshot_time") - time)

    def at(column: str) -> Column:
        here, there = F.col(f"here.{column}"), F.col(f"next.here.{column}")
        return F.when(measured, here).otherwise(here + (there - here) * share).alias(column)

    return minutes.select(*TRACK, "minute", at("latitude"), at("longitude"), at("baro_altitude"), F.col("here.on_ground").alias("on_ground"), measured.alias("measured"))
