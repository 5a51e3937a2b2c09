"""Jobs that relate aircraft to each other: encounters, traffic during an
approach, time on the ground, the usual approach and what departs from it, and whole
flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators import flights, traffic
from touchdown.operators.approaches import approaches_table
from touchdown.operators.quality import airborne_positioned
from touchdown.operators.tracks import SESSION_KEYS, airport_points, in_airport_boxes, near_airports, sessionize, track_points
from touchdown.plans import inputs
from touchdown.plans.approach_jobs import lisbon_stages
from touchdown.schemas import APPROACH_RADIUS_KM, DEFAULT_AIRPORT
from touchdown.sources.store import materialize, store_for


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft that came closer to each other than the usual radar separation."""
    return traffic.close_encounters(inputs.aircraft_states(spark, folder))


def approach_traffic(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """How busy the airport was during each approach: other aircraft in the air
    around it, and the time since the landing before."""
    states, airports = inputs.aircraft_states(spark, folder), inputs.airports(spark, folder)
    approaches = materialize(approaches_table(lisbon_stages(spark, folder, airport).summaries, extra=["detected_landing_time"]))
    boxed = in_airport_boxes(airborne_positioned(states), airports, [airport], APPROACH_RADIUS_KM)
    airborne = near_airports(boxed.select("icao24", "snapshot_time", "latitude", "longitude"), airport_points(airports, [airport]), APPROACH_RADIUS_KM)
    others = traffic.aircraft_during(approaches, airborne, ["approach_id"])
    before = approaches.select((F.col("approach_id") + 1).alias("approach_id"), F.col("detected_landing_time").alias("before"))
    return approaches.join(others, "approach_id").join(before, "approach_id", "left").select(
        "approach_id", "icao24", "callsign", "session", "start_time", "detected_landing_time", "other_aircraft",
        (F.col("detected_landing_time") - F.col("before")).alias("seconds_since_landing"),
    )


def aircraft_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing at every airport with the aircraft's next take-off there."""
    points = track_points(inputs.aircraft_states(spark, folder), airport_points(inputs.airports(spark, folder)))
    used = points.select("airport", "icao24", "callsign", "record_id", "snapshot_time", "on_ground", "distance_km")
    return traffic.turnarounds(sessionize(materialize(used), previous=("on_ground", "distance_km")))


def approach_profile(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """The usual altitude, speed and descent rate by distance from the airport."""
    return traffic.profile_by_distance(lisbon_stages(spark, folder, airport).approach_points)


def unusual_approaches(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """How far each approach strayed from the usual altitude and speed."""
    stages = lisbon_stages(spark, folder, airport)
    strayed = traffic.deviations(materialize(stages.approach_points), SESSION_KEYS)
    return approaches_table(stages.summaries).join(strayed, SESSION_KEYS, "left").select(
        "approach_id", "icao24", "callsign", "session", "altitude_deviation", "velocity_deviation", "most_above", "most_below"
    )


def arrival_forecast(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """Seconds until landing for every point of the last week's approaches, as
    predicted from the approaches before, beside the seconds it took."""
    points = materialize(lisbon_stages(spark, folder, airport).approach_points)
    return traffic.forecast_landings(points).select(
        "record_id", "icao24", "callsign", "session", "snapshot_time", "seconds_to_landing", "predicted_seconds"
    )


def airspace_load(spark: SparkSession, folder: str) -> DataFrame:
    """How busy each small cell of the region is, and when it was busiest."""
    return traffic.airspace_load(inputs.aircraft_states(spark, folder))


def build_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight over the region with the airports it left and reached,
    written as the flights table."""
    table = flights.flights(inputs.aircraft_states(spark, folder), inputs.airports(spark, folder))
    return store_for(spark, folder, "build_flights").write_and_read("flights", table)


def positions_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Where every track was at each whole minute."""
    return flights.positions_by_minute(inputs.aircraft_states(spark, folder))
