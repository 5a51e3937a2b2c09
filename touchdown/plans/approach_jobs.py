"""Approach jobs: landings at airports and their summaries.

Every function takes the Spark session and the folder holding the input
tables, and returns a DataFrame.  Jobs that maintain a table write a new
version of it under the session's warehouse (see ``TableStore``) and return
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchdown.functions.columns import utc_day
from touchdown.functions.geodesy import with_geodesic_km
from touchdown.operators.approaches import (
    DETECTED,
    FIRST_GROUND,
    ApproachRules,
    approach_stages,
    approaches_table,
)
from touchdown.operators.tracks import SESSION_KEYS, airport_points, airport_position, in_airport_boxes, near_airports, sessionize, track_points
from touchdown.plans import inputs
from touchdown.schemas import APPROACH_COLUMNS, DEFAULT_AIRPORT
from touchdown.sources.snapshots import rejected_snapshot_files
from touchdown.sources.store import materialize, store_for


def lisbon_stages(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT, rules: ApproachRules = ApproachRules()):
    return approach_stages(
        inputs.aircraft_states(spark, folder), inputs.airports(spark, folder), [airport], inputs.RECORD_ORDER, rules
    )


def approaches(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT, landing_point: str = FIRST_GROUND) -> DataFrame:
    """The approaches of one airport, not written."""
    return approaches_table(lisbon_stages(spark, folder, airport).summaries, landing_point)


def build_approaches(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """Detect landings at the airport and write one summary row per approach
    (the approaches table); an empty result is a typed empty table."""
    dated = approaches_table(lisbon_stages(spark, folder, airport).summaries, extra=["detected_landing_time"])
    return store_for(spark, folder, "approaches").write_and_read(airport, dated).select(*APPROACH_COLUMNS)


def build_approaches_detected(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """The approaches table with landing_time taken from the detected landing."""
    df = approaches(spark, folder, airport, landing_point=DETECTED)
    return store_for(spark, folder, "build_approaches_detected").write_and_read("approaches_detected", df)


def approaches_all_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Approach detection for every airport of the airports table; ids run
    1..n within each airport."""
    stages = approach_stages(
        inputs.aircraft_states(spark, folder), inputs.airports(spark, folder), None, inputs.RECORD_ORDER
    )
    df = approaches_table(stages.summaries, FIRST_GROUND, per_airport=True)
    return store_for(spark, folder, "approaches_all_airports").write_and_read("approaches_all_airports", df)


def snapshots_to_approaches(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """From stored poll documents to approaches in one job: quarantine bad
    files, write the flattened states, then detect approaches over them with
    (file_name, position) as the source order."""
    store = store_for(spark, folder, "snapshots_to_approaches")
    parsed = inputs.parsed_snapshots(spark, folder)
    store.write("snapshot_quarantine", rejected_snapshot_files(parsed))
    from touchdown.sources.snapshots import flatten_states

    states = store.write_and_read("states", flatten_states(parsed))
    stages = approach_stages(states, inputs.airports(spark, folder), [airport], inputs.FILE_ORDER)
    return store.write_and_read("approaches_from_snapshots", approaches_table(stages.summaries))


def ground_start_approaches(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """Approaches whose landing_time (first ground point) is earlier than the
    session's detected landing, e.g. sessions that start on the ground."""
    stages = lisbon_stages(spark, folder, airport)
    table = approaches_table(stages.summaries)
    detected = stages.landings.select(*SESSION_KEYS, F.col("snapshot_time").alias("detected_landing_time"))
    return (
        table.join(detected, ["airport", "icao24", "callsign", "session"])
        .where(F.col("landing_time") < F.col("detected_landing_time"))
        .select("approach_id", "icao24", "callsign", "session", "landing_time", "detected_landing_time", "points")
    )


def session_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Time gaps within tracks near each airport, by whole minutes rounded up,
    with the share of gaps up to that length and the number of sessions if only
    longer gaps separated them.  The running totals pass through one window per
    airport, with one row per minute of gap length."""
    points = track_points(inputs.aircraft_states(spark, folder), airport_points(inputs.airports(spark, folder)))
    minutes = F.ceil(F.col("time_gap") / 60).cast("bigint")
    counts = sessionize(points).groupBy("airport", minutes.alias("gap_minutes")).agg(F.count(F.lit(1)).alias("gaps"))
    tracks = counts.where("gap_minutes is null").select("airport", F.col("gaps").alias("tracks"))
    upto = F.sum("gaps").over(Window.partitionBy("airport").orderBy("gap_minutes"))
    total = F.sum("gaps").over(Window.partitionBy("airport"))
    return (
        counts.where("gap_minutes is not null")
        .select("airport", "gap_minutes", "gaps", upto.alias("upto"), total.alias("total"))
        .join(tracks, "airport")
        .select(
            "airport", "gap_minutes", "gaps",
            (F.col("upto") / F.col("total")).alias("share"),
            (F.col("tracks") + F.col("total") - F.col("upto")).alias("sessions"),
        )
    )


def preview_approaches(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` approaches by id: a top-n report, so the limit is the feature."""
    return approaches(spark, folder).orderBy("approach_id").limit(n)


def daily_approach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approaches, distinct aircraft and mean duration per UTC day of landing."""
    return (
        approaches(spark, folder)
        .withColumn("day", utc_day("landing_time"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("approaches"),
            F.count_distinct("icao24").alias("aircraft"),
            F.avg("duration_seconds").alias("mean_duration_seconds"),
        )
    )


def approaches_for_period(
    spark: SparkSession, folder: str, from_day: str | None = None, to_day: str | None = None
) -> DataFrame:
    """Recompute the approaches whose detected landing falls on a UTC day from
    ``from_day`` to ``to_day`` (inclusive) and replace that period's rows in the
    stored approaches table.

    Session numbers count from each track's first point in all history, and a
    changed period shifts the ids of all later approaches.  So the job reads the
    whole history, keeps the period's landings, and gives the other stored rows
    their present ids.  With no days given the period is the whole table."""
    current = materialize(approaches_table(lisbon_stages(spark, folder).summaries, extra=["detected_landing_time"]))
    day = utc_day("detected_landing_time")
    in_period = F.lit(True)
    if from_day:
        in_period = in_period & (day >= F.lit(from_day).cast("date"))
    if to_day:
        in_period = in_period & (day <= F.lit(to_day).cast("date"))
    period = current.where(in_period)
    store = store_for(spark, folder, "approaches")
    stored = period
    previous = store.latest(DEFAULT_AIRPORT)
    if previous is not None:
        ids = current.select(*SESSION_KEYS, F.col("approach_id").alias("present_id"))
        others = spark.read.parquet(previous).where(~in_period).join(ids, SESSION_KEYS, "left")
        others = others.withColumn("approach_id", F.coalesce("present_id", "approach_id"))
        stored = others.select(*current.columns).unionByName(period)
    store.write(DEFAULT_AIRPORT, stored)
    return period.select(*APPROACH_COLUMNS)


def distance_to_airport(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """Every state with its ellipsoidal distance (km) to one airport; null for a
    missing or invalid position.  The airport's point becomes a pair of
    literals, so Catalyst folds the airport's side of the formula."""
    states = inputs.aircraft_states(spark, folder).select("record_id", "latitude", "longitude")
    latitude, longitude = airport_position(inputs.airports(spark, folder), airport)
    out = with_geodesic_km(states, "distance_km", "latitude", "longitude", latitude, longitude)
    return out.select("record_id", F.lit(airport).alias("airport"), "distance_km")


def within_radius(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT, radius_km: float = 40.0) -> DataFrame:
    """States within ``radius_km`` of an airport (edge included), null keys kept."""
    states = inputs.aircraft_states(spark, folder).select("record_id", "snapshot_time", "icao24", "on_ground", "latitude", "longitude")
    airports = inputs.airports(spark, folder)
    states = in_airport_boxes(states, airports, [airport], radius_km)
    near = near_airports(states, airport_points(airports, [airport]), radius_km)
    return near.select("record_id", "snapshot_time", "icao24", "on_ground", "distance_km")


def sessionize_tracks(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """Points near the airport split into sessions per (icao24, trimmed callsign)."""
    return lisbon_stages(spark, folder, airport).sessions.select(
        "record_id", "icao24", "callsign", "snapshot_time", "distance_km", "on_ground",
        "time_gap", "session", "previous_on_ground",
    )


def track_sessions(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """One row per session: time span, points by phase and whether it landed."""
    from touchdown.operators.tracks import is_landing_candidate

    sess = lisbon_stages(spark, folder, airport).sessions
    g = F.col("on_ground")
    return sess.groupBy("icao24", "callsign", "session").agg(
        F.min("snapshot_time").alias("start_time"),
        F.max("snapshot_time").alias("end_time"),
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(~g, 1)).alias("airborne_points"),
        F.count(F.when(g, 1)).alias("ground_points"),
        F.max(is_landing_candidate()).alias("landed"),
    )


def landing_candidates(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """Every airborne-to-ground transition within landing distance."""
    return lisbon_stages(spark, folder, airport).candidates.select(
        "record_id", "icao24", "callsign", "session", "snapshot_time", "distance_km"
    )


def landing_events(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """The detected landing of each session: its first candidate."""
    return lisbon_stages(spark, folder, airport).landings.select(
        "icao24", "callsign", "session", "snapshot_time", "distance_km", "baro_altitude", "velocity", "record_id"
    )


def repeat_landings(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """Sessions with two or more landing candidates (touch-and-go, false ground reports)."""
    return (
        lisbon_stages(spark, folder, airport)
        .candidates.groupBy("icao24", "callsign", "session")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.min("snapshot_time").alias("first_landing_time"),
            F.max("snapshot_time").alias("last_landing_time"),
        )
        .where(F.col("candidates") > 1)
    )


def approach_points(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """The points of each approach: the session up to its detected landing time."""
    return lisbon_stages(spark, folder, airport).approach_points.select(
        "record_id", "icao24", "callsign", "session", "snapshot_time", "distance_km", "on_ground"
    )


def geodesic_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every validly positioned state to every airport.  The
    airports, a reference table, become one array that each state row expands
    over; one distance chain then serves every pair."""
    from touchdown.functions.geodesy import valid_position

    states = inputs.aircraft_states(spark, folder).select("record_id", "latitude", "longitude")
    states = states.where(valid_position("latitude", "longitude"))
    point = F.struct("airport", F.col("latitude").alias("alat"), F.col("longitude").alias("alon"))
    points = inputs.airports(spark, folder).agg(F.collect_list(point)).scalar()
    paired = states.select("record_id", "latitude", "longitude", F.explode(points).alias("a")).select(
        "record_id", "latitude", "longitude", "a.airport", "a.alat", "a.alon"
    )
    out = with_geodesic_km(paired, "distance_km", "latitude", "longitude", "alat", "alon")
    return out.select("record_id", "airport", "distance_km")


def airport_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Each airborne state paired with every airport and radius it lies within."""
    from touchdown.operators.quality import proximity

    return proximity(inputs.aircraft_states(spark, folder), inputs.airports(spark, folder))
