"""Aircraft in relation to each other, to the runway and to the usual approach."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.geodesy import earth_centred_km, real_position, with_geodesic_km
from touchdown.operators.medians import exact_medians
from touchdown.operators.tracks import is_landing_candidate
from touchdown.schemas import LANDING_RADIUS_KM

#: Usual radar separation: 5 nautical miles apart, or 1000 feet above each other.
SEPARATION_KM, SEPARATION_METRES = 9.3, 300.0
#: Side of the cubes, in km, in which aircraft are looked up.
CUBE_KM = 50.0
#: Side of the cells, in degrees, of the traffic map.
LOAD_DEGREES = 0.125
#: Landings of this many last seconds are predicted from those before (a week).
HELD_OUT_SECONDS = 604800
#: Points needed at one distance and speed before their time to landing counts.
ENOUGH_POINTS = 20


def airborne_fixes(states: DataFrame) -> DataFrame:
    """Airborne records with a usable position."""
    return states.where(~F.col("on_ground") & real_position())


def close_encounters(states: DataFrame, km: float = SEPARATION_KM, metres: float = SEPARATION_METRES) -> DataFrame:
    """Pairs of aircraft less than ``km`` and ``metres`` of height apart, one row
    per pair and poll time, with their closest reports.

    Aircraft meet by poll time and cube of space: one side stands in its own cube,
    the other in each that its surroundings reach.  Cubes around the centre of the
    Earth have no seams at the poles or the 180th meridian."""
    fixes = airborne_fixes(states).where(F.col("baro_altitude").isNotNull() & F.col("icao24").isNotNull())
    fixes = fixes.select("icao24", "snapshot_time", "baro_altitude", "latitude", "longitude").distinct()
    fixes = fixes.select("*", *(c.alias(n) for c, n in zip(earth_centred_km("latitude", "longitude"), "xyz")))
    sides = {}
    for side in "ab":
        cubes = fixes
        for axis in "xyz":
            near = F.sequence(F.floor((F.col(axis) - km) / CUBE_KM), F.floor((F.col(axis) + km) / CUBE_KM))
            cubes = cubes.withColumn(f"cube_{axis}", F.explode(near) if side == "b" else F.floor(F.col(axis) / CUBE_KM))
        sides[side] = cubes.select("snapshot_time", "cube_x", "cube_y", "cube_z", *(F.col(c).alias(f"{c}_{side}") for c in fixes.columns if c != "snapshot_time"))
    height = F.abs(F.col("baro_altitude_a") - F.col("baro_altitude_b"))
    # A straight line is never longer than the way along the surface.
    straight = sum((F.pow(F.col(f"{axis}_a") - F.col(f"{axis}_b"), 2) for axis in "xyz"), F.lit(0.0))
    pairs = (
        sides["a"].join(sides["b"], ["snapshot_time", "cube_x", "cube_y", "cube_z"])
        .where((F.col("icao24_a") < F.col("icao24_b")) & (height < metres) & (straight < km * km))
        .withColumn("altitude_difference", height)
    )
    pairs = with_geodesic_km(pairs, "distance_km", "latitude_a", "longitude_a", "latitude_b", "longitude_b", anywhere=False)
    closest = pairs.groupBy("icao24_a", "icao24_b", "snapshot_time").agg(F.min(F.struct("distance_km", "altitude_difference")).alias("closest"))
    return closest.where(F.col("closest.distance_km") < km).select("icao24_a", "icao24_b", "snapshot_time", "closest.*")


def aircraft_during(approaches: DataFrame, airborne: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and other_aircraft: how many aircraft but its own were ``airborne``
    near the airport between an approach's start_time and detected_landing_time.

    Within the first and last hour single reports count; the hours between are
    looked up by the aircraft seen in them, however long the approach took."""
    hour = lambda time: F.floor(F.col(time) / 3600)
    first, last = hour("start_time"), hour("detected_landing_time")
    spans = approaches.select(*keys, F.col("icao24").alias("own"), "start_time", "detected_landing_time")
    reports = airborne.select("icao24", "snapshot_time", hour("snapshot_time").alias("hour")).distinct()
    between = F.when(last - first > 1, F.sequence(first + 1, last - 1))
    edges = spans.withColumn("hour", F.explode(F.array_distinct(F.array(first, last)))).join(reports.withColumnRenamed("icao24", "other"), "hour")
    edges = edges.where(F.col("snapshot_time").between(F.col("start_time"), F.col("detected_landing_time")))
    seen = reports.select("hour", F.col("icao24").alias("other")).distinct()
    inner = spans.withColumn("hour", F.explode(between)).join(seen, "hour")
    met = edges.select(*keys, "own", "other").unionAll(inner.select(*keys, "own", "other")).where(F.col("own") != F.col("other"))
    counts = met.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("other_aircraft"))
    return approaches.select(*keys).join(counts, keys, "left").fillna(0, ["other_aircraft"])


def is_takeoff(km: float = LANDING_RADIUS_KM) -> Column:
    """Airborne now, and at the previous point of the session on the ground
    within ``km`` of the airport."""
    return F.coalesce(~F.col("on_ground") & F.col("previous_on_ground") & (F.col("previous_distance_km") <= km), F.lit(False))


def turnarounds(sessions: DataFrame, landing_km: float = LANDING_RADIUS_KM) -> DataFrame:
    """Every landing with the take-off that follows it, if that is the aircraft's
    next event at the airport, under whatever callsign.

    ``sessions`` also holds previous_distance_km."""
    event = F.when(is_landing_candidate(landing_km), "landing").when(is_takeoff(landing_km), "takeoff")
    events = sessions.select("airport", "icao24", "record_id", "callsign", "snapshot_time", event.alias("event")).where("event is not null")
    by_time = Window.partitionBy("airport", "icao24").orderBy("snapshot_time", "record_id")
    following = F.lead(F.struct("event", "record_id", "callsign", "snapshot_time")).over(by_time)
    takeoff = F.when(F.col("following.event") == "takeoff", F.col("following"))
    landings = events.withColumn("following", following).where(F.col("event") == "landing").withColumn("takeoff", takeoff)
    return landings.select(
        "airport", "icao24",
        F.col("record_id").alias("landing_record_id"), F.col("callsign").alias("landing_callsign"), F.col("snapshot_time").alias("landing_time"),
        F.col("takeoff.record_id").alias("takeoff_record_id"), F.col("takeoff.callsign").alias("takeoff_callsign"),
        F.col("takeoff.snapshot_time").alias("takeoff_time"),
        (F.col("takeoff.snapshot_time") - F.col("snapshot_time")).alias("ground_seconds"),
    )


def profile_by_distance(points: DataFrame, accuracy: int = 1000) -> DataFrame:
    """The usual altitude, speed and vertical rate at each whole kilometre from
    the airport, from sketches whose ranks err by at most 1 / ``accuracy``."""
    usual = lambda column, share: F.percentile_approx(F.nanvl(column, F.lit(None).cast("double")), share, accuracy)
    altitude = usual("baro_altitude", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    rows = points.where(~F.col("on_ground")).groupBy(F.floor("distance_km").alias("distance_km")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_distinct(F.struct("icao24", "callsign", "session")).alias("approaches"),
        altitude.alias("altitude"),
        usual("velocity", F.lit(0.5)).alias("velocity_p50"),
        usual("vertical_rate", F.lit(0.5)).alias("vertical_rate_p50"),
    )
    heights = [F.get("altitude", F.lit(i)).alias(f"altitude_p{p}") for i, p in enumerate((10, 50, 90))]
    return rows.select("distance_km", "points", "approaches", *heights, "velocity_p50", "vertical_rate_p50")


def airspace_load(states: DataFrame, degrees: float = LOAD_DEGREES) -> DataFrame:
    """Airborne records and aircraft in each cell of the map, with the most
    aircraft there within one minute and the first minute that had so many.

    Everything rests on one count per cell, minute and aircraft, so a busy cell
    costs no task more than its share."""
    corner = lambda column: (F.floor(F.col(column) / degrees) * degrees).cast("double")
    cell = ["cell_south", "cell_west"]
    minute = F.col("snapshot_time") - F.pmod("snapshot_time", F.lit(60))
    seen = (
        airborne_fixes(states).groupBy(corner("latitude").alias("cell_south"), corner("longitude").alias("cell_west"), minute.alias("minute"), "icao24")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    aircraft = seen.groupBy(*cell, "icao24").agg(F.sum("records").alias("records"))
    totals = aircraft.groupBy(*cell).agg(F.sum("records").alias("records"), F.count("icao24").alias("aircraft"))
    minutes = seen.groupBy(*cell, "minute").agg(F.count("icao24").alias("at_once"))
    peaks = minutes.groupBy(*cell).agg(F.max(F.struct("at_once", (-F.col("minute")).alias("before"))).alias("peak"))
    return totals.join(peaks, cell).select(
        *cell, "records", "aircraft", F.col("peak.at_once").alias("peak_aircraft"), (-F.col("peak.before")).alias("peak_minute")
    )


def deviations(points: DataFrame, keys: list[str]) -> DataFrame:
    """How far the airborne points of each approach lie from the usual altitude
    and speed, the medians over all approaches at that whole kilometre."""
    points = points.where(~F.col("on_ground")).withColumn("km", F.floor("distance_km"))
    for measure in ("baro_altitude", "velocity"):
        usual = exact_medians(points, ["km"], measure).select("km", F.col("median").alias(f"usual_{measure}"))
        points = points.join(usual, "km", "left")
    off = lambda measure: F.nanvl(F.col(measure) - F.col(f"usual_{measure}"), F.lit(None).cast("double"))
    altitude = off("baro_altitude")
    most = lambda amount: F.when(F.max(amount).isNotNull(), F.greatest(F.max(amount), F.lit(0.0)))
    return points.groupBy(*keys).agg(
        F.avg(F.abs(altitude)).alias("altitude_deviation"),
        F.avg(F.abs(off("velocity"))).alias("velocity_deviation"),
        most(altitude).alias("most_above"),
        most(-altitude).alias("most_below"),
    )


def forecast_landings(points: DataFrame, held_out: int = HELD_OUT_SECONDS, enough: int = ENOUGH_POINTS) -> DataFrame:
    """The airborne points of the latest approaches with the seconds each still
    needed to land, and the seconds predicted from the approaches that landed
    more than ``held_out`` seconds before the last one.

    A prediction is the median time to landing of earlier points at the same whole
    kilometre and about the same speed (steps of 10 m/s); with fewer than ``enough``
    of them or no speed, of those at the same kilometre; failing that, of all.
    It uses nothing but the point itself and the earlier approaches."""
    points = points.where(~F.col("on_ground")).select(
        "*",
        (F.col("detected_landing_time") - F.col("snapshot_time")).alias("seconds_to_landing"),
        F.floor("distance_km").alias("km"),
        F.floor(F.nanvl("velocity", F.lit(None).cast("double")) / 10).alias("pace"),
    )
    split = points.agg(F.max("detected_landing_time") - held_out).first()[0]
    landed = F.col("detected_landing_time") <= F.lit(split).cast("bigint")
    learned = points.where(landed)
    typical = lambda *keys: exact_medians(learned, keys, "seconds_to_landing", step=1.0)
    by_pace = typical("km", "pace").where(F.col("values") >= enough).select("km", "pace", F.col("median").alias("at_pace"))
    by_km = typical("km").select("km", F.col("median").alias("at_km"))
    overall = typical().agg(F.max("median")).first()[0]
    return (
        points.where(~landed).join(by_pace, ["km", "pace"], "left").join(by_km, "km", "left")
        .withColumn("predicted_seconds", F.coalesce("at_pace", "at_km", F.lit(overall).cast("double")))
    )
