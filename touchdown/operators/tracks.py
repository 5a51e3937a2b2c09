"""Tracks near airports: distance, sessions, landings and approach points.

Shape of the plan, and why:

* **Near an airport** is a theta join (distance <= radius).  States and
  airports meet through an equi-join on a coarse latitude/longitude grid
  cell; each airport is listed in every cell its radius can reach, so the
  join emits only plausible pairs and never a cross product.
* **Sessions** need the previous point of a track, a sequential scan.  One
  aircraft can hold a large share of all rows (a surface vehicle reports all
  day), so tracks are cut into time chunks: each chunk is windowed on its
  own, a per-chunk summary (first and last point, internal gaps) is carried
  across chunks by a small window, and joined back.  No task ever sees a
  whole track.
* **Per-session results** (landing, approach summary) are aggregates whose
  partial form is computed before the shuffle, so a hot session costs one
  partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.columns import strip_whitespace
from touchdown.functions.geodesy import QUARTER_KM, bbox_prefilter, valid_position, with_geodesic_km, within_km
from touchdown.sources.store import spread
from touchdown.schemas import (
    APPROACH_RADIUS_KM,
    LANDING_RADIUS_KM,
    SESSION_GAP_SECONDS,
    TRACK_CHUNK_SECONDS,
)

# A (track, chunk) with more rows than this is split into shorter chunks.
MAX_CHUNK_ROWS = 200_000

# Side of a grid cell, degrees, for the airport join.
GRID_DEGREES = 0.5

TRACK_KEYS = ["airport", "icao24", "callsign"]
SESSION_KEYS = TRACK_KEYS + ["session"]


def airport_points(airports: DataFrame, codes: Sequence[str] | None = None) -> DataFrame:
    """Airport code and reference point, optionally limited to some codes."""
    a = airports.select(
        "airport",
        F.col("latitude").alias("airport_latitude"),
        F.col("longitude").alias("airport_longitude"),
    )
    if codes is not None:
        a = a.where(F.col("airport").isin(list(codes)))
    return a


def airport_position(airports: DataFrame, code: str) -> tuple[float, float]:
    """Latitude and longitude of one airport."""
    rows = airports.where(F.col("airport") == code).select("latitude", "longitude").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"airport {code!r} not found or repeated")
    return rows[0].latitude, rows[0].longitude


def in_airport_boxes(rows: DataFrame, airports: DataFrame, codes: Sequence[str] | None, radius_km: float) -> DataFrame:
    """Rows in a box around one of the named airports that holds its whole
    radius.  The boxes are literals, so the Parquet scan skips the rest.  All
    rows when no airports are named."""
    if codes is None:
        return rows
    named = airports.where(F.col("airport").isin(list(codes)) & valid_position("latitude", "longitude"))
    boxes = [bbox_prefilter("latitude", "longitude", p.latitude, p.longitude, radius_km) for p in named.collect()]
    return rows.where(reduce(Column.__or__, boxes, F.lit(False)))


def _around(cell_x: Column) -> Column:
    """Grid columns meet again at the 180th meridian."""
    return F.pmod(cell_x, F.lit(int(360 / GRID_DEGREES)))


def airport_cells(airports: DataFrame, radius_km: float) -> DataFrame:
    """Every grid cell that a circle of ``radius_km`` around an airport touches."""
    lat, lon = F.col("airport_latitude"), F.col("airport_longitude")
    dlat = F.lit(radius_km / 110.0 + 0.01)
    top = F.abs(lat) + dlat
    # A circle that reaches a pole spans all longitudes.
    dlon = F.when(top >= 89.9, 180.0).otherwise(
        F.least(F.lit(radius_km / 110.0) / F.cos(F.radians(top)) + F.lit(0.01), F.lit(180.0))
    )
    g = F.lit(GRID_DEGREES)
    columns = F.sequence(F.floor((lon - dlon) / g), F.floor((lon + dlon) / g))
    return (
        airports.where(valid_position("airport_latitude", "airport_longitude"))
        .withColumn("airport_dlat", dlat)
        .withColumn("airport_dlon", dlon)
        .withColumn(
            "cell_y",
            F.explode(F.sequence(F.floor((lat - dlat) / g), F.floor((lat + dlat) / g))),
        )
        .withColumn(
            "cell_x",
            F.explode(F.array_distinct(F.transform(columns, _around))),
        )
    )


def near_airports(
    rows: DataFrame,
    airports: DataFrame,
    radius_km: float,
    lat: str = "latitude",
    lon: str = "longitude",
    distance: str = "distance_km",
) -> DataFrame:
    """Pair each row with every airport within ``radius_km`` (edge included),
    adding ``airport`` and the exact ellipsoidal ``distance``.

    ``airports`` holds airport, airport_latitude, airport_longitude (see
    ``airport_points``).  Rows without a valid position pair with nothing."""
    g = F.lit(GRID_DEGREES)
    cells = airport_cells(airports, radius_km)
    located = spread(rows.where(valid_position(lat, lon))).select(
        "*",
        F.floor(F.col(lat) / g).alias("cell_y"),
        _around(F.floor(F.col(lon) / g)).alias("cell_x"),
    )
    # A box around each airport (plain arithmetic) rules out most rows of a cell
    # before the trigonometric test.
    apart = F.abs(F.col(lon) - F.col("airport_longitude"))
    in_box = (F.abs(F.col(lat) - F.col("airport_latitude")) <= F.col("airport_dlat")) & (
        F.least(apart, 360 - apart) <= F.col("airport_dlon")
    )
    pairs = (
        located.join(cells, ["cell_y", "cell_x"])
        .where(in_box)
        .where(within_km(lat, lon, "airport_latitude", "airport_longitude", radius_km))
    )
    pairs = with_geodesic_km(pairs, distance, lat, lon, "airport_latitude", "airport_longitude", anywhere=radius_km > QUARTER_KM)
    return pairs.drop("cell_y", "cell_x", "airport_latitude", "airport_longitude", "airport_dlat", "airport_dlon")


def track_points(
    states: DataFrame,
    airports: DataFrame,
    radius_km: float = APPROACH_RADIUS_KM,
) -> DataFrame:
    """States usable for tracks near airports: icao24 and callsign present,
    callsign stripped of white space, within ``radius_km`` of an airport."""
    keyed = states.where(F.col("icao24").isNotNull() & F.col("callsign").isNotNull()).withColumn(
        "callsign", strip_whitespace("callsign")
    )
    return near_airports(keyed, airports, radius_km)


def sessionize(
    points: DataFrame,
    keys: Sequence[str] = TRACK_KEYS,
    order: Sequence[str] = ("snapshot_time", "record_id"),
    gap_seconds: int = SESSION_GAP_SECONDS,
    chunk_seconds: int = TRACK_CHUNK_SECONDS,
    max_chunk_rows: int = MAX_CHUNK_ROWS,
    previous: Sequence[str] = ("on_ground",),
) -> DataFrame:
    """Number sessions within each track.

    A track is the rows sharing ``keys``, ordered by ``order`` (time first).
    Adds ``time_gap`` (seconds since the previous point, null at the first,
    0 for ties), ``session`` (from 1; a gap over ``gap_seconds`` starts a new
    one, exactly the gap continues) and ``previous_on_ground`` (on_ground of
    the previous point of the same session, null at a session's start), or the
    like for each column of ``previous``."""
    keys, order = list(keys), list(order)
    t = F.col(order[0])
    gap = F.lit(gap_seconds)
    # A chunk is one period of ``chunk_seconds``; a (track, period) holding more
    # than ``max_chunk_rows`` rows is cut into equal sub-periods sized to its
    # count.  There are at most rows / max_chunk_rows such
    # pairs, and Spark picks the join after measuring them.  Chunk ids are the start second, so they
    # sort in time and equal times always share a chunk.
    period = F.floor(t / F.lit(chunk_seconds))
    hot = (
        points.groupBy(*keys, period.alias("__period"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > F.lit(max_chunk_rows))
        .select(
            *keys,
            "__period",
            F.greatest(
                F.lit(1).cast("bigint"),
                F.ceil(F.lit(chunk_seconds).cast("bigint") * F.lit(max_chunk_rows).cast("bigint") / F.col("__n")),
            ).alias("__width"),
        )
    )
    start = F.col("__period") * F.lit(chunk_seconds).cast("bigint")
    width = F.coalesce(F.col("__width"), F.lit(chunk_seconds).cast("bigint"))
    chunked = (
        points.withColumn("__period", period)
        .join(hot, [*keys, "__period"], "left")
        .withColumn("__chunk", start + F.floor((t - start) / width) * width)
        .drop("__period", "__width")
    )
    w_chunk = Window.partitionBy(*keys, "__chunk").orderBy(*order)
    local = (
        chunked.withColumn("__prev_t", F.lag(t).over(w_chunk))
        .withColumn("__prev_g", F.lag(F.struct(*previous)).over(w_chunk))
        .withColumn("__brk", F.when(t - F.col("__prev_t") > gap, 1).otherwise(0))
        .withColumn(
            "__run",
            F.sum("__brk").over(w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    )
    last = F.struct(*[F.col(c) for c in order])
    summary = local.groupBy(*keys, "__chunk").agg(
        F.min(t).alias("__first_t"),
        F.max(t).alias("__last_t"),
        F.max_by(F.struct(*previous), last).alias("__last_g"),
        F.sum("__brk").alias("__brks"),
    )
    w_track = Window.partitionBy(*keys).orderBy("__chunk")
    summary = (
        summary.withColumn("__pl_t", F.lag("__last_t").over(w_track))
        .withColumn("__pl_g", F.lag("__last_g").over(w_track))
        .withColumn(
            "__sbrk",
            F.when(
                F.col("__pl_t").isNull() | (F.col("__first_t") - F.col("__pl_t") > gap), 1
            ).otherwise(0),
        )
        .withColumn(
            "__before",
            F.coalesce(
                F.sum(F.col("__sbrk") + F.col("__brks")).over(
                    w_track.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*keys, "__chunk", "__pl_t", "__pl_g", "__sbrk", "__before")
    )
    first_in_chunk = F.col("__prev_t").isNull()
    joined = local.join(summary, [*keys, "__chunk"])
    new_session = F.when(first_in_chunk, F.col("__sbrk") == 1).otherwise(F.col("__brk") == 1)
    return (
        joined.withColumn("time_gap", t - F.coalesce(F.col("__prev_t"), F.col("__pl_t")))
        .withColumn(
            "session",
            (F.col("__before") + F.col("__sbrk") + F.col("__run")).cast("bigint"),
        )
        .withColumns(
            {
                f"previous_{c}": F.when(new_session, None).when(first_in_chunk, F.col(f"__pl_g.{c}")).otherwise(F.col(f"__prev_g.{c}"))
                for c in previous
            }
        )
        .drop("__chunk", "__prev_t", "__prev_g", "__brk", "__run", "__pl_t", "__pl_g", "__sbrk", "__before")
    )


def is_landing_candidate(landing_km: float = LANDING_RADIUS_KM) -> Column:
    """On the ground now, airborne at the previous point of the session (null
    does not count), and within ``landing_km`` of the airport."""
    return F.coalesce(
        F.col("on_ground")
        & ~F.col("previous_on_ground")
        & (F.col("distance_km") <= F.lit(landing_km)),
        F.lit(False),
    )


def landing_candidates(sessions: DataFrame, landing_km: float = LANDING_RADIUS_KM) -> DataFrame:
    return sessions.where(is_landing_candidate(landing_km))


def landing_events(
    candidates: DataFrame,
    order: Sequence[str] = ("snapshot_time", "record_id"),
    carry: Sequence[str] = ("snapshot_time", "distance_km", "baro_altitude", "velocity", "record_id"),
) -> DataFrame:
    """The first candidate of each session (by ``order``); later touchdowns in
    the session are ignored.  Keeps the session keys and the ``carry`` columns."""
    first = F.min_by(
        F.struct(*[F.col(c) for c in carry]), F.struct(*[F.col(c) for c in order])
    ).alias("__first")
    return candidates.groupBy(*SESSION_KEYS).agg(first).select(
        *SESSION_KEYS, *[F.col("__first." + c).alias(c) for c in carry]
    )


def approach_points(sessions: DataFrame, events: DataFrame, time_col: str = "snapshot_time") -> DataFrame:
    """Each landed session's points up to the time of its detected landing,
    ties with that time included.  Adds ``detected_landing_time``.

    Landings meet points by session and hour, so the points of a session that
    lasts for weeks are spread over many tasks."""
    hour = F.floor(F.col(time_col) / F.lit(3600)).alias("__hour")
    cut = events.select(*SESSION_KEYS, F.col(time_col).alias("detected_landing_time"))
    landed_hours = sessions.select(*SESSION_KEYS, hour).distinct().join(cut, SESSION_KEYS)
    return (
        sessions.select("*", hour)
        .join(landed_hours, [*SESSION_KEYS, "__hour"])
        .where(F.col(time_col) <= F.col("detected_landing_time"))
        .drop("__hour")
    )


def summarize_approaches(points: DataFrame, order: Sequence[str] = ("snapshot_time", "record_id")) -> DataFrame:
    """One summary row per approach (see the approaches table).  Every column
    is a partial aggregate, so a very long session costs one row per task
    before the shuffle."""
    order = list(order)
    t = F.col(order[0])
    pos = F.struct(*[F.col(c) for c in order])
    air = F.coalesce(~F.col("on_ground"), F.lit(False))
    air_pos = F.when(air, pos)
    return points.groupBy(*SESSION_KEYS).agg(
        F.min(t).alias("start_time"),
        F.min(F.when(F.col("on_ground"), t)).alias("landing_time"),
        F.max("detected_landing_time").alias("detected_landing_time"),
        F.count(F.lit(1)).alias("points"),
        F.count(F.when(air, F.lit(1))).alias("airborne_points"),
        F.min_by("distance_km", pos).alias("start_distance"),
        F.min("distance_km").alias("min_distance"),
        F.min_by("baro_altitude", air_pos).alias("start_altitude"),
        F.max_by("baro_altitude", air_pos).alias("last_airborne_altitude"),
        F.min_by("velocity", air_pos).alias("start_velocity"),
        F.max_by("velocity", air_pos).alias("last_airborne_velocity"),
        # Averaged as an exact decimal so the result does not depend on how rows
        # are split over tasks (a double sum depends on the order of addition).
        F.avg(
            F.when(air, F.nanvl(F.col("vertical_rate"), F.lit(None).cast("double"))).cast("decimal(30,12)")
        )
        .cast("double")
        .alias("mean_vertical_rate"),
    ).withColumn("duration_seconds", F.col("landing_time") - F.col("start_time"))
