"""Column lists, types and default parameters shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one state vector as the position feed reports it, in the feed's order.
STATE_FIELDS: list[tuple[str, str]] = [
    ("icao24", "string"),
    ("callsign", "string"),
    ("origin_country", "string"),
    ("time_position", "bigint"),
    ("last_contact", "bigint"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("baro_altitude", "double"),
    ("on_ground", "boolean"),
    ("velocity", "double"),
    ("true_track", "double"),
    ("vertical_rate", "double"),
    ("sensors", "array<bigint>"),
    ("geo_altitude", "double"),
    ("squawk", "string"),
    ("spi", "boolean"),
    ("position_source", "bigint"),
    ("category", "bigint"),
]
STATE_NAMES = [n for n, _ in STATE_FIELDS]
STATE_STRUCT_DDL = "struct<" + ", ".join(f"{n}: {t}" for n, t in STATE_FIELDS) + ">"

# The eight measures of a weather observation, named as the weather feed names them:
# wind (km/h), temperature (C), radiation (kJ/m2), wind-direction class,
# accumulated precipitation (mm), wind (m/s), humidity (%), pressure (hPa).
MEASURE_FIELDS: list[tuple[str, str]] = [
    ("intensidadeVentoKM", "double"),
    ("temperatura", "double"),
    ("radiacao", "double"),
    ("idDireccVento", "bigint"),
    ("precAcumulada", "double"),
    ("intensidadeVento", "double"),
    ("humidade", "double"),
    ("pressao", "double"),
]
MEASURES = [n for n, _ in MEASURE_FIELDS]
MEASURE_STRUCT_DDL = "struct<" + ", ".join(f"{n}: {t}" for n, t in MEASURE_FIELDS) + ">"

# The feed writes -99.0 where a station has no value.
SENTINEL = -99.0

WEATHER_FIELDS = [("weather_time", "timestamp"), ("airport", "string"), *MEASURE_FIELDS]
WEATHER_COLUMNS = [n for n, _ in WEATHER_FIELDS]

APPROACH_FIELDS: list[tuple[str, str]] = [
    ("approach_id", "bigint"),
    ("airport", "string"),
    ("icao24", "string"),
    ("callsign", "string"),
    ("session", "bigint"),
    ("start_time", "bigint"),
    ("landing_time", "bigint"),
    ("duration_seconds", "bigint"),
    ("points", "bigint"),
    ("airborne_points", "bigint"),
    ("start_distance", "double"),
    ("min_distance", "double"),
    ("start_altitude", "double"),
    ("last_airborne_altitude", "double"),
    ("start_velocity", "double"),
    ("last_airborne_velocity", "double"),
    ("mean_vertical_rate", "double"),
]
APPROACH_COLUMNS = [n for n, _ in APPROACH_FIELDS]
ANALYTICAL_COLUMNS = APPROACH_COLUMNS + ["landing_datetime", "weather_time", *MEASURES]

# The compact view for reading approaches beside their weather.
ANALYTICAL_VIEW_COLUMNS = [
    "approach_id",
    "callsign",
    "landing_datetime",
    "weather_time",
    "duration_seconds",
    "last_airborne_velocity",
    "mean_vertical_rate",
    "temperatura",
    "intensidadeVentoKM",
    "idDireccVento",
    "precAcumulada",
    "humidade",
    "pressao",
]

# Default parameters of the approach job.
DEFAULT_AIRPORT = "LIS"
APPROACH_RADIUS_KM = 40.0
LANDING_RADIUS_KM = 10.0
SESSION_GAP_SECONDS = 3600
# Radii of the traffic-density counts.
DENSITY_RADII_KM = (10, 20, 40)
# The polling box over mainland Portugal: latitude 36.9 to 42.2, longitude -9.6 to -6.0.
POLL_BOX = (36.9, 42.2, -9.6, -6.0)

# Tracks are cut into time chunks of this many seconds so that one busy aircraft is
# spread over many tasks; chunk summaries carry the session state across chunks.
TRACK_CHUNK_SECONDS = 3600


def ddl_schema(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in fields))
