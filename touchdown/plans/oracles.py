"""Reference SQL (DuckDB dialect) stating what some jobs return, over the
input tables registered as views under their own names.  Tests compare the
Spark jobs with these.  Jobs that need the ellipsoidal distance or JSON
document parsing have no entry here; brute-force and round-trip tests cover
them instead."""

from __future__ import annotations

# States inside the polling box, edges included; NaN coordinates are outside.
STATES_IN_POLLING_BOX_SQL = """
SELECT record_id, snapshot_time, icao24, latitude, longitude
FROM aircraft_states
WHERE latitude BETWEEN 36.9 AND 42.2 AND longitude BETWEEN -9.6 AND -6.0
  AND NOT isnan(latitude) AND NOT isnan(longitude)
"""

# The quality profile of the flat state table.
STATE_PROFILE_SQL = """
SELECT count(DISTINCT snapshot_time) AS snapshots,
       count(*) AS records,
       count(DISTINCT icao24) + max(CASE WHEN icao24 IS NULL THEN 1 ELSE 0 END) AS unique_aircraft,
       count(*) FILTER (WHERE on_ground) AS on_ground,
       count(*) FILTER (WHERE NOT on_ground) AS airborne,
       count(*) FILTER (WHERE latitude IS NULL) AS missing_latitude,
       count(*) FILTER (WHERE longitude IS NULL) AS missing_longitude,
       count(*) FILTER (WHERE callsign IS NULL) AS missing_callsign,
       count(*) FILTER (WHERE velocity IS NULL) AS missing_velocity,
       count(*) FILTER (WHERE vertical_rate IS NULL) AS missing_vertical_rate,
       count(*) FILTER (WHERE vertical_rate IS NULL AND on_ground) AS missing_vertical_rate_ground,
       count(*) FILTER (WHERE vertical_rate IS NULL AND NOT on_ground) AS missing_vertical_rate_airborne
FROM aircraft_states
"""

# The quality profile per UTC day of snapshot_time.
DAILY_STATE_PROFILE_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(snapshot_time / 86400) AS INTEGER) AS day,
       count(*) AS records,
       count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (WHERE on_ground) AS on_ground,
       count(*) FILTER (WHERE NOT on_ground) AS airborne,
       count(*) FILTER (WHERE latitude IS NULL) AS missing_position,
       count(*) FILTER (WHERE callsign IS NULL) AS missing_callsign,
       count(*) FILTER (WHERE vertical_rate IS NULL) AS missing_vertical_rate
FROM aircraft_states
GROUP BY 1
"""

# Raw callsign spellings with their form trimmed of Unicode white space at both ends.
CALLSIGN_FORMS_SQL = r"""
SELECT callsign,
       regexp_replace(callsign,
         '^[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+|[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{000B}]+$',
         '', 'g') AS trimmed,
       count(*) AS rows
FROM aircraft_states
GROUP BY callsign
"""



# Aircraft reported more than once at one poll time (raw callsign, null equal to
# null), with the number of distinct rows ignoring record_id.
DUPLICATE_STATES_SQL = """
SELECT icao24, callsign, snapshot_time, count(*) AS rows,
       count(DISTINCT (origin_country, time_position, last_contact, longitude, latitude, baro_altitude,
                       on_ground, velocity, true_track, vertical_rate, sensors, geo_altitude, squawk,
                       spi, position_source, category)) AS distinct_rows,
       min(record_id) AS first_record_id
FROM aircraft_states
GROUP BY icao24, callsign, snapshot_time
HAVING count(*) > 1
"""

# The hourly weather table: per airport and hour, the non-null entry of the
# capture whose file name sorts first; empty objects give all-null rows.
HOURLY_WEATHER_SQL = """
WITH docs AS (
  SELECT file_name, CAST(body AS JSON) AS j FROM weather_captures WHERE json_valid(body)
), hours AS (
  SELECT file_name, j, unnest(json_keys(j)) AS hour FROM docs
), hour_objects AS (
  SELECT file_name, hour, json_extract(j, '$."' || hour || '"') AS o FROM hours
), entries AS (
  SELECT file_name, hour, o, unnest(json_keys(o)) AS airport FROM hour_objects
), observations AS (
  SELECT file_name, hour, airport, json_extract(o, '$."' || airport || '"') AS v FROM entries
), candidates AS (
  SELECT file_name, strptime(hour, '%Y-%m-%dT%H:%M') AS weather_time, airport,
         CAST(json_extract(v, '$.intensidadeVentoKM') AS DOUBLE) AS intensidadeVentoKM,
         CAST(json_extract(v, '$.temperatura') AS DOUBLE) AS temperatura,
         CAST(json_extract(v, '$.radiacao') AS DOUBLE) AS radiacao,
         CAST(json_extract(v, '$.idDireccVento') AS BIGINT) AS idDireccVento,
         CAST(json_extract(v, '$.precAcumulada') AS DOUBLE) AS precAcumulada,
         CAST(json_extract(v, '$.intensidadeVento') AS DOUBLE) AS intensidadeVento,
         CAST(json_extract(v, '$.humidade') AS DOUBLE) AS humidade,
         CAST(json_extract(v, '$.pressao') AS DOUBLE) AS pressao
  FROM observations WHERE json_type(v) = 'OBJECT'
)
SELECT weather_time, airport, intensidadeVentoKM, temperatura, radiacao, idDireccVento,
       precAcumulada, intensidadeVento, humidade, pressao
FROM candidates
QUALIFY row_number() OVER (PARTITION BY airport, weather_time ORDER BY file_name) = 1
"""


_MEASURES = ["intensidadeVentoKM", "temperatura", "radiacao", "idDireccVento",
             "precAcumulada", "intensidadeVento", "humidade", "pressao"]

# Airports the hourly weather covers, with hour counts and first and last hours.
WEATHER_AIRPORTS_SQL = f"""
WITH w AS ({HOURLY_WEATHER_SQL})
SELECT airport, count(*) AS hours, min(weather_time) AS first_hour, max(weather_time) AS last_hour
FROM w GROUP BY airport
"""

# The hourly weather of Lisbon without the airport column.
LISBON_WEATHER_SQL = f"""
WITH w AS ({HOURLY_WEATHER_SQL})
SELECT weather_time, {", ".join(_MEASURES)} FROM w WHERE airport = 'LIS'
"""

# The hourly weather with the -99 sentinel turned into null.
WEATHER_WITHOUT_SENTINELS_SQL = f"""
WITH w AS ({HOURLY_WEATHER_SQL})
SELECT weather_time, airport,
       {", ".join(f"CASE WHEN {m} = -99 THEN NULL ELSE {m} END AS {m}" for m in _MEASURES)}
FROM w
"""

# -99 sentinels and present values per airport and measure.
SENTINEL_COUNTS_SQL = f"""
WITH w AS ({HOURLY_WEATHER_SQL})
{" UNION ALL ".join(
    f"SELECT airport, '{m}' AS measure, count(*) FILTER (WHERE {m} = -99) AS sentinels, count({m}) AS present FROM w GROUP BY airport"
    for m in _MEASURES)}
"""


def reference_sql() -> dict[str, str]:
    return {
        "states_in_bbox": STATES_IN_POLLING_BOX_SQL,
        "profile_states": STATE_PROFILE_SQL,
        "daily_profile": DAILY_STATE_PROFILE_SQL,
        "callsign_forms": CALLSIGN_FORMS_SQL,
        "duplicate_states": DUPLICATE_STATES_SQL,
        "build_weather": HOURLY_WEATHER_SQL,
        "weather_airports": WEATHER_AIRPORTS_SQL,
        "weather_for_airport": LISBON_WEATHER_SQL,
        "build_weather_sentinel_null": WEATHER_WITHOUT_SENTINELS_SQL,
        "weather_sentinel_counts": SENTINEL_COUNTS_SQL,
    }
