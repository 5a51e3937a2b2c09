"""Weather documents: ``{"yyyy-MM-ddTHH:mm": {key: observation or null}}``.

Stored captures are keyed by airport code; raw station-feed responses by
station id.  Both are parsed once into VARIANT maps, validated, and unnested
into one row per (document, hour, key) entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.functions.columns import parse_hour_key
from touchdown.functions.json_docs import accept_repeated_keys, is_json_object, parse_object
from touchdown.schemas import MEASURE_STRUCT_DDL, MEASURES

UNPARSEABLE = "unparseable"
BAD_HOUR = "bad_hour"
BAD_OBSERVATION = "bad_observation"


def parse_weather_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``hours`` (map of hour key to map of entry key to VARIANT observation)
    and ``reason``: null for a valid document, else the first failed check:
    'unparseable', 'bad_hour' (a key that is not a real 'yyyy-MM-ddTHH:mm' time,
    or a value that is not an object) or 'bad_observation' (an entry that is
    neither null nor an object).  Empty objects are valid."""
    accept_repeated_keys(docs.sparkSession)
    value, complete = parse_object(body)
    top = F.try_variant_get(F.when(complete, value), "$", "map<string, variant>")
    with_top = docs.withColumn("__top", top)
    hours = F.transform_values(
        "__top", lambda k, v: F.try_variant_get(v, "$", "map<string, variant>")
    )
    parsed = with_top.withColumn("hours", hours)
    bad_hour = F.exists(
        F.map_entries("hours"),
        lambda e: parse_hour_key(e["key"]).isNull() | e["value"].isNull(),
    )
    bad_obs = F.exists(
        F.map_values("hours"),
        lambda m: F.exists(
            F.map_values(m), lambda o: ~(F.is_variant_null(o) | is_json_object(o))
        ),
    )
    reason = (
        F.when(F.col("__top").isNull(), F.lit(UNPARSEABLE))
        .when(bad_hour, F.lit(BAD_HOUR))
        .when(bad_obs, F.lit(BAD_OBSERVATION))
    )
    return parsed.withColumn("reason", reason).drop("__top")


def weather_entries(parsed: DataFrame, keep: list[str], key_name: str = "airport") -> DataFrame:
    """One row per (valid document, hour key, entry key): the ``keep`` columns,
    ``hour`` (key text), ``weather_time`` (the key read as UTC), the entry key
    as ``key_name``, ``observation_null`` and the eight measures (null when
    absent or when the observation is null).  An empty hour gives no row."""
    hours = parsed.where(F.col("reason").isNull()).select(
        *keep, F.explode("hours").alias("hour", "__entries")
    )
    entries = hours.select(
        *keep,
        "hour",
        F.explode("__entries").alias(key_name, "__obs"),
    )
    return entries.select(
        *keep,
        "hour",
        parse_hour_key(F.col("hour")).alias("weather_time"),
        key_name,
        F.is_variant_null("__obs").alias("observation_null"),
        F.try_variant_get("__obs", "$", MEASURE_STRUCT_DDL).alias("__m"),
    ).select(
        *keep,
        "hour",
        "weather_time",
        key_name,
        "observation_null",
        *[F.col("__m." + m).alias(m) for m in MEASURES],
    )


def rejected_documents(parsed: DataFrame, id_col: str) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(id_col, "reason")
