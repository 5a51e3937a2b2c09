"""Hourly airport weather: deduplication, cleaning and the join to approaches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.columns import (
    all_measures_null,
    any_measure_present,
    floor_hour_timestamp,
    epoch_to_timestamp,
    sentinel_to_null,
)
from touchdown.schemas import ANALYTICAL_COLUMNS, MEASURE_FIELDS, MEASURES, SENTINEL

#: Measures that change steadily enough to be estimated between two hours, and how many
#: hours those may lie apart.
ESTIMATED_MEASURES = ["intensidadeVentoKM", "temperatura", "radiacao", "intensidadeVento", "humidade", "pressao"]
SPAN_HOURS = 6


def earliest_observations(entries: DataFrame, order: Sequence[str]) -> DataFrame:
    """One row per (airport, weather_time): the whole observation of the entry
    that comes first in ``order``.  Null observations are dropped before the
    choice, so a later document fills a hole but never revises a value."""
    first = F.min_by(
        F.struct(*[F.col(m) for m in MEASURES]), F.struct(*[F.col(c) for c in order])
    ).alias("__obs")
    return (
        entries.where(~F.col("observation_null") & F.col("weather_time").isNotNull())
        .groupBy("airport", "weather_time")
        .agg(first)
        .select("weather_time", "airport", *[F.col("__obs." + m).alias(m) for m in MEASURES])
    )


def clean_sentinels(weather: DataFrame) -> DataFrame:
    """Turn the feed's -99 missing-value sentinel into null in every measure."""
    return weather.select(
        *[sentinel_to_null(c) if c in MEASURES else F.col(c) for c in weather.columns]
    )


def weather_for(weather: DataFrame, airport: str) -> DataFrame:
    """One airport's hourly rows, without the airport column."""
    return weather.where(F.col("airport") == F.lit(airport)).drop("airport")


def attach_weather(approaches: DataFrame, weather: DataFrame, match_airport: bool = False) -> DataFrame:
    """Left-join each approach to the weather of its landing hour.

    Adds landing_datetime and weather_time (the landing hour, UTC) and the
    eight measures, null when no row has exactly that hour.  ``weather`` holds
    one row per hour (and airport, when ``match_airport``), so no approach is
    repeated.  The weather side is small (hours x airports); Spark broadcasts it
    when its measured size allows and sort-merges otherwise."""
    a = approaches.withColumn("landing_datetime", epoch_to_timestamp("landing_time")).withColumn(
        "weather_time", floor_hour_timestamp("landing_time")
    )
    keys = ["airport", "weather_time"] if match_airport else ["weather_time"]
    w = weather.select(*keys, *MEASURES)
    return a.join(w, keys, "left").select(*ANALYTICAL_COLUMNS)


def coverage(analytical: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """total, matched (some measure present, -99 included), unmatched and
    matched_pct (unrounded; null when there are no rows)."""
    matched = F.count(F.when(any_measure_present(), F.lit(1)))
    agg = analytical.groupBy(*by).agg(F.count(F.lit(1)).alias("total"), matched.alias("matched"))
    return agg.select(
        *by,
        "total",
        "matched",
        (F.col("total") - F.col("matched")).alias("unmatched"),
        F.try_divide(F.col("matched") * F.lit(100.0), F.col("total")).alias("matched_pct"),
    )


def unmatched_approaches(analytical: DataFrame, weather: DataFrame) -> DataFrame:
    """Approaches whose eight measures are all null, with the reason: 'no_row'
    when the weather has no row for the hour, 'all_null' when the row is empty."""
    hours = weather.select("weather_time", F.lit(True).alias("__has_row"))
    return (
        analytical.where(all_measures_null())
        .join(hours, ["weather_time"], "left")
        .select(
            "approach_id",
            "icao24",
            "callsign",
            "session",
            "weather_time",
            F.when(F.col("__has_row"), F.lit("all_null")).otherwise(F.lit("no_row")).alias("reason"),
        )
    )


def weather_airports(weather: DataFrame) -> DataFrame:
    return weather.groupBy("airport").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("weather_time").alias("first_hour"),
        F.max("weather_time").alias("last_hour"),
    )


def sentinel_counts(weather: DataFrame) -> DataFrame:
    """Per airport and measure: sentinels (-99 values) and present (non-null)."""
    aggs = []
    for m in MEASURES:
        aggs.append(F.count(F.when(F.col(m) == F.lit(SENTINEL), F.lit(1))).alias(f"{m}__s"))
        aggs.append(F.count(F.col(m)).alias(f"{m}__p"))
    wide = weather.groupBy("airport").agg(*aggs)
    long = wide.select(
        "airport",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"{m}__s").alias("sentinels"),
                        F.col(f"{m}__p").alias("present"),
                    )
                    for m in MEASURES
                ]
            )
        ).alias("r"),
    )
    return long.select("airport", "r.measure", "r.sentinels", "r.present")


def every_hour(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """(airport, weather_time) for every airport and whole UTC hour between the
    first and last weather_time of the table.

    Only the two period bounds reach the driver.  Each airport row then expands
    to its days and each day to its hours, so no row or task holds the whole
    period."""
    bounds = weather.agg(
        F.min(F.unix_seconds("weather_time")).alias("lo"),
        F.max(F.unix_seconds("weather_time")).alias("hi"),
    ).first()
    spark = weather.sparkSession
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "airport string, weather_time timestamp")
    lo = bounds["lo"] + -bounds["lo"] % 3600
    hi = bounds["hi"] - bounds["hi"] % 3600
    if lo > hi:
        return spark.createDataFrame([], "airport string, weather_time timestamp")
    day = F.col("day").cast("bigint")
    return (
        airports.select("airport")
        .distinct()
        .select("airport", F.explode(F.sequence(F.lit(lo // 86400), F.lit(hi // 86400))).alias("day"))
        .select(
            "airport",
            F.explode(
                F.sequence(
                    F.greatest(day * 86400, F.lit(lo)),
                    F.least(day * 86400 + 82800, F.lit(hi)),
                    F.lit(3600),
                )
            ).alias("h"),
        )
        .select("airport", F.timestamp_seconds("h").alias("weather_time"))
    )


def missing_hours(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """The hours of ``every_hour`` for which an airport has no weather row."""
    present = weather.select("airport", "weather_time")
    return every_hour(weather, airports).join(present, ["airport", "weather_time"], "left_anti")


def complete_weather(captures: DataFrame, feed: DataFrame, airports: DataFrame, span_hours: int = SPAN_HOURS) -> DataFrame:
    """One row per airport and hour of the covered period, each measure taken from
    ``captures``, else from ``feed``, else estimated on the straight line between
    the nearest hours that have it, if those are at most ``span_hours`` apart.

    ``from_feed`` and ``estimated`` count the measures filled each way.  A wind
    direction class or an amount of rain is never estimated.  The windows look
    only a few rows around an hour, in one partition per airport that grows with
    the period, not with the number of documents."""
    keys = ["airport", "weather_time"]
    whole_hour = F.unix_micros("weather_time") % 3_600_000_000 == 0
    captures, feed = (clean_sentinels(t).where(whole_hour).join(airports.select("airport").distinct(), "airport", "left_semi") for t in (captures, feed))
    hours = every_hour(captures.select(*keys).unionAll(feed.select(*keys)), airports)
    rows = hours.join(captures.select(*keys, *MEASURES), keys, "left")
    rows = rows.join(feed.select(*keys, *(F.col(m).alias(f"feed_{m}") for m in MEASURES)), keys, "left")

    by_hour = Window.partitionBy("airport").orderBy("weather_time")
    before, after = by_hour.rowsBetween(1 - span_hours, -1), by_hour.rowsBetween(1, span_hours - 1)
    now = F.unix_seconds("weather_time")
    for m in ESTIMATED_MEASURES:
        known = F.coalesce(m, f"feed_{m}")
        point = F.when(known.isNotNull(), F.struct(now.alias("t"), known.alias("v")))
        rows = rows.withColumns({f"earlier_{m}": F.last(point, True).over(before), f"later_{m}": F.first(point, True).over(after)})

    def estimate(m: str) -> Column:
        if m not in ESTIMATED_MEASURES:
            return F.lit(None)
        (t0, v0), (t1, v1) = ((F.col(f"{side}_{m}.t"), F.col(f"{side}_{m}.v")) for side in ("earlier", "later"))
        return F.when(t1 - t0 <= span_hours * 3600, v0 + (v1 - v0) * (now - t0) / (t1 - t0))

    count = lambda conditions: sum((c.cast("bigint") for c in conditions), F.lit(0).cast("bigint"))
    return rows.select(
        *keys,
        *(F.coalesce(F.col(m), F.col(f"feed_{m}"), estimate(m)).cast(t).alias(m) for m, t in MEASURE_FIELDS),
        count(F.col(m).isNull() & F.col(f"feed_{m}").isNotNull() for m in MEASURES).alias("from_feed"),
        count(F.coalesce(m, f"feed_{m}").isNull() & estimate(m).isNotNull() for m in MEASURES).alias("estimated"),
    )


def revisions(entries: DataFrame, order: Sequence[str] = ("file_name",), kept: str = "file_name") -> DataFrame:
    """Airport-hours whose non-null observations differ between documents:
    captures, versions (distinct tuples of the eight measures, null equal to
    null) and the document the hourly table keeps."""
    cand = entries.where(~F.col("observation_null") & F.col("weather_time").isNotNull())
    version = F.struct(*[F.col(m) for m in MEASURES])
    distinct_versions = cand.select("airport", "weather_time", version.alias("v")).distinct()
    nver = distinct_versions.groupBy("airport", "weather_time").agg(F.count(F.lit(1)).alias("versions"))
    per_key = cand.groupBy("airport", "weather_time").agg(
        F.count(F.lit(1)).alias("captures"),
        F.min_by(F.col(kept), F.struct(*[F.col(c) for c in order])).alias("kept_file"),
    )
    return (
        per_key.join(nver.where(F.col("versions") > 1), ["airport", "weather_time"])
        .select("airport", "weather_time", "captures", "versions", "kept_file")
    )
