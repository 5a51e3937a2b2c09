"""Weather jobs: hourly airport weather from stored captures or the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators import weather as wx
from touchdown.plans import inputs
from touchdown.schemas import DEFAULT_AIRPORT, MEASURES, WEATHER_COLUMNS
from touchdown.sources.captures import relabelled_feed_documents, write_documents
from touchdown.sources.store import materialize, store_for
from touchdown.sources.weather_docs import rejected_documents

WEATHER_ORDER = ["airport", "weather_time"]


def build_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Stored captures to the hourly weather table, one row per airport and
    hour, the earliest-named capture winning; rejected captures are
    quarantined.  Written ordered by airport, then weather_time."""
    store = store_for(spark, folder, "build_weather")
    parsed = inputs.parsed_captures(spark, folder)
    store.write("weather_quarantine", rejected_documents(parsed, "file_name"))
    table = inputs.weather_from_captures(parsed).select(*WEATHER_COLUMNS)
    return store.write_and_read("weather", table, sort_by=WEATHER_ORDER)


def build_weather_sentinel_null(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly weather table with every -99 sentinel turned into null."""
    table = wx.clean_sentinels(inputs.weather(spark, folder)).select(*WEATHER_COLUMNS)
    return store_for(spark, folder, "build_weather_sentinel_null").write_and_read("weather_clean", table, sort_by=WEATHER_ORDER)


def feed_to_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly weather table straight from raw station-feed responses."""
    store = store_for(spark, folder, "feed_to_weather")
    parsed = inputs.parsed_feed(spark, folder)
    store.write("feed_quarantine", rejected_documents(parsed, "fetch_id"))
    table = inputs.feed_weather(spark, folder, parsed).select(*WEATHER_COLUMNS)
    return store.write_and_read("feed_weather", table, sort_by=WEATHER_ORDER)


def complete_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly weather of every airport without avoidable holes: the captures'
    measures, then the station feed's, then estimates from neighbouring hours.
    Rejected captures and responses are quarantined."""
    store = store_for(spark, folder, "complete_weather")
    captures, feed = inputs.parsed_captures(spark, folder), inputs.parsed_feed(spark, folder)
    store.write("weather_quarantine", rejected_documents(captures, "file_name"))
    store.write("feed_quarantine", rejected_documents(feed, "fetch_id"))
    hourly = materialize(inputs.weather_from_captures(captures)), materialize(inputs.feed_weather(spark, folder, feed))
    table = wx.complete_weather(*hourly, inputs.airports(spark, folder))
    return store.write_and_read("complete_weather", table, sort_by=WEATHER_ORDER)


def select_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Feed entries of the airports' stations, relabelled by airport code;
    unparseable responses are quarantined."""
    parsed = inputs.parsed_feed(spark, folder)
    store_for(spark, folder, "select_stations").write("feed_quarantine", rejected_documents(parsed, "fetch_id"))
    return inputs.feed_entries(spark, folder, parsed).select(
        "fetch_id", "hour", "airport", "observation_null", *MEASURES
    )


def unnest_weather_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry of every valid capture as a typed row, null ones included."""
    return inputs.capture_entries(spark, folder).select(
        "file_name", "weather_time", "airport", "observation_null", *MEASURES
    )


def null_observation_count(spark: SparkSession, folder: str) -> DataFrame:
    """Valid captures, their hour-airport entries, and how many entries are
    JSON null (dropped by the hourly table) or empty objects.  One aggregate:
    every capture contributes at least one row, marked as its first."""
    parsed = inputs.parsed_captures(spark, folder).where(F.col("reason").isNull())
    hours = parsed.select(F.posexplode_outer("hours").alias("hpos", "hour", "entries"))
    rows = hours.select("hpos", F.posexplode_outer("entries").alias("epos", "k", "obs"))
    first = F.coalesce(F.col("hpos"), F.lit(0)) + F.coalesce(F.col("epos"), F.lit(0)) == 0
    keys = F.size(F.try_variant_get("obs", "$", "map<string, variant>"))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return rows.agg(
        count_if(first).cast("bigint").alias("captures"),
        F.count("k").cast("bigint").alias("entries"),
        count_if(F.col("k").isNotNull() & F.is_variant_null("obs")).cast("bigint").alias("null_observations"),
        count_if(F.col("k").isNotNull() & (keys == 0)).cast("bigint").alias("empty_observations"),
    )


def weather_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Airports the hourly weather covers, with hour counts and first/last hours."""
    return wx.weather_airports(inputs.weather(spark, folder))


def weather_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Airport-hours whose observation differs between captures."""
    return wx.revisions(inputs.capture_entries(spark, folder))


def weather_missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours within the covered period for which an airport has no weather row."""
    return wx.missing_hours(inputs.weather(spark, folder), inputs.airports(spark, folder))


def weather_sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    return wx.sentinel_counts(inputs.weather(spark, folder))


def weather_for_airport(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    return wx.weather_for(inputs.weather(spark, folder), airport).select("weather_time", *MEASURES)


def validate_weather_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weather captures and feed responses that fail a check, with the first failure."""
    captures = inputs.parsed_captures(spark, folder).where(F.col("reason").isNotNull()).select(
        F.lit("weather_captures").alias("source"), F.col("file_name").alias("document"), "reason"
    )
    feed = inputs.parsed_feed(spark, folder).where(F.col("reason").isNotNull()).select(
        F.lit("station_feed").alias("source"), F.col("fetch_id").cast("string").alias("document"), "reason"
    )
    return captures.unionByName(feed)


def write_weather_captures(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Turn each parseable station-feed response into an airport-keyed weather
    capture document and append it under ``target`` (default: a folder of the
    warehouse kept for this input); unparseable responses are quarantined, and a
    document stored before is not written again.  The weather job reads the
    documents back.  Returns fetch_id, label, hours and
    entries per written document."""
    store = store_for(spark, folder, "write_weather_captures")
    target = target or store_for(spark, folder, "captures").path("weather")
    parsed = inputs.parsed_feed(spark, folder)
    store.write("feed_quarantine", rejected_documents(parsed, "fetch_id"))
    docs = materialize(relabelled_feed_documents(parsed, inputs.airports(spark, folder)))
    write_documents(docs, target)
    return docs.select("fetch_id", "label", "hours", "entries")
