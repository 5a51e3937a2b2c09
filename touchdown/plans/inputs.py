"""Typed inputs shared by the jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators.weather import earliest_observations
from touchdown.sources.snapshots import flatten_states, parse_snapshot_files
from touchdown.sources.store import materialize, spread
from touchdown.sources.tables import read_table
from touchdown.sources.weather_docs import parse_weather_documents, weather_entries

# Source order of states flattened from poll documents, used where record_id is absent.
FILE_ORDER = ("snapshot_time", "file_name", "position")
RECORD_ORDER = ("snapshot_time", "record_id")


def airports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airports")


def aircraft_states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "aircraft_states")


def parsed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The stored poll documents parsed once and checkpointed, without their
    text but with a digest of it.  Every later use (quarantine, states,
    profile) reads the typed result instead of parsing again."""
    files = spread(read_table(spark, folder, "snapshot_files"))
    files = files.withColumn("body_digest", F.concat(F.md5("body"), F.sha1("body")))
    return materialize(parse_snapshot_files(files).drop("body"))


def snapshot_states(spark: SparkSession, folder: str) -> DataFrame:
    """States flattened from the stored poll documents (accepted files only)."""
    return flatten_states(parsed_snapshots(spark, folder))


def parsed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """The stored weather captures, parsed once and written without their text;
    quarantine, table and reports all read the result."""
    return materialize(parse_weather_documents(spread(read_table(spark, folder, "weather_captures"))).drop("body"))


def capture_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Every (capture, hour, airport) entry of the valid weather captures."""
    return weather_entries(parsed_captures(spark, folder), keep=["file_name"])


def weather_from_captures(captures: DataFrame) -> DataFrame:
    """The hourly weather table from parsed captures: earliest file name wins."""
    entries = weather_entries(captures, keep=["file_name"])
    return earliest_observations(entries, order=["file_name"])


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather_from_captures(parsed_captures(spark, folder))


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The responses of the station feed, parsed once like the captures."""
    return materialize(parse_weather_documents(spread(read_table(spark, folder, "station_feed"))).drop("body"))


def feed_entries(spark: SparkSession, folder: str, parsed: DataFrame | None = None) -> DataFrame:
    """Station-feed entries of the airports' stations, relabelled by airport.

    An inner equi-join on the station id; the airports side is a small
    reference table that Spark broadcasts after measuring it."""
    parsed = parsed_feed(spark, folder) if parsed is None else parsed
    entries = weather_entries(parsed, keep=["fetch_id", "fetched_at"], key_name="station_id")
    stations = airports(spark, folder).select("station_id", "airport")
    return entries.join(stations, ["station_id"])


def feed_weather(spark: SparkSession, folder: str, parsed: DataFrame | None = None) -> DataFrame:
    """The hourly weather table built from the raw station feed: per airport and
    hour, the entry of the response fetched first (then smallest fetch_id)."""
    return earliest_observations(feed_entries(spark, folder, parsed), order=["fetched_at", "fetch_id"])
