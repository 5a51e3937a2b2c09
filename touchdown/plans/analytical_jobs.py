"""Analytical jobs: approaches beside the weather of their landing hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators import weather as wx
from touchdown.operators.approaches import DETECTED, FIRST_GROUND, approach_stages, approaches_table
from touchdown.plans import inputs
from touchdown.plans.approach_jobs import approaches, lisbon_stages
from touchdown.schemas import ANALYTICAL_VIEW_COLUMNS, DEFAULT_AIRPORT, WEATHER_COLUMNS
from touchdown.sources.snapshots import flatten_states, rejected_snapshot_files
from touchdown.sources.store import materialize, store_for
from touchdown.sources.weather_docs import rejected_documents


def analytical(
    spark: SparkSession,
    folder: str,
    airport: str = DEFAULT_AIRPORT,
    landing_point: str = FIRST_GROUND,
    weather: DataFrame | None = None,
) -> DataFrame:
    """Approaches of one airport left-joined to that airport's weather of the
    landing hour (not written)."""
    wt = inputs.weather(spark, folder) if weather is None else weather
    return wx.attach_weather(
        approaches(spark, folder, airport, landing_point), wx.weather_for(wt, airport)
    )


def build_analytical(spark: SparkSession, folder: str, airport: str = DEFAULT_AIRPORT) -> DataFrame:
    """Write the analytical table (approaches with the weather of their landing
    hour) and its coverage report; return the analytical rows."""
    store = store_for(spark, folder, "build_analytical")
    table = store.write_and_read("analytical", analytical(spark, folder, airport))
    store.write("weather_coverage", wx.coverage(table))
    return table


def weather_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Total, matched, unmatched and percentage of approaches with weather."""
    return wx.coverage(analytical(spark, folder))


def analytical_all_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Approaches of every airport, each joined to its own airport's weather."""
    stages = approach_stages(
        inputs.aircraft_states(spark, folder), inputs.airports(spark, folder), None, inputs.RECORD_ORDER
    )
    table = approaches_table(stages.summaries, FIRST_GROUND, per_airport=True)
    joined = wx.attach_weather(table, inputs.weather(spark, folder), match_airport=True)
    return store_for(spark, folder, "analytical_all_airports").write_and_read("analytical_all_airports", joined)


def coverage_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Weather coverage of approaches per airport."""
    stages = approach_stages(
        inputs.aircraft_states(spark, folder), inputs.airports(spark, folder), None, inputs.RECORD_ORDER
    )
    table = approaches_table(stages.summaries, FIRST_GROUND, per_airport=True)
    joined = wx.attach_weather(table, inputs.weather(spark, folder), match_airport=True)
    return wx.coverage(joined, by=["airport"])


def analytical_detected_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The analytical table with the landing hour taken from the detected landing."""
    table = analytical(spark, folder, landing_point=DETECTED)
    return store_for(spark, folder, "analytical_detected_landing").write_and_read("analytical_detected", table)


def analytical_sentinel_null(spark: SparkSession, folder: str) -> DataFrame:
    """The analytical table over weather whose -99 sentinels are null."""
    clean = wx.clean_sentinels(inputs.weather(spark, folder))
    table = analytical(spark, folder, weather=clean)
    return store_for(spark, folder, "analytical_sentinel_null").write_and_read("analytical_clean", table)


def approach_weather_bands(spark: SparkSession, folder: str, wind_width: int = 10, temperature_width: int = 5) -> DataFrame:
    """Approaches by wind (km/h) and temperature (degrees C) of their landing
    hour, in bands named by their lower edge, which belongs to the band; a
    missing measure gives a null band."""

    def band(measure: str, width: int):
        return (F.floor(F.col(measure) / width) * width).cast("bigint")

    weather = wx.clean_sentinels(inputs.weather(spark, folder))
    return (
        analytical(spark, folder, weather=weather)
        .groupBy(band("intensidadeVentoKM", wind_width).alias("wind_from"), band("temperatura", temperature_width).alias("temperature_from"))
        .agg(
            F.count(F.lit(1)).alias("approaches"),
            F.avg("duration_seconds").alias("mean_duration_seconds"),
            F.avg("start_velocity").alias("mean_start_velocity"),
            F.avg("last_airborne_velocity").alias("mean_last_airborne_velocity"),
        )
    )


def feed_to_analytical(spark: SparkSession, folder: str) -> DataFrame:
    """The analytical table with weather taken straight from the station feed."""
    store = store_for(spark, folder, "feed_to_analytical")
    parsed = inputs.parsed_feed(spark, folder)
    store.write("feed_quarantine", rejected_documents(parsed, "fetch_id"))
    table = analytical(spark, folder, weather=inputs.feed_weather(spark, folder, parsed))
    return store.write_and_read("analytical_feed", table)


def unmatched_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Approaches without usable weather, and why ('no_row' or 'all_null')."""
    weather = wx.weather_for(inputs.weather(spark, folder), DEFAULT_AIRPORT)
    table = wx.attach_weather(approaches(spark, folder), weather)
    return wx.unmatched_approaches(table, weather)


def analytical_view(spark: SparkSession, folder: str) -> DataFrame:
    """The compact thirteen-column view of the analytical table."""
    return analytical(spark, folder).select(*ANALYTICAL_VIEW_COLUMNS)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage, from states to analytical rows.

    Every stage is written once and counted by what its files say of themselves;
    landings are counted from the stored sessions."""
    stages = lisbon_stages(spark, folder)
    weather = materialize(inputs.weather(spark, folder))
    table = materialize(approaches_table(stages.summaries))
    analytical_rows = materialize(wx.attach_weather(table, wx.weather_for(weather, DEFAULT_AIRPORT)))
    parts = [
        ("states", inputs.aircraft_states(spark, folder)),
        ("weather", weather),
        ("airport_weather", wx.weather_for(weather, DEFAULT_AIRPORT)),
        ("landings", stages.landings),
        ("approaches", table),
        ("analytical", analytical_rows),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in parts]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """The whole refresh from raw files: states, weather, approaches and
    analytical tables (each a new version, so a failed run leaves the previous
    tables readable), plus the quarantine; returns each stage's row count."""
    store = store_for(spark, folder, "refresh_all")
    parsed = inputs.parsed_snapshots(spark, folder)
    captures = inputs.parsed_captures(spark, folder)
    quarantine = rejected_snapshot_files(parsed).select(
        F.lit("snapshot_files").alias("source"), F.col("file_name").alias("document"), "reason"
    ).unionByName(
        rejected_documents(captures, "file_name").select(
            F.lit("weather_captures").alias("source"), F.col("file_name").alias("document"), "reason"
        )
    )
    quarantine = store.write_and_read("quarantine", quarantine)
    states = store.write_and_read("states", flatten_states(parsed))
    weather = store.write_and_read(
        "weather", inputs.weather_from_captures(captures).select(*WEATHER_COLUMNS), sort_by=["airport", "weather_time"]
    )
    stages = approach_stages(states, inputs.airports(spark, folder), [DEFAULT_AIRPORT], inputs.FILE_ORDER)
    table = store.write_and_read("approaches", approaches_table(stages.summaries))
    joined = store.write_and_read(
        "analytical", wx.attach_weather(table, wx.weather_for(weather, DEFAULT_AIRPORT))
    )
    parts = [
        ("states", states.agg(F.count(F.lit(1)).alias("rows"))),
        ("weather", weather.agg(F.count(F.lit(1)).alias("rows"))),
        ("approaches", table.agg(F.count(F.lit(1)).alias("rows"))),
        ("analytical", joined.agg(F.count(F.lit(1)).alias("rows"))),
        ("quarantined", quarantine.agg(F.count(F.lit(1)).alias("rows"))),
        ("matched", wx.coverage(joined).select(F.col("matched").alias("rows"))),
    ]
    out = None
    for name, df in parts:
        row = df.select(F.lit(name).alias("stage"), F.col("rows").cast("bigint").alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out
