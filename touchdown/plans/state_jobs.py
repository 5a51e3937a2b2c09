"""Jobs over stored poll documents and the flat state-vector table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.operators import quality
from touchdown.operators.cleaning import judged_states
from touchdown.operators.layout import by_place, search_costs
from touchdown.plans import inputs
from touchdown.schemas import POLL_BOX
from touchdown.sources.captures import snapshot_documents, write_documents
from touchdown.sources.snapshots import flatten_states, pack_snapshots, rejected_snapshot_files
from touchdown.sources.store import materialize, store_for


def build_states(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the stored poll documents into the states table, one row per
    reported state; unusable files go to the quarantine table with their reason."""
    store = store_for(spark, folder, "build_states")
    parsed = inputs.parsed_snapshots(spark, folder)
    store.write("snapshot_quarantine", rejected_snapshot_files(parsed))
    return store.write_and_read("states", flatten_states(parsed))


def clean_states(spark: SparkSession, folder: str) -> DataFrame:
    """The state table with one plausible record per aircraft and poll time;
    repeats, conflicting reports and impossible positions go to the quarantine
    table with their reason."""
    states = inputs.aircraft_states(spark, folder)
    judged = materialize(judged_states(states))
    store = store_for(spark, folder, "clean_states")
    store.write("states_quarantine", judged.where(F.col("reason").isNotNull()))
    return store.write_and_read("clean_states", judged.where(F.col("reason").isNull()).select(*states.columns))


def validate_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored poll document that fails a check, with the first failure."""
    return (
        inputs.parsed_snapshots(spark, folder)
        .where(F.col("reason").isNotNull())
        .select("file_name", "received_at", "reason")
    )


def snapshot_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted document: poll time, declared and actual counts, lateness."""
    return (
        inputs.parsed_snapshots(spark, folder)
        .where(F.col("accepted"))
        .select(
            "file_name",
            "snapshot_time",
            "aircraft_count",
            F.col("state_count").cast("bigint").alias("states"),
            "received_at",
            (F.floor(F.unix_micros("received_at") / F.lit(1_000_000)) - F.col("snapshot_time"))
            .cast("bigint")
            .alias("delay_seconds"),
        )
    )


def duplicate_snapshot_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Poll times stored in more than one accepted file; distinct_bodies tells
    identical copies (1) from differing ones.  Bodies are compared through a
    288-bit digest (MD5 and SHA-1) so that no document text is shuffled."""
    parsed = inputs.parsed_snapshots(spark, folder).where(F.col("accepted"))
    return (
        parsed.select("snapshot_time", "file_name", F.col("body_digest").alias("digest"))
        .groupBy("snapshot_time")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_distinct("digest").alias("distinct_bodies"),
            F.min("file_name").alias("first_file"),
        )
        .where(F.col("files") > 1)
    )


def states_in_bbox(spark: SparkSession, folder: str, box: tuple[float, float, float, float] = POLL_BOX) -> DataFrame:
    """States positioned inside the polling box (edges included); the plain
    range predicates reach the Parquet scan."""
    lat_lo, lat_hi, lon_lo, lon_hi = box
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        inputs.aircraft_states(spark, folder)
        .where(lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi) & ~F.isnan(lat) & ~F.isnan(lon))
        .select("record_id", "snapshot_time", "icao24", "latitude", "longitude")
    )


def profile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of the stored poll documents, in one aggregate.

    Each accepted file contributes at least one row (an empty file a row with
    no state), so the file count and the state counters come from one pass."""
    parsed = inputs.parsed_snapshots(spark, folder).where(F.col("accepted"))
    rows = parsed.select(F.posexplode_outer("states").alias("pos", "s")).select("pos", "s.*")
    real = F.col("pos").isNotNull()
    g = F.col("on_ground")
    vr_null = real & F.col("vertical_rate").isNull()

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    out = rows.agg(
        count_if(~real | (F.col("pos") == 0)).alias("snapshots"),
        F.count(F.col("pos")).alias("records"),
        (F.count_distinct(F.col("icao24")) + F.max(F.when(real & F.col("icao24").isNull(), 1).otherwise(0))).alias(
            "unique_aircraft"
        ),
        count_if(g).alias("on_ground"),
        count_if(~g).alias("airborne"),
        count_if(real & F.col("latitude").isNull()).alias("missing_latitude"),
        count_if(real & F.col("longitude").isNull()).alias("missing_longitude"),
        count_if(real & F.col("callsign").isNull()).alias("missing_callsign"),
        count_if(real & F.col("velocity").isNull()).alias("missing_velocity"),
        count_if(vr_null).alias("missing_vertical_rate"),
        count_if(vr_null & g).alias("missing_vertical_rate_ground"),
        count_if(vr_null & ~g).alias("missing_vertical_rate_airborne"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in quality.PROFILE_COLUMNS])


def profile_states(spark: SparkSession, folder: str) -> DataFrame:
    """The quality profile over the flat state table; snapshots are distinct poll times."""
    states = inputs.aircraft_states(spark, folder)
    return quality.profile(states, F.count_distinct("snapshot_time"))


def airport_density(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne records within 10, 20 and 40 km of each airport, from the
    stored poll documents."""
    return quality.density(inputs.snapshot_states(spark, folder), inputs.airports(spark, folder))


def airport_density_states(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne records within 10, 20 and 40 km of each airport, from the state table."""
    return quality.density(inputs.aircraft_states(spark, folder), inputs.airports(spark, folder))


def hourly_airport_density(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne records per airport, radius and UTC hour (non-empty groups only)."""
    hour = F.col("snapshot_time") - F.pmod(F.col("snapshot_time"), F.lit(3600))
    counts = quality.density(
        inputs.aircraft_states(spark, folder), inputs.airports(spark, folder), by=[hour]
    )
    return counts.select(
        "airport", "radius_km", F.timestamp_seconds("__by0").alias("hour"), F.col("records").cast("bigint")
    )


def unique_aircraft_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct aircraft per UTC day (HyperLogLog++, 1% RSD)."""
    return quality.unique_aircraft_by_day(inputs.aircraft_states(spark, folder))


def daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_profile(inputs.aircraft_states(spark, folder))


def duplicate_states(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_states(inputs.aircraft_states(spark, folder))


def callsign_forms(spark: SparkSession, folder: str) -> DataFrame:
    return quality.callsign_forms(inputs.aircraft_states(spark, folder))


def store_states_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Store the state table in files that each hold near places, replacing the
    previous one, and report what a search around each airport has to read."""
    states = inputs.aircraft_states(spark, folder)
    stored = store_for(spark, folder, "states_by_place").write_and_read("states", by_place(states, states.count()))
    return search_costs(stored, inputs.airports(spark, folder))


def write_snapshot_captures(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Pack the state table into one poll envelope per snapshot time and append
    each as a JSON capture document (null fields kept) under ``target``
    (default: a folder of the warehouse kept for this input).  A document stored
    before is not written again.  The states job reads them back.  Returns label,
    snapshot_time and aircraft_count per document."""
    target = target or store_for(spark, folder, "captures").path("snapshots")
    # The typed envelopes are kept, a fraction of the size of their JSON text.
    docs = snapshot_documents(materialize(pack_snapshots(inputs.aircraft_states(spark, folder))))
    write_documents(docs, target)
    return docs.select("label", "snapshot_time", "aircraft_count")
