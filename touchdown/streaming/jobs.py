"""Structured Streaming versions of the jobs, over a stream of stored rows.

Every job reads a streaming DataFrame (for example ``file_stream`` over a
folder where new Parquet files of raw rows land), keeps its progress in a
checkpoint folder, and writes through ``foreachBatch``.  Writes are either an
overwrite of the batch's own folder or a new table version, so a batch that
is replayed after a crash (Spark replays the same input for the same batch
id) leaves the same result: nothing is lost or counted twice.  No watermark
is set, so late files count fully.

Each ``run_*`` function processes what is available and returns the result
table; ``trigger`` may be changed for a long-running query.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchdown.operators.approaches import approaches_table
from touchdown.operators.maintenance import batch_points, merge_weather, weather_table
from touchdown.operators.quality import PROFILE_COLUMNS, proximity
from touchdown.operators.track_hours import POINT_COLUMNS, hour_of, summarize_hours
from touchdown.operators.tracks import TRACK_KEYS
from touchdown.plans.incremental import fold_hours, landed
from touchdown.schemas import APPROACH_FIELDS, DENSITY_RADII_KM, MEASURES, WEATHER_FIELDS
from touchdown.sources.snapshots import flatten_states, parse_snapshot_files, rejected_snapshot_files
from touchdown.sources.store import TableStore
from touchdown.sources.weather_docs import parse_weather_documents, weather_entries

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files that land in ``path``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _spread(stream: DataFrame, key: str) -> DataFrame:
    """Deal the rows of every batch over all cores.  A batch is often a single
    file, which one task would read and work through alone."""
    return stream.repartition(stream.sparkSession.sparkContext.defaultParallelism, key)


def _poll_documents(files: DataFrame) -> DataFrame:
    """The parsed poll documents of a stream, without their text.

    They leave a generator, which no filter passes: Spark would otherwise move
    a filter on them below the parsing, and parse every document again for it."""
    parsed = parse_snapshot_files(_spread(files, "file_name")).drop("body")
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]):
    """Settings for a stream that starts within; it keeps them, the session does not."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _run(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append", available_now: bool = True, state_on_disk: bool = False):
    """Start a stream.  ``state_on_disk`` is for state that grows with the input,
    which would not fit in the memory of the executors."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    with _settings(stream.sparkSession, STATE_ON_DISK if state_on_disk else {}):
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ states


def run_states_stream(files: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Flatten poll documents as they arrive into the states table (one folder
    per batch) and their quarantine."""
    spark = files.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_snapshot_files(batch).drop("body")
        parsed.persist()
        rejected_snapshot_files(parsed).write.mode("overwrite").parquet(
            f"{store.path('stream_quarantine')}/batch={batch_id}"
        )
        flatten_states(parsed).write.mode("overwrite").parquet(f"{store.path('stream_states')}/batch={batch_id}")
        parsed.unpersist()

    _run(_spread(files, "file_name"), checkpoint, handle)
    return spark.read.parquet(store.path("stream_states")).drop("batch")


def stream_quarantine(store: TableStore) -> DataFrame:
    """Files the states stream set aside, with their reason."""
    return store.spark.read.parquet(store.path("stream_quarantine")).drop("batch")


# ----------------------------------------------------------------- weather


def run_weather_stream(captures: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep the hourly weather table current from a stream of captures.

    The streaming aggregate holds, per (airport, weather_time), the candidate
    of the smallest file name seen so far, in the checkpointed state store;
    each batch merges the changed keys into the stored table."""
    spark = captures.sparkSession
    entries = weather_entries(parse_weather_documents(_spread(captures, "file_name")), keep=["file_name"])
    candidates = (
        entries.where(~F.col("observation_null") & F.col("weather_time").isNotNull())
        .groupBy("airport", "weather_time")
        .agg(
            F.min_by(F.struct(*[F.col(m) for m in MEASURES]), F.col("file_name")).alias("__obs"),
            F.min("file_name").alias("file_name"),
        )
        .select("airport", "weather_time", "file_name", *[F.col("__obs." + m).alias(m) for m in MEASURES])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = store.latest("stream_weather")
        merged = merge_weather(None if previous is None else spark.read.parquet(previous), batch)
        store.write("stream_weather", merged)

    _run(candidates, checkpoint, handle, output_mode="update")
    if store.latest("stream_weather") is None:
        return spark.createDataFrame([], ", ".join(map(" ".join, WEATHER_FIELDS)))
    return weather_table(store.read("stream_weather"))


# ----------------------------------------------------------------- density


def run_density_stream(files: DataFrame, airports: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Running airborne counts per airport and radius over a stream of poll
    documents.  The counts are kept in the checkpointed state; every batch
    stores them anew, a few rows."""
    states = flatten_states(_poll_documents(files))
    counts = proximity(states, airports, keep=()).groupBy("airport", "radius_km").agg(F.count(F.lit(1)).alias("records"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("stream_density", batch)

    _run(counts, checkpoint, handle, output_mode="complete")
    radii = F.array(*[F.lit(r).cast("bigint") for r in DENSITY_RADII_KM])
    grid = airports.select("airport", F.explode(radii).alias("radius_km"))
    found = store.latest("stream_density")
    if found is None:
        return grid.withColumn("records", F.lit(0).cast("bigint"))
    totals = files.sparkSession.read.parquet(found)
    return grid.join(totals, ["airport", "radius_km"], "left").select(
        "airport", "radius_km", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


# ----------------------------------------------------------------- profile


def run_profile_stream(files: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """The data-quality profile of a stream of poll documents.

    The state is one row per seen aircraft (null icao24 included) with its
    partial counters, plus one row counting the polls; the exact profile is
    their sum and the number of aircraft rows."""
    spark = files.sparkSession
    parsed = _poll_documents(files).where(F.col("accepted"))
    rows = parsed.select(F.posexplode_outer("states").alias("pos", "s")).select("pos", "s.*")
    real = F.col("pos").isNotNull()
    g = F.col("on_ground")
    vr_null = F.col("vertical_rate").isNull()

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_aircraft = rows.groupBy(real.alias("real"), F.when(real, F.col("icao24")).alias("icao24")).agg(
        count_if(~real | (F.col("pos") == 0)).alias("snapshots"),
        F.count(F.col("pos")).alias("records"),
        count_if(real & g).alias("on_ground"),
        count_if(real & ~g).alias("airborne"),
        count_if(real & F.col("latitude").isNull()).alias("missing_latitude"),
        count_if(real & F.col("longitude").isNull()).alias("missing_longitude"),
        count_if(real & F.col("callsign").isNull()).alias("missing_callsign"),
        count_if(real & F.col("velocity").isNull()).alias("missing_velocity"),
        count_if(real & vr_null).alias("missing_vertical_rate"),
        count_if(real & vr_null & g).alias("missing_vertical_rate_ground"),
        count_if(real & vr_null & ~g).alias("missing_vertical_rate_airborne"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write("stream_profile_state", batch)

    _run(per_aircraft, checkpoint, handle, output_mode="complete")
    found = store.latest("stream_profile_state")
    if found is None:
        return spark.createDataFrame([tuple([0] * len(PROFILE_COLUMNS))], ", ".join(f"{c} bigint" for c in PROFILE_COLUMNS))
    state = spark.read.parquet(found)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in PROFILE_COLUMNS if c != "unique_aircraft"]
    out = state.agg(*sums, F.count(F.when(F.col("real"), 1)).cast("bigint").alias("unique_aircraft"))
    return out.select(*PROFILE_COLUMNS)


# -------------------------------------------------------------- approaches


def run_approaches_stream(states: DataFrame, airports: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep the approaches current from a stream of state vectors.

    The checkpointed state holds the points of every track by hour.  A batch
    hands on only the hours it adds points to, whole; their summaries then bring
    the stored sessions up to date.  So no stored point is read again, and a late
    row may still change or remove an approach reported earlier."""
    points = batch_points(_spread(states, "record_id"), airports)
    values = [c for c in POINT_COLUMNS if c not in TRACK_KEYS]
    hours = points.groupBy(*TRACK_KEYS, hour_of("snapshot_time").alias("hour")).agg(F.collect_list(F.struct(*values)).alias("points"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        fold_hours(store, summarize_hours(batch.select(*TRACK_KEYS, F.inline("points"))), batch_id)

    _run(hours, checkpoint, handle, output_mode="update", state_on_disk=True)
    found = store.latest("track_sessions")
    if found is None:
        return states.sparkSession.createDataFrame([], ", ".join(map(" ".join, APPROACH_FIELDS))).drop("approach_id")
    return approaches_table(landed(store.spark.read.parquet(found))).drop("approach_id")
