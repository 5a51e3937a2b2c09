"""One plausible record per aircraft and poll time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchdown.functions.geodesy import real_position, with_geodesic_km
from touchdown.schemas import TRACK_CHUNK_SECONDS

#: No aircraft of the feed flies faster over the ground (m/s).
MAX_SPEED = 400.0


def judged_states(states: DataFrame, max_speed: float = MAX_SPEED, chunk_seconds: int = TRACK_CHUNK_SECONDS) -> DataFrame:
    """Every state with a ``reason`` to drop it, null for those to keep:

    * ``position``: half a position, one out of range, or exactly 0/0;
    * ``repeat``: another report of the same aircraft and time is better: it has a
      position, was heard of later, or came first;
    * ``jump``: both the way from the aircraft's position before and the way to
      the one after need more than ``max_speed``.

    States without an aircraft or time cannot be compared and stay, unless their
    position is bad.  Rows are spread by aircraft and hour; neighbours across
    hours come from one small row per aircraft and hour, so an aircraft that
    reports all day is never in one task."""
    lat, lon, time = F.col("latitude"), F.col("longitude"), F.col("snapshot_time")
    nowhere = lat.isNull() & lon.isNull()
    known = F.col("icao24").isNotNull() & time.isNotNull()
    chunk = ["icao24", "__chunk"]
    bad = F.when(~nowhere & ~real_position(), "position")
    rows = states.select("*", bad.alias("reason"), F.floor(time / chunk_seconds).alias("__chunk")).repartition(*chunk)

    compared = known & F.col("reason").isNull()
    best_first = Window.partitionBy(*chunk, "snapshot_time", compared).orderBy(
        nowhere, F.col("last_contact").desc_nulls_last(), F.col("record_id").asc_nulls_last()
    )
    repeat = compared & (F.row_number().over(best_first) > 1)
    rows = rows.withColumn("reason", F.when(repeat, "repeat").otherwise(F.col("reason")))

    on_track = known & F.col("reason").isNull() & ~nowhere
    fix = F.struct(time.alias("t"), lat.alias("lat"), lon.alias("lon"))
    by_time = Window.partitionBy(*chunk, "__on_track").orderBy("snapshot_time")
    rows = rows.withColumn("__on_track", on_track)
    rows = rows.withColumns({"__before": F.lag(fix).over(by_time), "__after": F.lead(fix).over(by_time)})
    edges = rows.where("__on_track").groupBy(*chunk).agg(F.min_by(fix, time).alias("first"), F.max_by(fix, time).alias("last"))
    by_chunk = Window.partitionBy("icao24").orderBy("__chunk")
    edges = edges.select(*chunk, F.lag("last").over(by_chunk).alias("__earlier"), F.lead("first").over(by_chunk).alias("__later"))
    rows = rows.join(edges, chunk, "left")
    before, after = F.coalesce("__before", "__earlier"), F.coalesce("__after", "__later")
    rows = rows.select(*states.columns, "reason", *(F.when(F.col("__on_track"), side).alias(name) for name, side in (("__before", before), ("__after", after))))

    # The way on matters only where the way there was too fast; a null position costs nothing.
    start = rows.select("*", *(F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in ("__before", "__after") for part in ("t", "lat", "lon")))
    there = with_geodesic_km(start, "__there", "__before_lat", "__before_lon", "latitude", "longitude")
    fast = F.col("__there") * 1000 > max_speed * (time - F.col("__before_t"))
    there = there.withColumn("__after_lat", F.when(fast, F.col("__after_lat")))
    on = with_geodesic_km(there, "__on", "__after_lat", "__after_lon", "latitude", "longitude")
    jump = F.col("__on") * 1000 > max_speed * (F.col("__after_t") - time)
    return on.select(*states.columns, F.when(jump, "jump").otherwise(F.col("reason")).alias("reason"))
