"""Data-quality profiles and traffic density over state vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.functions.columns import strip_whitespace, utc_day
from touchdown.operators.tracks import airport_points, near_airports
from touchdown.schemas import DENSITY_RADII_KM

PROFILE_COLUMNS = [
    "snapshots",
    "records",
    "unique_aircraft",
    "on_ground",
    "airborne",
    "missing_latitude",
    "missing_longitude",
    "missing_callsign",
    "missing_velocity",
    "missing_vertical_rate",
    "missing_vertical_rate_ground",
    "missing_vertical_rate_airborne",
]


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def state_counts() -> list[Column]:
    """Counters over raw state values, all partial aggregates."""
    g = F.col("on_ground")
    vr_null = F.col("vertical_rate").isNull()
    return [
        F.count(F.lit(1)).alias("records"),
        _count_if(g).alias("on_ground"),
        _count_if(~g).alias("airborne"),
        _count_if(F.col("latitude").isNull()).alias("missing_latitude"),
        _count_if(F.col("longitude").isNull()).alias("missing_longitude"),
        _count_if(F.col("callsign").isNull()).alias("missing_callsign"),
        _count_if(F.col("velocity").isNull()).alias("missing_velocity"),
        _count_if(vr_null).alias("missing_vertical_rate"),
        _count_if(vr_null & g).alias("missing_vertical_rate_ground"),
        _count_if(vr_null & ~g).alias("missing_vertical_rate_airborne"),
    ]


def unique_with_null(col: str) -> Column:
    """Exact distinct values of ``col``, a null counted as one more value.
    Spark plans the distinct count with a partial aggregate per value first, so
    a value repeated a billion times costs one row per task before the shuffle."""
    return F.count_distinct(F.col(col)) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def profile_counts(snapshots: Column) -> list[Column]:
    """The profile columns as one aggregate; ``snapshots`` counts the polls."""
    return [
        snapshots.alias("snapshots"),
        *state_counts()[:1],
        F.coalesce(unique_with_null("icao24"), F.lit(0)).alias("unique_aircraft"),
        *state_counts()[1:],
    ]


def profile(states: DataFrame, snapshots: Column) -> DataFrame:
    """The one-row quality profile of a state table, in one aggregate.
    ``snapshots`` is an aggregate over ``states`` counting the polls."""
    out = states.agg(*profile_counts(snapshots))
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in PROFILE_COLUMNS])


def daily_profile(states: DataFrame) -> DataFrame:
    """Per UTC day of snapshot_time: records, distinct aircraft, ground states
    and missing values, in one aggregate."""
    g = F.col("on_ground")
    return (
        states.withColumn("day", utc_day("snapshot_time"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("icao24").alias("aircraft"),
            _count_if(g).alias("on_ground"),
            _count_if(~g).alias("airborne"),
            _count_if(F.col("latitude").isNull()).alias("missing_position"),
            _count_if(F.col("callsign").isNull()).alias("missing_callsign"),
            _count_if(F.col("vertical_rate").isNull()).alias("missing_vertical_rate"),
        )
    )


def airborne_positioned(states: DataFrame) -> DataFrame:
    """Airborne records with a position: on_ground false and both coordinates."""
    return states.where(
        F.coalesce(~F.col("on_ground"), F.lit(False))
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )


def proximity(
    states: DataFrame,
    airports: DataFrame,
    radii: Sequence[int] = DENSITY_RADII_KM,
    keep: Sequence[str] = ("record_id",),
) -> DataFrame:
    """One row per (airborne record, airport, radius) with the record within the
    radius: ``keep`` columns, airport, radius_km, distance_km.  The distance is
    computed once per pair, before the radii fan out."""
    radii = sorted(int(r) for r in radii)
    pairs = near_airports(
        airborne_positioned(states).select(*keep, "latitude", "longitude"),
        airport_points(airports),
        float(max(radii)),
    )
    # The radii that hold the record fan out as a generator, not as a filter over
    # the distance chain, which keeps Catalyst's constraint inference small.
    holding = F.filter(
        F.array(*[F.lit(r).cast("bigint") for r in radii]), lambda r: r >= F.col("distance_km")
    )
    return pairs.select(*keep, "airport", "distance_km", F.explode(holding).alias("radius_km")).select(
        *keep, "airport", "radius_km", "distance_km"
    )


def density(
    states: DataFrame,
    airports: DataFrame,
    radii: Sequence[int] = DENSITY_RADII_KM,
    by: Sequence[Column] = (),
) -> DataFrame:
    """Airborne records within each radius of each airport (cumulative, edge
    included).  Without ``by`` every (airport, radius) pair is returned, zeros
    included; with ``by`` (e.g. an hour column) only non-empty groups."""
    by = list(by)
    names = [f"__by{i}" for i in range(len(by))]
    extra = states.select("*", *[b.alias(n) for b, n in zip(by, names)])
    near = proximity(extra, airports, radii, keep=names)
    counts = near.groupBy("airport", "radius_km", *names).agg(F.count(F.lit(1)).alias("records"))
    if by:
        return counts
    grid = airports.select(
        "airport", F.explode(F.array(*[F.lit(int(r)) for r in radii])).alias("radius_km")
    ).select("airport", F.col("radius_km").cast("bigint").alias("radius_km"))
    return grid.join(counts, ["airport", "radius_km"], "left").select(
        "airport", "radius_km", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def duplicate_states(states: DataFrame, order: str = "record_id") -> DataFrame:
    """Groups of two or more rows sharing (icao24, callsign, snapshot_time), raw
    callsign, null equal to null: rows, distinct_rows (distinct full rows
    ignoring ``order``) and first_record_id.

    Two aggregations and no join: identical rows collapse first (with their
    count and smallest ``order``), then collapse to the key."""
    key = ["icao24", "callsign", "snapshot_time"]
    others = [c for c in states.columns if c != order]
    versions = states.groupBy(*others).agg(
        F.count(F.lit(1)).alias("__n"), F.min(order).alias("__first")
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.sum("__n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("__first").alias("first_record_id"),
        )
        .where(F.col("rows") > 1)
        .select(*key, F.col("rows").cast("bigint"), "distinct_rows", "first_record_id")
    )


def callsign_forms(states: DataFrame) -> DataFrame:
    """Every raw callsign spelling (null is one value), its trimmed form and rows."""
    return states.groupBy("callsign").agg(F.count(F.lit(1)).alias("rows")).select(
        "callsign", strip_whitespace("callsign").alias("trimmed"), "rows"
    )


def unique_aircraft_by_day(states: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct icao24 per UTC day, by HyperLogLog++ (``rsd`` is its
    relative standard deviation): one small sketch per day, merged across tasks."""
    return (
        states.withColumn("day", utc_day("snapshot_time"))
        .groupBy("day")
        .agg(F.approx_count_distinct("icao24", rsd).cast("double").alias("aircraft"))
    )
