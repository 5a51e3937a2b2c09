"""Poll documents of the position feed: validation, flattening and packing.

A poll document is ``{"timestamp": epoch s, "aircraft_count": n, "states": [..]}``.
Documents are parsed once into a VARIANT; every check and the typed state
array are read from it, so each body is parsed a single time per job (plus
the completeness re-parse of ``parse_object``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.functions.json_docs import accept_repeated_keys, is_json_integer, parse_object, variant_kind
from touchdown.schemas import STATE_NAMES, STATE_STRUCT_DDL

# Reasons a poll document is set aside, in the order they are checked.
UNPARSEABLE = "unparseable"
BAD_TIMESTAMP = "bad_timestamp"
BAD_STATES = "bad_states"
COUNT_MISMATCH = "count_mismatch"


def parse_snapshot_files(files: DataFrame, body: str = "body") -> DataFrame:
    """Add the parsed fields of each poll document.

    New columns: ``snapshot_time`` (the document's integer timestamp),
    ``aircraft_count`` (declared, null if absent), ``states`` (typed array of
    state structs; unknown keys ignored, absent keys null), ``state_count``,
    and ``reason``: null for a usable document, else the first failed check.
    ``accepted`` is true when the states job can use the document (a count
    mismatch is reported but does not stop it).
    """
    accept_repeated_keys(files.sparkSession)
    value, complete = parse_object(body)
    doc = files.withColumn("__doc", F.when(complete, value))
    ts = F.try_variant_get("__doc", "$.timestamp", "variant")
    states = F.try_variant_get("__doc", "$.states", f"array<{STATE_STRUCT_DDL}>")
    declared = F.try_variant_get("__doc", "$.aircraft_count", "variant")
    parsed = doc.select(
        "*",
        (declared.isNotNull() & (variant_kind(declared) != "VOID")).alias("__declared"),
        F.try_variant_get("__doc", "$.aircraft_count", "double").alias("__count"),
        F.when(is_json_integer(ts), F.try_variant_get("__doc", "$.timestamp", "bigint")).alias(
            "snapshot_time"
        ),
        F.try_variant_get("__doc", "$.aircraft_count", "bigint").alias("aircraft_count"),
        states.alias("states"),
    ).withColumn("state_count", F.size("states"))
    # An element that is not an object (JSON null included) becomes a null struct.
    bad_states = F.col("states").isNull() | F.exists("states", lambda s: s.isNull())
    reason = (
        F.when(F.col("__doc").isNull(), F.lit(UNPARSEABLE))
        .when(F.col("snapshot_time").isNull(), F.lit(BAD_TIMESTAMP))
        .when(bad_states, F.lit(BAD_STATES))
        .when(
            F.col("__declared") & ~F.col("__count").eqNullSafe(F.col("state_count").cast("double")),
            F.lit(COUNT_MISMATCH),
        )
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn(
            "accepted",
            F.col("reason").isNull() | (F.col("reason") == F.lit(COUNT_MISMATCH)),
        )
        .drop("__doc", "__declared", "__count")
    )


def rejected_snapshot_files(parsed: DataFrame) -> DataFrame:
    """The quarantine of the states job: file_name and reason of unusable documents."""
    return parsed.where(~F.col("accepted")).select("file_name", "reason")


def flatten_states(parsed: DataFrame) -> DataFrame:
    """One row per state of every accepted document: file_name, position
    (0-based index in the array), snapshot_time, then the state fields as the
    feed reported them.  Repeated files and repeated states are all kept."""
    return (
        parsed.where(F.col("accepted"))
        .select("file_name", "snapshot_time", F.posexplode("states").alias("position", "s"))
        .select(
            "file_name",
            F.col("position").cast("bigint").alias("position"),
            "snapshot_time",
            *[F.col("s." + n).alias(n) for n in STATE_NAMES],
        )
    )


def pack_snapshots(states: DataFrame, order_col: str = "record_id") -> DataFrame:
    """Group state rows into one poll envelope per snapshot_time:
    snapshot_time, aircraft_count and the states array in ``order_col`` order.

    One envelope holds the aircraft of one poll, a size the feed bounds."""
    packed = states.groupBy("snapshot_time").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col(order_col).alias("__order"),
                    *[F.col(n) for n in STATE_NAMES],
                )
            )
        ).alias("__states")
    )
    return packed.select(
        "snapshot_time",
        F.size("__states").cast("bigint").alias("aircraft_count"),
        F.transform("__states", lambda s: s.dropFields("__order")).alias("states"),
    )
