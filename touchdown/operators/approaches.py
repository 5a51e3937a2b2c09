"""From state vectors to one summary row per approach."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.operators.numbering import dense_ids
from touchdown.sources.store import materialize
from touchdown.operators.tracks import (
    MAX_CHUNK_ROWS,
    airport_points,
    approach_points,
    in_airport_boxes,
    landing_candidates,
    landing_events,
    sessionize,
    summarize_approaches,
    track_points,
)
from touchdown.schemas import (
    APPROACH_FIELDS,
    APPROACH_RADIUS_KM,
    DEFAULT_AIRPORT,
    LANDING_RADIUS_KM,
    SESSION_GAP_SECONDS,
    TRACK_CHUNK_SECONDS,
)

FIRST_GROUND = "first_ground"
DETECTED = "detected"


@dataclass(frozen=True)
class ApproachRules:
    """Parameters of landing detection."""

    approach_km: float = APPROACH_RADIUS_KM
    landing_km: float = LANDING_RADIUS_KM
    gap_seconds: int = SESSION_GAP_SECONDS
    chunk_seconds: int = TRACK_CHUNK_SECONDS
    max_chunk_rows: int = MAX_CHUNK_ROWS


@dataclass
class ApproachStages:
    """Every intermediate of the approach job, for reports that need them."""

    points: DataFrame
    sessions: DataFrame
    candidates: DataFrame
    landings: DataFrame
    approach_points: DataFrame
    summaries: DataFrame


def approach_stages(
    states: DataFrame,
    airports: DataFrame,
    codes: Sequence[str] | None = (DEFAULT_AIRPORT,),
    order: Sequence[str] = ("snapshot_time", "record_id"),
    rules: ApproachRules = ApproachRules(),
    materialize_steps: bool = True,
) -> ApproachStages:
    """Build points, sessions, landings and approach summaries for the airports
    in ``codes`` (all airports when None).  ``order`` is the time column then
    the source-order tie-breakers.

    With ``materialize_steps`` the points near the airports and their sessions
    are checkpointed: both feed several later joins, and a checkpoint is also
    where a long job resumes after losing executors."""
    order = list(order)
    # Only the columns the rules read travel on: the scan prunes the rest, and the
    # materialized points stay narrow.
    used = dict.fromkeys(
        [*order, "icao24", "callsign", "latitude", "longitude", "on_ground", "baro_altitude", "velocity", "vertical_rate"]
    )
    near = in_airport_boxes(states.select(*used), airports, codes, rules.approach_km)
    pts = track_points(near, airport_points(airports, codes), rules.approach_km)
    if materialize_steps:
        pts = materialize(pts)
    sess = sessionize(
        pts,
        order=order,
        gap_seconds=rules.gap_seconds,
        chunk_seconds=rules.chunk_seconds,
        max_chunk_rows=rules.max_chunk_rows,
    )
    if materialize_steps:
        sess = materialize(sess)
    cands = landing_candidates(sess, rules.landing_km)
    carry = list(dict.fromkeys([order[0], "distance_km", "baro_altitude", "velocity", *order[1:]]))
    events = landing_events(cands, order=order, carry=carry)
    apts = approach_points(sess, events, time_col=order[0])
    summ = summarize_approaches(apts, order=order)
    return ApproachStages(pts, sess, cands, events, apts, summ)


def number_approaches(summaries: DataFrame, per_airport: bool = False) -> DataFrame:
    """approach_id 1..n by detected landing time, then icao24, callsign, session;
    restarting per airport when ``per_airport``."""
    t = F.col("detected_landing_time")
    return dense_ids(
        summaries,
        "approach_id",
        order=[t, "icao24", "callsign", "session"],
        bucket=F.floor(t / F.lit(3600)),
        partition=["airport"] if per_airport else [],
    )


def approaches_table(
    summaries: DataFrame,
    landing_point: str = FIRST_GROUND,
    per_airport: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The approaches table: numbered summaries in the 17 table columns, then
    the ``extra`` columns of the summaries.

    ``landing_point`` chooses where landing_time comes from: the first ground
    point of the approach (the table's rule, which may precede the detected
    landing when a session starts on the ground) or the detected landing."""
    numbered = number_approaches(summaries, per_airport)
    if landing_point == DETECTED:
        numbered = numbered.withColumn("landing_time", F.col("detected_landing_time")).withColumn(
            "duration_seconds", F.col("landing_time") - F.col("start_time")
        )
    elif landing_point != FIRST_GROUND:
        raise ValueError(f"landing_point must be {FIRST_GROUND!r} or {DETECTED!r}")
    return numbered.select(*[F.col(n).cast(t).alias(n) for n, t in APPROACH_FIELDS], *extra)


def detect_approaches(
    states: DataFrame,
    airports: DataFrame,
    codes: Sequence[str] | None = (DEFAULT_AIRPORT,),
    order: Sequence[str] = ("snapshot_time", "record_id"),
    rules: ApproachRules = ApproachRules(),
    landing_point: str = FIRST_GROUND,
) -> DataFrame:
    """Approaches table for the airports in ``codes`` (ids per airport when
    several airports are asked for)."""
    stages = approach_stages(states, airports, codes, order, rules)
    per_airport = codes is None or len(codes) != 1
    return approaches_table(stages.summaries, landing_point, per_airport)
