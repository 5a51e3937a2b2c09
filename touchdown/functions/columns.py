"""Small column expressions: text cleaning, time conversion, measure checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchdown.schemas import MEASURES, SENTINEL

# Unicode white space (the White_Space property) at either end: spaces, tabs,
# line breaks, no-break spaces and the other Unicode spaces.
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_whitespace(c) -> Column:
    """Remove white space at both ends, Unicode included; null stays null and a
    blank text becomes ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def epoch_to_timestamp(c) -> Column:
    """Epoch seconds to a UTC timestamp, independent of the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(c)


def floor_hour_timestamp(c) -> Column:
    """Epoch seconds floored to the whole UTC hour, as a timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(c - F.pmod(c, F.lit(3600)))


def timestamp_to_epoch(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_seconds(c)


def parse_hour_key(c) -> Column:
    """Read a zone-less 'yyyy-MM-ddTHH:mm' key as UTC; null when it is not such a
    key naming a real time."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmX")),
    )


def any_measure_present(prefix: str = "") -> Column:
    """True when at least one of the eight measures is not null."""
    present = F.lit(False)
    for m in MEASURES:
        present = present | F.col(prefix + m).isNotNull()
    return present


def all_measures_null(prefix: str = "") -> Column:
    return ~any_measure_present(prefix)


def sentinel_to_null(name: str) -> Column:
    """The measure with the feed's -99 sentinel turned into null."""
    c = F.col(name)
    return F.when(c == F.lit(SENTINEL), F.lit(None)).otherwise(c).alias(name)


def utc_day(epoch_seconds) -> Column:
    """UTC calendar day of an epoch second."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))
