"""Flights, minute positions, clean states and the traffic map equal plain loops over all rows."""

import math
from collections import defaultdict
from itertools import groupby

import pytest

from tests.brute_force import _none, strip, vincenty_km
from tests.conftest import data_dir
from touchdown.operators.cleaning import judged_states
from touchdown.operators.flights import positions_by_minute
from touchdown.plans import inputs, state_jobs, traffic_jobs
from touchdown.sources.store import store_for


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    folder = data_dir(request.param)
    airports = {r.airport: (r.latitude, r.longitude) for r in inputs.airports(spark, folder).collect()}
    return folder, [r.asDict() for r in inputs.aircraft_states(spark, folder).collect()], airports


def _valid(r):
    lat, lon = _none(r["latitude"]), _none(r["longitude"])
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0)


def _km(a, b):
    return vincenty_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])


def _tracks(rows):
    """Records at a usable position by aircraft and trimmed callsign, in order."""
    found = defaultdict(list)
    for r in rows:
        if r["callsign"] is not None and _valid(r):
            found[r["icao24"], strip(r["callsign"])].append(r)
    for track in found.values():
        track.sort(key=lambda r: (r["snapshot_time"], r["record_id"]))
    return found


def _nearest(record, airports):
    near = [(vincenty_km(record["latitude"], record["longitude"], *at), code) for code, at in airports.items()] if record else []
    return min(((km, code) for km, code in near if km <= 10), default=(None, None))[1]


def test_flights(spark, tables):
    folder, rows, airports = tables
    want = {}
    for track, records in _tracks([r for r in rows if r["on_ground"] is not None]).items():
        sessions = [[]]
        for r in records:
            if sessions[-1] and r["snapshot_time"] - sessions[-1][-1]["snapshot_time"] > 3600:
                sessions.append([])
            sessions[-1].append(r)
        for session in sessions:
            runs = [(ground, list(run)) for ground, run in groupby(session, key=lambda r: r["on_ground"])]
            for i, (ground, run) in enumerate(runs):
                if not ground:
                    before = runs[i - 1][1][-1] if i else None
                    after = runs[i + 1][1][0] if i + 1 < len(runs) else None
                    heights = [h for r in run if (h := _none(r["baro_altitude"])) is not None]
                    want[run[0]["record_id"]] = (
                        *track, run[0]["snapshot_time"], run[-1]["snapshot_time"], len(run), pytest.approx(sum(map(_km, run, run[1:])), rel=1e-8, abs=1e-9),
                        max(heights, default=None), _nearest(before, airports), _nearest(after, airports),
                    )
    got = [tuple(r) for r in traffic_jobs.build_flights(spark, folder).collect()]
    assert len(got) == len(want) and {r[0]: r[1:] for r in got} == want
    assert any(r[8] for r in got) and any(r[9] for r in got)


def test_positions_by_minute(spark, tables):
    folder, rows, _ = tables
    want = {}
    for track, records in _tracks(rows).items():
        first = [next(same) for _, same in groupby(records, key=lambda r: r["snapshot_time"])]
        for a, b in zip(first, [*first[1:], None]):
            t, values = a["snapshot_time"], [_none(a[c]) for c in ("latitude", "longitude", "baro_altitude")]
            if t % 60 == 0:
                want[*track, t] = (*values, a["on_ground"], True)
            if b and b["snapshot_time"] - t <= 300:
                ends = [_none(b[c]) for c in ("latitude", "longitude", "baro_altitude")]
                for minute in range(t // 60 * 60 + 60, b["snapshot_time"], 60):
                    share = (minute - t) / (b["snapshot_time"] - t)
                    between = (None if x is None or y is None else pytest.approx(x + (y - x) * share) for x, y in zip(values, ends))
                    want[*track, minute] = (*between, a["on_ground"], False)
    got = [tuple(r) for r in traffic_jobs.positions_by_minute(spark, folder).collect()]
    assert len(got) == len(want) and {r[:3]: r[3:] for r in got} == want
    assert {r[7] for r in got} == {True, False}


def test_positions_across_hours(spark):
    rows = [("a", "X ", i, t, 1.0 + i, 2.0, math.nan, False) for i, t in enumerate([3500, 3650, 3951, 7199, 7200])]
    table = spark.createDataFrame(rows, "icao24 string, callsign string, record_id long, snapshot_time long, latitude double, longitude double, baro_altitude double, on_ground boolean")
    got = sorted((r.minute, round(r.latitude, 6), r.baro_altitude, r.measured) for r in positions_by_minute(table).collect())
    assert got == [(3540, 1.266667, None, False), (3600, 1.666667, None, False), (7200, 5.0, None, True)]
    assert positions_by_minute(table.limit(0)).count() == 0


def _reasons(rows):
    """Why each record is dropped, by the plain rules."""
    reasons, left = {}, defaultdict(list)
    for r in rows:
        nowhere = r["latitude"] is None and r["longitude"] is None
        if not nowhere and not _valid(r):
            reasons[r["record_id"]] = "position"
        else:
            left[r["icao24"], r["snapshot_time"]].append((nowhere, -r["last_contact"], r["record_id"], r))
    tracks = defaultdict(list)
    for (icao24, time), same in sorted(left.items()):
        same.sort(key=lambda s: s[:3])
        reasons.update((s[2], "repeat") for s in same[1:])
        if not same[0][0]:
            tracks[icao24].append(same[0][3])
    for track in tracks.values():
        fast = [_km(a, b) * 1000 / (b["snapshot_time"] - a["snapshot_time"]) > 400 for a, b in zip(track, track[1:])]
        reasons.update((r["record_id"], "jump") for r, there, on in zip(track[1:], fast, fast[1:]) if there and on)
    return reasons


def test_clean_states(spark, tables):
    folder, rows, _ = tables
    want = _reasons(rows)
    kept = state_jobs.clean_states(spark, folder)
    assert kept.columns == inputs.aircraft_states(spark, folder).columns
    assert sorted(r.record_id for r in kept.collect()) == sorted(r["record_id"] for r in rows if r["record_id"] not in want)
    dropped = store_for(spark, folder, "clean_states").read("states_quarantine")
    assert {r.record_id: r.reason for r in dropped.collect()} == want


def test_jumps_and_repeats(spark):
    columns = ["record_id", "icao24", "snapshot_time", "last_contact", "latitude", "longitude"]
    rows = [
        (1, "a", 0, 0, 38.0, -9.0), (2, "a", 3590, 0, 38.0, -9.0), (3, "a", 3605, 0, 39.0, -9.0), (4, "a", 3610, 0, 38.0, -9.0),
        (5, "a", 3610, 9, None, None), (6, "a", 3610, 0, 38.5, -9.0), (7, "a", 7300, 0, 0.0, 0.0), (8, "a", 7300, 0, None, -9.0), (9, "a", 7300, 0, 38.0, 181.0),
        (10, "b", 0, 0, 10.0, 10.0), (11, "b", 1, 0, 20.0, 10.0), (12, "b", 2, 0, 30.0, 10.0), (13, "b", 3, 0, 30.0, 10.0),
        (14, None, 0, 0, 38.0, -9.0), (15, None, 0, 0, 38.0, -9.0), (16, "c", 5, 1, None, None), (17, "c", 5, 2, None, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, icao24 string, snapshot_time long, last_contact long, latitude double, longitude double")
    got = {r.record_id: r.reason for r in judged_states(table).collect()}
    want = _reasons([dict(zip(columns, r)) for r in rows if r[1]])
    assert len(got) == len(rows) and {k: v for k, v in got.items() if v} == want
    assert want == {3: "jump", 5: "repeat", 6: "repeat", 7: "position", 8: "position", 9: "position", 11: "jump", 16: "repeat"}


def test_airspace_load(spark, tables):
    folder, rows, _ = tables
    cells = defaultdict(list)
    for r in rows:
        if r["on_ground"] is False and _valid(r):
            cells[math.floor(r["latitude"] * 8) / 8, math.floor(r["longitude"] * 8) / 8].append(r)
    want = {}
    for cell, records in cells.items():
        minutes = defaultdict(set)
        for r in records:
            minutes[r["snapshot_time"] // 60 * 60].add(r["icao24"])
        peak = max(minutes, key=lambda m: (len(minutes[m]), -m))
        want[cell] = (len(records), len({r["icao24"] for r in records}), len(minutes[peak]), peak)
    got = [tuple(r) for r in traffic_jobs.airspace_load(spark, folder).collect()]
    assert len(got) == len(want) and {r[:2]: r[2:] for r in got} == want
