"""Encounters, traffic, turnarounds and the usual approach equal plain loops over all rows."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests import brute_force
from tests.conftest import data_dir
from touchdown.operators import traffic
from touchdown.plans import inputs, traffic_jobs

PLACES = {"lisbon": (38.77, -9.13), "cube edge": (0.0, 0.0), "180th meridian": (-17.0, 179.99), "pole": (89.95, 10.0)}


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.01")
    airports = {r.airport: (r.latitude, r.longitude) for r in inputs.airports(spark, folder).collect()}
    return folder, inputs.aircraft_states(spark, folder).toPandas().astype(object), airports


@pytest.mark.parametrize("place", PLACES)
def test_encounters(spark, place):
    lat, lon = PLACES[place]
    draw, rows = random.Random(1), []
    for number in range(150):
        spread = 0.15 if place != "pole" else 30
        at = (lat + draw.uniform(-0.05, 0.05), (lon + draw.uniform(-spread, spread) + 540) % 360 - 180)
        rows.append((f"a{draw.randrange(12):02d}", draw.randrange(4), draw.choice([1000.0, 1200.0, 1400.0, None]), *at, draw.choice([False] * 4 + [True, None])))
    rows += [("x", 0, 1000.0, 0.0, 0.0, False), ("y", 0, 1000.0, None, None, False), ("z", 0, 1000.0, 91.0, 0.0, False)]
    table = spark.createDataFrame(rows + rows[:9], "icao24 string, snapshot_time long, baro_altitude double, latitude double, longitude double, on_ground boolean")
    want = defaultdict(lambda: (9.3, 0.0))
    usable = [r for r in rows if r[5] is False and r[2] is not None and r[3] is not None and abs(r[3]) <= 90 and r[3:5] != (0.0, 0.0)]
    for a, b in combinations(sorted(usable), 2):
        if a[0] != b[0] and a[1] == b[1] and abs(a[2] - b[2]) < 300:
            km = brute_force.vincenty_km(*a[3:5], *b[3:5])
            if km < 9.3:
                want[a[0], b[0], a[1]] = min(want[a[0], b[0], a[1]], (km, abs(a[2] - b[2])))
    got = {tuple(r[:3]): (r.distance_km, r.altitude_difference) for r in traffic.close_encounters(table).collect()}
    assert got.keys() == want.keys() and len(got) > 5
    assert all(got[k] == pytest.approx(want[k]) for k in got)


def test_approach_traffic(spark, tables):
    folder, states, airports = tables
    approaches = brute_force.approaches(states, *airports["LIS"])
    near = [
        (r.snapshot_time, r.icao24) for r in states[states.on_ground.eq(False)].itertuples()
        if (km := brute_force.vincenty_km(brute_force._none(r.latitude), brute_force._none(r.longitude), *airports["LIS"])) is not None and km <= 40
    ]
    want, before = {}, None
    for a in approaches.itertuples():
        others = {i for t, i in near if a.start_time <= t <= a.detected and i != a.icao24}
        want[a.approach_id] = (a.icao24, len(others), None if before is None else a.detected - before)
        before = a.detected
    got = {r.approach_id: (r.icao24, r.other_aircraft, r.seconds_since_landing) for r in traffic_jobs.approach_traffic(spark, folder).collect()}
    assert got == want


def test_turnarounds(spark, tables):
    folder, states, airports = tables
    want = set()
    for airport, place in airports.items():
        events = defaultdict(list)
        for icao24, callsign, _, points in brute_force.sessions(states, *place):
            for p in points:
                takes_off = p["g"] is False and p["prev_g"] is True and p["prev_d"] <= 10
                if takes_off or brute_force.is_landing(p):
                    events[icao24].append((p["t"], p["o"], callsign, takes_off))
        for icao24, found in events.items():
            found.sort()
            for event, after in zip(found, [*found[1:], None]):
                if not event[3]:
                    next_ = (after[1], after[2], after[0], after[0] - event[0]) if after and after[3] else (None,) * 4
                    want.add((airport, icao24, event[1], event[2], event[0], *next_))
    assert {tuple(r) for r in traffic_jobs.aircraft_turnarounds(spark, folder).collect()} == want
    assert any(w[5] for w in want) and not all(w[5] for w in want)


def test_usual_approach(spark, tables):
    folder, states, airports = tables
    rings = defaultdict(list)
    for icao24, callsign, session, points in brute_force.sessions(states, *airports["LIS"]):
        found = brute_force.approach(points)
        for p in found[1] if found else []:
            if p["g"] is False:
                rings[int(p["d"])].append((p, (icao24, callsign, session)))
    rows = traffic_jobs.approach_profile(spark, folder).collect()
    assert {r.distance_km: (r.points, r.approaches) for r in rows} == {km: (len(x), len({k for _, k in x})) for km, x in rings.items()}
    for r in rows:
        for column, value, p in [("alt", r.altitude_p10, 10), ("alt", r.altitude_p50, 50), ("alt", r.altitude_p90, 90), ("vel", r.velocity_p50, 50), ("vr", r.vertical_rate_p50, 50)]:
            values = [x[column] for x, _ in rings[r.distance_km] if x[column] is not None]
            assert (value is None) == (not values)
            if values:
                assert sum(v <= value for v in values) >= (p - 1) * len(values) / 100 - 1
                assert sum(v >= value for v in values) >= (99 - p) * len(values) / 100 - 1
