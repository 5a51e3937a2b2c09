"""What departs from the usual approach, and how soon an aircraft lands."""

import math
import random
from collections import defaultdict
from statistics import median

import pytest

from tests import brute_force
from tests.conftest import data_dir
from touchdown.operators.medians import exact_medians
from touchdown.operators.traffic import forecast_landings
from touchdown.plans import inputs, traffic_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def approaches(request, spark):
    """The landing and airborne points of every Lisbon approach, by session."""
    folder = data_dir(request.param)
    states = inputs.aircraft_states(spark, folder).toPandas().astype(object)
    place = next((r.latitude, r.longitude) for r in inputs.airports(spark, folder).collect() if r.airport == "LIS")
    found = {}
    for icao24, callsign, session, points in brute_force.sessions(states, *place):
        if approach := brute_force.approach(points):
            found[icao24, callsign, session] = approach[0], [p for p in approach[1] if p["g"] is False]
    return folder, found


def test_medians(spark):
    draw = random.Random(4)
    rows = [(k, v) for k in range(6) for v in [draw.choice([draw.gauss(0, 5), round(draw.gauss(0, 1)), 1e300, -math.inf]) * 1.0 for _ in range(k * 37 + 1)]]
    odd = [(0, None), (1, math.nan), (7, None), (None, 1.0)]
    got = exact_medians(spark.createDataFrame(rows + odd, "k int, v double"), ["k"], "v").collect()
    want = {k: [v for key, v in rows if key == k] for k in range(6)}
    assert {r.k: (r["values"], r.median) for r in got if r.k is not None} == {k: (len(v), median(v)) for k, v in want.items()}


def test_unusual_approaches(spark, approaches):
    folder, found = approaches
    rings = defaultdict(list)
    for _, points in found.values():
        for p in points:
            rings[int(p["d"])].append(p)
    usual = {(km, c): median(v) for km, points in rings.items() for c in ("alt", "vel") if (v := [p[c] for p in points if p[c] is not None])}
    want = {}
    for key, (_, points) in found.items():
        alt, vel = ([p[c] - usual[int(p["d"]), c] for p in points if p[c] is not None] for c in ("alt", "vel"))
        mean = lambda off: pytest.approx(sum(map(abs, off)) / len(off)) if off else None
        want[key] = (mean(alt), mean(vel), max(0, *alt, 0) if alt else None, max(0, *(-a for a in alt), 0) if alt else None)
    got = traffic_jobs.unusual_approaches(spark, folder).collect()
    assert sorted(r.approach_id for r in got) == list(range(1, len(found) + 1))
    assert {tuple(r)[1:4]: tuple(r)[4:] for r in got} == want


def test_forecast(spark, approaches):
    folder, found = approaches
    split = max(landing["t"] for landing, _ in found.values()) - 604800
    learned = [landing["t"] - p["t"] for landing, points in found.values() if landing["t"] <= split for p in points]
    want = {p["o"]: landing["t"] - p["t"] for landing, points in found.values() if landing["t"] > split for p in points}
    got = traffic_jobs.arrival_forecast(spark, folder).collect()
    assert len(got) == len(want) and {r.record_id: r.seconds_to_landing for r in got} == want
    assert all(r.predicted_seconds >= 0 for r in got)
    error = median(abs(r.predicted_seconds - r.seconds_to_landing) for r in got)
    assert len(learned) > 1000 and error <= median(abs(median(learned) - s) for s in want.values()) / 4


def test_forecast_with_little_to_learn(spark):
    schema = "record_id long, on_ground boolean, snapshot_time long, detected_landing_time long, distance_km double, velocity double"
    old = [(1, False, 0, 100, 5.5, 80.0), (2, False, 40, 100, 2.5, None), (3, True, 100, 100, 0.1, 5.0)]
    new = [(4, False, 10**6 - 70, 10**6, 5.1, math.nan), (5, False, 10**6 - 90, 10**6, 30.0, None)]
    predicted = lambda rows: {r.record_id: r.predicted_seconds for r in forecast_landings(spark.createDataFrame(rows, schema)).collect()}
    assert predicted(old + new) == {4: 100.0, 5: 80.0}
    assert predicted(new) == {4: None, 5: None}
    assert predicted([]) == {}
