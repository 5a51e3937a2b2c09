"""Reports and whole runs against plain loops over the same tables."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pandas as pd
import pytest

from tests import brute_force
from tests.conftest import data_dir
from touchdown.plans import analytical_jobs, approach_jobs, inputs, state_jobs, weather_jobs
from touchdown.schemas import ANALYTICAL_VIEW_COLUMNS, MEASURES
from touchdown.sources.tables import read_table


def _documents(rows, name):
    """Parsed bodies by name; those cut short are left out."""
    found = {}
    for row in rows:
        try:
            found[row[name]] = json.loads(row["body"])
        except json.JSONDecodeError:
            pass
    return found


@pytest.fixture(scope="module")
def world(spark):
    folder = data_dir("sf0.01")
    rows = {name: [r.asDict() for r in read_table(spark, folder, name).collect()] for name in ("airports", "snapshot_files", "weather_captures", "station_feed")}
    places = {a["airport"]: (a["latitude"], a["longitude"]) for a in rows["airports"]}
    states = inputs.aircraft_states(spark, folder).toPandas().astype(object)
    weather = {}
    for _, hours in sorted(_documents(rows["weather_captures"], "file_name").items()):
        for hour, entries in hours.items():
            for airport, observation in entries.items():
                if observation is not None:
                    weather.setdefault((airport, hour), observation)
    return folder, rows, places, states, brute_force.approaches(states, *places["LIS"]), weather


def _hour(epoch):
    return datetime.fromtimestamp(epoch // 3600 * 3600, timezone.utc).strftime("%Y-%m-%dT%H:%M")


def test_counts_by_stage_and_day(spark, world):
    folder, _, _, states, approaches, weather = world
    counts = {r.stage: r.rows for r in analytical_jobs.stage_counts(spark, folder).collect()}
    landed = len(approaches)
    lisbon = sum(airport == "LIS" for airport, _ in weather)
    assert counts == {"states": len(states), "weather": len(weather), "airport_weather": lisbon, "landings": landed, "approaches": landed, "analytical": landed}
    days = defaultdict(list)
    for a in approaches.itertuples():
        days[_hour(a.landing_time)[:10]].append(a)
    got = {str(r.day): (r.approaches, r.aircraft, r.mean_duration_seconds) for r in approach_jobs.daily_approach_counts(spark, folder).collect()}
    assert got == {d: (len(x), len({a.icao24 for a in x}), pytest.approx(sum(a.duration_seconds for a in x) / len(x))) for d, x in days.items()}


def test_lists_of_approaches(spark, world):
    folder, _, places, states, approaches, _ = world
    keys = ["approach_id", "icao24", "callsign", "session", "landing_time", "points"]
    preview = approach_jobs.preview_approaches(spark, folder).select(*keys).collect()
    assert [tuple(r) for r in preview] == [tuple(a) for a in approaches[keys].head(10).itertuples(index=False)]
    early = {a.approach_id for a in approaches.itertuples() if a.landing_time < a.detected}
    assert {r.approach_id for r in approach_jobs.ground_start_approaches(spark, folder).collect()} == early
    repeated = {}
    for icao24, callsign, session, points in brute_force.sessions(states, *places["LIS"]):
        times = [p["t"] for p in points if brute_force.is_landing(p)]
        if len(times) > 1:
            repeated[icao24, callsign, session] = (len(times), min(times), max(times))
    assert {tuple(r[:3]): tuple(r[3:]) for r in approach_jobs.repeat_landings(spark, folder).collect()} == repeated


def test_view_of_approaches_beside_their_weather(spark, world):
    folder, _, _, _, approaches, weather = world
    rows = {r.approach_id: r for r in analytical_jobs.analytical_view(spark, folder).collect()}
    assert list(next(iter(rows.values())).asDict()) == ANALYTICAL_VIEW_COLUMNS
    assert len(rows) == len(approaches)
    for a in approaches.itertuples():
        observation = weather.get(("LIS", _hour(a.landing_time)), {})
        assert rows[a.approach_id].callsign == a.callsign and rows[a.approach_id].duration_seconds == a.duration_seconds
        assert all(rows[a.approach_id][m] == observation.get(m) for m in MEASURES if m in ANALYTICAL_VIEW_COLUMNS)


def test_poll_documents(spark, world):
    folder, rows, places, _, _, weather = world
    documents = {n: d for n, d in _documents(rows["snapshot_files"], "file_name").items() if isinstance(d.get("timestamp"), int) and isinstance(d.get("states"), list)}
    received = {r["file_name"]: r["received_at"].replace(tzinfo=timezone.utc).timestamp() for r in rows["snapshot_files"]}
    stats = {r.file_name: (r.snapshot_time, r.aircraft_count, r.states, r.delay_seconds) for r in state_jobs.snapshot_file_stats(spark, folder).collect()}
    assert stats == {n: (d["timestamp"], d.get("aircraft_count"), len(d["states"]), int(received[n] // 1) - d["timestamp"]) for n, d in documents.items()}
    by_time = defaultdict(list)
    for name, document in documents.items():
        by_time[document["timestamp"]].append(name)
    body = {r["file_name"]: r["body"] for r in rows["snapshot_files"]}
    want = {t: (len(n), len({body[x] for x in n}), min(n)) for t, n in by_time.items() if len(n) > 1}
    assert {r[0]: tuple(r[1:]) for r in state_jobs.duplicate_snapshot_documents(spark, folder).collect()} == want

    states = pd.DataFrame([{**s, "snapshot_time": d["timestamp"], "place": (n, i)} for n, d in documents.items() for i, s in enumerate(d["states"])]).astype(object)
    approaches = brute_force.approaches(states.where(states.notna(), None), *places["LIS"], order="place")
    keys = ["icao24", "callsign", "session", "start_time", "landing_time", "points"]
    got = {tuple(r) for r in approach_jobs.snapshots_to_approaches(spark, folder).select(*keys).collect()}
    assert got == ({tuple(a) for a in approaches[keys].itertuples(index=False)} if len(approaches) else set())
    refreshed = {r.stage: r.rows for r in analytical_jobs.refresh_all(spark, folder).collect()}
    rejected = len(rows["snapshot_files"]) - len(documents) + len(rows["weather_captures"]) - len(_documents(rows["weather_captures"], "file_name"))
    matched = sum(any(weather.get(("LIS", _hour(a.landing_time)), {}).get(m) is not None for m in MEASURES) for a in approaches.itertuples()) if len(approaches) else 0
    assert refreshed == {"states": len(states), "weather": len(weather), "approaches": len(approaches), "analytical": len(approaches), "quarantined": rejected, "matched": matched}


def test_weather_entries(spark, world):
    folder, rows, _, _, _, weather = world
    captures = _documents(rows["weather_captures"], "file_name")
    entries = [o for hours in captures.values() for e in hours.values() for o in e.values()]
    got = weather_jobs.null_observation_count(spark, folder).first()
    assert tuple(got) == (len(captures), len(entries), sum(o is None for o in entries), sum(o == {} for o in entries))
    stations = {a["station_id"]: a["airport"] for a in rows["airports"]}
    want = Counter(
        (fetch, hour, stations[station], observation is None, (observation or {}).get("temperatura"))
        for fetch, hours in _documents(rows["station_feed"], "fetch_id").items() for hour, found in hours.items() for station, observation in found.items() if station in stations
    )
    selected = weather_jobs.select_stations(spark, folder).select("fetch_id", "hour", "airport", "observation_null", "temperatura").collect()
    assert Counter(map(tuple, selected)) == want
    order = [(r.airport, r.weather_time) for r in weather_jobs.build_weather(spark, folder).collect()]
    assert order == sorted(order) and len(order) == len(weather)
