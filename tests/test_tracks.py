"""Hand-made tracks for the landing rules, and chunking invariance of sessions."""

from pyspark.sql import functions as F

from touchdown.operators.approaches import ApproachRules, approach_stages, approaches_table, DETECTED

T0 = 1787047200  # 2026-08-18T10:00Z
LIS = (38.7742, -9.1342)

# (icao24, callsign, [(t, dlat, phase, altitude, velocity, vertical_rate)]); phase A
# airborne, G ground, None unknown; dlat None means no position.  Invented tracks.
TRACKS = [
    ("a00001", "TAP1    ", [(0, .5, "A", 3000, 150, -8), (60, .3, "A", 2000, 120, -6), (120, .1, "A", 800, 90, None),
                            (180, .02, "A", 150, 70, -3), (240, .005, "G", None, 30, None), (300, .005, "G", None, 5, None)]),
    ("a00002", "GAP0", [(0, .05, "A", 400, 80, -4), (3600, .01, "G", None, 20, None)]),
    ("a00003", "GAP1", [(0, .05, "A", 400, 80, -4), (3601, .01, "G", None, 20, None)]),
    ("a00004", "RET4", [(0, .01, "G", None, 10, None), (60, .05, "A", 500, 85, 5), (120, .02, "A", 200, 75, -4),
                        (420, .005, "G", None, 20, None)]),
    ("a00005", None, [(0, .05, "A", 400, 80, -4), (60, .01, "G", None, 20, None)]),
    ("a00006", "        ", [(0, .2, "A", None, 100, None), (60, .05, "A", 400, None, None), (480, .09, "G", None, 20, None)]),
    ("a00007", "UNK7", [(0, .05, "A", 400, 80, -4), (60, .02, None, 100, 70, -3), (120, .01, "G", None, 20, None)]),
    ("a00008", "TNG8", [(0, .05, "A", 400, 80, -4), (540, .01, "G", None, 60, None), (600, .02, "A", 200, 75, 6),
                        (660, .01, "G", None, 20, None), (36000, .05, "A", 450, 82, -5), (36060, .01, "G", None, 20, None)]),
    ("a00009", "FAR9", [(0, .2, "A", 900, 95, -5), (60, .1, "G", None, 20, None), (120, .05, "A", 300, 70, -2),
                        (720, .01, "G", None, 20, None)]),
    ("a0000a", "NOP0", [(0, None, "A", 1000, 100, 0)]),
]

SCHEMA = ("record_id bigint, snapshot_time bigint, icao24 string, callsign string, latitude double, "
          "longitude double, baro_altitude double, on_ground boolean, velocity double, vertical_rate double")


def _states(spark):
    rows, rid = [], 0
    for icao, cs, pts in TRACKS:
        for t, dlat, phase, alt, vel, vr in pts:
            rid += 1
            lat = None if dlat is None else LIS[0] + dlat
            lon = None if dlat is None else LIS[1]
            g = {"A": False, "G": True, None: None}[phase]
            rows.append((rid, T0 + t, icao, cs, lat, lon, None if alt is None else float(alt), g,
                         None if vel is None else float(vel), None if vr is None else float(vr)))
    return spark.createDataFrame(rows, SCHEMA)


def _airports(spark):
    return spark.createDataFrame([("LIS", "Lisbon", LIS[0], LIS[1], "0")],
                                 "airport string, name string, latitude double, longitude double, station_id string")


def test_hand_made_tracks(spark):
    stages = approach_stages(_states(spark), _airports(spark))
    got = {(r.icao24, r.session): r for r in approaches_table(stages.summaries).collect()}
    # id, start, landing, duration, points, airborne, start km, min km
    want = {
        ("a00001", 1): (1, 60, 240, 180, 4, 3, 33.3042, 0.5551),
        ("a00004", 1): (2, 0, 0, 0, 4, 2, 1.1101, 0.5551),
        ("a00006", 1): (3, 0, 480, 480, 3, 2, 22.2026, 5.5506),
        ("a00008", 1): (4, 0, 540, 540, 2, 1, 5.5506, 1.1101),
        ("a00009", 1): (5, 0, 60, 60, 4, 2, 22.2026, 1.1101),
        ("a00002", 1): (6, 0, 3600, 3600, 2, 1, 5.5506, 1.1101),
        ("a00008", 2): (7, 36000, 36060, 60, 2, 1, 5.5506, 1.1101),
    }
    assert set(got) == set(want)
    for k, (aid, st, lt, dur, pts, air, sd, md) in want.items():
        r = got[k]
        assert (r.approach_id, r.start_time - T0, r.landing_time - T0, r.duration_seconds, r.points, r.airborne_points) == (
            aid, st, lt, dur, pts, air), k
        assert round(r.start_distance, 4) == sd and round(r.min_distance, 4) == md, k
    a6 = got[("a00006", 1)]
    assert a6.callsign == "" and a6.start_altitude is None and a6.last_airborne_altitude == 400.0
    assert a6.start_velocity == 100.0 and a6.last_airborne_velocity is None and a6.mean_vertical_rate is None
    assert got[("a00001", 1)].mean_vertical_rate == -4.5
    assert got[("a00004", 1)].mean_vertical_rate == 0.5


def test_detected_landing_time(spark):
    stages = approach_stages(_states(spark), _airports(spark))
    got = {(r.icao24, r.session): r for r in approaches_table(stages.summaries, DETECTED).collect()}
    assert got[("a00004", 1)].landing_time - T0 == 420 and got[("a00004", 1)].duration_seconds == 420
    assert got[("a00009", 1)].landing_time - T0 == 720
    assert got[("a00001", 1)].landing_time - T0 == 240


def test_sessions_do_not_depend_on_chunking(spark):
    states = _states(spark)
    airports = _airports(spark)
    cols = ["airport", "icao24", "callsign", "snapshot_time", "record_id", "time_gap", "session", "previous_on_ground"]

    def sessions(chunk, max_rows=200_000):
        st = approach_stages(states, airports, rules=ApproachRules(chunk_seconds=chunk, max_chunk_rows=max_rows))
        return sorted(tuple(r) for r in st.sessions.select(*cols).collect())

    base = sessions(10**9)
    assert sessions(60) == base and sessions(3600) == base
    # Hot chunks cut by row count: every period with more than one row is split.
    assert sessions(3600, max_rows=1) == base and sessions(10**9, max_rows=2) == base


def test_empty_input_gives_typed_empty_table(spark):
    empty = _states(spark).where(F.lit(False))
    table = approaches_table(approach_stages(empty, _airports(spark)).summaries)
    assert table.count() == 0
    assert [f.name for f in table.schema.fields][:3] == ["approach_id", "airport", "icao24"]
