"""States stored by place: all rows once, and searches that skip most files."""

from tests.conftest import data_dir
from touchdown.operators import layout
from touchdown.plans import approach_jobs, inputs, state_jobs


def test_search_around_an_airport_opens_few_files(spark):
    folder = data_dir("sf0.1")
    states = inputs.aircraft_states(spark, folder)
    rows = {r.airport: r for r in state_jobs.store_states_by_place(spark, folder).collect()}
    assert len(rows) == 3
    for r in rows.values():
        assert r.stored_rows == states.count()
        assert 0 < r.rows_near <= r.rows_read <= 2 * r.rows_near + r.stored_rows / 10
    assert rows["LIS"].rows_near == approach_jobs.within_radius(spark, folder).count()


def test_all_rows_are_stored_once_and_odd_positions_rule_nothing_out(spark, tmp_path):
    places = [(None, None), (float("nan"), 1.0), (0.0, 0.0), (91.0, 5.0), (-17.0, 179.99), (-17.0, -179.99), (89.99, 10.0), (38.7, -9.1)] * 400
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "record_id long, latitude double, longitude double")
    path = str(tmp_path / "places")
    layout.by_place(table, len(places)).write.parquet(path)
    stored = spark.read.parquet(path)
    assert sorted(r[0] for r in stored.select("record_id").collect()) == list(range(len(places)))
    airports = spark.createDataFrame([("FJI", -17.0, 180.0), ("LIS", 38.77, -9.13), ("FAR", -60.0, 60.0)], "airport string, latitude double, longitude double")
    got = {r.airport: (r.rows_near, r.rows_read) for r in layout.search_costs(stored, airports).collect()}
    assert got["FJI"][0] == 800 and got["LIS"][0] == 400 and got["FAR"][0] == 0
    assert all(read >= near for near, read in got.values())
