"""Weather of the landing hour, its coverage, and gaps and revisions of the
hourly table, on made-up rows with known answers."""

from pyspark.sql import functions as F

from touchdown.operators import weather as wx
from touchdown.schemas import APPROACH_FIELDS, MEASURE_FIELDS

TEN = 1787047200  # 2026-08-18T10:00Z
HOUR = 3600


def _approaches(spark, landings):
    """One approach per (id, airport, landing second after ten o'clock)."""
    rows = spark.createDataFrame([(i, a, TEN + t) for i, a, t in landings], "approach_id bigint, airport string, landing_time bigint")
    return rows.select(*[F.col(n) if n in rows.columns else F.lit(None).cast(t).alias(n) for n, t in APPROACH_FIELDS])


def _weather(spark, rows):
    """Hourly rows of (second after ten o'clock, airport, temperature); all other measures null."""
    given = spark.createDataFrame([(TEN + t, a, v) for t, a, v in rows], "t bigint, airport string, temperatura double")
    measures = [F.col(n) if n == "temperatura" else F.lit(None).cast(t).alias(n) for n, t in MEASURE_FIELDS]
    return given.select(F.timestamp_seconds("t").alias("weather_time"), "airport", *measures)


def test_weather_of_the_landing_hour(spark):
    table = _approaches(spark, [(1, "LIS", 0), (2, "LIS", HOUR - 1), (3, "LIS", HOUR), (4, "LIS", 3 * HOUR), (5, "LIS", 4 * HOUR + 5)])
    weather = wx.weather_for(_weather(spark, [(0, "LIS", 21.5), (HOUR, "LIS", None), (4 * HOUR, "LIS", -99.0), (3 * HOUR, "OPO", 15.0)]), "LIS")
    joined = wx.attach_weather(table, weather)
    got = joined.select("approach_id", F.unix_seconds("landing_datetime"), F.unix_seconds("weather_time"), "temperatura").collect()
    assert sorted(tuple(r) for r in got) == [
        (1, TEN, TEN, 21.5),
        (2, TEN + HOUR - 1, TEN, 21.5),
        (3, TEN + HOUR, TEN + HOUR, None),
        (4, TEN + 3 * HOUR, TEN + 3 * HOUR, None),
        (5, TEN + 4 * HOUR + 5, TEN + 4 * HOUR, -99.0),
    ]
    assert [tuple(r) for r in wx.coverage(joined).collect()] == [(5, 3, 2, 60.0)]
    reasons = {r.approach_id: r.reason for r in wx.unmatched_approaches(joined, weather).collect()}
    assert reasons == {3: "all_null", 4: "no_row"}
    cleaned = wx.attach_weather(table, wx.clean_sentinels(weather))
    assert [tuple(r) for r in wx.coverage(cleaned).collect()] == [(5, 2, 3, 40.0)]


def test_each_airport_gets_its_own_weather(spark):
    table = _approaches(spark, [(1, "LIS", 0), (1, "OPO", 0), (1, "FAO", 0)])
    joined = wx.attach_weather(table, _weather(spark, [(0, "LIS", 21.5), (0, "OPO", 15.0)]), match_airport=True)
    assert {r.airport: r.temperatura for r in joined.collect()} == {"LIS": 21.5, "OPO": 15.0, "FAO": None}
    assert {tuple(r) for r in wx.coverage(joined, ["airport"]).collect()} == {("LIS", 1, 1, 0, 100.0), ("OPO", 1, 1, 0, 100.0), ("FAO", 1, 0, 1, 0.0)}


def test_coverage_without_approaches(spark):
    assert [tuple(r) for r in wx.coverage(wx.attach_weather(_approaches(spark, [(1, "LIS", 0)]).limit(0), _weather(spark, [(0, "LIS", 1.0)]).drop("airport"))).collect()] == [(0, 0, 0, None)]


def test_missing_hours_are_whole_hours_within_the_period(spark):
    weather = _weather(spark, [(-HOUR // 2, "LIS", 1.0), (HOUR, "LIS", 1.0), (2 * HOUR, "OPO", 1.0)])
    airports = spark.createDataFrame([("LIS",), ("OPO",)], "airport string")
    got = wx.missing_hours(weather, airports).select("airport", (F.unix_seconds("weather_time") - TEN) / HOUR).collect()
    assert sorted(tuple(r) for r in got) == [("LIS", 0.0), ("LIS", 2.0), ("OPO", 0.0), ("OPO", 1.0)]


def test_revisions_name_the_document_that_counts(spark):
    seen = [("b", 0, 2.0), ("a", 0, 1.0), ("c", 0, 2.0), ("a", HOUR, 3.0), ("b", HOUR, 3.0)]
    parts = [_weather(spark, [(t, "LIS", v)]).select(F.lit(name).alias("file_name"), F.lit(False).alias("observation_null"), "*") for name, t, v in seen]
    entries = parts[0]
    for part in parts[1:]:
        entries = entries.unionByName(part)
    got = wx.revisions(entries).select("airport", F.unix_seconds("weather_time"), "captures", "versions", "kept_file").collect()
    assert [tuple(r) for r in got] == [("LIS", TEN, 3, 2, "a")]
