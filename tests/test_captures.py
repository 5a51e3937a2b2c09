"""Exact round trips: written capture documents read back by the states and
weather jobs give the rows they were written from."""

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from touchdown.plans import inputs, state_jobs, weather_jobs
from touchdown.schemas import MEASURES, STATE_NAMES
from touchdown.sources.captures import relabelled_feed_documents, write_documents
from touchdown.sources.snapshots import flatten_states, parse_snapshot_files
from touchdown.sources.tables import read_capture_folder
from touchdown.sources.weather_docs import parse_weather_documents
from touchdown.plans.inputs import weather_from_captures


def test_snapshot_captures_round_trip(spark, tmp_path):
    folder = data_dir("sf0.001")
    target = str(tmp_path / f"snap-{uuid.uuid4().hex}")
    written = state_jobs.write_snapshot_captures(spark, folder, target)
    states = inputs.aircraft_states(spark, folder)
    assert written.count() == states.select("snapshot_time").distinct().count()
    docs = read_capture_folder(spark, target, glob="*.txt", one_per_line=True)
    assert docs.count() == written.count()
    back = flatten_states(parse_snapshot_files(docs))
    assert back.where(F.col("position").isNull()).count() == 0
    want = states.select(
        "snapshot_time",
        F.row_number().over(Window.partitionBy("snapshot_time").orderBy("record_id")).alias("n"),
        *STATE_NAMES,
    ).withColumn("n", F.col("n") - 1)
    got = back.select("snapshot_time", F.col("position").alias("n"), *STATE_NAMES)
    cols = ["snapshot_time", "n", *STATE_NAMES]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    # Every document has its own name, and writing again adds none.
    assert back.select("file_name", "position").distinct().count() == back.count() == states.count()
    state_jobs.write_snapshot_captures(spark, folder, target)
    assert read_capture_folder(spark, target, glob="*.txt", one_per_line=True).count() == written.count()
    labels = {r.label for r in written.collect()}
    assert all(len(x) == 15 and x[8] == "_" for x in labels)


def test_weather_captures_round_trip(spark, tmp_path):
    folder = data_dir("sf0.1")
    target = str(tmp_path / f"wx-{uuid.uuid4().hex}")
    written = weather_jobs.write_weather_captures(spark, folder, target)
    assert written.count() > 1
    weather_jobs.write_weather_captures(spark, folder, target)
    docs = read_capture_folder(spark, target, glob="*.txt", one_per_line=True)
    assert docs.count() == docs.select("file_name").distinct().count() == written.count()
    back = weather_from_captures(parse_weather_documents(docs))
    want = inputs.feed_weather(spark, folder)
    cols = ["airport", "weather_time", *MEASURES]
    # The capture files are named by fetch time, so file-name order is fetch order.
    assert back.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_feed_documents_keep_empty_responses_and_fetch_order(spark, tmp_path):
    # Made-up responses: an empty object, and two within one second.
    feed = [(1, "2026-08-02 00:00:05.100", "{}"), (10, "2026-08-02 00:00:07.900", '{"2026-08-01T10:00": {}}'), (9, "2026-08-02 00:00:07.200", '{"2026-08-01T10:00": {}, "2026-08-01T10:00": {}}')]
    df = spark.createDataFrame(feed, "fetch_id bigint, at string, body string").selectExpr("fetch_id", "cast(at as timestamp) fetched_at", "body")
    airports = spark.createDataFrame([("s1", "LIS")], "station_id string, airport string")
    rows = relabelled_feed_documents(parse_weather_documents(df), airports).orderBy("name").collect()
    assert [(r.fetch_id, r.hours) for r in rows] == [(1, 0), (9, 1), (10, 1)]


def test_stored_documents_take_a_small_part_of_their_text(spark, tmp_path):
    # Made-up documents that, like real ones, repeat their field names.
    docs = spark.range(20).selectExpr("concat('doc_', id) name", "'20260801' capture_day", "concat('[', repeat(concat('{\"altitude\": ', id, '}, '), 500), '{}]') document")
    target = tmp_path / "docs"
    write_documents(docs.where("name < 'doc_2'"), str(target))
    write_documents(docs, str(target))
    back = read_capture_folder(spark, str(target), glob="*.txt", one_per_line=True)
    assert sorted((r.file_name, r.body) for r in back.collect()) == sorted((f"{r.name}.json", r.document) for r in docs.collect())
    text = docs.selectExpr("sum(length(document))").first()[0]
    assert sum(f.stat().st_size for f in target.rglob("*.txt*")) < text / 10
