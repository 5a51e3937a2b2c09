"""Stream jobs share the work of a batch among all cores, parse a document once,
and keep growing state out of memory."""

import pytest
from touchdown.sources.snapshots import parse_snapshot_files
from touchdown.streaming import jobs

AIRPORTS = [("LIS", 38.7742, -9.1342)], "airport string, latitude double, longitude double"


class Planned(Exception):
    """Carries the rows that a job would have streamed."""


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _check_documents(spark, monkeypatch, job, *args):
    def stop(stream, *_, **__):
        raise Planned(stream)

    monkeypatch.setattr(jobs, "_run", stop)
    files = spark.createDataFrame([("f", "{}")], "file_name string, body string").coalesce(1)
    with pytest.raises(Planned) as planned:
        job(files, *args, None, "")
    plan = _plan(planned.value.args[0])
    once = _plan(parse_snapshot_files(files).select("snapshot_time", "states", "accepted")).count("parseJson")
    assert 0 < plan.count("parseJson") <= once
    assert "hashpartitioning(file_name" in plan.rpartition("parseJson")[2]


def test_profile_parses_on_all_cores_and_once(spark, monkeypatch):
    _check_documents(spark, monkeypatch, jobs.run_profile_stream)


def test_density_parses_on_all_cores_and_once(spark, monkeypatch):
    _check_documents(spark, monkeypatch, jobs.run_density_stream, spark.createDataFrame(*AIRPORTS))
