"""Holes in the hourly weather are filled from the feed, then from neighbouring hours."""

from datetime import timedelta

import pytest

from tests.conftest import data_dir
from touchdown.plans import inputs, weather_jobs
from touchdown.schemas import MEASURES

HOUR = timedelta(hours=1)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_complete_weather(spark, tables):
    folder = data_dir(tables)
    codes = {r.airport for r in inputs.airports(spark, folder).collect()}
    own, feed = (
        {(r.airport, r.weather_time): {m: None if r[m] == -99 else r[m] for m in MEASURES} for r in table.collect() if r.airport in codes and r.weather_time.minute == 0}
        for table in (inputs.weather(spark, folder), inputs.feed_weather(spark, folder))
    )
    times = [time for _, time in [*own, *feed]]

    def known(airport, time, measure):
        values = (source.get((airport, time), {}).get(measure) for source in (own, feed))
        return next(((v, i) for i, v in enumerate(values) if v is not None), (None, None))

    want, time = {}, min(times)
    while time <= max(times):
        for airport in codes:
            row, counts = [], [0, 0]
            for m in MEASURES:
                value, source = known(airport, time, m)
                if source == 1:
                    counts[0] += 1
                if value is None and m not in ("idDireccVento", "precAcumulada"):
                    a, b = (next((n for n in range(1, 7) if known(airport, time + way * n * HOUR, m)[1] is not None), 9) for way in (-1, 1))
                    if a + b <= 6:
                        start, end = known(airport, time - a * HOUR, m)[0], known(airport, time + b * HOUR, m)[0]
                        value = pytest.approx(start + (end - start) * a / (a + b))
                        counts[1] += 1
                row.append(value)
            want[airport, time] = (*row, *counts)
        time += HOUR
    got = [tuple(r) for r in weather_jobs.complete_weather(spark, folder).collect()]
    assert len(got) == len(want) and {r[:2]: r[2:] for r in got} == want
    if tables != "sf0.001":
        assert any(r[10] for r in got) and any(r[11] for r in got)
