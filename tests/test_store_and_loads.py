"""The partitioned store, archive loads, batch upserts and the run audit, on small inputs."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal as D

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from hujan.operators import audit, loading
from hujan.plans import loads
from hujan.schemas import ARCHIVE_RESPONSES, CITIES, READINGS
from hujan.sources import archive, tables

T0 = dt.datetime(2026, 1, 1)
NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def cities(spark):
    rows = [(1, "Seremban", D("2.729700"), D("101.938100"), T0),
            (2, "Penang", D("5.414100"), D("100.328800"), T0)]
    return spark.createDataFrame(rows, CITIES)


def stored(spark):
    rows = [(1, dt.date(2026, 6, 30), D("30.0"), D("20.0"), D("25.0"), D("1.0"), T0),
            (1, dt.date(2026, 7, 1), D("31.0"), D("21.0"), D("26.0"), D("2.0"), T0),
            (1, dt.date(2026, 7, 2), D("32.0"), D("22.0"), D("27.0"), D("3.0"), T0),
            (9, dt.date(2026, 7, 1), None, None, None, None, T0)]
    return spark.createDataFrame(rows, READINGS)


# Archive bodies below are made up for the tests; some are deliberately
# truncated or malformed.
def body(days, mx, mn, me, rn, extra=None):
    daily = {"time": days, "temperature_2m_max": mx, "temperature_2m_min": mn,
             "temperature_2m_mean": me, "precipitation_sum": rn}
    daily.update(extra or {})
    return json.dumps({"latitude": 1.0, "daily_units": {"time": "iso8601"}, "daily": daily}).replace(
        '"__nan__"', "NaN")


def responses(spark, items):
    rows = [(i + 1, 100, city, 1.0, 2.0, start, end, "Asia/Singapore", T0, status, text)
            for i, (city, start, end, status, text) in enumerate(items)]
    return spark.createDataFrame(rows, ARCHIVE_RESPONSES)


def month_files(path, month):
    folder = os.path.join(path, "data", f"reading_month={month}")
    return sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder))


def test_payload_shapes(spark):
    items = [
        ("Seremban", "2026-07-01", "2026-07-02", 200, body(["2026-07-01", "2026-07-02"], [30.0, None], [20.0, 21.0],
                                        [25.0, "__nan__"], [0.0, 1.0, 9.9])),
        ("Seremban", "2026-07-01", "2026-07-02", 200, body([], [], [], [], [])),
        ("Seremban", "2026-07-01", "2026-07-02", 200, body(["2026-07-01", "2026-07-02"], [30.0], [20.0, 21.0], [25.0, 1.0], [0.0, 1.0])),
        ("Seremban", "2026-07-01", "2026-07-02", 200, json.dumps({"daily": {"time": ["2026-07-01"], "temperature_2m_max": [1.0],
                                                          "temperature_2m_min": [1.0], "temperature_2m_mean": [1.0]}})),
        ("Seremban", "2026-07-01", "2026-07-02", 200, json.dumps({"reason": "no data"})),
        ("Seremban", "2026-07-01", "2026-07-02", 200, "{\"daily\": {\"time\": [\"2026-07"),
        ("Seremban", "2026-07-01", "2026-07-02", None, None),
        ("Seremban", "2026-07-01", "2026-07-02", 200, "[1, 2]"),
    ]
    df = responses(spark, items)
    problems = {r.response_id: r.problem for r in archive.payload_quarantine(df).collect()}
    assert problems == {3: "short_array", 4: "missing_array", 5: "missing_daily", 6: "invalid_json",
                        7: "http_error", 8: "invalid_json"}
    rows = sorted(archive.payload_to_rows(df).collect(), key=lambda r: r.position)
    assert [(r.position, r.reading_date, r.temp_max_c, r.rainfall_mm) for r in rows] == \
        [(0, "2026-07-01", 30.0, 0.0), (1, "2026-07-02", None, 1.0)]
    assert rows[1].temp_mean_c != rows[1].temp_mean_c
    (fetch,) = archive.fetch_outcomes(df).collect()
    assert (fetch.responses, fetch.bad_responses, fetch.raw_rows, fetch.usable) == (8, 6, 2, False)


def test_deciding_on_batches_shuffles_no_station_days(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw, stations = tables.raw_readings(spark, base), tables.cities(spark, base)
    found = loading.batch_decisions(raw, stations)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(found.collect()) == sorted(loading.batch_outcomes(raw, stations).select(*found.columns).collect())
