"""Parallel archive fetch through a fake transport, and the JDBC merge statement."""

from __future__ import annotations

import json

from hujan.operators import stations
from hujan.schemas import CITY_LIST
from hujan.sources import archive
from hujan.sources.fetch import fetch_archive, replay_transport
from hujan.sources.jdbc import merge_statement


def test_fetch_then_parse(spark):
    plan_input = spark.createDataFrame([(1, "Seremban", 2.7297, 101.9381), (2, "Penang", 5.4141, 100.3288),
                                        (3, "Nowhere", 0.0, 0.0)], CITY_LIST)
    plan = stations.request_plan(plan_input, "2026-07-08", "2026-07-08")
    # Bodies made up for the test.
    body = json.dumps({"daily": {"time": ["2026-07-08"], "temperature_2m_max": [30.7],
                                 "temperature_2m_min": [23.1], "temperature_2m_mean": [27.2],
                                 "precipitation_sum": [2.7]}})
    saved = {(2.7297, 101.9381, "2026-07-08", "2026-07-08"): (200, body),
             (5.4141, 100.3288, "2026-07-08", "2026-07-08"): (None, None)}
    responses = fetch_archive(plan, replay_transport(saved), fetch_id=7, max_concurrent=2)
    got = {r.response_id: (r.fetch_id, r.city_name, r.status_code) for r in responses.collect()}
    first = 7 << 32
    assert got == {first + 1: (7, "Seremban", 200), first + 2: (7, "Penang", None), first + 3: (7, "Nowhere", 404)}
    rows = archive.payload_to_rows(responses).collect()
    assert [(r.city_name, r.reading_date, r.temp_max_c) for r in rows] == [("Seremban", "2026-07-08", 30.7)]
    bad = {r.response_id: r.problem for r in archive.payload_quarantine(responses).collect()}
    assert bad == {first + 2: "http_error", first + 3: "http_error"}


def test_text_after_the_body_makes_it_invalid(spark):
    # Damaged on purpose for the test.
    good = json.dumps({"daily": {"time": [], "temperature_2m_max": [], "temperature_2m_min": [],
                                 "temperature_2m_mean": [], "precipitation_sum": []}})
    bodies = [good, good + " xx", "[1]", "null", "{}", good[:-3]]
    rows = spark.createDataFrame([(i, 1, "Seremban", 200, b) for i, b in enumerate(bodies)],
                                 "response_id long, fetch_id long, city_name string, status_code int, body string")
    bad = {r.response_id: r.problem for r in archive.payload_quarantine(rows).collect()}
    assert bad == {1: "invalid_json", 2: "invalid_json", 3: "invalid_json", 4: "missing_daily", 5: "invalid_json"}


def test_bodies_are_classed_by_their_shape(spark):
    # Damaged on purpose for the test.
    good = ('{"units": {}, "daily": {"time": ["2026-01-01"], "temperature_2m_max": [30.5], "temperature_2m_min": [NaN], '
            '"temperature_2m_mean": [null], "precipitation_sum": [0]}}')
    expected = {
        good: None, f" \n{good}\n ": None, good.replace("[30.5]", "[30.5, 31.5]"): None,
        good + "}": "invalid_json", good + ', "x": 1': "invalid_json", good + "]": "invalid_json", f"{good},{good}": "invalid_json",
        f"[{good}]": "invalid_json", "": "invalid_json", '"text"': "invalid_json", "{daily: {}}": "invalid_json",
        '{"daily": []}': "missing_daily", '{"daily": null}': "missing_daily", '{"daily": "x"}': "missing_daily",
        good.replace('["2026-01-01"]', '"2026-01-01"'): "missing_daily", good.replace("[30.5]", "30.5"): "missing_array",
        good.replace("precipitation_sum", "rain"): "missing_array", good.replace("[30.5]", "[]"): "short_array"}
    rows = spark.createDataFrame([(i, 1, "Seremban", 200, body) for i, body in enumerate(expected)],
                                 "response_id long, fetch_id long, city_name string, status_code int, body string")
    assert [r.problem for r in archive.classified(rows).orderBy("response_id").collect()] == list(expected.values())
    assert archive.payload_to_rows(rows).count() == 3


def test_request_plan_keeps_entries_as_listed(spark):
    listed = spark.createDataFrame([(1, " Seremban", 2.7297, 101.9381), (2, " Seremban", 2.7297, 101.9381)],
                                   CITY_LIST)
    rows = stations.request_plan(listed, "2026-05-10", "2026-07-08").collect()
    assert [(r.entry_no, r.city_name, r.daily, r.timezone) for r in rows] == [
        (1, " Seremban", "temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum",
         "Asia/Singapore"),
        (2, " Seremban", "temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum",
         "Asia/Singapore")]


def test_merge_statement_replaces_all_measures():
    sql = merge_statement("readings", "readings_stage")
    assert "ON CONFLICT (city_id, reading_date) DO UPDATE SET" in sql
    for m in ["temp_max_c", "temp_min_c", "temp_mean_c", "rainfall_mm"]:
        assert f"{m} = EXCLUDED.{m}" in sql
    assert "loaded_at = now()" in sql
