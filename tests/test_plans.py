"""Physical plans: dimension broadcast, pushed filters, partition pruning, no Python in the jobs."""

from __future__ import annotations

import os

import pytest

from hujan import jobs
from hujan.sources import tables

PLAIN_JOBS = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
              and name not in ("latest_stored_day", "default_as_of", "default_range", "moving_avg_pivot",
                               "rainfall_ranking", "rainfall_ranking_period", "rainfall_chart_data",
                               "extremes_chart_data")
              and getattr(getattr(jobs, name), "__module__", "") == "hujan.jobs"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_evaluation(spark, base, name):
    text = plan(getattr(jobs, name)(spark, base))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_station_dimension_is_broadcast(spark, base):
    text = plan(jobs.moving_avg_temp(spark, base))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_filters_and_columns_reach_the_scan(spark, base):
    df = jobs.readings_date_scan(spark, base, "2026-03-01", "2026-03-31")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(reading_date), GreaterThanOrEqual(reading_date,2026-03-01)" in text
    narrow = plan(jobs.rainfall_totals(spark, base))
    assert "ReadSchema: struct<city_id:bigint,rainfall_mm:decimal(6,1)>" in narrow


def test_hot_key_split_join_equals_plain_join(spark, base):
    from hujan.plans.sizing import dimension_join, hot_keys
    raw = tables.raw_readings(spark, base).select("ingest_seq", "city_name")
    names = tables.cities(spark, base).select("city_name", "city_id")
    hot = hot_keys(raw, "city_name", 0.01)
    assert "Kenanga Hilir" in hot and len(hot) <= 100
    for how in ("inner", "left", "left_anti", "left_semi"):
        split = dimension_join(raw, names, "city_name", how, limit_bytes=0)
        plain = raw.join(names, "city_name", how)
        assert sorted(split.collect()) == sorted(plain.collect()), how
