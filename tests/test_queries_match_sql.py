"""Each query against its reference SQL, run on DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from hujan import jobs
from hujan.sqlfiles import load_sql
from tests.compare import diff, duck, duck_rows

OPS = "hujan.operators"
LATEST = "(SELECT max(reading_date) FROM readings)"
AS_OF = f"({LATEST} + 1)"
RANGE = {"from_date": f"({LATEST} - 29)", "to_date": LATEST}
DAY = f"'||strftime({LATEST}, '%Y-%m-%d')||'"

CASES = {
    "validate_readings": (jobs.validate_readings, {}),
    "valid_readings": (jobs.valid_readings, {}),
    "rejected_readings": (jobs.rejected_readings, {}),
    "flag_outliers": (jobs.flag_outliers, {}),
    "warning_log": (jobs.warning_log, {}),
    "reject_reason_counts": (jobs.reject_reason_counts, {}),
    "load_counts": (jobs.load_counts, {}),
    "outlier_counts": (jobs.outlier_counts, {}),
    "duplicate_deliveries": (jobs.duplicate_deliveries, {}),
    "late_rows": (jobs.late_rows, {}),
    "resolve_city_id": (jobs.resolve_city_id, {}),
    "unknown_city_names": (jobs.unknown_city_names, {}),
    "last_write_wins": (jobs.last_write_wins, {}),
    "conform_readings": (jobs.conform_readings, {}),
    "batch_outcomes": (jobs.batch_outcomes, {}),
    "orphan_readings": (jobs.orphan_readings, {}),
    "check_constraints": (jobs.check_constraints, {}),
    "readings_with_city": (jobs.readings_with_city, {}),
    "moving_avg_temp": (jobs.moving_avg_temp, {}),
    "day_over_day_change": (jobs.day_over_day_change, {}),
    "rainfall_totals": (jobs.rainfall_totals, {}),
    "rainfall_ranking": (jobs.rainfall_ranking, {}),
    "extremes_per_city": (jobs.extremes_per_city, {}),
    "change_direction_counts": (jobs.change_direction_counts, {}),
    "rainfall_chart_data": (jobs.rainfall_chart_data, {}),
    "extremes_chart_data": (jobs.extremes_chart_data, {}),
    "city_coverage": (jobs.city_coverage, {}),
    "date_gaps": (jobs.date_gaps, {}),
    "gap_backfill_plan": (jobs.gap_backfill_plan, {}),
    "run_audit": (jobs.run_audit, {}),
    "run_daily_summary": (jobs.run_daily_summary, {}),
    "date_of_extreme": (jobs.date_of_extreme, {"measure": "temp_max_c"}),
    "city_change_series": (jobs.city_change_series, {"city_name": jobs.DEFAULT_STATION}),
    "change_direction": (jobs.change_direction, {"city_name": jobs.DEFAULT_STATION}),
    "moving_avg_in_range": (jobs.moving_avg_in_range, RANGE),
    "day_over_day_in_range": (jobs.day_over_day_in_range, RANGE),
    "readings_date_scan": (jobs.readings_date_scan, RANGE),
    "rainfall_ranking_period": (jobs.rainfall_ranking_period, {"as_of": AS_OF, "days": 60}),
    "extremes_in_period": (jobs.extremes_in_period, {"as_of": AS_OF, "days": 60}),
    "missing_yesterday": (jobs.missing_yesterday, {"as_of": AS_OF}),
    "stuck_runs": (jobs.stuck_runs, {"now": "2027-01-01 00:00:00+00", "hours": 6}),
    "request_plan": (jobs.request_plan, {"start_date": DAY, "end_date": DAY}),
    "daily_load_audit": (jobs.daily_load_audit, {}),
    "check_missing": (jobs.check_missing, {}),
    "check_temp_order": (jobs.check_temp_order, {}),
    "check_negative_rain": (jobs.check_negative_rain, {}),
    "monthly_climate": (jobs.monthly_climate, {}),
    "dry_spells": (jobs.dry_spells, {}),
    "upsert_effects": (jobs.upsert_effects, {}),
    "reading_revisions": (jobs.reading_revisions, {}),
    "load_outages": (jobs.load_outages, {}),
    "year_over_year": (jobs.year_over_year, {}),
    "station_list_check": (jobs.station_list_check, {}),
}

SOURCE_CASES = {
    "payload_to_rows": jobs.payload_to_rows,
    "payload_quarantine": jobs.payload_quarantine,
    "fetch_outcomes": jobs.fetch_outcomes,
    "archive_settling": jobs.archive_settling,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_moving_avg_pivot_matches_long_sql(spark, folder):
    wide = jobs.top_moving_avg_pivot(spark, folder)
    stations = [c for c in wide.columns if c != "reading_date"]
    assert len(stations) == 4 and stations == sorted(stations)
    got = [(r.reading_date, name, r[name]) for r in wide.collect() for name in stations
           if r[name] is not None]
    expected = [row for row in duck_rows(duck(folder), load_sql(OPS, "moving_avg_pivot")) if row[2] is not None]
    only_spark, only_sql = diff(spark_rows_from(got), expected)
    assert not only_spark and not only_sql, (only_spark, only_sql)


def test_split_gives_every_reading_once(spark, folder):
    split = jobs.split_valid_rejected(spark, folder)
    for outcome, alone in (("valid", jobs.valid_readings(spark, folder)), ("rejected", jobs.rejected_readings(spark, folder))):
        own = split.where(split.outcome == outcome)
        own = own.select("record.*") if outcome == "valid" else own.select("record", "reason")
        assert own.exceptAll(alone).isEmpty() and alone.exceptAll(own).isEmpty()


def test_moving_avg_pivot_has_a_column_for_every_station(spark, folder):
    named = jobs.readings_with_city(spark, folder).select("city_name").distinct().count()
    wide = jobs.moving_avg_pivot(spark, folder)
    assert len(wide.columns) == named + 1
    assert len({name.lower() for name in wide.columns}) == named + 1


def test_duplicate_deliveries_sorts_nothing_before_the_shuffle(spark, folder):
    found = jobs.duplicate_deliveries(spark, folder)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Sort" not in plan[plan.index("Exchange"):], plan


def spark_rows_from(rows):
    from tests.compare import norm
    return [tuple(norm(x) for x in r) for r in rows]


def test_moving_avg_pivot_holds_more_stations_than_columns(spark, folder, monkeypatch):
    rows = jobs.moving_avg_temp(spark, folder).collect()
    monkeypatch.setattr(jobs, "MOST_COLUMNS", 3)
    found = jobs.moving_avg_pivot(spark, folder).collect()
    assert sorted(day for day, _ in found) == sorted({str(r.reading_date) for r in rows})
    assert {(day, name, average) for day, held in found for name, average in held.items()} == {
        (str(r.reading_date), r.city_name, r.temp_7day_avg_c) for r in rows if r.temp_7day_avg_c is not None}
