"""Window, ranking and extreme semantics on small hand-made histories."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hujan.operators import analysis, history, reports
from hujan.schemas import CITIES, READINGS

T0 = dt.datetime(2026, 7, 1)


def _cities(spark, names):
    rows = [(i + 1, n, D("1.000000"), D("100.000000"), T0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, CITIES)


def _readings(spark, rows):
    return spark.createDataFrame(
        [(c, dt.date.fromisoformat(d), mx, mn, me, rn, T0) for c, d, mx, mn, me, rn in rows], READINGS)


def test_moving_average_and_change_follow_rows_not_days(spark):
    means = [("2026-07-01", "27.2"), ("2026-07-02", "27.3"), ("2026-07-03", "26.0"), ("2026-07-04", "26.0"),
             ("2026-07-05", "28.5"), ("2026-07-06", "29.0"), ("2026-07-07", "25.0"), ("2026-07-10", "30.0")]
    readings = _readings(spark, [(1, d, None, None, D(m), None) for d, m in means])
    cities = _cities(spark, ["Seremban"])
    mov = {r.reading_date.isoformat(): r.temp_7day_avg_c
           for r in analysis.moving_avg_temp(readings, cities).collect()}
    assert [str(mov[d]) for d, _ in means] == ["27.2", "27.3", "26.8", "26.6", "27.0", "27.3", "27.0", "27.4"]
    dod = {r.reading_date.isoformat(): r.temp_change_c
           for r in analysis.day_over_day_change(readings, cities).collect()}
    assert [None if dod[d] is None else str(dod[d]) for d, _ in means] == \
        [None, "0.1", "-1.3", "0.0", "2.5", "0.5", "-4.0", "5.0"]
    directions = {r.reading_date.isoformat(): r.direction
                  for r in analysis.change_direction(readings, cities, "Seremban").collect()}
    assert directions["2026-07-04"] == "cooling" and directions["2026-07-05"] == "warming"
    assert "2026-07-01" not in directions
    inrange = analysis.moving_avg_in_range(readings, cities, "2026-07-07", "2026-07-10").collect()
    assert sorted(str(r.temp_7day_avg_c) for r in inrange) == ["27.0", "27.4"]
    gaps = history.date_gaps(readings).collect()
    assert [(g.gap_start.isoformat(), g.gap_end.isoformat(), g.missing_days) for g in gaps] == \
        [("2026-07-08", "2026-07-09", 2)]


def test_null_means_take_a_frame_place(spark):
    readings = _readings(spark, [(1, "2026-07-01", None, None, None, None),
                                 (1, "2026-07-02", None, None, D("20.0"), None)])
    got = sorted((r.reading_date, r.temp_7day_avg_c) for r in
                 analysis.moving_avg_temp(readings, _cities(spark, ["A"])).collect())
    assert [g[1] for g in got] == [None, D("20.0")]


def test_ranking_ties_gaps_and_null_totals(spark):
    rows = [(1, "2026-07-01", None, None, None, D("0.5")), (1, "2026-07-02", None, None, None, D("10.0")),
            (2, "2026-07-01", None, None, None, D("3.5")), (2, "2026-07-02", None, None, None, D("3.5")),
            (2, "2026-07-03", None, None, None, D("3.5")),
            (3, "2026-07-01", None, None, None, D("0.0")), (3, "2026-07-02", None, None, None, D("0.1")),
            (3, "2026-07-03", None, None, None, None)]
    cities = _cities(spark, ["A", "B", "C", "D"])
    readings = _readings(spark, rows)
    got = {r.city_name: (str(r.total_rainfall_mm), str(r.avg_daily_rainfall_mm), r.rainfall_rank)
           for r in analysis.rainfall_ranking(readings, cities).collect()}
    assert got == {"A": ("10.5", "5.3", 1), "B": ("10.5", "3.5", 1), "C": ("0.1", "0.1", 3)}
    ext = {r.city_name: r.wettest_date.isoformat() for r in analysis.extremes_per_city(readings, cities).collect()}
    assert ext == {"A": "2026-07-02", "B": "2026-07-01", "C": "2026-07-02"}
    with_null = readings.unionByName(_readings(spark, [(4, "2026-07-01", None, None, None, None)]))
    ranks = {r.city_name: r.rainfall_rank for r in analysis.rainfall_ranking(with_null, cities).collect()}
    assert ranks == {"D": 1, "A": 2, "B": 2, "C": 4}
    ext = {r.city_name: (r.wettest_day_mm, r.wettest_date)
           for r in analysis.extremes_per_city(with_null, cities).collect()}
    assert ext["D"] == (None, None)
    chart = sorted((r.position, r.city_name) for r in reports.rainfall_chart_data(with_null, cities).collect())
    assert chart == [(1, "C"), (2, "B"), (3, "A"), (4, "D")]


def test_positions_are_consecutive_over_many_partitions(spark):
    names = [f"S{i:04d}" for i in range(300)]
    rows = [(i + 1, "2026-07-01", D("30.0"), None, None, D(str(i % 7))) for i in range(300)]
    chart = reports.extremes_chart_data(_readings(spark, rows), _cities(spark, names)).collect()
    assert sorted(r.position for r in chart) == list(range(1, 601))
    by_pos = [(r.city_name, r.series) for r in sorted(chart, key=lambda r: r.position)]
    assert by_pos == sorted(by_pos)


def test_dry_spells_break_on_gaps_and_null_rain(spark):
    rows = [(1, d, None, None, None, r) for d, r in [
        ("2026-07-01", D("0.0")), ("2026-07-02", D("0.0")), ("2026-07-03", D("0.2")),
        ("2026-07-04", D("0.0")), ("2026-07-06", D("0.0")), ("2026-07-07", None), ("2026-07-08", D("0.0")),
        ("2026-07-09", D("0.0")), ("2026-07-10", D("0.0"))]]
    got = sorted((r.spell_start.isoformat(), r.spell_end.isoformat(), r.days)
                 for r in history.dry_spells(_readings(spark, rows)).collect())
    assert got == [("2026-07-01", "2026-07-02", 2), ("2026-07-04", "2026-07-04", 1),
                   ("2026-07-06", "2026-07-06", 1), ("2026-07-08", "2026-07-10", 3)]
