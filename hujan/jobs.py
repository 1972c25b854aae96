"""Ready-to-run jobs: each reads the stored tables under a base folder and returns a DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
dataset per table (``cities.parquet``, ``readings.parquet``, ...), plus
keyword parameters with defaults. Defaults that depend on time are taken from
the data (the day after the latest stored reading) so a job rerun over the
same tables gives the same answer.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from hujan.operators import analysis, audit, history, loading, outcomes, quality, reports, revisions, stations
from hujan.session import new_work_path
from hujan.sources import archive, fetch, tables

# The network's reference station, charted by default.
DEFAULT_STATION = "Kenanga Hilir"
DEFAULT_NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
CHART_PERIOD_DAYS = 60
LATE_DAYS = 7
STUCK_HOURS = 6


def latest_stored_day(readings: DataFrame) -> dt.date:
    """Latest stored reading day (one scalar aggregate)."""
    day = readings.agg(F.max("reading_date")).first()[0]
    return day or dt.date.today()


def default_as_of(spark: SparkSession, base_dir: str) -> dt.date:
    """The day after the latest stored reading: the daily load's next ``as_of``."""
    return latest_stored_day(tables.readings(spark, base_dir)) + dt.timedelta(days=1)


def default_range(spark: SparkSession, base_dir: str) -> tuple[dt.date, dt.date]:
    """The 30 days ending on the latest stored reading."""
    end = latest_stored_day(tables.readings(spark, base_dir))
    return end - dt.timedelta(days=29), end


# Raw reading quality

def validate_readings(spark, base_dir):
    return quality.validate_readings(tables.raw_readings(spark, base_dir))


def check_missing(spark, base_dir):
    return quality.check_missing(tables.raw_readings(spark, base_dir))


def check_temp_order(spark, base_dir):
    return quality.check_temp_order(tables.raw_readings(spark, base_dir))


def check_negative_rain(spark, base_dir):
    return quality.check_negative_rain(tables.raw_readings(spark, base_dir))


def valid_readings(spark, base_dir):
    return quality.valid_readings(tables.raw_readings(spark, base_dir))


def rejected_readings(spark, base_dir):
    return quality.rejected_readings(tables.raw_readings(spark, base_dir))


def flag_outliers(spark, base_dir):
    return quality.flag_outliers(tables.raw_readings(spark, base_dir))


def warning_log(spark, base_dir, warnings_path: str | None = None):
    """Append the warning lines to a table and return this run's lines from it.

    Each run has a folder of its own in the table, below the shared folder
    (``spark.checkpoint.dir``) unless another path is given.
    """
    lines = quality.warning_log(tables.raw_readings(spark, base_dir))
    run = f"{warnings_path or new_work_path(spark, 'warnings')}/run={uuid.uuid4().hex}"
    lines.write.parquet(run)
    return spark.read.schema(lines.schema).parquet(run)


def reject_reason_counts(spark, base_dir):
    return quality.reject_reason_counts(tables.raw_readings(spark, base_dir))


def load_counts(spark, base_dir):
    return quality.load_counts(tables.raw_readings(spark, base_dir))


def outlier_counts(spark, base_dir):
    return quality.outlier_counts(tables.raw_readings(spark, base_dir))


def duplicate_deliveries(spark, base_dir):
    return quality.duplicate_deliveries(tables.raw_readings(spark, base_dir))


def late_rows(spark, base_dir, days: int = LATE_DAYS):
    return quality.late_rows(tables.raw_readings(spark, base_dir), days)


def approx_stations_per_day(spark, base_dir):
    return quality.approx_stations_per_day(tables.raw_readings(spark, base_dir))


# Stations and loading decisions

def resolve_city_id(spark, base_dir):
    return stations.resolve_city_id(tables.raw_readings(spark, base_dir), tables.cities(spark, base_dir))


def unknown_city_names(spark, base_dir):
    return stations.unknown_city_names(tables.raw_readings(spark, base_dir),
                                       tables.cities(spark, base_dir))


def last_write_wins(spark, base_dir):
    return loading.last_write_wins(tables.raw_readings(spark, base_dir))


def conform_readings(spark, base_dir):
    return loading.conform_readings(tables.raw_readings(spark, base_dir))


def batch_outcomes(spark, base_dir):
    return loading.batch_outcomes(tables.raw_readings(spark, base_dir), tables.cities(spark, base_dir))


def request_plan(spark, base_dir, start_date=None, end_date=None):
    """Requests for a daily load of ``as_of - 1`` unless a range is given."""
    if start_date is None or end_date is None:
        day = default_as_of(spark, base_dir) - dt.timedelta(days=1)
        start_date = start_date or day
        end_date = end_date or day
    return stations.request_plan(tables.city_list(spark, base_dir), start_date, end_date)


def orphan_readings(spark, base_dir):
    return stations.orphan_readings(tables.readings(spark, base_dir), tables.cities(spark, base_dir))


def check_constraints(spark, base_dir):
    return stations.check_constraints(tables.cities(spark, base_dir), tables.readings(spark, base_dir))


# Analyses

def _rc(spark, base_dir):
    return tables.readings(spark, base_dir), tables.cities(spark, base_dir)


def readings_with_city(spark, base_dir):
    return analysis.readings_with_city(*_rc(spark, base_dir))


def moving_avg_temp(spark, base_dir):
    return analysis.moving_avg_temp(*_rc(spark, base_dir))


def day_over_day_change(spark, base_dir):
    return analysis.day_over_day_change(*_rc(spark, base_dir))


def rainfall_totals(spark, base_dir):
    return analysis.rainfall_totals(*_rc(spark, base_dir))


def rainfall_ranking(spark, base_dir):
    return analysis.rainfall_ranking(*_rc(spark, base_dir))


def extremes_per_city(spark, base_dir):
    return analysis.extremes_per_city(*_rc(spark, base_dir))


def date_of_extreme(spark, base_dir, measure: str = "temp_max_c"):
    return analysis.date_of_extreme(tables.readings(spark, base_dir), measure)


def city_change_series(spark, base_dir, city_name: str = DEFAULT_STATION):
    return analysis.city_change_series(*_rc(spark, base_dir), city_name)


def change_direction(spark, base_dir, city_name: str = DEFAULT_STATION):
    return analysis.change_direction(*_rc(spark, base_dir), city_name)


def change_direction_counts(spark, base_dir):
    return analysis.change_direction_counts(*_rc(spark, base_dir))


def moving_avg_in_range(spark, base_dir, from_date=None, to_date=None):
    if from_date is None or to_date is None:
        from_date, to_date = default_range(spark, base_dir)
    return analysis.moving_avg_in_range(*_rc(spark, base_dir), from_date, to_date)


def day_over_day_in_range(spark, base_dir, from_date=None, to_date=None):
    if from_date is None or to_date is None:
        from_date, to_date = default_range(spark, base_dir)
    return analysis.day_over_day_in_range(*_rc(spark, base_dir), from_date, to_date)


def rainfall_ranking_period(spark, base_dir, as_of=None, days: int = CHART_PERIOD_DAYS):
    as_of = as_of or default_as_of(spark, base_dir)
    return analysis.rainfall_ranking_period(*_rc(spark, base_dir), as_of, days)


def extremes_in_period(spark, base_dir, as_of=None, days: int = CHART_PERIOD_DAYS):
    as_of = as_of or default_as_of(spark, base_dir)
    return analysis.extremes_in_period(*_rc(spark, base_dir), as_of, days)


# Columns that a wide table may have.
MOST_COLUMNS = 10_000
TOP_STATIONS = 4


def split_valid_rejected(spark, base_dir):
    """Every raw reading with its outcome; rejected ones are also kept in a quarantine table.

    The table is written below the shared folder (``spark.checkpoint.dir``).
    """
    valid, rejected = quality.split_valid_rejected(tables.raw_readings(spark, base_dir))
    quarantine = new_work_path(spark, "quarantine")
    rejected.write.parquet(quarantine)
    kept = spark.read.schema(rejected.schema).parquet(quarantine)
    return valid.select(F.lit("valid").alias("outcome"), F.struct(*valid.columns).alias("record"),
                        F.lit(None).cast("string").alias("reason")).unionByName(
        kept.select(F.lit("rejected").alias("outcome"), "record", "reason"))


def moving_avg_pivot(spark, base_dir, city_names: list[str] | None = None):
    """Wide moving-average chart data, a column for every station (or for those listed).

    With more stations than a table can have columns, each day's row has them
    all in one map column.
    """
    readings, cities = _rc(spark, base_dir)
    names = city_names or reports.longest_histories(readings, cities, MOST_COLUMNS + 1)
    if len(names) > MOST_COLUMNS:
        return reports.moving_avg_maps(readings, cities, city_names)
    return reports.moving_avg_pivot(readings, cities, names)


def top_moving_avg_pivot(spark, base_dir, top: int = TOP_STATIONS):
    """The same for the stations with the longest histories only."""
    readings, cities = _rc(spark, base_dir)
    return reports.moving_avg_pivot(readings, cities, reports.longest_histories(readings, cities, top))


def year_over_year(spark, base_dir):
    return analysis.year_over_year(*_rc(spark, base_dir))


def monthly_climate(spark, base_dir):
    return analysis.monthly_climate(*_rc(spark, base_dir))


def rainfall_chart_data(spark, base_dir):
    return reports.rainfall_chart_data(*_rc(spark, base_dir))


def extremes_chart_data(spark, base_dir):
    return reports.extremes_chart_data(*_rc(spark, base_dir))


# Stored history

def readings_date_scan(spark, base_dir, from_date=None, to_date=None):
    if from_date is None or to_date is None:
        from_date, to_date = default_range(spark, base_dir)
    return history.readings_date_scan(tables.readings(spark, base_dir), from_date, to_date)


def city_coverage(spark, base_dir):
    return history.city_coverage(tables.cities(spark, base_dir), tables.readings(spark, base_dir))


def date_gaps(spark, base_dir):
    return history.date_gaps(tables.readings(spark, base_dir))


def dry_spells(spark, base_dir):
    return history.dry_spells(tables.readings(spark, base_dir))


def gap_backfill_plan(spark, base_dir):
    return history.gap_backfill_plan(*_rc(spark, base_dir))


def missing_yesterday(spark, base_dir, as_of=None):
    as_of = as_of or default_as_of(spark, base_dir)
    return history.missing_yesterday(tables.cities(spark, base_dir), tables.readings(spark, base_dir), as_of)


# Audit

def run_audit(spark, base_dir):
    return audit.run_audit(tables.run_log(spark, base_dir))


def run_daily_summary(spark, base_dir):
    return audit.run_daily_summary(tables.run_log(spark, base_dir))


def stuck_runs(spark, base_dir, now: dt.datetime = DEFAULT_NOW, hours: int = STUCK_HOURS):
    return audit.stuck_runs(tables.run_log(spark, base_dir), now, hours)


def load_outages(spark, base_dir):
    return audit.load_outages(tables.run_log(spark, base_dir))


# Archive payloads

def archive_settling(spark, base_dir):
    return archive.archive_settling(tables.archive_responses(spark, base_dir))


def payload_to_rows(spark, base_dir):
    return archive.payload_to_rows(tables.archive_responses(spark, base_dir))


def payload_quarantine(spark, base_dir):
    return archive.payload_quarantine(tables.archive_responses(spark, base_dir))


def fetch_outcomes(spark, base_dir):
    return archive.fetch_outcomes(tables.archive_responses(spark, base_dir))


# What loads would do

def daily_load_audit(spark, base_dir):
    return outcomes.daily_load_audit(tables.archive_responses(spark, base_dir),
                                     tables.cities(spark, base_dir))


def upsert_effects(spark, base_dir):
    return outcomes.upsert_effects(tables.raw_readings(spark, base_dir), tables.cities(spark, base_dir),
                                   tables.readings(spark, base_dir))


def reading_revisions(spark, base_dir):
    return revisions.feed_versions(tables.raw_readings(spark, base_dir), tables.cities(spark, base_dir))


def station_list_check(spark, base_dir):
    return stations.station_list_check(tables.city_list(spark, base_dir), tables.cities(spark, base_dir))


def archive_source(spark, base_dir, day: str | None = None):
    """One request for each listed station and one day, answered from the saved responses.

    The day is the latest one that a daily run asked for, unless given. With a
    network, ``hujan.sources.fetch.fetch_archive`` sends the same requests.
    """
    saved = tables.archive_responses(spark, base_dir)
    day = day or saved.where("start_date = end_date").agg(F.max("start_date")).first()[0]
    requests = stations.request_plan(tables.city_list(spark, base_dir), day, day)
    return fetch.replay_archive(requests, saved, fetch_id=0)
