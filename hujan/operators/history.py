"""Profiles of each station's stored history: coverage, gaps, missing days, date-range scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hujan.functions.dates import ARCHIVE_TIMEZONE, as_date
from hujan.plans.sizing import small_side
from hujan.schemas import COORD

import datetime as dt


def readings_date_scan(readings: DataFrame, from_date, to_date) -> DataFrame:
    """Stored readings with ``from_date <= reading_date <= to_date``, orphans included.

    The day filter reaches the Parquet scan; over the month-partitioned store
    it also prunes month folders.
    """
    lo, hi = F.lit(str(from_date)).cast("date"), F.lit(str(to_date)).cast("date")
    return readings.where(F.col("reading_date").between(lo, hi))


def city_coverage(cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Per station: reading days, first and last day, and days missing in between."""
    per_city = readings.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("reading_days"),
        F.min("reading_date").alias("first_date"), F.max("reading_date").alias("last_date"))
    joined = cities.select("city_id", "city_name").join(per_city, "city_id", "left")
    days = F.coalesce(F.col("reading_days"), F.lit(0)).cast("long")
    span = F.datediff("last_date", "first_date") + 1
    return joined.select(
        "city_id", "city_name", days.alias("reading_days"), "first_date", "last_date",
        F.coalesce((span - days).cast("long"), F.lit(0).cast("long")).alias("missing_days"))


def date_gaps(readings: DataFrame) -> DataFrame:
    """Each maximal run of missing days inside a station's history (orphans included)."""
    w = Window.partitionBy("city_id").orderBy("reading_date")
    prev = F.lag("reading_date", 1).over(w)
    steps = readings.select("city_id", "reading_date", prev.alias("prev_date"))
    gaps = steps.where(F.datediff("reading_date", "prev_date") > 1)
    return gaps.select(
        "city_id", F.date_add("prev_date", 1).alias("gap_start"),
        F.date_sub("reading_date", 1).alias("gap_end"),
        (F.datediff("reading_date", "prev_date") - 1).cast("int").alias("missing_days"))


def gap_backfill_plan(readings: DataFrame, cities: DataFrame,
                      timezone: str = ARCHIVE_TIMEZONE) -> DataFrame:
    """One archive request per stored gap of a known station, covering exactly the gap."""
    stations = small_side(cities.select("city_id", "city_name", "latitude", "longitude"))
    return date_gaps(readings).join(stations, "city_id", "inner").select(
        "city_id", "city_name", F.col("latitude").cast(COORD).alias("latitude"),
        F.col("longitude").cast(COORD).alias("longitude"),
        F.date_format("gap_start", "yyyy-MM-dd").alias("start_date"),
        F.date_format("gap_end", "yyyy-MM-dd").alias("end_date"),
        F.lit(timezone).alias("timezone"))


def missing_yesterday(cities: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    """Stations with no stored row for the daily load's day (``as_of - 1``)."""
    day = as_date(as_of) - dt.timedelta(days=1)
    present = readings.where(F.col("reading_date") == F.lit(day.isoformat()).cast("date")) \
        .select("city_id")
    return cities.select("city_id", "city_name").join(present, "city_id", "left_anti")


def dry_spells(readings: DataFrame, min_days: int = 1) -> DataFrame:
    """Each maximal run of consecutive days with stored rainfall of exactly 0.0, per station.

    A missing day or a null rainfall ends a run. Consecutive dry days share
    ``reading_date - row_number``; grouping on the window's own partition key
    plus that value needs no second shuffle. Orphan readings are included.
    """
    dry = readings.where(F.col("rainfall_mm") == 0).select("city_id", "reading_date")
    w = Window.partitionBy("city_id").orderBy("reading_date")
    runs = dry.withColumn("__run", F.date_sub(F.col("reading_date"), F.row_number().over(w)))
    spells = runs.groupBy("city_id", "__run").agg(
        F.min("reading_date").alias("spell_start"), F.max("reading_date").alias("spell_end"),
        F.count(F.lit(1)).alias("days"))
    return spells.where(F.col("days") >= min_days).select("city_id", "spell_start", "spell_end", "days")
