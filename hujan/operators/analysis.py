"""The four station analyses and their variants.

Every analysis starts from stored readings named by their station through an
inner join (orphans dropped). Windows partition by ``city_id, city_name``:
one shuffle by station, and a filter on the station name can be pushed below
the window to the join. A station's history is bounded by its calendar
(one row per day), so window partitions stay small however much data there is.

Measures are exact decimals throughout; means are computed from exact sums
and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

from hujan.functions.dates import period
from hujan.plans.ordering import rank_desc_nulls_first
from hujan.plans.sizing import small_side
from hujan.schemas import RAIN, TEMP

MOVING_AVG_ROWS = 7


def readings_with_city(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Each stored reading with its station name (inner join on ``city_id``)."""
    names = small_side(cities.select("city_id", "city_name"))
    return readings.join(names, "city_id", "inner").select(
        "city_id", "city_name", "reading_date", "temp_max_c", "temp_min_c", "temp_mean_c",
        "rainfall_mm", "loaded_at")


def _station_window():
    return Window.partitionBy("city_id", "city_name").orderBy("reading_date")


def moving_avg_temp(readings: DataFrame, cities: DataFrame, to_date=None) -> DataFrame:
    """Mean of ``temp_mean_c`` over each reading and the 6 readings before it (rows, not days).

    ``to_date`` optionally drops later readings before the window: frames only
    look back, so this changes no value on or before it.
    """
    if to_date is not None:
        readings = readings.where(F.col("reading_date") <= F.lit(str(to_date)).cast("date"))
    frame = _station_window().rowsBetween(-(MOVING_AVG_ROWS - 1), 0)
    base = _named(readings.select("city_id", "reading_date", "temp_mean_c"), cities)
    return base.select(
        "city_name", "reading_date", "temp_mean_c",
        # Exact decimal sum over the frame divided by its non-null count, then
        # half-up to tenths (a decimal ``avg`` is planned through doubles).
        F.round(F.sum("temp_mean_c").over(frame) / F.count("temp_mean_c").over(frame), 1)
        .cast(DecimalType(5, 1)).alias("temp_7day_avg_c"))


def _named(readings: DataFrame, cities: DataFrame) -> DataFrame:
    names = small_side(cities.select("city_id", "city_name"))
    return readings.join(names, "city_id", "inner")


def _changes(readings: DataFrame, cities: DataFrame, to_date=None) -> DataFrame:
    if to_date is not None:
        readings = readings.where(F.col("reading_date") <= F.lit(str(to_date)).cast("date"))
    base = _named(readings.select("city_id", "reading_date", "temp_mean_c"), cities)
    prev = F.lag("temp_mean_c", 1).over(_station_window())
    return base.select(
        "city_id", "city_name", "reading_date", "temp_mean_c",
        prev.cast(TEMP).alias("prev_day_temp_c"),
        (F.col("temp_mean_c") - prev).cast(DecimalType(6, 1)).alias("temp_change_c"))


def day_over_day_change(readings: DataFrame, cities: DataFrame, to_date=None) -> DataFrame:
    """Change of ``temp_mean_c`` from the station's previous stored reading, whatever the gap."""
    return _changes(readings, cities, to_date).drop("city_id")


def _in_range(df: DataFrame, from_date, to_date) -> DataFrame:
    return df.where(F.col("reading_date").between(F.lit(str(from_date)).cast("date"),
                                                  F.lit(str(to_date)).cast("date")))


def moving_avg_in_range(readings, cities, from_date, to_date) -> DataFrame:
    """Moving averages of readings in ``[from_date, to_date]``, each over the full earlier history."""
    return _in_range(moving_avg_temp(readings, cities, to_date=to_date), from_date, to_date)


def day_over_day_in_range(readings, cities, from_date, to_date) -> DataFrame:
    """Day-over-day changes of readings in the range, the first taking its previous row from before."""
    return _in_range(day_over_day_change(readings, cities, to_date=to_date), from_date, to_date)


def _rain_totals(named: DataFrame) -> DataFrame:
    total = F.sum("rainfall_mm")
    return named.groupBy("city_id", "city_name").agg(
        total.cast(DecimalType(17, 1)).alias("total_rainfall_mm"),
        F.round(total / F.count("rainfall_mm"), 1).cast(DecimalType(7, 1)).alias("avg_daily_rainfall_mm"))


def rainfall_totals(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per station: exact total rainfall and the mean over non-null readings, rounded half up."""
    named = _named(readings.select("city_id", "rainfall_mm"), cities)
    return _rain_totals(named).drop("city_id")


def rainfall_ranking(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Rainfall totals ranked wettest first; null totals first; ties share a rank and leave a gap."""
    totals = rainfall_totals(readings, cities)
    return rank_desc_nulls_first(totals, "total_rainfall_mm", "rainfall_rank")


def rainfall_ranking_period(readings, cities, as_of, days: int = 60) -> DataFrame:
    """The rainfall ranking over ``[as_of - days, as_of - 1]`` only."""
    start, end = period(as_of, days)
    return rainfall_ranking(_in_range(readings, start, end), cities)


def _extreme(value: str, date_col: str = "reading_date"):
    """(largest value, earliest day holding it) as one struct aggregate; null when all null."""
    key = F.when(F.col(value).isNotNull(),
                 F.struct(F.col(value).alias("v"), (-F.unix_date(F.col(date_col))).alias("d")))
    return F.max(key)


def extremes_per_city(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per station: hottest ``temp_max_c`` and wettest ``rainfall_mm``, each with its earliest day."""
    named = _named(readings.select("city_id", "reading_date", "temp_max_c", "rainfall_mm"), cities)
    agg = named.groupBy("city_id", "city_name").agg(
        _extreme("temp_max_c").alias("hot"), _extreme("rainfall_mm").alias("wet"))
    return agg.select(
        "city_name",
        F.col("hot.v").cast(TEMP).alias("hottest_temp_c"),
        F.date_from_unix_date(-F.col("hot.d")).alias("hottest_date"),
        F.col("wet.v").cast(RAIN).alias("wettest_day_mm"),
        F.date_from_unix_date(-F.col("wet.d")).alias("wettest_date"))


def extremes_in_period(readings, cities, as_of, days: int = 60) -> DataFrame:
    """Extremes over ``[as_of - days, as_of - 1]`` only."""
    start, end = period(as_of, days)
    return extremes_per_city(_in_range(readings, start, end), cities)


MEASURE_CHOICES = ("temp_max_c", "temp_min_c", "temp_mean_c", "rainfall_mm")


def date_of_extreme(readings: DataFrame, measure: str = "temp_max_c") -> DataFrame:
    """Per station id (orphans included): largest value of one measure and the earliest day of it."""
    if measure not in MEASURE_CHOICES:
        raise ValueError(f"measure must be one of {MEASURE_CHOICES}")
    agg = readings.groupBy("city_id").agg(_extreme(measure).alias("x"))
    return agg.select("city_id", F.col("x.v").cast(DecimalType(6, 1)).alias("max_value"),
                      F.date_from_unix_date(-F.col("x.d")).alias("max_date"))


def city_change_series(readings, cities, city_name: str = "Seremban") -> DataFrame:
    """Non-null day-over-day changes of one station, computed over its whole history."""
    dod = day_over_day_change(readings, cities)
    return dod.where((F.col("city_name") == F.lit(city_name)) & F.col("temp_change_c").isNotNull()) \
        .select("reading_date", "temp_mean_c", "prev_day_temp_c", "temp_change_c")


def change_direction(readings, cities, city_name: str = "Seremban") -> DataFrame:
    """Each change of the station classed ``warming`` (> 0) or ``cooling`` (zero included)."""
    series = city_change_series(readings, cities, city_name)
    return series.select("reading_date", "temp_change_c", _direction().alias("direction"))


def _direction():
    return F.when(F.col("temp_change_c") > 0, F.lit("warming")).otherwise(F.lit("cooling"))


def change_direction_counts(readings, cities) -> DataFrame:
    """Per station with readings: warming and cooling days; null changes count in neither."""
    # Grouping by the window's own keys reuses its partitioning: no second shuffle.
    dod = _changes(readings, cities)
    c = F.col("temp_change_c")
    return dod.groupBy("city_id", "city_name").agg(
        F.count_if(c > 0).alias("warming_days"),
        F.count_if(c <= 0).alias("cooling_days")).drop("city_id")


def monthly_climate(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per station and calendar month: readings, mean of daily means, hottest day, rain total and rainy days.

    Means are exact decimal quotients rounded half away from zero; a rainy
    day has more than 0.0 mm. Null measures are left out of their statistic.
    """
    named = _named(readings.select("city_id", "reading_date", "temp_max_c", "temp_mean_c", "rainfall_mm"),
                   cities)
    month = F.date_format("reading_date", "yyyy-MM").alias("month")
    agg = named.groupBy("city_id", "city_name", month).agg(
        F.count(F.lit(1)).alias("reading_days"),
        F.round(F.sum("temp_mean_c") / F.count("temp_mean_c"), 1).cast(DecimalType(5, 1)).alias("mean_temp_c"),
        F.max("temp_max_c").alias("hottest_temp_c"),
        F.sum("rainfall_mm").cast(DecimalType(17, 1)).alias("total_rainfall_mm"),
        F.count_if(F.col("rainfall_mm") > 0).alias("rainy_days"))
    return agg.drop("city_id")


def year_over_year(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per station and month: how mean temperature and rainfall changed from the same days a year earlier.

    Only days with a reading in both years count, so gaps in either year don't
    distort the change. 29 February has no counterpart.
    """
    named = _named(readings.select("city_id", "reading_date", "temp_mean_c", "rainfall_mm"), cities)
    leap_day = (F.month("reading_date") == 2) & (F.day("reading_date") == 29)
    earlier = readings.where(~leap_day).select(
        "city_id", F.add_months("reading_date", 12).alias("reading_date"),
        F.col("temp_mean_c").alias("temp_before"), F.col("rainfall_mm").alias("rain_before"))
    pairs = named.join(earlier, ["city_id", "reading_date"]).select(
        "city_id", "city_name", F.trunc("reading_date", "month").alias("month"),
        (F.col("temp_mean_c") - F.col("temp_before")).alias("temp"), (F.col("rainfall_mm") - F.col("rain_before")).alias("rain"))
    return pairs.groupBy("city_id", "city_name", "month").agg(
        F.count("temp").alias("temp_days"),
        F.round(F.sum("temp") / F.count("temp"), 1).cast(DecimalType(6, 1)).alias("temp_change_c"),
        F.count("rain").alias("rain_days"), F.sum("rain").cast(DecimalType(17, 1)).alias("rainfall_change_mm"))


def station_report(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per station with readings: latest temperature trend, rainfall total and rank, and records.

    The moving average and the change count readings, not days, back from the
    station's last one. Everything but the rank comes from one shuffle by station.
    """
    named = _named(readings.select("city_id", "reading_date", "temp_max_c", "temp_mean_c", "rainfall_mm"), cities)
    back = F.row_number().over(Window.partitionBy("city_id", "city_name").orderBy(F.col("reading_date").desc()))
    recent = F.when(F.col("back") <= MOVING_AVG_ROWS, F.col("temp_mean_c"))
    last = [F.max(F.when(F.col("back") == n, F.col("temp_mean_c"))) for n in (1, 2)]
    found = named.withColumn("back", back).groupBy("city_id", "city_name").agg(
        F.max("reading_date").alias("last_date"),
        F.round(F.sum(recent) / F.count(recent), 1).cast(DecimalType(5, 1)).alias("temp_7day_avg_c"),
        (last[0] - last[1]).cast(DecimalType(6, 1)).alias("temp_change_c"),
        F.sum("rainfall_mm").cast(DecimalType(17, 1)).alias("total_rainfall_mm"),
        _extreme("temp_max_c").alias("hot"), _extreme("rainfall_mm").alias("wet"))
    return rank_desc_nulls_first(found, "total_rainfall_mm", "rainfall_rank").select(
        "city_id", "city_name", "last_date", "temp_7day_avg_c", "temp_change_c", "total_rainfall_mm", "rainfall_rank",
        F.col("hot.v").cast(TEMP).alias("hottest_temp_c"), F.date_from_unix_date(-F.col("hot.d")).alias("hottest_date"),
        F.col("wet.v").cast(RAIN).alias("wettest_day_mm"), F.date_from_unix_date(-F.col("wet.d")).alias("wettest_date"))
