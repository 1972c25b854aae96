"""Chart-ready datasets. Each carries an explicit ``position`` so its order is data."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DecimalType

from hujan.operators import analysis
from hujan.plans.ordering import with_position


def rainfall_chart_data(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Rainfall ranking in bar order: rank descending, then name descending; wettest last."""
    ranking = analysis.rainfall_ranking(readings, cities)
    return with_position(
        ranking.select("city_name", "total_rainfall_mm", "rainfall_rank"),
        [F.col("rainfall_rank").desc(), F.col("city_name").desc()],
    ).select("position", "city_name", "total_rainfall_mm", "rainfall_rank")


def extremes_chart_data(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Hottest temperature and wettest day per station as two series, in name order."""
    ext = analysis.extremes_per_city(readings, cities)
    long = ext.select(
        "city_name",
        F.explode(F.array(
            F.struct(F.lit("hottest_temp_c").alias("series"),
                     F.col("hottest_temp_c").cast(DecimalType(6, 1)).alias("value")),
            F.struct(F.lit("wettest_day_mm").alias("series"),
                     F.col("wettest_day_mm").cast(DecimalType(6, 1)).alias("value")),
        )).alias("s"))
    flat = long.select("city_name", "s.series", "s.value")
    return with_position(flat, [F.col("city_name"), F.col("series")]).select(
        "position", "city_name", "series", "value")


def longest_histories(readings: DataFrame, cities: DataFrame, k: int) -> list[str]:
    """Names of the ``k`` stations with the most stored readings (ties by name): a top-k report."""
    counts = analysis._named(readings.select("city_id"), cities).groupBy("city_name").count()
    return [r[0] for r in counts.orderBy(F.col("count").desc(), "city_name").limit(k).collect()]


def moving_avg_pivot(readings: DataFrame, cities: DataFrame, city_names: list[str]) -> DataFrame:
    """Wide moving-average chart data: a row per ISO day, a column per listed station.

    The station list is passed in (sorted, bounded) so the output schema is
    stable and Spark needs no extra job to discover pivot values. Columns are
    named like their stations; as column names ignore case, stations that differ
    only by case also carry their id, as in ``Kota Batu (17)``.
    """
    names = sorted(city_names)
    mov = analysis.moving_avg_temp(readings, cities).where(F.col("city_name").isin(names))
    wide = (mov.groupBy(F.date_format("reading_date", "yyyy-MM-dd").alias("reading_date"))
            .pivot("city_name", names).agg(F.first("temp_7day_avg_c")))
    return wide.toDF("reading_date", *column_names(cities, names))


def moving_avg_maps(readings: DataFrame, cities: DataFrame, city_names: list[str] | None = None) -> DataFrame:
    """The wide data for any number of stations: a row per ISO day, averages by station name in one map.

    All stations are held, or those listed. A station without an average on a day is not in its map.
    """
    mov = analysis.moving_avg_temp(readings, cities)
    if city_names:
        mov = mov.where(F.col("city_name").isin(city_names))
    cells = mov.groupBy("reading_date", "city_name").agg(F.first("temp_7day_avg_c").alias("average"))
    held = F.when(F.col("average").isNotNull(), F.struct("city_name", "average"))
    return cells.groupBy(F.date_format("reading_date", "yyyy-MM-dd").alias("reading_date")).agg(
        F.map_from_entries(F.sort_array(F.collect_list(held))).alias("temp_7day_avg_c"))


def column_names(cities: DataFrame, names: list[str]) -> list[str]:
    """A column name for each station name, unique whatever the case of letters."""
    same = Counter(name.lower() for name in ["reading_date", *names])
    clashing = [name for name in names if same[name.lower()] > 1]
    if not clashing:
        return names
    ids = {r["city_name"]: r["city_id"] for r in
           cities.where(F.col("city_name").isin(clashing)).select("city_name", "city_id").collect()}
    return [f"{name} ({ids[name]})" if name in ids else name for name in names]
