"""Publish the analyses as named SQL views and export the chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hujan.operators import analysis, reports

# Millimetres of total rainfall that share a band when the published ranking is computed.
BAND_MM = 100


def live_rainfall_ranking(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """The rainfall ranking as one lazy plan, so that a view over it follows the stored readings.

    Stations are ranked within bands of similar totals; a band starts after
    the stations of all wetter bands. The number of bands depends on how much
    it can rain, not on the number of stations.
    """
    totals = analysis.rainfall_totals(readings, cities).withColumn("band", F.floor(F.col("total_rainfall_mm") / BAND_MM))
    wettest = F.col("band").desc_nulls_first()
    before = F.sum("stations").over(Window.orderBy(wettest).rowsBetween(Window.unboundedPreceding, -1))
    bands = totals.groupBy("band").agg(F.count(F.lit(1)).alias("stations")).select(
        F.col("band").alias("b"), F.coalesce(before, F.lit(0)).alias("before"))
    within = F.rank().over(Window.partitionBy("band").orderBy(F.col("total_rainfall_mm").desc_nulls_first()))
    return totals.withColumn("within", within).join(F.broadcast(bands), F.col("band").eqNullSafe(F.col("b"))).select(
        "city_name", "total_rainfall_mm", "avg_daily_rainfall_mm",
        (F.col("before") + F.col("within")).cast("int").alias("rainfall_rank"))


VIEW_NAMES = {
    "v_moving_avg_temp": analysis.moving_avg_temp,
    "v_day_over_day_change": analysis.day_over_day_change,
    "v_city_rainfall_ranking": live_rainfall_ranking,
    "v_extremes_per_city": analysis.extremes_per_city,
}


def publish_views(spark: SparkSession, readings: DataFrame, cities: DataFrame,
                  global_views: bool = False) -> list[str]:
    """Register the four analyses under fixed, replaceable names for ``spark.sql``.

    Views stay lazy: each query over them re-plans from the tables, so a filter
    on a view's station columns still reaches the join below its window. Views
    over a readings store show new values after each of its merges.
    With ``global_views`` they are visible to every session of the application
    (as ``global_temp.<name>``).
    """
    for name, build in VIEW_NAMES.items():
        df = build(readings, cities)
        if global_views:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return list(VIEW_NAMES)


def refresh_views(spark: SparkSession) -> None:
    """Let the published views list their files again, after the files have changed."""
    for name in VIEW_NAMES:
        for view in (name, f"global_temp.{name}"):
            if spark.catalog.tableExists(view):
                spark.catalog.refreshTable(view)


def view_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each published view, as a DataFrame."""
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("view_name"), "rows")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_charts(spark: SparkSession, readings: DataFrame, cities: DataFrame, out_dir: str,
                  station: str) -> DataFrame:
    """Write the four chart datasets under ``out_dir`` in one run; return what was written.

    * ``moving_average``: the moving average of every station in long form
      (a pivot to one column per station is ``reports.moving_avg_pivot`` for
      a chosen, bounded list of stations);
    * ``day_over_day``: the chosen station's changes with their warming or
      cooling class;
    * ``rainfall_ranking`` and ``extremes``: bar-chart data with positions.
    """
    charts = {
        "moving_average": analysis.moving_avg_temp(readings, cities),
        "day_over_day": analysis.change_direction(readings, cities, station),
        "rainfall_ranking": reports.rainfall_chart_data(readings, cities),
        "extremes": reports.extremes_chart_data(readings, cities),
    }
    rows = []
    for name, df in charts.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "chart string, path string")
    counted = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("chart"), "rows")
               for n, p in rows]
    total = counted[0]
    for c in counted[1:]:
        total = total.unionByName(c)
    return listing.join(total, "chart")
