"""Write the station dimension after syncing it with the configured list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hujan.operators.stations import check_cities, sync_city_dimension
from hujan.plans.storage import require
from hujan.schemas import CITIES
from hujan.sources.tables import conform_to


def write_city_dimension(spark: SparkSession, city_list: DataFrame, cities: DataFrame, target: str,
                         now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Sync, check and write the stations table to ``target``.

    Returns the written table (read back) and the listed names not added for
    being longer than 50 characters, which are also written next to it
    (``<target>_names_too_long``) for the list's maintainers. All
    station constraints are checked on the new table before it is written.
    """
    updated, too_long = sync_city_dimension(city_list, cities, now)
    updated = conform_to(updated, CITIES)
    require(check_cities(updated))
    updated.write.mode("errorifexists").parquet(target)
    report = f"{target.rstrip('/')}_names_too_long"
    too_long.write.mode("errorifexists").parquet(report)
    return spark.read.parquet(target), spark.read.parquet(report)
