"""Station dimension sync on a small made-up list with odd entries."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from hujan.operators.stations import check_constraints, sync_city_dimension
from hujan.plans.dimension import write_city_dimension
from hujan.schemas import CITIES, CITY_LIST

T0 = dt.datetime(2026, 1, 1)
NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
LONG = "K" * 51


def test_sync_adds_each_new_name_once_and_is_idempotent(spark, scratch):
    cities = spark.createDataFrame([(7, "Seremban", D("2.729700"), D("101.938100"), T0)], CITIES)
    listed = spark.createDataFrame([
        (1, "Seremban", 9.0, 9.0),          # existing: coordinates stay as stored
        (2, "seremban", 2.7, 101.9),        # case variant: a different station
        (3, " Penang", 5.4141, 100.3288),   # leading space kept
        (4, "Penang", 5.4141, 100.3288),
        (5, "Penang", 6.0, 101.0),          # repeated with edited coordinates: first entry wins
        (6, LONG, 1.0, 1.0),                # over 50 characters: not added
        (7, "Pulau Ø" + "x" * 43, 1.5, 2.5),  # exactly 50 characters with a non-ASCII letter
    ], CITY_LIST)
    updated, too_long = sync_city_dimension(listed, cities, NOW)
    rows = {r.city_name: r for r in updated.collect()}
    assert set(rows) == {"Seremban", "seremban", " Penang", "Penang", "Pulau Ø" + "x" * 43}
    assert rows["Seremban"].city_id == 7 and rows["Seremban"].latitude == D("2.729700")
    assert sorted(r.city_id for n, r in rows.items() if n != "Seremban") == [8, 9, 10, 11]
    assert rows["Penang"].latitude == D("5.414100")
    assert [r.city_name for r in too_long.collect()] == [LONG]
    assert check_constraints(updated, spark.createDataFrame([], "city_id long, reading_date date, "
                                                                "loaded_at timestamp")).count() == 0
    table, report = write_city_dimension(spark, listed, cities, os.path.join(scratch, "cities"), NOW)
    again, _ = sync_city_dimension(listed, table, NOW)
    assert sorted(again.collect()) == sorted(table.collect())
    assert [r.city_name for r in report.collect()] == [LONG]
