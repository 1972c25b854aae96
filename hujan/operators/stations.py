"""Station lookups and the station dimension.

Names match exactly: case, white space and Unicode code points count, so two
names that differ only by case are different stations. The stations table is
joined as a dimension: broadcast when its checked size is small, a shuffle
join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from hujan.functions import rules
from hujan.functions.dates import ARCHIVE_TIMEZONE
from hujan.plans.ordering import with_position
from hujan.plans.sizing import dimension_join, small_side
from hujan.schemas import COORD, DAILY_FIELDS

MAX_NAME_LENGTH = 50


def resolve_city_id(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Valid raw readings with the stored id of their station, null when the name is unknown."""
    valid = raw.where(rules.is_valid()).select("ingest_seq", "city_name", "reading_date")
    return dimension_join(valid, cities.select("city_name", "city_id"), "city_name", "left").select(
        "ingest_seq", "city_name", "reading_date", "city_id")


def unknown_city_names(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Names in valid raw readings that match no stored station, with rows and batches."""
    valid = raw.where(rules.is_valid()).select("city_name", "batch_id")
    unknown = dimension_join(valid, cities.select("city_name"), "city_name", "left_anti")
    # Two-level count: (name, batch) first, so repeated rows combine map-side.
    per_batch = unknown.groupBy("city_name", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    return per_batch.groupBy("city_name").agg(
        F.sum("n").cast("long").alias("valid_rows"), F.count(F.lit(1)).alias("batches"))


def request_plan(city_list: DataFrame, start_date, end_date,
                 timezone: str = ARCHIVE_TIMEZONE) -> DataFrame:
    """One archive request per configured station entry covering the whole inclusive range."""
    return city_list.select(
        "entry_no", "city_name", "latitude", "longitude",
        F.lit(str(start_date)).alias("start_date"), F.lit(str(end_date)).alias("end_date"),
        F.lit(",".join(DAILY_FIELDS)).alias("daily"), F.lit(timezone).alias("timezone"))


def new_city_candidates(city_list: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct listed names absent from the stations table, with the coordinates of their first entry."""
    firsts = city_list.groupBy("city_name").agg(
        F.min_by(F.struct("latitude", "longitude"), F.col("entry_no")).alias("c"))
    absent = firsts.join(cities.select("city_name"), "city_name", "left_anti")
    return absent.select("city_name", F.col("c.latitude").alias("latitude"),
                         F.col("c.longitude").alias("longitude"))


def sync_city_dimension(city_list: DataFrame, cities: DataFrame,
                        now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring the configured list into the stations table.

    Returns ``(stations, too_long)``: the table after the sync (every existing
    row unchanged, each new name of at most 50 characters added once with a
    fresh id above the current maximum, no holes) and the listed names not
    added because they are longer. Running the sync again adds nothing.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    candidates = new_city_candidates(city_list, cities)
    too_long = candidates.where(F.length("city_name") > MAX_NAME_LENGTH).select("city_name")
    fresh = candidates.where(F.length("city_name") <= MAX_NAME_LENGTH)
    # One scalar: the current largest id.
    base = cities.agg(F.max("city_id")).first()[0] or 0
    numbered = with_position(fresh, [F.col("city_name")], "__pos")
    added = numbered.select(
        (F.lit(base) + F.col("__pos")).cast("long").alias("city_id"), "city_name",
        F.col("latitude").cast(COORD).alias("latitude"),
        F.col("longitude").cast(COORD).alias("longitude"),
        F.lit(now).cast("timestamp").alias("created_at"))
    return cities.unionByName(added), too_long


def orphan_readings(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Stored readings whose station does not exist, all columns unchanged."""
    return readings.join(small_side(cities.select("city_id")), "city_id", "left_anti")


def _txt(c):
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


def _violations(df, keys, key_text, table, rule, where=None, repeated=False):
    """One row per offending key: rows matching ``where``, or keys null or repeated."""
    if where is not None:
        df = df.where(where)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    if repeated:
        null_part = None
        for k in keys:
            cond = F.col(k).isNull()
            null_part = cond if null_part is None else null_part | cond
        grouped = grouped.where(null_part | (F.col("rows") > 1))
    return grouped.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                          key_text.alias("key_text"), F.col("rows").cast("long").alias("rows"))


def check_cities(cities: DataFrame) -> DataFrame:
    """Stations breaking the key, unique-name, not-null or name-length rules."""
    parts = [
        _violations(cities, ["city_id"], _txt("city_id"), "cities", "primary key", repeated=True),
        _violations(cities, ["city_name"], _txt("city_name"), "cities", "unique name", repeated=True),
        _violations(cities, ["city_id"], _txt("city_id"), "cities", "not null",
                    where=F.col("latitude").isNull() | F.col("longitude").isNull()
                    | F.col("created_at").isNull()),
        _violations(cities, ["city_id"], _txt("city_id"), "cities", "name length",
                    where=F.char_length("city_name") > MAX_NAME_LENGTH),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_readings(readings: DataFrame) -> DataFrame:
    """Readings breaking the key or not-null rules.

    Both rules come from one aggregation by key, and each key emits the rules
    it breaks, so the table is scanned and shuffled once.
    """
    key = F.concat(_txt("city_id"), F.lit("|"), _txt("reading_date"))
    per_key = readings.groupBy("city_id", "reading_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("loaded_at").isNull()).alias("null_rows"))
    repeated = F.col("city_id").isNull() | F.col("reading_date").isNull() | (F.col("rows") > 1)
    broken = F.array_compact(F.array(
        F.when(repeated, F.struct(F.lit("primary key").alias("rule"), F.col("rows").alias("n"))),
        F.when(F.col("null_rows") > 0, F.struct(F.lit("not null").alias("rule"), F.col("null_rows").alias("n"))),
    ))
    return per_key.select(key.alias("key_text"), F.explode(broken).alias("b")).select(
        F.lit("readings").alias("table_name"), F.col("b.rule").alias("rule"), "key_text",
        F.col("b.n").cast("long").alias("rows"))


def check_constraints(cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Rows breaking the key, uniqueness, not-null and name-length rules, one row per rule and key.

    The storage enforces none of these, so loads run the checks before writing.
    """
    return check_cities(cities).unionByName(check_readings(readings))


__all__ = [
    "resolve_city_id", "unknown_city_names", "request_plan", "new_city_candidates",
    "sync_city_dimension", "orphan_readings", "check_constraints", "check_cities", "check_readings",
]


def station_list_check(city_list: DataFrame, cities: DataFrame) -> DataFrame:
    """Every station name on which the configured list and the stations table differ, with the entries to correct.

    Listed coordinates are compared after rounding to the stored six decimals.
    """
    stored = cities.select("city_name", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.lit(True).alias("known"))
    apart = ~(F.col("latitude").try_cast(COORD).eqNullSafe(F.col("lat")) & F.col("longitude").try_cast(COORD).eqNullSafe(F.col("lon")))
    problem = F.when(F.col("known").isNull(), "not stored").when(apart, "coordinates differ")
    listed = (city_list.join(small_side(stored), "city_name", "left").withColumn("problem", problem).where("problem is not null")
              .groupBy("city_name", "problem").agg(F.sort_array(F.collect_list("entry_no")).alias("entry_nos")))
    unlisted = cities.select("city_name").join(city_list.select("city_name"), "city_name", "left_anti")
    return listed.unionByName(unlisted.select(
        "city_name", F.lit("not listed").alias("problem"), F.expr("cast(array() as array<bigint>)").alias("entry_nos")))
