"""Rebuild or repair the stored readings from the whole saved archive, all fetches in one pass.

Loading fetch after fetch would rewrite the same months again and again. Here
every fetch is decided first, by the rules of a single load: a malformed
response, a valid row that names no stored station, a day that is no calendar
day or a measure that doesn't fit fails the fetch whole. Then each station's day
takes its last valid row among the successful fetches (by the fetch's first
request, then fetch, response and position), and the store is merged once. The
result is the same as that of loading the fetches one by one.

Parsed rows are staged in the shared folder, so bodies are parsed once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from hujan import session as S
from hujan.functions import rules
from hujan.operators import history, loading
from hujan.plans.loads import stage
from hujan.plans.sizing import dimension_join, small_side
from hujan.plans.storage import ReadingsStore
from hujan.schemas import MEASURES
from hujan.sources import archive

ROW = ["response_id", "fetch_id", "position", "city_name", "reading_date", *MEASURES]


@dataclass
class ArchiveTargets:
    """Folders that a run creates: an outcome for each fetch, and the rejected rows with their reasons."""

    outcomes: str
    quarantine: str


@dataclass
class RepairReport:
    days_filled: int
    days_missing: int


def fetch_decisions(parsed: DataFrame, rows: DataFrame) -> DataFrame:
    """For each fetch: whether it loads, its rows, and what made it fail.

    ``parsed`` has the classified responses, ``rows`` their rows with ``valid``,
    ``known`` and ``storable``.
    """
    asked = parsed.groupBy("fetch_id").agg(
        F.min("requested_at").alias("started_at"), F.count(F.lit(1)).alias("responses"), F.count("problem").alias("malformed"))
    tallied = rows.groupBy("fetch_id").agg(
        F.count_if("valid").alias("valid_rows"), F.count_if(~F.col("valid")).alias("rows_rejected"),
        F.count_if(F.col("valid") & ~F.col("known")).alias("unknown"),
        F.count_if(F.col("valid") & ~F.col("storable")).alias("unstorable"))
    causes = [("malformed", "malformed archive response"), ("unknown", "unknown station"), ("unstorable", "value cannot be stored")]
    message = F.coalesce(*[F.when(F.col(c) > 0, F.format_string(f"{text} (%d)", c)) for c, text in causes])
    return asked.join(tallied, "fetch_id", "left").select(
        "fetch_id", "started_at", "responses", F.when(message.isNull(), "success").otherwise("failed").alias("outcome"),
        F.when(message.isNull(), F.coalesce("valid_rows", F.lit(0))).alias("rows_loaded"),
        F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"), message.alias("error_message"))


def _archive_values(spark: SparkSession, responses: DataFrame, cities: DataFrame, targets: ArchiveTargets, staged: list[str]) -> DataFrame:
    """Decide all fetches, keep outcomes and rejected rows, and return the last stored-type row of each station's day."""
    parsed, path = stage(spark, archive.classified(responses).select(
        "response_id", "fetch_id", "city_name", "requested_at", "problem", "p"), "archive")
    staged.append(path)
    names = cities.select("city_name", "city_id")
    found = dimension_join(archive.rows_of(parsed), names, "city_name", "left").select(
        *ROW, "city_id", rules.reason().alias("reason"), rules.is_valid().alias("valid"),
        F.col("city_id").isNotNull().alias("known"), loading.is_storable().alias("storable"))
    rows, path = stage(spark, found, "archive-rows")
    staged.append(path)
    fetch_decisions(parsed, rows).write.parquet(targets.outcomes)
    rows.where("not valid").select(F.struct(*ROW).alias("record"), "reason").write.parquet(targets.quarantine)
    good = spark.read.parquet(targets.outcomes).where("outcome = 'success'").select("fetch_id", "started_at")
    loaded = dimension_join(rows.where("valid"), good, "fetch_id")
    last = loaded.groupBy("city_id", "reading_date").agg(
        F.max_by(F.struct(*MEASURES), F.struct("started_at", "fetch_id", "response_id", "position")).alias("w"))
    return last.select("city_id", "reading_date", "w.*").select("city_id", *loading.conformed_columns())


def archive_reload(spark: SparkSession, store: ReadingsStore, responses: DataFrame, cities: DataFrame,
                   targets: ArchiveTargets, now: dt.datetime | None = None) -> int:
    """Load every saved fetch into the store, in order; returns the number of months rewritten.

    Days that no successful fetch holds keep their stored readings.
    """
    staged: list[str] = []
    try:
        return store.merge(_archive_values(spark, responses, cities, targets, staged), loaded_at=now)
    finally:
        for path in staged:
            S.delete_path(spark, path)


def gap_repair(spark: SparkSession, store: ReadingsStore, responses: DataFrame, cities: DataFrame,
               targets: ArchiveTargets, now: dt.datetime | None = None) -> RepairReport:
    """Fill the days missing inside each station's stored history; stored readings stay as they are."""
    staged: list[str] = []
    try:
        values = _archive_values(spark, responses, cities, targets, staged)
        before = store.read().select("city_id", "reading_date")
        known = small_side(cities.select("city_id"))
        spans = small_side(before.groupBy("city_id").agg(F.min("reading_date").alias("first"), F.max("reading_date").alias("last")))
        inside = values.join(spans, "city_id").where((F.col("reading_date") > F.col("first")) & (F.col("reading_date") < F.col("last")))
        new, path = stage(spark, inside.drop("first", "last").join(before, ["city_id", "reading_date"], "left_anti"), "repair")
        staged.append(path)
        missing = history.date_gaps(before.join(known, "city_id", "left_semi")).agg(F.sum("missing_days")).first()[0] or 0
        filled = new.count()
        if filled:
            store.merge(new, loaded_at=now)
        return RepairReport(filled, missing - filled)
    finally:
        for path in staged:
            S.delete_path(spark, path)
