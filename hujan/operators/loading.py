"""Turning valid raw readings into storable rows, and deciding which batches can load.

A batch loads whole or not at all: it fails when one of its valid rows names
no stored station, has a day that is not a calendar day, or has a measure
that does not fit the stored precision after rounding. Within a batch (and
across batches) the latest valid row of a station day wins; order is data
(``ingest_seq``), never the physical order of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hujan.functions import rules
from hujan.functions.dates import strict_iso_date
from hujan.functions.numbers import fits, to_tenths
from hujan.plans.sizing import dimension_join
from hujan.schemas import MEASURE_TYPES, MEASURES

CONFORM_ERRORS = [("invalid reading_date", None)] + [(f"out of range {m}", m) for m in MEASURES]


def last_write_wins(raw: DataFrame) -> DataFrame:
    """Per station name and day as sent, the valid raw row with the largest ``ingest_seq``.

    Validation comes first, so a later invalid row never displaces a valid one.
    ``max_by`` aggregates map-side, so a key re-sent in every batch costs one
    partial row per task, not one shuffle row per copy.
    """
    latest = raw.where(rules.is_valid()).groupBy("city_name", "reading_date").agg(
        F.max_by(F.struct("ingest_seq", *MEASURES), F.col("ingest_seq")).alias("w"))
    return latest.select("city_name", "reading_date", "w.ingest_seq", *[f"w.{m}" for m in MEASURES])


def storable_problem() -> Column:
    """First reason a valid row cannot be stored, or null."""
    checks = [F.when(strict_iso_date(F.col("reading_date")).isNull(), F.lit("invalid reading_date"))]
    for m in MEASURES:
        checks.append(F.when(~fits(F.col(m), MEASURE_TYPES[m].precision), F.lit(f"out of range {m}")))
    return F.coalesce(*checks)


def is_storable() -> Column:
    """True when the day is a calendar day and every measure fits after rounding."""
    ok = strict_iso_date(F.col("reading_date")).isNotNull()
    for m in MEASURES:
        ok = ok & fits(F.col(m), MEASURE_TYPES[m].precision)
    return ok


def conformed_columns() -> list[Column]:
    """Stored-type columns of a raw row: calendar date and half-up tenths."""
    return [strict_iso_date(F.col("reading_date")).alias("reading_date")] + [
        to_tenths(F.col(m), MEASURE_TYPES[m].precision).alias(m) for m in MEASURES]


def conform_readings(raw: DataFrame) -> DataFrame:
    """Valid raw readings coerced to stored types, with the first reason a value cannot be stored."""
    return raw.where(rules.is_valid()).select(
        "ingest_seq", "city_name", *conformed_columns(), storable_problem().alias("conform_error"))


def _flagged(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Raw rows with what decides about their batch."""
    names = cities.select("city_name", F.lit(True).alias("__known"))
    ok = rules.is_valid()
    return dimension_join(raw, names, "city_name", "left").select(
        "batch_id", "landed_at", "city_name", "reading_date",
        ok.alias("valid"),
        (ok & F.col("__known").isNull()).alias("unknown"),
        (ok & ~is_storable()).alias("unstorable"))


def _row_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("raw_rows"), F.count_if("valid").alias("valid_rows"),
            F.count_if("unknown").alias("unknown_rows"), F.count_if("unstorable").alias("unstorable_rows")]


def _outcome() -> Column:
    failed = (F.col("unknown_rows") + F.col("unstorable_rows")) > 0
    return F.when(failed, F.lit("failed")).otherwise(F.lit("success"))


def batch_decisions(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Per landed batch: its rows, and whether it loads, without counting station days.

    Counts are summed up before the shuffle, so it carries one row per batch and task.
    """
    per_batch = _flagged(raw, cities).groupBy("batch_id").agg(F.max("landed_at").alias("landed_at"), *_row_counts())
    return per_batch.withColumn("outcome", _outcome())


def batch_outcomes(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Per landed batch: counts, and whether it loads (``success``) or fails whole."""
    # First level: one row per batch and station day, so keys are counted without
    # a distinct aggregate and repeated rows combine map-side.
    per_key = _flagged(raw, cities).groupBy("batch_id", "city_name", "reading_date").agg(
        F.max("landed_at").alias("landed_at"), *_row_counts())
    per_batch = per_key.groupBy("batch_id").agg(
        F.max("landed_at").alias("landed_at"),
        *[F.sum(c).cast("long").alias(c) for c in ["raw_rows", "valid_rows", "unknown_rows",
                                                    "unstorable_rows"]],
        F.count_if(F.col("valid_rows") > 0).alias("valid_keys")).withColumn("outcome", _outcome())
    return per_batch.select(
        "batch_id", "landed_at", "raw_rows", "valid_rows", "unknown_rows", "unstorable_rows", "outcome",
        F.when(F.col("outcome") == "failed", F.lit(0)).otherwise(F.col("valid_keys")).cast("long").alias("keys_written"))


def positioned(valid: DataFrame, cities: DataFrame) -> DataFrame:
    """Valid rows of loadable batches as the store takes them: station id, stored types and feed position."""
    ids = cities.select("city_name", "city_id")
    return dimension_join(valid, ids, "city_name").select(
        "city_id", *conformed_columns(), F.col("ingest_seq").alias("source_seq"))
