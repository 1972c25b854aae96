"""Validation of raw readings: reasons, valid and rejected rows, warnings, counts.

All jobs here are narrow (row-wise) or aggregate with map-side partial
aggregation, so a station that sends a third of all rows costs no more than
its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hujan.functions import rules
from hujan.functions.dates import local_day, strict_iso_date
from hujan.schemas import RAW_READINGS

RAW_COLUMNS = [f.name for f in RAW_READINGS.fields]


def validate_readings(raw: DataFrame) -> DataFrame:
    """Every raw reading with its first failed rule as a message, and whether it is valid."""
    return raw.select(
        "ingest_seq", "batch_id", "city_name", "reading_date",
        rules.reason().alias("reason"),
    ).withColumn("is_valid", F.col("reason").isNull())


def _rule_check(raw: DataFrame, message) -> DataFrame:
    return raw.select("ingest_seq", "batch_id", "city_name", "reading_date", message.alias("reason")) \
        .where(F.col("reason").isNotNull())


def check_missing(raw: DataFrame) -> DataFrame:
    """Raw readings with a missing measure (null or NaN), naming the first one."""
    return _rule_check(raw, rules.missing_reason())


def check_temp_order(raw: DataFrame) -> DataFrame:
    """Raw readings whose minimum exceeds the maximum (equal passes; missing values never compare)."""
    return _rule_check(raw, rules.order_reason())


def check_negative_rain(raw: DataFrame) -> DataFrame:
    """Raw readings with negative rainfall (zero passes)."""
    return _rule_check(raw, rules.negative_reason())


def split_valid_rejected(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and rejected rows (with reasons) of one batch, from a single annotation.

    The annotated batch is checkpointed so both outputs read it instead of
    re-reading and re-validating the input.
    """
    from hujan.plans.lineage import checkpointed
    annotated = checkpointed(raw.select(*RAW_COLUMNS, rules.reason().alias("__reason")))
    valid = annotated.where(F.col("__reason").isNull()).select(*RAW_COLUMNS)
    rejected = annotated.where(F.col("__reason").isNotNull()).select(
        F.struct(*RAW_COLUMNS).alias("record"), F.col("__reason").alias("reason"))
    return valid, rejected


def valid_readings(raw: DataFrame) -> DataFrame:
    """Raw readings that pass validation, all columns unchanged, repeats kept."""
    return raw.where(rules.is_valid()).select(*RAW_COLUMNS)


def rejected_readings(raw: DataFrame) -> DataFrame:
    """Raw readings that fail validation: the whole row as ``record`` and the ``reason``."""
    return raw.where(~rules.is_valid()).select(
        F.struct(*RAW_COLUMNS).alias("record"), rules.reason().alias("reason"))


def flag_outliers(raw: DataFrame, high: float = rules.HIGH_TEMP_C,
                  low: float = rules.LOW_TEMP_C) -> DataFrame:
    """Valid raw readings with their soft warnings (empty array when none)."""
    return raw.where(rules.is_valid()).select(
        "ingest_seq", "city_name", "reading_date", "temp_max_c",
        rules.warnings(high, low).alias("warnings"))


def warning_log(raw: DataFrame, high: float = rules.HIGH_TEMP_C,
                low: float = rules.LOW_TEMP_C) -> DataFrame:
    """One log line per warning of a valid raw reading."""
    t = F.col("temp_max_c")
    flagged = raw.where(rules.is_valid() & ((t > high) | (t < low)))
    return flagged.select(
        "ingest_seq", F.explode(rules.warnings(high, low)).alias("warning"),
        "city_name", "reading_date",
    ).select("ingest_seq", rules.warning_line(F.col("warning")).alias("line"))


def reject_reason_counts(raw: DataFrame) -> DataFrame:
    """Rows per first failing rule, plus ``valid``; counts sum to the input row count."""
    return raw.groupBy(rules.rule().alias("rule")).agg(F.count(F.lit(1)).alias("rows"))


def load_counts(raw: DataFrame) -> DataFrame:
    """Per landed batch: valid rows (would be loaded) and rejected rows, before deduplication."""
    ok = rules.is_valid()
    return raw.groupBy("batch_id").agg(
        F.count_if(ok).alias("rows_loaded"),
        F.count_if(~ok).alias("rows_rejected"),
    )


def outlier_counts(raw: DataFrame, high: float = rules.HIGH_TEMP_C,
                   low: float = rules.LOW_TEMP_C) -> DataFrame:
    """Per station name as sent, with at least one valid row: high and low warnings."""
    t = F.col("temp_max_c")
    return raw.where(rules.is_valid()).groupBy("city_name").agg(
        F.count_if(t > high).alias("high_warnings"),
        F.count_if(t < low).alias("low_warnings"),
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Raw readings delivered more than once as exact copies (same ``ingest_seq``).

    Few rows are copies, so grouping before the shuffle would sort whole input
    files in memory and save nothing: rows are dealt out first.
    """
    rows = raw.select("ingest_seq", "batch_id", "city_name", "reading_date")
    return (rows.repartition("ingest_seq").groupBy("ingest_seq")
            .agg(F.first("batch_id").alias("batch_id"), F.first("city_name").alias("city_name"),
                 F.first("reading_date").alias("reading_date"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_rows(raw: DataFrame, days: int = 7) -> DataFrame:
    """Valid raw readings whose day is more than ``days`` before the day they landed (UTC+8)."""
    day = strict_iso_date(F.col("reading_date"))
    late = F.datediff(local_day(F.col("landed_at")), day)
    return (raw.where(rules.is_valid())
            .select("ingest_seq", "batch_id", "city_name", day.alias("reading_date"), "landed_at",
                    late.alias("days_late"))
            .where(F.col("days_late") > days))


def approx_stations_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct station names per reading day, with HyperLogLog++ sketches.

    Each day keeps a fixed-size sketch instead of its set of names, so the cost
    does not grow with the number of stations; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    day = strict_iso_date(F.col("reading_date"))
    return (raw.select(day.alias("reading_date"), "city_name")
            .where(F.col("reading_date").isNotNull())
            .groupBy("reading_date")
            .agg(F.approx_count_distinct("city_name", rsd).cast("double").alias("approx_stations")))
