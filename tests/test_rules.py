"""Validation rules, warnings, number text and rounding on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hujan.functions.dates import local_day, strict_iso_date
from hujan.functions.numbers import number_text, to_tenths
from hujan.operators import loading, quality
from hujan.schemas import RAW_READINGS

NAN = float("nan")
LANDED = dt.datetime(2026, 7, 9, 2, 0)

# Readings made up for the test: (max, min, mean, rain, expected reason, expected warnings)
CASES = [
    (30.7, 23.1, 27.2, 2.7, None, []),
    (None, None, 27.2, -1.0, "missing value for temp_max_c", None),
    (30.0, None, 27.0, 0.0, "missing value for temp_min_c", None),
    (30.0, 23.0, None, 0.0, "missing value for temp_mean_c", None),
    (20.0, 25.0, 22.0, None, "missing value for rainfall_mm", None),
    (20.0, 25.0, 22.0, -1.0, "temp_min_c (25.0) > temp_max_c (20.0)", None),
    (45.0, 23.0, 30.0, -0.04, "negative rainfall_mm (-0.04)", None),
    (25.0, 25.0, 99.0, 0.0, None, []),
    (40.0, 5.0, 22.0, 0.0, None, []),
    (15.0, 5.0, 10.0, 0.0, None, []),
    (40.04, 25.0, 30.0, 0.0, None, ["unusually high temp_max_c (40.04)"]),
    (14.9, 5.0, 10.0, 0.0, None, ["unusually low temp_max_c (14.9)"]),
    (NAN, 23.0, 27.0, 0.0, "missing value for temp_max_c", None),
    (30.0, 23.0, 27.0, NAN, "missing value for rainfall_mm", None),
    (1e7, 2e7, 27.0, 0.0, "temp_min_c (20000000.0) > temp_max_c (10000000.0)", None),
    (30.0, 20.0, 25.0, -0.0005, "negative rainfall_mm (-0.0005)", None),
    (30.0, 20.0, 25.0, 0.0, None, []),
]


@pytest.fixture()
def raw(spark):
    rows = [(i, 1, LANDED, "Stesen A", "2026-07-08", mx, mn, me, rn)
            for i, (mx, mn, me, rn, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, RAW_READINGS)


def test_reasons_in_rule_order(raw):
    got = {r.ingest_seq: r.reason for r in quality.validate_readings(raw).collect()}
    assert got == {i: c[4] for i, c in enumerate(CASES)}


def test_valid_plus_rejected_is_input(raw):
    valid = quality.valid_readings(raw).count()
    rejected = quality.rejected_readings(raw).count()
    assert valid + rejected == raw.count()
    assert valid == sum(1 for c in CASES if c[4] is None)


def test_rejected_record_keeps_nan(raw):
    rec = [r.record for r in quality.rejected_readings(raw).collect() if r.record.ingest_seq == 12][0]
    assert math.isnan(rec.temp_max_c)


def test_warnings_only_for_valid_rows(raw):
    got = {r.ingest_seq: r.warnings for r in quality.flag_outliers(raw).collect()}
    assert got == {i: c[5] for i, c in enumerate(CASES) if c[4] is None}
    lines = [r.line for r in quality.warning_log(raw).collect()]
    assert sorted(lines) == sorted([
        "WARNING: Stesen A 2026-07-08: unusually high temp_max_c (40.04)",
        "WARNING: Stesen A 2026-07-08: unusually low temp_max_c (14.9)"])


def test_rule_counts_sum_to_input(raw):
    counts = {r.rule: r.rows for r in quality.reject_reason_counts(raw).collect()}
    assert sum(counts.values()) == len(CASES)
    assert counts["valid"] == 7 and counts["missing temp_max_c"] == 2


@pytest.mark.parametrize("value,text", [
    (25.0, "25.0"), (-0.04, "-0.04"), (40.04, "40.04"), (1e7, "10000000.0"), (0.0001, "0.0001"),
    (0.14999999999999997, "0.14999999999999997"), (123456.7, "123456.7"), (-1.5e-5, "-0.000015"),
    (1e16, "10000000000000000.0"), (100.0, "100.0"),
])
def test_number_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(number_text(F.col("x"))).first()[0] == text


@pytest.mark.parametrize("value,precision,expected", [
    (27.25, 4, Decimal("27.3")), (-27.25, 4, Decimal("-27.3")), (0.14999999999999997, 4, Decimal("0.1")),
    (40.04, 4, Decimal("40.0")), (999.95, 4, None), (999.94, 4, Decimal("999.9")),
    (123456.7, 6, None), (99999.9, 6, Decimal("99999.9")), (-0.04, 6, Decimal("0.0")),
])
def test_half_up_tenths(spark, value, precision, expected):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(to_tenths(F.col("x"), precision)).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-03-01", dt.date(2026, 3, 1)), (" 2026-03-01", None), ("2026-03-01 ", None),
    ("2026-02-30", None), ("2026-2-3", None), ("2024-02-29", dt.date(2024, 2, 29)),
    ("2026-03-01\n", None), ("20260301", None), ("2026-13-01", None),
])
def test_strict_iso_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(strict_iso_date(F.col("s"))).first()[0] == expected


def test_local_day_is_utc_plus_8(spark):
    rows = [(dt.datetime(2026, 7, 8, 15, 59, 59),), (dt.datetime(2026, 7, 8, 16, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    assert [r[0] for r in df.select(local_day(F.col("ts"))).collect()] == [
        dt.date(2026, 7, 8), dt.date(2026, 7, 9)]


def test_conform_reports_first_unstorable_value(spark):
    rows = [
        (1, 1, LANDED, "A", "2026-07-08", 999.95, 20.0, 25.0, 0.0),
        (2, 1, LANDED, "A", "2026-02-30", 30.0, 20.0, 25.0, 0.0),
        (3, 1, LANDED, "A", "2026-07-08", 30.0, 20.0, 25.0, 123456.7),
        (4, 1, LANDED, "A", "2026-07-08", 27.25, 20.0, 25.0, 0.14999999999999997),
    ]
    df = spark.createDataFrame(rows, RAW_READINGS)
    got = {r.ingest_seq: (r.conform_error, r.temp_max_c, r.rainfall_mm)
           for r in loading.conform_readings(df).collect()}
    assert got[1] == ("out of range temp_max_c", None, Decimal("0.0"))
    assert got[2][0] == "invalid reading_date"
    assert got[3] == ("out of range rainfall_mm", Decimal("30.0"), None)
    assert got[4] == (None, Decimal("27.3"), Decimal("0.1"))


def test_last_write_wins_ignores_later_invalid_rows(spark):
    rows = [
        (1, 1, LANDED, "A", "2026-07-08", 30.0, 20.0, 25.0, 1.0),
        (2, 2, LANDED, "A", "2026-07-08", 31.0, 20.0, 25.0, 2.0),
        (3, 3, LANDED, "A", "2026-07-08", 32.0, 40.0, 25.0, 3.0),
        (2, 2, LANDED, "A", "2026-07-08", 31.0, 20.0, 25.0, 2.0),
    ]
    df = spark.createDataFrame(rows, RAW_READINGS)
    (row,) = loading.last_write_wins(df).collect()
    assert (row.ingest_seq, row.temp_max_c) == (2, 31.0)
    assert {r.batch_id: r.rows_loaded for r in quality.load_counts(df).collect()} == {1: 1, 2: 2, 3: 0}
    assert [(r.ingest_seq, r.copies) for r in quality.duplicate_deliveries(df).collect()] == [(2, 2)]


def test_split_valid_rejected_from_one_annotation(raw):
    from tests.compare import spark_rows
    valid, rejected = quality.split_valid_rejected(raw)
    assert sorted(spark_rows(valid)) == sorted(spark_rows(quality.valid_readings(raw)))
    assert sorted(spark_rows(rejected), key=repr) == sorted(spark_rows(quality.rejected_readings(raw)), key=repr)


def test_combine_batches_keeps_duplicates(raw):
    from hujan.sources.archive import combine_batches
    assert combine_batches([raw, raw, raw.limit(1)]).count() == 2 * raw.count() + 1
