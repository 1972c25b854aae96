"""Streaming jobs against their batch equivalents, on small landed files."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from hujan.operators import audit, outcomes, quality
from hujan.schemas import CITIES, RAW_READINGS, READINGS, RUN_LOG
from hujan.streaming import incremental, landing, monitors

T0 = dt.datetime(2026, 1, 1)
NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
L = dt.datetime(2026, 7, 9, 1, 0)


def cities(spark):
    return spark.createDataFrame([(1, "Seremban", D("2.729700"), D("101.938100"), T0),
                                  (2, "Penang", D("5.414100"), D("100.328800"), T0)], CITIES)


def readings(spark):
    return spark.createDataFrame([(1, dt.date(2026, 6, 30), D("30.0"), D("20.0"), D("25.0"), D("1.0"), T0),
                                  (2, dt.date(2024, 1, 5), D("30.0"), D("20.0"), D("25.0"), D("1.0"), T0)],
                                 READINGS)


# Landed batches: corrections, a repeated row, a late row, an invalid row, and
# a batch that must fail whole because of a case-variant station name.
FEED = [
    (1, 10, L, "Seremban", "2026-07-08", 30.0, 20.0, 25.0, 0.0),
    (2, 10, L, "Penang", "2026-07-08", 31.0, 21.0, 26.0, 1.0),
    (3, 11, L, "Seremban", "2026-07-08", 32.0, 20.0, 26.05, 0.0),
    (3, 11, L, "Seremban", "2026-07-08", 32.0, 20.0, 26.05, 0.0),
    (4, 11, L, "Penang", "2024-01-05", 29.0, 19.0, 24.0, 2.0),
    (5, 12, L, "seremban", "2026-07-07", 30.0, 20.0, 25.0, 0.0),
    (6, 12, L, "Penang", "2026-07-07", 30.0, 20.0, 25.0, 0.0),
    (7, 13, L, "Penang", "2026-07-08", 33.0, 40.0, 26.0, 0.0),
    (8, 13, L, "Seremban", "2026-06-30", 45.5, 20.0, 25.0, 0.0),
]


def land(spark, folder, rows):
    spark.createDataFrame(rows, RAW_READINGS).coalesce(1).write.mode("append").parquet(folder)


def deliver(spark, root, rows):
    landing.land(spark.createDataFrame(rows, RAW_READINGS), f"{root}/landing")


def expected(spark):
    raw = spark.createDataFrame(FEED, RAW_READINGS)
    return sorted(outcomes.replayed_readings(raw, cities(spark), readings(spark), NOW).collect())


def run(spark, root, store, after_write=None, files=1):
    return incremental.incremental_load(spark, f"{root}/landing", store, cities(spark), f"{root}/ckpt",
                                        f"{root}/outcomes", f"{root}/quarantine",
                                        max_notes_per_trigger=files, clock=lambda: NOW,
                                        after_write=after_write)


def test_a_delivery_is_not_shuffled(spark, scratch):
    raw = spark.createDataFrame(FEED, RAW_READINGS).coalesce(1)
    landing.land(raw, f"{scratch}/landing")
    assert len(glob.glob(f"{scratch}/landing/data/*/*.parquet")) == 1
    found = {r.batch_id: (len(r.files), r.rows) for r in spark.read.parquet(f"{scratch}/landing/notes").collect()}
    assert found == {10: (1, 2), 11: (1, 3), 12: (1, 2), 13: (1, 2)}


def test_monitors_equal_their_batch_queries(spark, scratch):
    raw = spark.createDataFrame(FEED, RAW_READINGS)
    for batch in (10, 11, 12, 13):
        land(spark, f"{scratch}/landing", [r for r in FEED if r[1] == batch])
    monitors.stream_reject_counts(spark, f"{scratch}/landing", f"{scratch}/counts", f"{scratch}/c1",
                                  max_files_per_trigger=1).awaitTermination()
    got = sorted(monitors.latest_snapshot(spark, f"{scratch}/counts").collect())
    assert got == sorted(quality.reject_reason_counts(raw).collect())
    monitors.stream_warning_log(spark, f"{scratch}/landing", f"{scratch}/lines", f"{scratch}/c2",
                                max_files_per_trigger=1).awaitTermination()
    lines = sorted(spark.read.parquet(f"{scratch}/lines").collect())
    assert lines == sorted(quality.warning_log(raw).collect())
    assert [r.line for r in lines] == ["WARNING: Seremban 2026-06-30: unusually high temp_max_c (45.5)"]


def test_run_audit_stream_takes_late_outcomes(spark, scratch):
    t = dt.datetime(2026, 7, 9, 16, 30)
    rows = [(1, 1, t, "running", None, None), (1, 2, t + dt.timedelta(hours=9), "success", 5, None),
            (1, 2, t + dt.timedelta(hours=9), "success", 5, None),
            (2, 1, t, "running", None, None),
            (3, 2, t, "failed", None, "made-up\nmulti-line error for the test")]
    log = spark.createDataFrame(rows, RUN_LOG)
    folder = f"{scratch}/log"
    for part in ([rows[3], rows[0]], [rows[4]], [rows[1], rows[2]]):
        spark.createDataFrame(part, RUN_LOG).coalesce(1).write.mode("append").parquet(folder)
    monitors.stream_run_audit(spark, folder, f"{scratch}/runs", f"{scratch}/ckpt",
                              max_files_per_trigger=1).awaitTermination()
    got = sorted(monitors.latest_snapshot(spark, f"{scratch}/runs").collect())
    assert got == sorted(audit.run_audit(log).collect())
    by_id = {r.run_id: r for r in got}
    assert by_id[1].status == "success" and by_id[2].finished_at is None and by_id[3].started_at is None
    stuck = audit.stuck_runs(log, NOW, 6).collect()
    assert [r.run_id for r in stuck] == [2]


def test_approx_stations_within_tolerance(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    from hujan import jobs
    from hujan.functions.dates import strict_iso_date
    from hujan.sources import tables
    approx = {r.reading_date: r.approx_stations for r in jobs.approx_stations_per_day(spark, base).collect()}
    raw = tables.raw_readings(spark, base)
    exact = {r.d: r.n for r in raw.select(strict_iso_date(F.col("reading_date")).alias("d"), "city_name")
             .where("d IS NOT NULL").groupBy("d").agg(F.countDistinct("city_name").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
