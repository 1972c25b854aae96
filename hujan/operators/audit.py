"""Reduction of the append-only run log to the current state of each load run.

A run writes one row per state change (``state_seq`` 1 for the start, 2 for
the outcome). The current state is the row with the largest ``state_seq``;
exact repeated rows are harmless because ``max_by`` picks one of identical rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from hujan.functions.dates import local_day
from hujan.plans.lineage import checkpointed

RUNNING, SUCCESS, FAILED = "running", "success", "failed"


def run_audit(run_log: DataFrame) -> DataFrame:
    """One current row per run: start, finish, status, rows loaded and error."""
    last = F.max_by(F.struct("recorded_at", "status", "rows_loaded", "error_message"),
                    F.col("state_seq"))
    agg = run_log.groupBy("run_id").agg(
        F.max(F.when(F.col("state_seq") == 1, F.col("recorded_at"))).alias("started_at"),
        last.alias("last"))
    return agg.select(
        "run_id", "started_at",
        F.when(F.col("last.status") != F.lit(RUNNING), F.col("last.recorded_at")).alias("finished_at"),
        F.col("last.status").alias("status"), F.col("last.rows_loaded").alias("rows_loaded"),
        F.col("last.error_message").alias("error_message"))


def run_daily_summary(run_log: DataFrame) -> DataFrame:
    """Per calendar day of start (UTC+8): runs by status and rows loaded by successful runs."""
    runs = run_audit(run_log).where(F.col("started_at").isNotNull())
    s = F.col("status")
    return runs.groupBy(local_day(F.col("started_at")).alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == SUCCESS).alias("succeeded"),
        F.count_if(s == FAILED).alias("failed"),
        F.count_if(s == RUNNING).alias("running"),
        F.coalesce(F.sum(F.when(s == SUCCESS, F.col("rows_loaded"))), F.lit(0)).cast("long")
        .alias("rows_loaded"))


def stuck_runs(run_log: DataFrame, now: dt.datetime | None = None, hours: int = 6) -> DataFrame:
    """Runs still ``running`` that started more than ``hours`` before ``now``."""
    now = now or dt.datetime.now(dt.timezone.utc)
    cutoff = now - dt.timedelta(hours=hours)
    runs = run_audit(run_log)
    return runs.where((F.col("status") == RUNNING) & (F.col("started_at") < F.lit(cutoff))) \
        .select("run_id", "started_at")


def load_outages(run_log: DataFrame) -> DataFrame:
    """Each stretch of days that no daily run loaded, with the runs that tried and the last error.

    A run is for the day before the day it started (UTC+8). Days from the first
    to the last that any run is for are considered; a day without a run counts
    as not loaded. Runs are summed up by day first, so the ordering that finds the
    stretches sees one row per calendar day.
    """
    runs = run_audit(run_log).where("started_at is not null")
    failed = F.when(F.col("status") == FAILED, F.struct("started_at", "run_id", "error_message"))
    days = runs.groupBy(F.date_sub(local_day(F.col("started_at")), 1).alias("day")).agg(
        F.bool_or(F.col("status") == SUCCESS).alias("loaded"), F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count_if(F.col("status") == RUNNING).alias("unfinished"), F.max(failed).alias("last"))
    days = checkpointed(days)
    span = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    missed = calendar.join(days, "day", "left").where(~F.coalesce("loaded", F.lit(False)))
    stretch = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return missed.withColumn("stretch", stretch).groupBy("stretch").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_runs"),
        F.coalesce(F.sum("unfinished"), F.lit(0)).alias("unfinished_runs"),
        F.max("last")["error_message"].alias("last_error")).drop("stretch")
