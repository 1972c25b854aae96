"""The append-only run log: one row per state change of a load run.

A run appends ``running`` (state 1) when it starts and ``success`` or
``failed`` (state 2) when it ends. Rows are never updated, so a crash leaves
the start row alone and the current state is read by reduction
(``hujan.operators.audit.run_audit``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from hujan import session as S
from hujan.operators.audit import FAILED, RUNNING, SUCCESS
from hujan.schemas import RUN_LOG


class RunLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        if not S.path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], RUN_LOG)
        return self.spark.read.schema(RUN_LOG).parquet(self.path)

    def _append(self, run_id: int, state_seq: int, status: str, rows_loaded=None,
                error_message=None, now: dt.datetime | None = None) -> None:
        now = now or dt.datetime.now(dt.timezone.utc)
        row = [(run_id, state_seq, now, status, rows_loaded, error_message)]
        self.spark.createDataFrame(row, RUN_LOG).coalesce(1).write.mode("append").parquet(self.path)

    def start(self, now: dt.datetime | None = None) -> int:
        """Append a ``running`` row for a new run and return its id."""
        last = self.read().agg(F.max("run_id")).first()[0]
        run_id = (last or 0) + 1
        self._append(run_id, 1, RUNNING, now=now)
        return run_id

    def succeed(self, run_id: int, rows_loaded: int, now: dt.datetime | None = None) -> None:
        self._append(run_id, 2, SUCCESS, rows_loaded=rows_loaded, now=now)

    def fail(self, run_id: int, message: str, now: dt.datetime | None = None) -> None:
        self._append(run_id, 2, FAILED, error_message=message, now=now)
