"""Bounded samples, and intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from hujan.session import new_work_path

# Rows that a Python task is handed at once while a table is stored.
BATCH_ROWS = 1000
_BATCH_LIMIT = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bounded(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows at most, drawn by a hash of ``key``."""
    share = min(1.0, limit / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))


def bounded_by(rows: DataFrame, key: str, group: str, limit: int) -> DataFrame:
    """About ``limit`` of the rows at most, with an equal part of it for each value of ``group``.

    A rare value keeps all its rows. There is one count for each value, so
    ``group`` is a column of few values, such as a language.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for value, n in counts.items()
                            for x in (value, int(min(1.0, limit / len(counts) / n) * 1_000_000))])
    return rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < shares[F.col(group)])


def limit_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> None:
    """From now on, hand at most ``rows`` rows at once to Python tasks, unless the session asks for fewer.

    Whole texts and their shingle sets take kilobytes a row, and each batch is
    held several times, by Spark and by the task.
    """
    if not 0 < int(spark.conf.get(_BATCH_LIMIT)) <= rows:
        spark.conf.set(_BATCH_LIMIT, rows)


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """The same for what is computed inside a ``with`` block only."""
    before = spark.conf.get(_BATCH_LIMIT)
    limit_batches(spark, rows)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_LIMIT, before)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps read only the columns they need, and a lost executor costs no
    recomputation. The files stay until the deployment clears that folder.
    """
    path = new_work_path(df.sparkSession, "stored")
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_counted(rows: DataFrame, counted: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Inner join of ``rows`` to ``counted``, which has each ``key`` once with its number of ``rows``.

    Keys that hold at least ``share`` of all rows are at most ``1 / share`` in
    number, so they are sent to the rows by broadcast; only the others are
    shuffled. ``counted`` is read several times: pass a stored or checkpointed table.
    """
    many = F.col("rows") >= rows.count() * share
    hot = counted.where(many).drop("rows")
    if hot.isEmpty():
        return rows.join(counted.drop("rows"), key)
    others = rows.join(F.broadcast(hot), key, "left_anti").join(counted.where(~many).drop("rows"), key)
    return rows.join(F.broadcast(hot), key).unionByName(others)
