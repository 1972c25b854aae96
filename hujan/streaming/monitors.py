"""Streaming monitors: running rejection counts, the warning log, and current run states.

Each keeps its progress in a stream checkpoint, so a restart continues where
it stopped and every landed row is counted or logged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from hujan.functions import rules
from hujan.operators import audit
from hujan.schemas import RAW_READINGS, RUN_LOG


def landed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_READINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


SNAPSHOT = "epoch_id"


def _write_snapshot(batch: DataFrame, path: str, epoch_id: int) -> None:
    """Write the full current state as the snapshot of one micro-batch.

    A re-run of the same micro-batch replaces only its own snapshot partition.
    """
    (batch.withColumn(SNAPSHOT, F.lit(epoch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT).parquet(path))


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest published snapshot of a complete-mode monitor table."""
    table = spark.read.parquet(path)
    last = table.agg(F.max(SNAPSHOT)).first()[0]
    return table.where(F.col(SNAPSHOT) == last).drop(SNAPSHOT)


def _snapshots(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        _write_snapshot(batch, path, epoch_id)
    return write


def stream_reject_counts(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one running count per validation rule (``valid`` included) in streaming state.

    The counts live in the aggregation state of the checkpoint; after each
    micro-batch the full table of counts (a handful of rows) is published as a
    new snapshot (read the newest with ``latest_snapshot``).
    """
    counts = landed_stream(spark, landing_dir, max_files_per_trigger) \
        .groupBy(rules.rule().alias("rule")).agg(F.count(F.lit(1)).alias("rows"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_snapshots(table_path))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, processing_time).start()


def stream_warning_log(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                       available_now: bool = True, processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one line per outlier warning of each arriving valid row to a Parquet table.

    The file sink's own log makes the append exactly-once across restarts.
    """
    raw = landed_stream(spark, landing_dir, max_files_per_trigger)
    t = F.col("temp_max_c")
    flagged = raw.where(rules.is_valid() & ((t > rules.HIGH_TEMP_C) | (t < rules.LOW_TEMP_C)))
    lines = flagged.select("ingest_seq", "city_name", "reading_date",
                           F.explode(rules.warnings()).alias("w")) \
        .select("ingest_seq", rules.warning_line(F.col("w")).alias("line"))
    writer = (lines.writeStream.outputMode("append").format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, processing_time).start()


def stream_run_audit(spark: SparkSession, log_dir: str, table_path: str, checkpoint_dir: str,
                     available_now: bool = True, processing_time: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the current row of each load run while its state-change rows stream in.

    State per run holds the start time and the row with the largest
    ``state_seq`` seen so far, so rows may arrive in any order and an outcome
    may come hours late; no watermark drops it. The state grows with the number
    of runs (a few per day).
    """
    reader = spark.readStream.schema(RUN_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = reader.parquet(log_dir)
    last = F.max_by(F.struct("recorded_at", "status", "rows_loaded", "error_message"), F.col("state_seq"))
    state = log.groupBy("run_id").agg(
        F.max(F.when(F.col("state_seq") == 1, F.col("recorded_at"))).alias("started_at"),
        last.alias("last"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        current = batch.select(
            "run_id", "started_at",
            F.when(F.col("last.status") != F.lit(audit.RUNNING), F.col("last.recorded_at")).alias("finished_at"),
            F.col("last.status").alias("status"), F.col("last.rows_loaded").alias("rows_loaded"),
            F.col("last.error_message").alias("error_message"))
        _write_snapshot(current, table_path, epoch_id)

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, processing_time).start()
