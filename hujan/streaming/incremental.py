"""Incremental load: apply each newly landed raw batch to the readings store, once.

Batches land with delivery notes (``hujan.streaming.landing``), which are read
as a stream. A note says that all files of its batches are in place, so each
batch is decided once, whole, and a micro-batch reads the files of its own
batches only: the cost of a load follows the size of what is new. ``foreachBatch``

1. reads the noted files with the declared raw schema and checks that they hold
   as many rows as the notes say;
2. decides per landed batch whether it loads: a batch fails whole when a
   valid row names no stored station or cannot be stored;
3. writes every batch's outcome and the rejected rows with their reason, keyed
   by the micro-batch id, with a partition overwrite so a re-run replaces them;
4. merges the latest valid row per station day of the successful batches
   into the store. Rows carry their ``ingest_seq``; the store keeps whichever
   of a stored and an incoming row comes later in the feed, so applying a
   batch twice, or out of order, leaves the same table.

The stream checkpoint records which notes were consumed. A micro-batch that
failed before its checkpoint commit is re-run with the same notes and id. If all
was written by then, a mark in the checkpoint folder says so and nothing is
written again; else the steps above make repeating them harmless. No watermark is used: a
correction for any past day must still be applied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from hujan import session as S
from hujan.functions import rules
from hujan.operators import loading
from hujan.plans.lineage import checkpointed
from hujan.plans.sizing import small_side
from hujan.plans.storage import ReadingsStore
from hujan.schemas import RAW_READINGS
from hujan.streaming.landing import RAW_COLUMNS, delivered, notes_stream

class BatchApplier:
    """The ``foreachBatch`` body of the incremental load."""

    def __init__(self, spark: SparkSession, store: ReadingsStore, cities: DataFrame, outcomes_path: str,
                 quarantine_path: str, clock: Callable[[], dt.datetime] | None = None,
                 after_write: Callable[[int], None] | None = None, checkpoint_dir: str | None = None):
        self.spark = spark
        self.store = store
        self.cities = cities
        self.outcomes_path = outcomes_path
        self.quarantine_path = quarantine_path
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
        # Called after the store write and before the checkpoint commit.
        self.after_write = after_write
        # Holds the last micro-batch that was written whole; only that one can be re-run.
        self.applied = f"{checkpoint_dir}/applied" if checkpoint_dir else None

    def __call__(self, notes: DataFrame, epoch_id: int) -> None:
        if not self.applied or S.read_text(self.spark, self.applied) != str(epoch_id):
            batches, files = delivered(notes)
            if files:
                batches = checkpointed(batches)
                rows = self.spark.read.schema(RAW_READINGS).parquet(*files)
                self.apply(rows.join(small_side(batches.select("batch_id")), "batch_id", "left_semi"), batches, epoch_id)
            if self.applied:
                S.write_text(self.spark, self.applied, str(epoch_id))
        if self.after_write is not None:
            self.after_write(epoch_id)

    def apply(self, rows: DataFrame, batches: DataFrame, epoch_id: int) -> None:
        now = self.clock()
        cause = (F.when(F.col("unknown_rows") > 0, F.lit("unknown station"))
                 .when(F.col("unstorable_rows") > 0, F.lit("value cannot be stored")))
        noted = F.coalesce("raw_rows", F.lit(0)) == F.col("rows")
        short = F.raise_error(F.format_string("batch %d: %d rows landed, %d noted", "batch_id", F.coalesce("raw_rows", F.lit(0)), "rows"))
        record = batches.join(loading.batch_decisions(rows, self.cities), "batch_id", "left").select(
            F.lit(epoch_id).cast("long").alias("epoch_id"), "batch_id", "landed_at",
            F.when(noted, F.col("outcome")).otherwise(short).alias("outcome"),
            F.when(F.col("outcome") == "success", F.col("valid_rows")).alias("rows_loaded"),
            (F.col("raw_rows") - F.col("valid_rows")).alias("rows_rejected"),
            cause.alias("error_message"), F.lit(now).cast("timestamp").alias("recorded_at"))
        # Outcomes first (one row per landed batch): the merge reads the
        # successful batch ids back instead of recomputing them.
        (record.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch_id").parquet(self.outcomes_path))
        ok = (self.spark.read.parquet(self.outcomes_path)
              .where((F.col("epoch_id") == epoch_id) & (F.col("outcome") == "success")).select("batch_id"))
        valid = rows.join(small_side(ok), "batch_id", "left_semi").where(rules.is_valid())
        self.store.merge(loading.positioned(valid, self.cities), loaded_at=now)
        rejected = rows.where(~rules.is_valid()).select(
            F.lit(epoch_id).cast("long").alias("epoch_id"), F.struct(*RAW_COLUMNS).alias("record"),
            rules.reason().alias("reason"))
        (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch_id").parquet(self.quarantine_path))


def incremental_load(spark: SparkSession, landing_dir: str, store: ReadingsStore, cities: DataFrame,
                     checkpoint_dir: str, outcomes_path: str, quarantine_path: str,
                     available_now: bool = True, processing_time: str | None = None,
                     max_notes_per_trigger: int | None = None,
                     clock: Callable[[], dt.datetime] | None = None,
                     after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the incremental load stream and return its handle."""
    applier = BatchApplier(spark, store, cities, outcomes_path, quarantine_path, clock, after_write, checkpoint_dir)
    writer = (notes_stream(spark, landing_dir, max_notes_per_trigger).writeStream
              .foreachBatch(applier).option("checkpointLocation", checkpoint_dir))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_outcome_log(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Outcome of every applied batch (latest record per batch when a batch was re-run)."""
    log = spark.read.parquet(outcomes_path)
    return log.groupBy("batch_id").agg(F.max_by(F.struct(*[c for c in log.columns if c != "batch_id"]),
                                                F.col("epoch_id")).alias("o")).select("batch_id", "o.*")
