"""How raw batches land: data files first, then a delivery note that names them.

Files of one write become visible one after another, so a reader can't tell from
the files alone whether a batch is all there. A note can: it is written when all
files of its batches are in place, and says how many rows each batch has. The
incremental load reads the notes as a stream and looks at no other data file.

    <landing>/data/<delivery>/*.parquet    raw readings
    <landing>/notes/*.parquet              batch_id, files, rows
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from hujan.schemas import RAW_READINGS

NOTES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("files", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
])
RAW_COLUMNS = [f.name for f in RAW_READINGS.fields]


def land(raw: DataFrame, landing_dir: str) -> None:
    """Deliver whole batches: their rows, in files as they come, then their notes.

    A delivery that breaks off before its notes leaves files that no load reads.
    """
    spark = raw.sparkSession
    folder = f"{landing_dir}/data/{uuid.uuid4().hex}"
    raw.select(*RAW_COLUMNS).write.parquet(folder)
    landed = spark.read.schema(RAW_READINGS).parquet(folder)
    notes = landed.groupBy("batch_id").agg(F.collect_set("_metadata.file_path").alias("files"), F.count(F.lit(1)).alias("rows"))
    notes.coalesce(1).write.mode("append").parquet(f"{landing_dir}/notes")


def notes_stream(spark: SparkSession, landing_dir: str, max_notes_per_trigger: int | None = None) -> DataFrame:
    """Delivery notes as they arrive; a trigger takes at most that many files of notes."""
    reader = spark.readStream.schema(NOTES)
    if max_notes_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_notes_per_trigger)
    return reader.parquet(f"{landing_dir}/notes")


def delivered(notes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Each noted batch with its number of ``rows``, and the files that hold them.

    The files are named to Spark by the driver: their number is bounded by the
    notes of one trigger.
    """
    once = notes.dropDuplicates(["batch_id", "files"])
    batches = once.groupBy("batch_id").agg(F.sum("rows").alias("rows"))
    return batches, [r[0] for r in once.select(F.explode("files")).distinct().collect()]
