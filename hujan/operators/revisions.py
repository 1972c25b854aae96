"""History that overwriting loses: every value the landed feed gave a station's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hujan.functions import rules
from hujan.operators import loading
from hujan.plans.lineage import checkpointed
from hujan.plans.sizing import dimension_join, small_side
from hujan.schemas import MEASURES


def feed_versions(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per value that a station's day held, with the time from when until when.

    Only batches that load whole write; a batch writes its latest valid row of
    each day. Writing the same rounded measures again begins no version, going
    back to older ones does. ``valid_to`` is null for the value that still holds.

    Windows are partitioned by station and day: a day has at most one write per
    landed batch, however much of the feed its station sends.
    """
    ok = checkpointed(loading.batch_outcomes(raw, cities).where("outcome = 'success'").select("batch_id"))
    valid = raw.join(small_side(ok), "batch_id", "left_semi").where(rules.is_valid())
    writes = valid.groupBy("batch_id", "city_name", "reading_date").agg(
        F.max_by(F.struct("ingest_seq", "landed_at", *MEASURES), "ingest_seq").alias("w"))
    writes = dimension_join(writes.select("city_name", "reading_date", "w.*"), cities.select("city_name", "city_id"), "city_name")
    writes = writes.select("city_id", *loading.conformed_columns(), "ingest_seq", F.col("landed_at").alias("valid_from"))
    day = Window.partitionBy("city_id", "reading_date").orderBy("ingest_seq")
    value = F.struct(*MEASURES)
    began = writes.withColumn("before", F.lag(value).over(day)).where(F.col("before").isNull() | (F.col("before") != value))
    return began.select(
        "city_id", "reading_date", F.row_number().over(day).alias("version"), *MEASURES, "valid_from",
        F.lead("valid_from").over(day).alias("valid_to"))
