"""What loads would do, computed as read-only queries over the inputs.

These answer "which fetches would load", "which station days the landed feed
writes" and "what the table looks like after the whole feed" without writing
anything, so they can run on any copy of the inputs and be compared with the
stored result of the real loads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from hujan.functions import rules
from hujan.operators import loading
from hujan.plans.lineage import checkpointed
from hujan.plans.sizing import dimension_join, small_side
from hujan.schemas import MEASURE_SOURCES, MEASURES, READINGS
from hujan.sources import archive


def daily_load_audit(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Per one-day fetch: the audit outcome its daily load would record.

    One pass over the responses: each body is parsed once and exploded with
    an outer explode, so a malformed response still yields one (row-less)
    line that is counted as bad. Fetches of several days are told apart only in
    the counts per fetch, so no body is shuffled; their bodies aren't parsed.
    """
    one_day = F.col("start_date") == F.col("end_date")
    body = F.when(F.coalesce(one_day, F.lit(True)), F.col("body"))
    c = archive.classified(responses.withColumns({"one_day": one_day, "body": body}))
    exploded = c.select(
        "fetch_id", "city_name", "one_day", "problem", "p",
        F.posexplode_outer(F.when(F.col("problem").isNull(), F.col("p.daily.time")))
        .alias("position", "reading_date"))
    rows = exploded.select(
        "fetch_id", "city_name", "reading_date", "one_day", "problem",
        F.col("position").isNotNull().alias("is_row"),
        *[F.get(F.col(f"p.daily.{MEASURE_SOURCES[m]}"), F.col("position")).alias(m) for m in MEASURES])
    names = cities.select("city_name", F.lit(True).alias("__known"))
    flagged = dimension_join(rows, names, "city_name", "left").select(
        "fetch_id", "one_day", "problem",
        (F.col("is_row") & rules.is_valid()).alias("valid"),
        F.col("__known").isNull().alias("unknown"),
        (~loading.is_storable()).alias("unstorable"))
    per_fetch = flagged.groupBy("fetch_id").agg(
        F.bool_and("one_day").alias("one_day"),
        F.count_if(F.col("problem").isNotNull()).alias("bad"),
        F.count_if("valid").alias("valid_rows"),
        F.count_if(F.col("valid") & F.col("unknown")).alias("unknown_rows"),
        F.count_if(F.col("valid") & F.col("unstorable")).alias("unstorable_rows"))
    error = (F.when(F.col("bad") > 0, F.concat(F.lit("LoadError: malformed archive response ("),
                                                 F.col("bad").cast("string"), F.lit(")")))
             .when(F.col("unknown_rows") > 0, F.concat(F.lit("LoadError: unknown station ("),
                                                        F.col("unknown_rows").cast("string"), F.lit(")")))
             .when(F.col("unstorable_rows") > 0, F.concat(F.lit("LoadError: value cannot be stored ("),
                                                           F.col("unstorable_rows").cast("string"),
                                                           F.lit(")"))))
    return per_fetch.where("one_day").select(
        "fetch_id",
        F.when(error.isNull(), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
        F.when(error.isNull(), F.col("valid_rows")).cast("long").alias("rows_loaded"),
        error.alias("error_message"))


def feed_writes(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Final stored values of every station day written by a successful landed batch.

    Per ``(city_id, reading_date)``: the rounded measures of the valid row with
    the largest ``ingest_seq`` among all successful batches, and that position.
    """
    # One row per successful batch, materialised so its size is known: it is
    # broadcast when small and shuffle-joined otherwise.
    ok = checkpointed(loading.batch_decisions(raw, cities).where("outcome = 'success'").select("batch_id"))
    valid = raw.join(small_side(ok), "batch_id", "left_semi").where(rules.is_valid())
    latest = valid.groupBy("city_name", "reading_date").agg(
        F.max_by(F.struct("ingest_seq", *MEASURES), F.col("ingest_seq")).alias("w"))
    flat = latest.select("city_name", "reading_date", "w.ingest_seq", *[f"w.{m}" for m in MEASURES])
    ids = small_side(cities.select("city_name", "city_id"))
    return flat.join(ids, "city_name", "inner").select(
        "city_id", *loading.conformed_columns(), F.col("ingest_seq").alias("source_seq"))


def upsert_effects(raw: DataFrame, cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Each station day the landed feed writes: ``insert``, ``update`` or ``same``."""
    writes = feed_writes(raw, cities)
    stored = readings.select("city_id", "reading_date", F.lit(True).alias("__stored"),
                             *[F.col(m).alias(f"__old_{m}") for m in MEASURES])
    joined = writes.join(stored, ["city_id", "reading_date"], "left")
    differs = None
    for m in MEASURES:
        d = ~F.col(m).eqNullSafe(F.col(f"__old_{m}"))
        differs = d if differs is None else differs | d
    change = (F.when(F.col("__stored").isNull(), F.lit("insert"))
              .when(differs, F.lit("update")).otherwise(F.lit("same")))
    return joined.select("city_id", "reading_date", change.alias("change"))


def replayed_readings(raw: DataFrame, cities: DataFrame, readings: DataFrame,
                      loaded_at: dt.datetime) -> DataFrame:
    """The readings table after the whole landed feed, computed in one batch pass.

    Stored rows whose key no successful batch writes are kept unchanged;
    written keys take the feed's final values stamped with ``loaded_at``.
    """
    # Used twice below (keys to replace, rows to add): computed once.
    writes = checkpointed(feed_writes(raw, cities).drop("source_seq"))
    kept = readings.join(writes.select("city_id", "reading_date"), ["city_id", "reading_date"], "left_anti")
    fresh = writes.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp"))
    return kept.unionByName(fresh.select(*[f.name for f in READINGS.fields]))
