"""Loads into the readings store: daily archive load, backfill, and raw batch upsert.

All loads share the same rules:

* rows are validated first; rejected rows are written with their reason to a
  quarantine table and never displace valid rows;
* the batch is checked before any write: every valid row must name a stored
  station exactly and be storable (a calendar day, measures that fit the
  stored precision after rounding). One bad row fails the whole batch and no
  reading is written; its rejected rows and warnings are still kept;
* per station day the latest valid row wins (archive order: response, then
  position; raw feed order: ``ingest_seq``);
* the winners are merged into the month-partitioned store.

Parsed rows are written once to a staging table in the shared folder, so the
checks, the quarantine, the warnings and the merge all read the same rows
without parsing the bodies again, and lineage is cut before the writes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from hujan import session as S
from hujan.functions import rules
from hujan.functions.dates import period, today_at_offset
from hujan.operators import analysis, loading, quality
from hujan.plans.runlog import RunLog
from hujan.plans.sizing import dimension_join, small_side
from hujan.plans.storage import ReadingsStore
from hujan.schemas import MEASURES
from hujan.sources import archive

EXAMPLES = 5


class LoadError(RuntimeError):
    """A batch that cannot be stored; nothing was written."""


@dataclass
class LoadResult:
    rows_loaded: int
    rows_rejected: int
    keys_written: int
    months_rewritten: int


@dataclass
class LoadTargets:
    """Where a load writes besides the store: rejected rows and warning lines."""

    quarantine: str
    warnings: str


def _examples(df: DataFrame, cols: list[str]) -> str:
    rows = df.select(*cols).limit(EXAMPLES).collect()
    return "; ".join(", ".join(str(v) for v in r) for r in rows)


def _write_side_tables(valid_and_rejected: DataFrame, targets: LoadTargets | None, load_id: str) -> None:
    if targets is None:
        return
    rejected = valid_and_rejected.where(~F.col("__valid")).select(
        F.lit(load_id).alias("load_id"), F.col("__record").alias("record"),
        F.col("__reason").alias("reason"))
    (rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(targets.quarantine))
    lines = valid_and_rejected.where(F.col("__valid")).select(
        "city_name", "reading_date", F.explode(F.col("__warnings")).alias("w")
    ).select(F.lit(load_id).alias("load_id"), rules.warning_line(F.col("w")).alias("line"))
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(targets.warnings))


def check_storable(valid: DataFrame, cities: DataFrame) -> None:
    """Raise ``LoadError`` when a valid row names no stored station or cannot be stored."""
    unknown = dimension_join(valid, cities.select("city_name"), "city_name", "left_anti")
    if unknown.limit(1).count():
        raise LoadError(f"unknown station: {_examples(unknown, ['city_name', 'reading_date'])}")
    bad = valid.where(loading.storable_problem().isNotNull())
    if bad.limit(1).count():
        raise LoadError("value cannot be stored: " + _examples(
            bad.withColumn("problem", loading.storable_problem()), ["problem", "city_name", "reading_date"]))


def _tally(annotated: DataFrame, cities: DataFrame):
    """Valid, rejected, unknown-station and unstorable counts in one aggregation."""
    names = cities.select("city_name", F.lit(True).alias("__known"))
    valid = F.col("__valid")
    return dimension_join(annotated, names, "city_name", "left").agg(
        F.count_if(valid).alias("ok"), F.count_if(~valid).alias("bad"),
        F.count_if(valid & F.col("__known").isNull()).alias("unknown"),
        F.count_if(valid & ~loading.is_storable()).alias("unstorable")).first()


def _winners(valid: DataFrame, cities: DataFrame, order_cols: list[str], seq_col: str | None) -> DataFrame:
    """Latest valid row per station day, resolved to ids and stored types."""
    latest = valid.groupBy("city_name", "reading_date").agg(
        F.max_by(F.struct(*MEASURES, *([seq_col] if seq_col else [])),
                 F.struct(*order_cols)).alias("w"))
    flat = latest.select("city_name", "reading_date", *[F.col(f"w.{c}").alias(c) for c in
                                                       MEASURES + ([seq_col] if seq_col else [])])
    ids = small_side(cities.select("city_name", "city_id"))
    conformed = flat.join(ids, "city_name", "inner").select(
        "city_id", *loading.conformed_columns(),
        *([F.col(seq_col).alias("source_seq")] if seq_col else []))
    return conformed


def _annotate(rows: DataFrame) -> DataFrame:
    raw_cols = rows.columns
    return rows.select(
        *raw_cols,
        rules.is_valid().alias("__valid"),
        rules.reason().alias("__reason"),
        rules.warnings().alias("__warnings"),
        F.struct(*raw_cols).alias("__record"))


def load_rows(spark: SparkSession, store: ReadingsStore, rows: DataFrame, cities: DataFrame,
              order_cols: list[str], seq_col: str | None, targets: LoadTargets | None,
              load_id: str, now: dt.datetime | None = None) -> LoadResult:
    """Validate, check, deduplicate and merge raw rows.

    The annotated rows are staged once; the side tables, the single counting
    pass and the merge all read the stage.
    """
    annotated, path = stage(spark, _annotate(rows), f"rows-{load_id}")
    try:
        # Rejected rows are kept even when the load fails; nothing else is written before every check has run.
        counts = _tally(annotated, cities)
        valid = annotated.where(F.col("__valid")).select(*rows.columns)
        _write_side_tables(annotated, targets, load_id)
        if counts["unknown"] or counts["unstorable"]:
            check_storable(valid, cities)
        winners = _winners(valid, cities, order_cols, seq_col)
        parts = store.merge(winners, loaded_at=now) if counts["ok"] else 0
        keys = valid.select("city_name", "reading_date").distinct().count() if parts else 0
        return LoadResult(int(counts["ok"]), int(counts["bad"]), int(keys), parts)
    finally:
        S.delete_path(spark, path)


def stage(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder below the shared folder and read it back."""
    path = S.new_work_path(spark, f"stage-{label}")
    df.write.parquet(path)
    return spark.read.parquet(path), path


def load_archive_responses(spark: SparkSession, store: ReadingsStore, responses: DataFrame,
                           cities: DataFrame, targets: LoadTargets | None = None,
                           now: dt.datetime | None = None, load_id: str | None = None) -> LoadResult:
    """Load saved archive responses of one fetch: parse, check, validate and merge.

    Any malformed response fails the whole load before anything is written, and
    so does a fetch without any response.
    """
    load_id = load_id or uuid.uuid4().hex[:12]
    parsed, path = stage(spark, archive.classified(responses).select(
        "response_id", "fetch_id", "city_name", "problem", "p"), f"fetch-{load_id}")
    try:
        if parsed.isEmpty():
            raise LoadError("no saved responses for this fetch")
        bad = parsed.where(F.col("problem").isNotNull())
        if bad.limit(1).count():
            raise LoadError("malformed archive response: " + _examples(
                bad, ["response_id", "city_name", "problem"]))
        rows = archive.rows_of(parsed)
        return load_rows(spark, store, rows, cities, ["response_id", "position"], None, targets,
                         load_id, now)
    finally:
        S.delete_path(spark, path)


def daily_load(spark: SparkSession, store: ReadingsStore, responses: DataFrame, cities: DataFrame,
               run_log: RunLog, fetch_id: int | None = None, as_of=None,
               targets: LoadTargets | None = None, now: dt.datetime | None = None) -> LoadResult:
    """The scheduled daily entry point: load one saved one-day fetch and audit the run.

    The fetch is given by ``fetch_id``, or found as the latest fetch asking for
    exactly ``as_of - 1`` (by default yesterday at the archive's offset). The run appends ``running``, then ``success`` with
    the number of valid rows, or ``failed`` with the error, which is re-raised.
    """
    run_id = run_log.start(now)
    try:
        if fetch_id is None:
            day = str(period(as_of or today_at_offset(), 1)[0])
            one_day = responses.where((F.col("start_date") == day) & (F.col("end_date") == day))
            fetch_id = one_day.agg(F.max("fetch_id")).first()[0]
            if fetch_id is None:
                raise LoadError(f"no saved fetch for {day}")
        result = load_archive_responses(spark, store, responses.where(F.col("fetch_id") == fetch_id),
                                        cities, targets, now, load_id=f"run-{run_id}")
    except Exception as exc:
        run_log.fail(run_id, f"{type(exc).__name__}: {exc}", now)
        raise
    run_log.succeed(run_id, result.rows_loaded, now)
    return result


def backfill(spark: SparkSession, store: ReadingsStore, responses: DataFrame, cities: DataFrame,
             as_of, days: int = 60, fetch_id: int | None = None,
             targets: LoadTargets | None = None, now: dt.datetime | None = None) -> LoadResult:
    """Load a saved backfill of ``[as_of - days, as_of - 1]`` with the daily rules; no audit row."""
    start, end = period(as_of, days)
    in_range = (F.col("start_date") == str(start)) & (F.col("end_date") == str(end))
    if fetch_id is None:
        chosen = responses.where(in_range)
    else:
        chosen = responses.where(F.col("fetch_id") == fetch_id)
        if not chosen.where(~in_range).isEmpty():
            raise LoadError(f"fetch {fetch_id} holds requests for other days than {start} to {end}")
    return load_archive_responses(spark, store, chosen, cities, targets, now,
                                  load_id=f"backfill-{start}-{end}")


def upsert_batch(spark: SparkSession, store: ReadingsStore, raw: DataFrame, cities: DataFrame,
                 batch_id: int, targets: LoadTargets | None = None,
                 now: dt.datetime | None = None) -> LoadResult:
    """Merge one landed raw batch into the store, or fail it whole before writing.

    An explicit upsert replaces what is stored, whatever batch that came from;
    only the incremental load keeps the later of two feed positions.
    """
    batch, path = stage(spark, raw.where(F.col("batch_id") == batch_id), f"batch-{batch_id}")
    try:
        return load_rows(spark, store, batch, cities, ["ingest_seq"], None, targets,
                         f"batch-{batch_id}", now)
    finally:
        S.delete_path(spark, path)


def load_feed(spark: SparkSession, store: ReadingsStore, raw: DataFrame, cities: DataFrame,
              outcomes_path: str, quarantine_path: str, now: dt.datetime | None = None) -> int:
    """Apply the whole landed feed in one merge; returns the number of months rewritten.

    The store ends as the incremental load would leave it, batch after batch.
    Each batch's outcome and the rejected rows are written to new folders.
    """
    decided = loading.batch_decisions(raw, cities)
    cause = F.coalesce(*[F.when(F.col(c) > 0, F.format_string(f"{text} (%d)", c)) for c, text in
                         [("unknown_rows", "unknown station"), ("unstorable_rows", "value cannot be stored")]])
    decided.select("batch_id", "landed_at", "outcome", F.when(cause.isNull(), F.col("valid_rows")).alias("rows_loaded"),
                   (F.col("raw_rows") - F.col("valid_rows")).alias("rows_rejected"),
                   cause.alias("error_message")).write.parquet(outcomes_path)
    quality.rejected_readings(raw).write.parquet(quarantine_path)
    loaded = spark.read.parquet(outcomes_path).where("outcome = 'success'").select("batch_id")
    valid = raw.join(small_side(loaded), "batch_id", "left_semi").where(rules.is_valid())
    return store.merge(loading.positioned(valid, cities), loaded_at=now)


def station_report(spark: SparkSession, store: ReadingsStore, raw: DataFrame, cities: DataFrame,
                   outcomes_path: str, quarantine_path: str, now: dt.datetime | None = None) -> DataFrame:
    """Load the landed feed, then report every station's latest trend, rainfall rank and records."""
    load_feed(spark, store, raw, cities, outcomes_path, quarantine_path, now)
    return analysis.station_report(store.read(), cities)
