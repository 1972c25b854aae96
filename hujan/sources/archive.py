"""Saved archive responses: well-formedness, rows, and per-fetch summaries.

A response body is JSON with a ``daily`` object of parallel arrays: ``time``
(ISO days) and one array per measure. Bodies are parsed once with a declared
schema (``from_json``, never inferred); only the daily arrays are
materialised, so the other keys of multi-kB bodies cost nothing downstream.
``NaN`` tokens parse as NaN. Text that is not JSON lands in a corrupt-record
field, which tells a truncated body apart from a body without data.

A response is well formed when its status is 200, its body is a JSON object
whose ``daily`` object has a ``time`` array, and each measure array is present
and not shorter than ``time``. ``time`` decides the row count: extra measure
elements are ignored, empty arrays give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructField, StructType

from hujan.functions.dates import local_day, strict_iso_date
from hujan.schemas import CORRUPT_FIELD, DAILY_FIELDS, MEASURE_SOURCES, MEASURES, PAYLOAD

PROBLEMS = ["http_error", "invalid_json", "missing_daily", "missing_array", "short_array"]


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``p``: the daily arrays of the body, and the body itself where it is no JSON object.

    Spark's parser stops at the end of the first value and passes over text after
    it. The body is therefore parsed both as a member of an object and as the
    only element of an array: no text after its end fits into both. A value of
    the wrong type (``"daily": []``, a text for an array) counts as absent.
    """
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
            "allowNonNumericNumbers": "true"}
    whole = StructType([StructField("b", StructType([PAYLOAD["daily"]])), PAYLOAD[CORRUPT_FIELD]])
    member = F.concat(F.lit('{"b":'), "body", F.lit("}"))
    parsed = responses.withColumn("__w", F.from_json(member, whole, opts))
    # Only bodies that the typed parse complains about are parsed again without types.
    read = F.col(f"__w.{CORRUPT_FIELD}").isNull() | F.from_json(member, "b string", opts)["b"].isNotNull()
    alone = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>", opts)
    good = read & (F.size(alone) == 1) & F.ltrim(F.col("body"), F.lit(" \t\r\n")).startswith("{")
    broken = F.when(~F.coalesce(good, F.lit(False)), F.col("body"))
    return parsed.withColumn("p", F.when(F.col("body").isNotNull(), F.struct(
        F.col("__w.b.daily").alias("daily"), broken.alias(CORRUPT_FIELD)))).drop("__w")


def problem() -> Column:
    """First problem of a parsed response, or null when it is well formed."""
    daily = F.col("p.daily")
    time = F.col("p.daily.time")
    http = F.col("status_code").isNull() | (F.col("status_code") != 200) | F.col("body").isNull()
    invalid = F.col("p").isNull() | F.col(f"p.{CORRUPT_FIELD}").isNotNull()
    missing_daily = daily.isNull() | time.isNull()
    missing_array = None
    short_array = None
    for f in DAILY_FIELDS:
        absent = F.col(f"p.daily.{f}").isNull()
        short = F.size(F.col(f"p.daily.{f}")) < F.size(time)
        missing_array = absent if missing_array is None else missing_array | absent
        short_array = short if short_array is None else short_array | short
    return (F.when(http, F.lit("http_error"))
            .when(invalid, F.lit("invalid_json"))
            .when(missing_daily, F.lit("missing_daily"))
            .when(missing_array, F.lit("missing_array"))
            .when(short_array, F.lit("short_array")))


def classified(responses: DataFrame) -> DataFrame:
    """Responses with ``problem`` (null when well formed) and the parsed arrays."""
    return parse_bodies(responses).withColumn("problem", problem())


def payload_quarantine(responses: DataFrame) -> DataFrame:
    """Responses that cannot be turned into rows, with the first problem found."""
    return classified(responses).where(F.col("problem").isNotNull()).select(
        "response_id", "fetch_id", "city_name", "problem")


def rows_of(parsed: DataFrame, *others: str) -> DataFrame:
    """One raw reading per ``time`` element of well-formed parsed responses, with ``others`` of their columns."""
    good = parsed.where(F.col("problem").isNull())
    exploded = good.select("response_id", "fetch_id", "city_name", "p", *others,
                           F.posexplode(F.col("p.daily.time")).alias("position", "reading_date"))
    return exploded.select(
        "response_id", "fetch_id", F.col("position").cast("int").alias("position"),
        "city_name", "reading_date",
        *[F.get(F.col(f"p.daily.{MEASURE_SOURCES[m]}"), F.col("position")).alias(m)
          for m in MEASURES], *others)


def payload_to_rows(responses: DataFrame) -> DataFrame:
    """Saved bodies turned into raw reading rows, named by the requested station.

    Rows of all responses are kept, duplicates included (the same station and
    day from several responses all appear).
    """
    return rows_of(classified(responses))


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per fetch run: responses, unusable responses, rows it yields, day range, and usability."""
    c = classified(responses)
    rows = F.when(F.col("problem").isNull(), F.size(F.col("p.daily.time"))).otherwise(F.lit(0))
    agg = c.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("problem").isNotNull()).alias("bad_responses"),
        F.sum(rows).cast("long").alias("raw_rows"),
        F.min(strict_iso_date(F.col("start_date"))).alias("first_day"),
        F.max(strict_iso_date(F.col("end_date"))).alias("last_day"))
    return agg.select(
        "fetch_id", "responses", "bad_responses", "raw_rows", "first_day", "last_day",
        (F.col("bad_responses") == 0).alias("usable"))


def combine_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate separately parsed row batches, keeping duplicates (``UNION ALL``).

    Responses of one fetch are parsed in one multi-partition scan by
    ``payload_to_rows``; this is for feeds parsed separately.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def archive_settling(responses: DataFrame) -> DataFrame:
    """By a day's age when it was fetched: answers, incomplete ones, and how many were asked again and had changed.

    Answers for the same station and day are ordered by request time; the last one
    is final. Missing values (null or NaN) equal each other. A day is asked for at
    most once per fetch, which bounds the windows.
    """
    rows = rows_of(classified(responses), "requested_at").select(
        "response_id", "position", "city_name", "requested_at", strict_iso_date(F.col("reading_date")).alias("day"),
        F.struct(*[F.when(~F.isnan(m), F.col(m)).alias(m) for m in MEASURES]).alias("answer")).where("day is not null")
    answers = rows.groupBy("response_id", "city_name", "requested_at", "day").agg(F.max_by("answer", "position").alias("answer"))
    same_day = Window.partitionBy("city_name", "day").orderBy("requested_at", "response_id")
    final = F.last("answer").over(same_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    seen = answers.select(
        F.datediff(local_day(F.col("requested_at")), "day").alias("age_days"), "answer", final.alias("final"),
        F.lead("response_id").over(same_day).isNotNull().alias("rechecked"))
    incomplete = F.expr(" or ".join(f"answer.{m} is null" for m in MEASURES))
    return seen.groupBy("age_days").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if(incomplete).alias("incomplete"),
        F.count_if("rechecked").alias("rechecked"),
        F.count_if(F.col("rechecked") & ~F.col("answer").eqNullSafe(F.col("final"))).alias("revised"))
