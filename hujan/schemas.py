"""Declared schemas of every stored table, landed feed and parsed payload.

Nothing is inferred: readers select and cast to these types so that a file
written by another tool with a wider or narrower type still yields the same
plan and the same results.
"""

from pyspark.sql import types as T

TEMP = T.DecimalType(4, 1)
RAIN = T.DecimalType(6, 1)
COORD = T.DecimalType(9, 6)

CITIES = T.StructType([
    T.StructField("city_id", T.LongType(), False),
    T.StructField("city_name", T.StringType(), False),
    T.StructField("latitude", COORD, False),
    T.StructField("longitude", COORD, False),
    T.StructField("created_at", T.TimestampType(), False),
])

CITY_LIST = T.StructType([
    T.StructField("entry_no", T.LongType(), False),
    T.StructField("city_name", T.StringType(), False),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
])

ARCHIVE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("city_name", T.StringType(), False),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
    T.StructField("start_date", T.StringType(), False),
    T.StructField("end_date", T.StringType(), False),
    T.StructField("timezone", T.StringType(), False),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])

RAW_READINGS = T.StructType([
    T.StructField("ingest_seq", T.LongType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("city_name", T.StringType(), False),
    T.StructField("reading_date", T.StringType(), False),
    T.StructField("temp_max_c", T.DoubleType(), True),
    T.StructField("temp_min_c", T.DoubleType(), True),
    T.StructField("temp_mean_c", T.DoubleType(), True),
    T.StructField("rainfall_mm", T.DoubleType(), True),
])

READINGS = T.StructType([
    T.StructField("city_id", T.LongType(), False),
    T.StructField("reading_date", T.DateType(), False),
    T.StructField("temp_max_c", TEMP, True),
    T.StructField("temp_min_c", TEMP, True),
    T.StructField("temp_mean_c", TEMP, True),
    T.StructField("rainfall_mm", RAIN, True),
    T.StructField("loaded_at", T.TimestampType(), False),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("state_seq", T.IntegerType(), False),
    T.StructField("recorded_at", T.TimestampType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("error_message", T.StringType(), True),
])

RUNS = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("error_message", T.StringType(), True),
])

# Body of one archive response: the parallel daily arrays. Other keys of the
# body (coordinates, units) are not read. The last field captures text that is
# not valid JSON, so a truncated body is told apart from a body without data.
CORRUPT_FIELD = "_corrupt_body"
DAILY_FIELDS = ["temperature_2m_max", "temperature_2m_min", "temperature_2m_mean", "precipitation_sum"]
PAYLOAD = T.StructType([
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()), True)]
        + [T.StructField(f, T.ArrayType(T.DoubleType()), True) for f in DAILY_FIELDS]
    ), True),
    T.StructField(CORRUPT_FIELD, T.StringType(), True),
])

# Raw measures of a reading and the stored column each one becomes.
MEASURES = ["temp_max_c", "temp_min_c", "temp_mean_c", "rainfall_mm"]
MEASURE_TYPES = {"temp_max_c": TEMP, "temp_min_c": TEMP, "temp_mean_c": TEMP, "rainfall_mm": RAIN}
# Archive array feeding each raw measure, in the same order.
MEASURE_SOURCES = dict(zip(MEASURES, DAILY_FIELDS))

TABLES = {
    "cities": CITIES,
    "city_list": CITY_LIST,
    "archive_responses": ARCHIVE_RESPONSES,
    "raw_readings": RAW_READINGS,
    "readings": READINGS,
    "run_log": RUN_LOG,
}
