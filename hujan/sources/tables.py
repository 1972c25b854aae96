"""Read the stored tables with their declared schemas.

Each table is a Parquet dataset ``<base>/<name>.parquet``. Reading selects the
declared columns and casts them, so a projection later in the plan still
prunes the scan (the cast sits above the scan; Catalyst pushes column pruning
and filters through it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hujan import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform_to(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One stored table by name, with its declared schema."""
    schema = schemas.TABLES[name]
    return conform_to(spark.read.parquet(table_path(base_dir, name)), schema)


def cities(spark, base_dir):
    return read_table(spark, base_dir, "cities")


def city_list(spark, base_dir):
    return read_table(spark, base_dir, "city_list")


def archive_responses(spark, base_dir):
    return read_table(spark, base_dir, "archive_responses")


def raw_readings(spark, base_dir):
    return read_table(spark, base_dir, "raw_readings")


def readings(spark, base_dir):
    return read_table(spark, base_dir, "readings")


def run_log(spark, base_dir):
    return read_table(spark, base_dir, "run_log")
