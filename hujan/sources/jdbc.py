"""Partitioned transfers between Spark and a relational database over JDBC.

Reading splits a table on a numeric column into ``num_partitions`` ranges
between the column's bounds, each read by its own task and connection.
Writing sends rows in parallel batches to a staging table, then applies one
set-based merge on the database, so the target is never written row by row
and a failed transfer leaves it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hujan.schemas import MEASURES


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT min({column}) AS lo, max({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    return row["lo"], row["hi"]


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, properties: dict,
                     num_partitions: int = 8, bounds: tuple | None = None,
                     fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``column``."""
    lo, hi = bounds or column_bounds(spark, url, table, column, properties)
    props = dict(properties, fetchsize=str(fetch_size))
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)


def merge_statement(target: str, staging: str) -> str:
    """Set-based upsert of staged readings: insert new keys, replace all measures of existing ones."""
    cols = ["city_id", "reading_date", *MEASURES]
    updates = ",\n    ".join(f"{m} = EXCLUDED.{m}" for m in MEASURES)
    return (f"INSERT INTO {target} ({', '.join(cols)})\n"
            f"SELECT {', '.join(cols)} FROM {staging}\n"
            f"ON CONFLICT (city_id, reading_date) DO UPDATE SET\n    {updates},\n    loaded_at = now()")


def write_merged(spark: SparkSession, readings: DataFrame, url: str, target: str, staging: str,
                 properties: dict, num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Stage ``readings`` (one row per key) in parallel, then merge them in one statement."""
    cols = ["city_id", "reading_date", *MEASURES]
    (readings.select(*cols).repartition(num_partitions).write.mode("overwrite")
     .option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, staging, properties=properties))
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
