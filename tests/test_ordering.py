"""Positions over enough rows that Spark samples its range bounds."""

from pyspark.sql import functions as F

from hujan.plans.ordering import preceding_total


def test_positions_are_complete_over_200000_rows(spark, scratch):
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("name"), F.repeat(F.lit("x"), 50).alias("rest"))
    preceding_total(rows, [F.col("name")], partitions=7).write.parquet(f"{scratch}/out")
    out = spark.read.parquet(f"{scratch}/out")
    assert out.agg(F.count("rest"), F.countDistinct("preceding"), F.min("preceding"), F.max("preceding")).first()[:] == (
        200_000, 200_000, 0, 199_999)
