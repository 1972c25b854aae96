"""Positions and ranks over a total order without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers range-partition the rows instead, number them inside each range
partition, and add the sizes of the earlier partitions, taken from a table with
one row per partition (a proven-small broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from hujan.plans.lineage import checkpointed

_PID = "__range_part"
_W = "__weight"


def _offsets(ranged: DataFrame, weight: str) -> DataFrame:
    sizes = ranged.groupBy(_PID).agg(F.sum(weight).alias("__part_total"))
    # One row per range partition: the window over it is bounded by the partition count.
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_PID, F.coalesce(F.sum("__part_total").over(before), F.lit(0)).alias("__offset"))


def preceding_total(df: DataFrame, order: list[Column], weight: Column | None = None,
                    name: str = "preceding", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``weight`` (1 by default) over all rows strictly before each row.

    ``order`` must be a total order (ties broken by a unique column) so that the
    result does not depend on scheduling.
    """
    data = df.withColumn(_W, (weight if weight is not None else F.lit(1)).cast("long"))
    dealt = data.repartitionByRange(partitions, *order) if partitions else data.repartitionByRange(*order)
    # Range bounds are sampled anew by every plan that deals the rows out. The
    # partition numbers are therefore stored with the rows, and both the local
    # numbering and the partition sizes are read from that one copy.
    ranged = checkpointed(dealt.withColumn(_PID, F.spark_partition_id()))
    local = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = ranged.withColumn("__local", F.coalesce(F.sum(_W).over(local), F.lit(0)))
    offsets = F.broadcast(_offsets(ranged, _W))
    return (numbered.join(offsets, _PID)
            .withColumn(name, F.col("__offset") + F.col("__local"))
            .drop(_PID, _W, "__local", "__offset"))


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based consecutive position in ``order`` (a total order)."""
    out = preceding_total(df, order, name="__before")
    return out.withColumn(name, (F.col("__before") + 1).cast("long")).drop("__before")


def rank_desc_nulls_first(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """SQL ``RANK() OVER (ORDER BY value DESC NULLS FIRST)``, computed distributed.

    Rows sharing a value share a rank and leave a gap. The rank of a value is
    one plus the number of rows ordered before it, found from a histogram of
    distinct values, which is then joined back on the value (null-safe).
    """
    df = checkpointed(df)
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    ranked = preceding_total(hist, [F.col(value).desc_nulls_first()], weight=F.col("__n"),
                             name="__before")
    ranked = ranked.select(F.col(value).alias("__v"), (F.col("__before") + 1).cast("long").alias(name))
    return (df.join(ranked, df[value].eqNullSafe(ranked["__v"]), "inner").drop("__v"))
