"""Broadcast a join side only when its size is checked to be small.

The check reads Catalyst's size estimate of the side's optimized plan (file
sizes of the scanned columns, after pruning and filters) and multiplies it by
an expansion factor for decompression. Under the limit the side is hinted for
broadcast; over it the join is left to the planner (sort-merge join with AQE,
which may still convert it at run time from measured shuffle sizes). No job
runs for the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hujan.plans.lineage import checkpointed

# In-memory bytes a broadcast side may take, after expansion.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Parquet is compressed and encoded; in-memory rows are larger.
EXPANSION = 8


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame, or None when unavailable."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def small_side(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` hinted for broadcast when its checked size is under the limit, else unchanged."""
    size = estimated_bytes(df)
    if size is not None and size * EXPANSION <= limit_bytes:
        return F.broadcast(df)
    return df


# A key holding at least this share of the fact rows is joined separately.
HOT_SHARE = 0.01


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Keys holding at least ``share`` of the rows (at most ``1 / share`` of them).

    Counted exactly with a partial aggregation, so only one row per key and
    task is shuffled; the result is bounded by construction.
    """
    # One pass over the facts: the per-key counts (one row per key) are
    # materialised, then read twice.
    counts = checkpointed(fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n")))
    total = counts.agg(F.sum("__n")).first()[0] or 0
    if not total:
        return []
    return [r[0] for r in counts.where(F.col("__n") >= F.lit(total * share)).select(key).collect()]


def dimension_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   limit_bytes: int = BROADCAST_LIMIT_BYTES, share: float = HOT_SHARE) -> DataFrame:
    """Join a fact table to a dimension with unique ``key`` values, robust to hot keys.

    A small dimension is broadcast. Otherwise rows of hot keys (each at least
    ``share`` of the facts) are joined to their few dimension rows by
    broadcast, and the remaining rows take a shuffle join where no key can
    dominate a task. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    size = estimated_bytes(dim)
    if size is not None and size * EXPANSION <= limit_bytes:
        return fact.join(F.broadcast(dim), key, how)
    hot = hot_keys(fact, key, share)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    rest = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(rest)
