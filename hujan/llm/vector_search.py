"""Exact nearest neighbours by inner product, from blocks of small integers.

Vectors are rounded to signed 8-bit numbers with one scale each. The product of
two rounded blocks is a matrix of estimates whose error is bounded by the
rounding errors' norms, so a pair whose estimate lies further below a query's
k-th best than the bound allows can't be among its neighbours. The pairs that
survive are computed again from the original vectors in double precision, and
heaps merge what the parts of the table have found. Nothing is approximate in
the result.

Queries are held in blocks of ``QUERY_BLOCK`` rows; the candidates, dealt into
at most ``STRIPES`` stripes, stream past each block. A task holds one query
block and one batch of candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

QUERY_BLOCK = 1 << 14
STRIPE_ROWS = 1 << 13
STRIPES = 64
BATCH = 1024


class _Rounded:
    """8-bit form of the rows of a matrix, with what is needed to bound the error."""

    def __init__(self, rows: np.ndarray):
        self.scale = np.abs(rows).max(axis=1) / 127
        whole = np.rint(rows / self.scale[:, None])
        self.whole = whole.astype(np.int8)
        self.error = np.linalg.norm(rows - whole * self.scale[:, None], axis=1)
        self.norm = np.linalg.norm(rows, axis=1)

    def tile(self, other: _Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Estimated products with the other rows, and how far off each may be."""
        # 8-bit products are exact in single precision up to about a thousand terms.
        kind = np.float32 if self.whole.shape[1] <= 1000 else np.float64
        product = (self.whole.astype(kind) @ other.whole.astype(kind).T).astype(np.float64)
        slack = np.outer(self.norm + self.error, other.error) + np.outer(self.error, other.norm)
        return product * np.outer(self.scale, other.scale), slack * (1 + 1e-9) + 1e-12 * np.outer(self.norm, other.norm)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row inner products, summed from the first component to the last."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total


class _Nearest:
    """The best ``k`` candidates so far of every query in a block."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, k: int):
        self.ids, self.rows, self.k = ids, rows, k
        self.rounded = _Rounded(rows)
        self.best: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        estimate, slack = self.rounded.tile(_Rounded(rows))
        low, high = estimate - slack, estimate + slack
        if len(ids) > self.k + 1:
            # k + 1 candidates, as one may be the query itself, promise at least this much.
            promised = np.partition(low, len(ids) - self.k - 1, axis=1)[:, len(ids) - self.k - 1]
            floor = np.maximum(self.least, promised)
        else:
            floor = self.least
        q, c = np.nonzero((high >= floor[:, None]) & (self.ids[:, None] != ids[None, :]))
        scores = np.concatenate([exact_products(self.rows[q[i:i + 65536]], rows[c[i:i + 65536]])
                                 for i in range(0, len(q), 65536)] or [np.zeros(0)])
        for query, score, other in zip(q.tolist(), scores.tolist(), ids[c].tolist()):
            heap, item = self.best[query], (score, -other)
            if len(heap) < self.k:
                heapq.heappush(heap, item)
            elif item > heap[0]:
                heapq.heapreplace(heap, item)
        for query in np.unique(q):
            if len(self.best[query]) == self.k:
                self.least[query] = self.best[query][0][0]

    def frame(self) -> pd.DataFrame:
        kept = [sorted(heap, reverse=True) for heap in self.best]
        return pd.DataFrame({"query_id": self.ids, "scores": [[s for s, _ in h] for h in kept],
                             "ids": [[-i for _, i in h] for h in kept]})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest other rows.

    Ties go to the smaller id. Rows whose id or vector is null, whose vector is
    all zeros or holds a null or non-finite component take no part; vectors
    meet only those of their own length. A repeated row counts once.
    """
    sound = F.expr(f"`{key}` is not null and size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and not isnan(x) "
                   f"and abs(x) < double('infinity')) and exists(`{vector}`, x -> x != 0)")

    def rows(df: DataFrame) -> DataFrame:
        return df.where(sound).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                                      F.size(vector).alias("width")).dropDuplicates(["id"])

    asked, offered = rows(queries), rows(vectors)
    n_asked, n_offered = asked.count(), offered.count()
    blocks = max(1, -(-n_asked // QUERY_BLOCK))
    stripes = min(STRIPES, max(1, -(-n_offered // STRIPE_ROWS)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("stripe", each(stripes))
    offered = offered.withColumn("stripe", F.pmod(F.xxhash64("id"), F.lit(stripes)).cast("int")).withColumn("block", each(blocks))
    both = (asked.withColumn("offered", F.lit(False)).unionByName(offered.withColumn("offered", F.lit(True)))
            .repartition(blocks * stripes, "width", "block", "stripe")
            .sortWithinPartitions("width", "block", "stripe", "offered", "id"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, waiting = None, None, []
        for frame in frames:
            for place, part in frame.groupby(["width", "block", "stripe", "offered"], sort=False):
                if place[:3] != at:
                    if held is not None:
                        yield held.frame()
                    at, held, waiting = place[:3], None, []
                if not place[3]:
                    waiting.append(part)
                    continue
                if held is None and waiting:
                    asked = pd.concat(waiting)
                    held, waiting = _Nearest(asked["id"].to_numpy(), np.stack(asked["v"]).astype(float), k), []
                for i in range(0, len(part) if held is not None else 0, BATCH):
                    held.add(part["id"].to_numpy()[i:i + BATCH], np.stack(part["v"][i:i + BATCH]).astype(float))
        if held is not None:
            yield held.frame()

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for query, lists in zip(frame["query_id"], frame["lists"]):
                sources = [[(-s, i) for s, i in zip(part["scores"], part["ids"])] for part in lists]
                out += [(query, rank, i, -s) for rank, (s, i) in enumerate(islice(heapq.merge(*sources), k), 1)]
            yield pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])

    found = both.mapInPandas(search, "query_id long, scores array<double>, ids array<long>")
    lists = found.groupBy("query_id").agg(F.collect_list(F.struct("scores", "ids")).alias("lists"))
    return lists.mapInPandas(merge, "query_id long, rank int, vec_id long, score double")
