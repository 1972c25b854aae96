"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are turned into whole numbers, rotated, and described by one-bit codes:
the signs of the rotated vector, with the vector's alignment to that code. The
part that a code leaves over is coded again, ``LAYERS`` times in all. Counting
the bits in which two codes differ gives an estimate of the vectors' product.
By the Cauchy-Schwarz inequality the true product differs from it by no more
than the uncoded rests allow, so every pair has a certain interval. Pairs whose
interval misses the wanted range, or lies below the best found so far, are
dropped; all others are scored exactly on the whole numbers. Nothing is
approximate in the result.

Anchors and candidates are dealt into groups of about ``GROUP`` rows each, and
every pair of groups is a task's work of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from hujan.llm.storage import stored

GROUP = 1 << 13
TILE = 512
LAYERS = 4
# Anchors are few, so they are coded more closely.
ANCHOR_LAYERS = 6


def rotated(rows: np.ndarray) -> np.ndarray:
    """Rows turned by random signs and a Hadamard matrix, padded to a power of two."""
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    signs = np.random.default_rng(1).choice([-1.0, 1.0], size)
    out = np.zeros((len(rows), size))
    out[:, :rows.shape[1]] = rows
    out *= signs
    step = 1
    while step < size:
        pairs = out.reshape(len(rows), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        step *= 2
    return out / np.sqrt(size)


class Codes:
    """One-bit codes of the rows of a matrix, layer by layer, with alignments and what is left uncoded."""

    def __init__(self, rows: np.ndarray, layers: int):
        rest = rotated(rows)
        self.size = rest.shape[1]
        self.norm = np.linalg.norm(rows, axis=1)
        self.bits, self.alignments = [], []
        for _ in range(layers):
            up = rest >= 0
            alignment = np.abs(rest).sum(axis=1) / np.sqrt(self.size)
            rest -= np.where(up, 1, -1) * (alignment / np.sqrt(self.size))[:, None]
            packed = np.packbits(up, axis=1)
            packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
            self.bits.append(np.ascontiguousarray(packed).view(np.uint64))
            self.alignments.append(alignment.astype(np.float32))
        self.rest = np.linalg.norm(rest, axis=1)

    def products(self, other: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Estimated products with the other rows, and how far off each may be."""
        total = np.outer(sum(self.alignments), sum(other.alignments))
        for theirs, weight in zip(other.bits, other.alignments):
            differing = np.zeros(total.shape, np.float32)
            for ours, own in zip(self.bits, self.alignments):
                count = np.bitwise_count(ours[:, None, :] ^ theirs[None, :, :])
                count = count[:, :, 0] if count.shape[2] == 1 else count.sum(axis=2)
                differing += own[:, None] * count
            total -= differing * (weight * (2 / self.size))
        slack = np.outer(self.norm + self.rest, other.rest) + np.outer(self.rest, other.norm)
        return total, slack + 1e-4 * np.outer(self.norm, other.norm)


def _best(slot: np.ndarray, score: np.ndarray, other: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each slot, ties to the smaller id."""
    order = np.lexsort((other, -score, slot))
    slot, score, other = slot[order], score[order], other[order]
    first = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1]))[:len(slot)])
    place = np.arange(len(slot)) - np.repeat(first, np.diff(np.append(first, len(slot))))
    return slot[place < k], score[place < k], other[place < k]


def _search(asked: pd.DataFrame, offered: pd.DataFrame, same: bool, k: int, low: int, high: int) -> pd.DataFrame:
    """The best ``k`` offered rows for each anchor and each of its given scores.

    ``same`` asks for rows of the anchor's label, whatever their score;
    otherwise for other labels with scores from ``low`` to ``high`` percent of a given one.
    """
    names = ["anchor_id", "given_id", "given_score", "id", "score"]
    found = []
    theirs = np.stack(offered["v"]).astype(np.int64)
    ids, labels = offered["id"].to_numpy(), offered["label"].to_numpy()
    codes = [Codes(theirs[i:i + TILE], LAYERS) for i in range(0, len(theirs), TILE)]
    for at in range(0, len(asked), TILE):
        part = asked.iloc[at:at + TILE]
        own, own_ids, own_labels = np.stack(part["v"]).astype(np.int64), part["id"].to_numpy(), part["label"].to_numpy()
        own_codes = Codes(own, ANCHOR_LAYERS)
        slots = max(len(g) for g in part["given"])
        given = np.zeros((len(part), slots), np.int64)
        given_ids, real = given.copy(), np.zeros(given.shape, bool)
        for i, held in enumerate(part["given"]):
            for j, g in enumerate(held):
                given[i, j], given_ids[i, j], real[i, j] = g["score"], g["id"], True
        floor = np.where(real, -np.inf if same else given * (low / 100), np.inf)
        roof = np.full(given.shape, np.inf) if same else given * (high / 100)
        slot, score, other = (np.zeros(0, np.int64) for _ in range(3))
        for i, coded in enumerate(codes):
            near, there = slice(i * TILE, (i + 1) * TILE), i * TILE
            middle, slack = own_codes.products(coded)
            fits = (own_labels[:, None] == labels[None, near]) == same
            fits &= own_ids[:, None] != ids[None, near]
            up, down = middle + slack, middle - slack
            wanted = np.zeros(fits.shape, bool)
            for j in range(slots):
                wanted |= (up >= floor[:, j, None]) & (down <= roof[:, j, None])
            q, c = np.nonzero(wanted & fits)
            exact = np.concatenate([(own[q[n:n + 65536]] * theirs[there + c[n:n + 65536]]).sum(axis=1)
                                    for n in range(0, len(q), 65536)] or [np.zeros(0, np.int64)])
            for j in range(slots):
                ok = real[q, j]
                if not same:
                    ok = ok & (low * given[q, j] <= 100 * exact) & (100 * exact <= high * given[q, j])
                slot = np.concatenate([slot, q[ok] * slots + j])
                score, other = np.concatenate([score, exact[ok]]), np.concatenate([other, ids[there + c[ok]]])
            slot, score, other = _best(slot, score, other, k)
            held = np.bincount(slot, minlength=floor.size)
            last = np.cumsum(held)[held == k] - 1
            # A later row must reach the last of k that are already found.
            floor.ravel()[held == k] = np.maximum(floor.ravel()[held == k], score[last])
        found.append(pd.DataFrame({"anchor_id": own_ids[slot // slots], "given_id": given_ids.ravel()[slot],
                                   "given_score": given.ravel()[slot], "id": other, "score": score}))
    return pd.concat(found)[names]


def _ranked(asked: DataFrame, offered: DataFrame, blocks: int, stripes: int, same: bool, k: int,
            low: int = 0, high: int = 0) -> DataFrame:
    """``_search`` over all pairs of groups, merged to the best ``k`` with their ``rank``."""
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = asked.withColumn("block", deal(blocks)).withColumn("stripe", each(stripes))
    right = offered.withColumn("stripe", deal(stripes)).withColumn("block", each(blocks))
    place = ["width", "block", "stripe"]

    def search(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or offered.empty:
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in ["anchor_id", "given_id", "given_score", "id", "score"]})
        return _search(asked, offered, same, k, low, high)

    found = left.groupBy(*place).cogroup(right.groupBy(*place)).applyInPandas(
        search, "anchor_id long, given_id long, given_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "given_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    A component counts as ``floor(scale * x)``, and a score is the inner product
    of these whole numbers. An anchor's positives are the ``positives`` highest
    scores among other rows of its label. For each of them the ``negatives``
    highest scores of other labels are returned that lie between ``low`` and
    ``high`` percent of the positive's score. Ties go to the smaller id.

    Rows whose id, label or vector is null, or whose vector is empty or holds a
    null or non-finite component, take no part, nor do those with a component
    so large (2**20 and more) that products could leave 64 bits. Vectors meet
    only those of their own length. Of rows with the same id one counts.
    """
    sound = F.expr(f"`{key}` is not null and `{label}` is not null and size(`{vector}`) > 0 and forall(`{vector}`, "
                   f"x -> x is not null and not isnan(x) and abs(x) < {1 << 20})")
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("int"))

    def rows(df: DataFrame) -> DataFrame:
        held = df.where(sound).select(F.col(key).cast("long").alias("id"),
                                      F.struct(F.col(label).cast("long").alias("label"), whole.alias("v")).alias("r"))
        return held.groupBy("id").agg(F.min("r").alias("r")).select("id", "r.*", F.size("r.v").alias("width"))

    asked, offered = stored(rows(anchors)), stored(rows(vectors))
    blocks, stripes = max(1, -(-asked.count() // GROUP)), max(1, -(-offered.count() // GROUP))
    given = "array<struct<id:bigint,score:bigint>>"
    first = _ranked(asked.withColumn("given", F.expr(f"cast(array(struct(0L, 0L)) as {given})")), offered, blocks, stripes, True, positives)
    near = first.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).cast(given).alias("given"))
    found = _ranked(asked.join(stored(near), "id"), offered, blocks, stripes, False, negatives, low, high)
    return found.select("anchor_id", F.col("given_id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("negative_id"), F.col("given_score").alias("positive_score"),
                        F.col("score").alias("negative_score"))
