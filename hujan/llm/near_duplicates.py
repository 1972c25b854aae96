"""Near-duplicate groups: MinHash bands propose pairs, signatures prune them, full sets decide.

1. Every text becomes its set of distinct word shingles, a MinHash signature
   and one key for each band of it. Texts with equal sets are one node.
2. Nodes that share a band key are candidates. A first pass compares each node
   with those that share most bands with the same leader (a node's lowest
   bucket mate), which joins most copies of a text at small cost.
3. A second pass compares, in every bucket that still holds several groups, the
   nodes of different groups. Large buckets are cut into blocks of bounded number
   and size, and each pair of blocks is a task's work of its own, so no bucket
   must fit into one task. Sets travel in pieces, so that long texts don't swell
   the batches that a task reads.
4. A pair is compared signature batch by signature batch. It is given up once
   the posterior chance that its similarity reaches the threshold is below
   ``MISS``. What survives is decided by the full shingle sets.

A pair at the threshold shares no band with a chance of one in 60,000; more
similar pairs are missed far more rarely. Nodes are named by a 64-bit hash of
their sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hujan.llm.shingles import MinHash, mix, shingle_sets
from hujan.llm.storage import join_counted, stored
from hujan.plans.lineage import checkpointed

BANDS, ROWS = 28, 5
BATCHES = 5
MISS = 1e-9
# Nodes and shingles of a block, and shingles of a piece.
BLOCK = 512
BLOCK_SHINGLES = 1 << 20
PIECE = 512


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    parts = signature[:BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        keys = mix(keys) + parts[:, i]
    return mix(keys).view(np.int64)


def fewest_matches(percent: int, batches: int = BATCHES, miss: float = MISS) -> list[tuple[int, int]]:
    """(hashes compared, matches needed to go on) for each batch.

    With every similarity equally likely beforehand, the chance that it reaches
    ``t`` after ``m`` matches of ``n`` is the chance of at most ``m`` successes
    in ``n + 1`` trials of probability ``t``.
    """
    size, t, out = BANDS * ROWS, percent / 100, []
    for n in range(size // batches, size + 1, size // batches):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append((n, m))
    return out


def _links(frame: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of a tile: verified pairs, one for each two groups at most.

    ``frame`` has node, label, side, piece and shingles, with the pieces of a
    node in order; in a tile of two blocks only pairs across the blocks are compared.
    """
    starts = np.flatnonzero(frame["piece"].to_numpy() == 0)
    pieces = frame["shingles"].tolist()
    sets = [np.frombuffer(b"".join(pieces[a:b]), np.uint64) for a, b in zip(starts, [*starts[1:], len(pieces)])]
    frame = frame.iloc[starts]
    sizes = np.array([len(s) for s in sets])
    hasher = MinHash(BANDS * ROWS)
    signatures = np.array([hasher.signature(s) for s in sets])
    node, side = frame["node"].to_numpy(), frame["side"].to_numpy()
    label = np.unique(frame["label"].to_numpy(), return_inverse=True)[1]
    across = side.min() != side.max()
    steps, out = fewest_matches(percent), []
    for i in range(1, len(node)):
        ok = (label[:i] != label[i]) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
        if across:
            ok &= side[:i] != side[i]
        near = np.flatnonzero(ok)
        matches, done = np.zeros(len(near), int), 0
        for n, least in steps:
            matches += (signatures[near, done:n] == signatures[i, done:n]).sum(axis=1)
            near, matches, done = near[matches >= least], matches[matches >= least], n
        near = near[np.argsort(-matches, kind="stable")]
        while len(near):
            now, near = near[:32], near[32:]
            pool = np.concatenate([sets[j] for j in now])
            at = np.searchsorted(sets[i], pool)
            same = sets[i][np.minimum(at, sizes[i] - 1)] == pool
            both = np.add.reduceat(same, np.cumsum(sizes[now]) - sizes[now], dtype=int)
            for j, shared in zip(now, both):
                if label[j] != label[i] and 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    out.append((int(node[i]), int(node[j])))
                    label[label == label[j]] = label[i]
            near = near[label[near] != label[i]]
    return out


def set_pieces(texts: DataFrame, words: int) -> DataFrame:
    """The full shingle set of each ``node``, in pieces; ``texts`` has ``node`` and ``text``."""

    def full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["node", "size", "piece", "shingles"]
        for frame in frames:
            out = []
            for node, held in zip(frame["node"], shingle_sets(frame["text"], words)):
                out += [(node, len(held), i, held[i:i + PIECE].tobytes()) for i in range(0, len(held), PIECE)]
                if len(out) >= 500:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            yield pd.DataFrame(out, columns=names)

    return stored(texts.mapInPandas(full_sets, "node long, size long, piece int, shingles binary"))


def _compare(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within each group of nodes; ``groups`` has group, node and label."""
    groups = groups.join(sets.where("piece = 0").select("node", "size"), "node")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    sizes = groups.groupBy("group").agg(blocks.alias("blocks"))
    dealt = groups.join(sizes, "group").withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"), "side", "node", "label")
    tiles = (dealt.join(sets.drop("size"), "node").repartition("group", "a", "b")
             .sortWithinPartitions("group", "a", "b", "node", "piece"))

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held = None, []
        for frame in frames:
            for tile, part in frame.groupby(["group", "a", "b"], sort=False):
                if tile != at and held:
                    yield pd.DataFrame(_links(pd.concat(held), percent), columns=["x", "y"])
                    held = []
                at = tile
                held.append(part)
        if held:
            yield pd.DataFrame(_links(pd.concat(held), percent), columns=["x", "y"])

    return tiles.mapInPandas(links, "x long, y long")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``edges`` (x, y); labels are equal within a component.

    Each round gives every node the least neighbour's name (or its own) and
    contracts the edges to these names, until none is left. Names are hashes,
    so a round removes a fixed share of the nodes in expectation. Rounds pass on
    Parquet tables: a checkpointed frame would keep its columns' constraints,
    which double with every round until planning takes minutes.
    """
    edges = stored(edges.where("x != y"))
    labels = None
    while True:
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = stored(both.groupBy("x").agg(F.min("y").alias("y"))
                             .select(F.col("x").alias("node"), F.least("x", "y").alias("label")))
        if labels is None:
            labels = least
        else:
            labels = stored(labels.alias("l").join(least.alias("m"), F.col("l.label") == F.col("m.node"), "left")
                                  .select("l.node", F.coalesce("m.label", "l.label").alias("label")))
        edges = stored(
            edges.join(least.select(F.col("node").alias("x"), F.col("label").alias("x2")), "x")
            .join(least.select(F.col("node").alias("y"), F.col("label").alias("y2")), "y")
            .where("x2 != y2").select(F.least("x2", "y2").alias("x"), F.greatest("x2", "y2").alias("y")).distinct())
        if edges.isEmpty():
            return labels


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``text_hash``, ``n_shingles``, ``component_id``, ``kept`` and ``node_group``, one row for each document.

    Two documents are linked when their shingle sets overlap by at least
    ``percent`` of their union. ``component_id`` is the least key that links
    lead to, and ``kept`` says that it is the document's own. Documents without
    words have no shingles and are linked with nothing. Repeated rows have equal
    sets and share a component. A null key is never the least one of a group
    that holds others.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))

    def nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = MinHash(BANDS * ROWS)
        for frame in frames:
            names, sizes, bands = [], [], []
            for held in shingle_sets(frame["text"], words):
                named = hashlib.blake2b(held.tobytes(), digest_size=8).digest()
                names.append(int.from_bytes(named, "little", signed=True) if len(held) else None)
                sizes.append(len(held))
                bands.append(_band_keys(hasher.signature(held)) if len(held) else None)
            yield pd.DataFrame({"key": frame["key"], "text_hash": frame["text_hash"],
                                "node": pd.array(names, dtype="Int64"), "n_shingles": sizes, "bands": bands})

    kind = docs.schema[key].dataType.simpleString()
    rows = stored(source.mapInPandas(
        nodes, f"key {kind}, text_hash long, node long, n_shingles long, bands array<long>"))

    # Buckets that hold at least two different nodes, with their members.
    banded = rows.where("node is not null").select("node", F.explode("bands").alias("group"))
    buckets = banded.groupBy("group").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader != last")
    members = checkpointed(banded.join(buckets.drop("last"), "group").distinct())

    # The full sets of these nodes, from one document each.
    involved = members.select("node").distinct()
    chosen = (rows.join(involved, "node").groupBy("node")
              .agg(F.min(F.struct("key", "text_hash")).alias("d")).select("node", "d.*"))

    texts = source.alias("s").join(chosen.alias("c"), F.col("s.key").eqNullSafe(F.col("c.key"))
                                   & (F.col("s.text_hash") == F.col("c.text_hash"))).select("c.node", "s.text")
    # Repeated rows have equal texts, so one of them does.
    sets = set_pieces(texts.dropDuplicates(["node"]), words)

    # First pass: each node with its most frequent leader.
    shared = members.groupBy("node", "leader").agg(F.count(F.lit(1)).alias("times")).where("node != leader")
    best = shared.groupBy("node").agg(F.max_by("leader", F.struct("times", "leader")).alias("group"))
    led = best.unionByName(best.select(F.col("group").alias("node"), "group").distinct())
    first = stored(_compare(led.withColumn("label", F.col("node")), sets, percent))
    groups = components(first)

    # Second pass: buckets whose nodes aren't all in one group yet.
    labelled = checkpointed(members.join(groups, "node", "left")
                            .select("group", "node", F.coalesce("label", "node").alias("label")))
    mixed = labelled.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    second = _compare(labelled.join(mixed.select("group"), "group"), sets, percent)
    groups = components(first.unionByName(second))

    # Least keys by node, then by group; large groups and much copied texts are sent around, not shuffled.
    rows = rows.drop("bands")
    named = (rows.where("node is not null").groupBy("node").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
             .join(groups, "node", "left").select("node", "first", "copies", F.coalesce("label", "node").alias("node_group")))
    named = stored(named)
    least = stored(named.groupBy("node_group").agg(F.min("first").alias("least"), F.count(F.lit(1)).alias("rows")))
    answers = stored(join_counted(named, least, "node_group")
                     .select("node", "node_group", "least", F.col("copies").alias("rows")))
    alone = rows.where("node is null").select("*", F.lit(None).cast("long").alias("node_group"), F.col("key").alias("least"))
    out = join_counted(rows.where("node is not null"), answers, "node").unionByName(alone)
    return out.select(F.col("key").alias(key), "text_hash", "n_shingles", F.col("least").alias("component_id"),
                      F.col("key").eqNullSafe(F.col("least")).alias("kept"), "node_group")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay: one of each group, and all different texts without words."""
    found = near_duplicates(docs, key, text, words, percent).where("kept")
    alone = F.coalesce("node_group", F.xxhash64(key, "text_hash"))
    kept = found.groupBy(alone.alias("g")).agg(F.min(F.struct(F.col(key).alias("k"), F.col("text_hash").alias("h"))).alias("d"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(key).alias("key"),
                       F.xxhash64(text).alias("text_hash"))
    rows = rows.join(kept.select("d.*"), F.col("key").eqNullSafe(F.col("k")) & (F.col("text_hash") == F.col("h")))
    # Repeated rows of a kept document.
    return rows.dropDuplicates(["key", "text_hash"]).select("document.*")
