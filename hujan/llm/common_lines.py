"""Lines found in many documents, looked up in a sharded minimal perfect hash.

1. Documents are read in packets. A packet holds its documents' lines as places
   in one list of distinct line hashes, with the number of documents for each.
2. Document counts are summed over the packets, and each shard of the hashes
   gets a minimal perfect hash: levels of bit arrays in which every hash has one
   bit of its own. The number of set bits before it is its place in two arrays,
   a 32-bit fingerprint and the count. This takes about nine bytes a line.
3. A packet asks every shard about its own hashes at once and gets back those of
   frequent lines. Lines themselves are never joined, a line that stands in very
   many documents is asked for once a packet, and no index must fit into the
   memory of every executor.

An index can be kept and asked about documents that it wasn't built from: a line
that it doesn't hold is told by its fingerprint. Line hashes have 64 bits.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hujan.llm.shingles import mix
from hujan.llm.storage import stored

# Lines of a packet, and distinct lines of a shard.
PACKET = 1 << 16
SHARD = 1 << 19
# Bits of a level for each hash that is still without a place.
SPARE = 2
_BLANK = b" \t\n\x0b\x0c\r"
_PACKETS = "packet long, documents binary, sizes binary, places binary, keys array<long>, counts array<int>"
INDEX = "shard int, levels array<binary>, fingerprints binary, counts binary"


def line_hashes(text: str | None) -> list[int]:
    """A hash for each line: without white space at its ends, A-Z as a-z; 0 if nothing is left."""
    out = []
    for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"):
        line = line.strip(_BLANK)
        out.append(int.from_bytes(hashlib.blake2b(line, digest_size=8).digest(), "little", signed=True) if line else 0)
    return out


class PerfectHash:
    """Gives each of a set of 64-bit hashes its own place from 0 to their number less one."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.concatenate(([0], np.cumsum(np.bitwise_count(level), dtype=np.int64))) for level in levels]

    @staticmethod
    def _spots(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(bits)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Hashes alone on a bit of a level keep it; the others go on to the next level."""
        levels: list[np.ndarray] = []
        while len(keys):
            bits = 64 * -(-SPARE * len(keys) // 64)
            spots = cls._spots(keys, len(levels), bits)
            alone = np.bincount(spots, minlength=bits) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[spots]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each hash; -1 for some, but not all, of those outside the set."""
        out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for n, (level, before) in enumerate(zip(self.levels, self.before)):
            spots = self._spots(keys[left], n, 64 * len(level))
            word, bit = spots >> 6, (spots & 63).astype(np.uint64)
            hit = (level[word] >> bit & np.uint64(1)).astype(bool)
            under = level[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            out[left[hit]] = start + before[word[hit]] + np.bitwise_count(under)
            left, start = left[~hit], start + int(before[-1])
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


def line_packets(docs: DataFrame) -> DataFrame:
    """The lines of ``docs`` (``document``, a 64-bit name, and ``text``) in packets."""

    def packed(names: list[int], lines: list[list[int]]) -> pd.DataFrame:
        sizes = np.array([len(held) for held in lines], np.int32)
        keys, places = np.unique(np.concatenate([np.array(held, np.int64) for held in lines]), return_inverse=True)
        # Each line once for each document.
        pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(keys) + places)
        counts = np.bincount(pairs % len(keys), minlength=len(keys))
        return pd.DataFrame({"packet": [uuid.uuid4().int >> 65], "documents": [np.array(names, np.int64).tobytes()],
                             "sizes": [sizes.tobytes()], "places": [places.astype(np.int32).tobytes()],
                             "keys": [keys], "counts": [counts.astype(np.int32)]})

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, lines, size = [], [], 0
        for frame in frames:
            for name, text in zip(frame["document"], frame["text"]):
                names.append(name)
                lines.append(line_hashes(text))
                size += len(lines[-1])
                if size >= PACKET:
                    yield packed(names, lines)
                    names, lines, size = [], [], 0
        if names:
            yield packed(names, lines)

    return stored(docs.select("document", "text").mapInPandas(pack, _PACKETS))


def line_index(packets: DataFrame) -> DataFrame:
    """The shards of an index over the distinct lines of ``packets``, with their document counts."""
    lines = packets.select(F.explode(F.arrays_zip("keys", "counts")).alias("l")).where("l.keys != 0")
    lines = stored(lines.groupBy(F.col("l.keys").alias("key")).agg(F.sum("l.counts").alias("n")))
    shards = max(1, -(-lines.count() // SHARD))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["key"].to_numpy().view(np.uint64)
        index = PerfectHash.of(keys)
        places = index.places(keys)
        fingerprints, counts = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32)
        fingerprints[places] = _fingerprints(keys)
        counts[places] = np.minimum(group["n"].to_numpy(), 0xFFFFFFFF)
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "levels": [[level.tobytes() for level in index.levels]],
                             "fingerprints": [fingerprints.tobytes()], "counts": [counts.tobytes()]})

    dealt = lines.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    return stored(dealt.groupBy("shard").applyInPandas(build, INDEX))


def frequent_lines(packets: DataFrame, index: DataFrame, least: int) -> DataFrame:
    """``document`` and ``lines``, the numbers (from 0) of its lines that ``least`` documents or more hold.

    Documents without such lines have no row.
    """
    shards = index.agg(F.max("shard")).first()[0]
    shards = 1 if shards is None else shards + 1

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for packet, keys in zip(frame["packet"], frame["keys"]):
                keys = np.asarray(keys, np.int64)
                shard = keys % shards
                order = np.argsort(shard, kind="stable")
                names, starts = np.unique(shard[order], return_index=True)
                yield pd.DataFrame({"shard": names, "packet": packet, "keys": [k.tobytes() for k in np.split(keys[order], starts[1:])]})

    def answer(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard):
            held = shard.iloc[0]
            index = PerfectHash([np.frombuffer(level, np.uint64) for level in held["levels"]])
            fingerprints, counts = np.frombuffer(held["fingerprints"], np.uint32), np.frombuffer(held["counts"], np.uint32)
            for packet, data in zip(asked["packet"], asked["keys"]):
                keys = np.frombuffer(data, np.uint64)
                places = index.places(keys)
                often = (places >= 0) & (keys != 0) & (fingerprints[places] == _fingerprints(keys)) & (counts[places] >= least)
                if often.any():
                    out.append((packet, keys[often].tobytes()))
        return pd.DataFrame(out, columns=["packet", "keys"])

    asked = packets.select("packet", "keys").mapInPandas(ask, "shard int, packet long, keys binary")
    answers = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(answer, "packet long, keys binary")
    answers = answers.groupBy("packet").agg(F.collect_list("keys").alias("often"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                often = np.isin(np.asarray(row.keys, np.int64), np.concatenate([np.frombuffer(a, np.int64) for a in row.often]))
                sizes = np.frombuffer(row.sizes, np.int32)
                hits = np.flatnonzero(often[np.frombuffer(row.places, np.int32)])
                starts = np.cumsum(sizes) - sizes
                owner = np.searchsorted(starts, hits, side="right") - 1
                names, first = np.unique(owner, return_index=True)
                yield pd.DataFrame({"document": np.frombuffer(row.documents, np.int64)[names],
                                    "lines": np.split((hits - starts[owner]).astype(np.int32), first[1:])})

    joined = packets.select("packet", "documents", "sizes", "places", "keys").join(answers, "packet")
    return joined.mapInPandas(place, "document long, lines array<int>")


def without_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 10) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` (before) and ``n_dropped``.

    A line that ``least`` documents or more hold is dropped wherever it stands.
    Lines are compared without white space at their ends and with A-Z as a-z;
    blank lines always stay. Null and empty texts are one blank line. Repeated
    rows are documents of their own.
    """
    name = F.xxhash64(F.col(key), F.col(text))
    packets = line_packets(docs.select(name.alias("document"), F.col(text).alias("text")))
    found = frequent_lines(packets, line_index(packets), least).dropDuplicates(["document"])

    @F.pandas_udf("kept_text string, n_lines long, n_dropped long")
    def cut(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for value, numbers in zip(texts, dropped):
            value = value or ""
            if numbers is None:
                out.append((value, value.count("\n") + 1, 0))
                continue
            lines, gone = value.split("\n"), set(numbers.tolist())
            out.append(("\n".join(line for i, line in enumerate(lines) if i not in gone), len(lines), len(gone)))
        return pd.DataFrame(out, columns=["kept_text", "n_lines", "n_dropped"])

    rows = docs.alias("d").join(found.alias("f"), name == F.col("f.document"), "left")
    return (rows.select(*[F.col(f"d.`{c}`") for c in docs.columns], cut(F.col(f"d.`{text}`"), F.col("f.lines")).alias("cut"))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "cut.*"))
