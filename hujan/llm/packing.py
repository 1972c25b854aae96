"""Pack token sequences by solving the cutting-stock problem over a histogram of lengths.

Texts longer than a sequence are cut into full sequences and a remainder. How
many pieces there are of each length is all that the solver sees: a linear
program over patterns (which lengths share a sequence) is solved by column
generation, where a knapsack over the current prices finds the next pattern
worth adding. Pattern counts are rounded down, the few pieces left over are
packed first-fit, and Spark hands the pieces their places by rank.

Lengths are counted in units of ``capacity / UNITS`` tokens, so the program has at
most ``UNITS`` rows whatever the number of documents. Short pieces, which would
waste much of a unit, are first bundled and then packed like one longer piece.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from hujan.plans.lineage import checkpointed
from hujan.plans.sizing import small_side

UNITS = 256
# Pieces below the first number of units are bundled, up to the second.
SHORT, BUNDLE = 4, 32
END_OF_TEXT = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Also holds the marks that stand for one token wherever a text has them.
TOKENIZER_FILE = "byte_bpe_50k.json"
# How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
# Characters encoded together, and words that a task remembers before it starts afresh (some 25 MB).
BLOCK, REMEMBERED = 250_000, 100_000
# The solver stops within this share of the fewest sequences possible.
GAP = 0.002


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers.

    Tokens never reach across a space that follows another character, so words
    are encoded once and looked up afterwards; a block's new words are encoded
    together. Texts with longer white space, where that doesn't hold, are
    encoded whole.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
            marks = {mark["content"]: mark["id"] for mark in json.load(file)["added_tokens"]}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens=marks,
                                     mergeable_ranks={token: rank for token, rank in ranks.items() if rank not in marks.values()})
        self.encode = encoding.encode_ordinary
        self.encode_marked = lambda text: encoding.encode(text, allowed_special="all")
        # Texts that are encoded whole.
        self.marked = re.compile("|".join(map(re.escape, marks)) or r"(?!)")
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = [len(token) for token in ranks]
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array((self.encode_marked if self.marked.search(text) else self.encode)(text), "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        single = [w for w in words if not w or w[-1].isspace()]
        self.known.update((w, self.ids(" " + w)) for w in single)
        words = [" " + w for w in words if w and not w[-1].isspace()]
        tokens = np.array(self.encode("".join(words)), "<u4")
        ends = np.cumsum([len(w.encode("utf-8", "replace")) for w in words])
        cuts = (4 * (np.searchsorted(np.cumsum(self.widths[tokens]), ends) + 1)).tolist()
        held, start = tokens.tobytes(), 0
        for word, cut in zip(words, cuts):
            self.known[word[1:]] = held[start:cut]
            start = cut

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, in order; work in blocks of about ``BLOCK`` characters."""
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and size < BLOCK:
                size += len(texts[end])
                end += 1
            block = [None if LONG_SPACE.search(t) or self.marked.search(t) else t.split(" ") for t in texts[at:end]]
            new = {w for words in block if words for w in words[1:]}
            if len(self.known) + len(new - self.known.keys()) > REMEMBERED:
                self.known.clear()
            self._learn([w for w in new if w not in self.known])
            known = self.known
            for text, words in zip(texts[at:end], block):
                yield self.ids(text) if words is None else self.ids(words[0]) + b"".join([known[w] for w in words[1:]])
            at = end


def pieces(docs: DataFrame, key: str, text: str, folder: str, capacity: int) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``capacity``.

    ``part`` and ``place`` number the pieces of one size within a task. Pieces of
    a bundle share their place and have an ``inner`` order.
    """
    unit = capacity // UNITS

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(folder)
        part, seen = TaskContext.get().partitionId(), Counter()
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for frame in frames:
            rows, short, size = [], [], 0

            def deal(held: list[tuple]) -> None:
                units = -(-sum(row[2] for row in held) // unit)
                rows.extend((*row, part, units, seen[units], inner) for inner, row in enumerate(held))
                seen[units] += 1

            for doc, ids in zip(frame["key"], encoder([t or "" for t in frame["text"]])):
                tokens = ids + end
                total = len(tokens) // 4
                for start in range(0, total, capacity):
                    own = tokens[4 * start:4 * (start + capacity)]
                    length = len(own) // 4
                    row = (doc, start, length, zlib.crc32(own), total)
                    if length >= SHORT * unit:
                        deal([row])
                        continue
                    if size + length > BUNDLE * unit:
                        deal(short)
                        short, size = [], 0
                    short.append(row)
                    size += length
            if short:
                deal(short)
            yield pd.DataFrame(rows, columns=["key", "start", "length", "ids_crc32", "doc_tokens", "part", "units", "place", "inner"]
                               ).astype({"key": frame["key"].dtype if rows else "object"})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        cut, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, part int, units int, place long, inner int")


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the pattern of greatest total price that fits."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        best[room], last[room] = best[room - 1], -1
        if fits:
            worth = best[room - sizes[:fits]] + prices[:fits]
            i = int(worth.argmax())
            if worth[i] > best[room] + 1e-12:
                best[room], last[room] = worth[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return best[capacity], pattern


def _first_patterns(need: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A good start for the program: fill up the largest pieces left with the next largest.

    Each pattern (a column) is used until one of its sizes runs out, and no
    later pattern holds that size, so the columns are independent.
    """
    left, columns = need.copy(), np.zeros((len(sizes), len(sizes)))
    open_sizes = list(range(len(sizes)))
    for column in columns.T:
        room, most = capacity, max(left[open_sizes[-1]], 1.0)
        for i in reversed(open_sizes):
            column[i] = min(room // sizes[i], max(1, min(4, int(left[i] / most))))
            room -= column[i] * sizes[i]
        held = np.flatnonzero(column)
        times = left[held] / column[held]
        left[held] -= column[held] * times.min()
        open_sizes.remove(held[times.argmin()])
    return columns


def _inverse(columns: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The inverse of the patterns in use.

    Patterns that depend on each other, as far as rounded numbers can tell, are
    first replaced by patterns of one size each, from which the program starts afresh.
    """
    try:
        return np.linalg.inv(columns)
    except np.linalg.LinAlgError:
        columns[:] = np.diag(capacity // sizes)
        return np.linalg.inv(columns)


def patterns(counts: dict[int, int], capacity: int = UNITS) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each size in one sequence) and how often to use each, covering ``counts`` exactly."""
    sizes = np.array(sorted(s for s, n in counts.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([counts[s] for s in sizes], float)
    columns = _first_patterns(need, sizes, capacity)
    inverse = _inverse(columns, sizes, capacity)
    use = np.maximum(inverse @ need, 0)
    full = need @ sizes / capacity  # sequences without any padding
    for step in range(1, 20 * len(sizes) + 200):
        worth, pattern = _best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + GAP or use.sum() <= (1 + GAP) * full:
            break
        change = inverse @ pattern
        able = change > 1e-9
        ratio = np.where(able, use / np.where(able, change, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = pattern
        if step % 50 == 0:
            inverse = _inverse(columns, sizes, capacity)
            use = np.maximum(inverse @ need, 0)
            continue
        use = use - change * ratio[out]
        use[out] = ratio[out]
        row = inverse[out] / change[out]
        inverse = inverse - np.outer(change, row)
        inverse[out] = row
    times = np.floor(np.maximum(use, 0) + 1e-6).astype(int)
    left = need.astype(int) - (columns @ times).astype(int)
    while (left < 0).any():  # rounding took one too many of a size
        worst = int(np.flatnonzero(columns[left < 0].any(axis=0) & (times > 0))[0])
        times[worst] -= 1
        left = need.astype(int) - (columns @ times).astype(int)
    plan = [({int(s): int(a) for s, a in zip(sizes, column) if a}, int(t)) for column, t in zip(columns.T, times) if t]
    # First fit, largest first, over what rounding has left: a few pieces for each pattern.
    rest: Counter = Counter()
    remaining = dict(zip(sizes.tolist(), left.tolist()))
    while any(remaining.values()):
        room, chosen = capacity, {}
        for size in reversed(sizes.tolist()):
            if took := min(remaining[size], room // size):
                chosen[size] = took
                remaining[size] -= took
                room -= took * size
        again = min(remaining[s] // n for s, n in chosen.items())
        for size, n in chosen.items():
            remaining[size] -= again * n
        rest[tuple(chosen.items())] += 1 + again
    return plan + [(dict(chosen), n) for chosen, n in rest.items()]


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = 2048,
         folder: str | None = None) -> DataFrame:
    """One row for each piece: its document, span, checksum, sequence and offset there.

    Null texts count as empty and take one token, the end mark. Rows with equal
    or null keys are packed like any other. ``capacity`` is a multiple of 256.
    """
    spark = docs.sparkSession
    cut = checkpointed(pieces(docs, key, text, folder or os.environ["TOKENIZER_DIR"], capacity))
    by_part = cut.groupBy("units", "part").agg(F.count_if(F.col("inner") == 0).alias("n"))
    earlier = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = checkpointed(by_part.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    counts = {r["units"]: r["n"] for r in by_part.groupBy("units").agg(F.sum("n").alias("n")).collect()}

    slots, sequence, used = [], 0, Counter()
    for pattern, times in patterns(counts):
        for order, (units, copies) in enumerate(sorted(pattern.items(), reverse=True)):
            slots.append((units, used[units], used[units] + copies * times, copies, sequence, order))
            used[units] += copies * times
        sequence += times
    slots = spark.createDataFrame(slots, "units int, first long, until long, copies int, sequence long, slot int")
    rank = F.col("place") + F.col("before")
    placed = (cut.join(small_side(by_part.drop("n")), ["units", "part"])
              .withColumn("rank", rank).alias("c")
              .join(F.broadcast(slots).alias("s"), (F.col("c.units") == F.col("s.units"))
                    & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until"))))
    within = F.col("rank") - F.col("first")
    placed = placed.select(
        F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "slot", "rank", "inner",
        (F.col("sequence") + F.floor(within / F.col("copies"))).cast("long").alias("sequence_id"))
    before = Window.partitionBy("sequence_id").orderBy("slot", "rank", "inner").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot", "rank", "inner")
