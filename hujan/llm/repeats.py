"""Find every stretch of a given length that occurs more than once in a corpus.

All suffixes are ordered only as deep as the threshold, by passes from coarse
to fine, and a pass looks only at what earlier passes left undecided. Suffixes
that stay equal through all passes begin with the same ``depth`` tokens, and
these are exactly the repeated windows.

* The first digit of a window is its least gram (a quarter of its length, by
  hash). Neighbouring windows share it, so they travel as one run. Runs whose
  gram occurs once hold no repeats.
* The second digit is the run's whole content. Equal runs are repeats
  throughout; only one of them is looked at further, for the sake of others.
* The remaining runs are cut into pieces of 16 windows. What all windows of a
  piece have in common must occur twice, or the piece holds no repeats; if all
  that they cover is the same wherever the common part occurs, all are repeats.
* The last digit, for pieces at the edge of a repeat, is each window itself.

Tokens are the text's UTF-8 bytes, or its words (runs other than ASCII white
space, with A-Z as a-z). Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hujan.llm.shingles import polynomial_sums, words_with_spans
from hujan.llm.storage import join_counted, stored
from hujan.plans.lineage import checkpointed

PIECE = 16
# Windows of one text that are hashed at once; longer texts are read in overlapping sections.
SECTION = 1 << 20
_PLACE = np.uint64(SECTION * 2 - 1)


def _tokens(text: str | None, unit: str) -> np.ndarray:
    data = (text or "").encode("utf-8", "surrogatepass")
    return np.frombuffer(data, np.uint8) if unit == "bytes" else words_with_spans(data.lower())[0]


def _hashes(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums, down = polynomial_sums(tokens)
    return ((sums[ends] - sums[starts]) * down[starts]).view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours, from running minima of blocks of that size."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def _runs(tokens: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of windows, place of the least gram, gram hash and content hash of each run."""
    gram = max(1, depth // 4)
    for base in range(0, max(len(tokens) - depth + 1, 0), SECTION):
        part = tokens[base:base + SECTION + depth - 1]
        sums, down = polynomial_sums(part)
        grams = (sums[gram:] - sums[:-gram]) * down[:len(part) - gram + 1]
        # The place in the low bits makes the first of equal grams the least.
        least = _sliding_min((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), depth - gram + 1)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        end = np.append(first[1:], len(least))
        at = (least[first] & _PLACE).astype(np.int64)
        content = (sums[end - 1 + depth] - sums[first]) * down[first]
        yield first + base, end - first, at + base, grams[at].view(np.int64), content.view(np.int64)


def _frame(found: list[tuple], names: list[str]) -> pd.DataFrame:
    """One frame from rows of arrays; single values are repeated along their row's last array."""
    lengths = [len(row[-1]) for row in found]
    columns = [[row[i] for row in found] for i in range(len(names))]
    return pd.DataFrame({name: np.concatenate(held) if np.ndim(held[0]) else np.repeat(np.array(held), lengths)
                         for name, held in zip(names, columns)})


def repeated_windows(docs: DataFrame, depth: int, unit: str) -> DataFrame:
    """``doc`` and window starts ``first`` to ``until`` (exclusive) that begin a repeat.

    ``docs`` has ``doc`` (a 64-bit name of the row) and ``text``. Rows with
    equal names and texts each count as an occurrence.
    """

    piece = min(PIECE, max(1, depth // 4))
    kind = np.uint8 if unit == "bytes" else np.uint64

    def runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["doc", "first", "size", "at", "gram", "content"]
        for frame in frames:
            out = []
            for doc, text in zip(frame["doc"], frame["text"]):
                out += [(doc, *found) for found in _runs(_tokens(text, unit), depth)]
                if len(out) >= 1000:
                    yield _frame(out, names)
                    out = []
            if out:
                yield _frame(out, names)

    found = stored(docs.mapInPandas(runs, "doc long, first long, size int, at long, gram long, content long"))

    # Grams that occur again, told apart by whether all their runs are equal.
    grams = checkpointed(found.groupBy("gram").agg(
        F.count(F.lit(1)).alias("rows"), (F.min("content") == F.max("content")).alias("plain")).where("rows > 1"))
    again = checkpointed(join_counted(found, grams, "gram"))
    mixed = again.where("not plain")
    contents = (mixed.groupBy("content")
                .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "first", "size", "at")).alias("run")))
    contents = checkpointed(contents)
    equal = again.where("plain").select("doc", "first", (F.col("first") + F.col("size")).alias("until")).unionByName(
        join_counted(mixed, contents.where("times > 1").select("content", F.col("times").alias("rows")), "content")
        .select("doc", "first", (F.col("first") + F.col("size")).alias("until")))

    # One run of each content, with its tokens, for the finer passes.
    asked = contents.groupBy("run.doc").agg(F.collect_list(F.struct("run.first", "run.size", "run.at", "times")).alias("asked"))
    texts = docs.join(asked, "doc").dropDuplicates(["doc"])

    def excerpts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, wanted in zip(frame["doc"], frame["text"], frame["asked"]):
                tokens = _tokens(text, unit)
                out += [(doc, r["first"], r["size"], r["at"], r["times"],
                         tokens[r["first"]:r["first"] + r["size"] + depth - 1].tobytes()) for r in wanted]
            yield pd.DataFrame(out, columns=["doc", "first", "size", "at", "times", "tokens"])

    cut = stored(texts.mapInPandas(excerpts, "doc long, first long, size int, at long, times long, tokens binary"))

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, first, size, at, times, held in frame.itertuples(index=False):
                tokens = np.frombuffer(held, kind)
                # Pieces are counted from the gram, so that copies are cut alike.
                begin = (at - first + 1) % piece - piece + np.arange(0, size + piece, piece)
                begin = begin[(begin < size) & (begin + piece > 0)]
                low, high = np.maximum(begin, 0), np.minimum(begin + piece, size)
                sums, down = polynomial_sums(tokens)
                core, hull = begin + piece - 1, high - 1 + depth
                out.append((doc, first, times, low, high, ((sums[begin + depth] - sums[core]) * down[core]).view(np.int64),
                            ((sums[hull] - sums[low]) * down[low]).view(np.int64)))
            if out:
                yield _frame(out, ["doc", "first", "times", "low", "high", "core", "hull"])

    parts = stored(cut.mapInPandas(pieces, "doc long, first long, low int, high int, times long, core long, hull long"))
    cores = checkpointed(parts.groupBy("core").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("times").alias("n"),
        (F.min("hull") == F.max("hull")).alias("plain")).where("n > 1").drop("n"))
    shared = checkpointed(join_counted(parts, cores, "core").select("doc", "first", "low", "high", "plain"))
    whole = shared.where("plain").select("doc", (F.col("first") + F.col("low")).alias("first"),
                                         (F.col("first") + F.col("high")).alias("until"))

    # Windows one by one, where only a part of a piece may repeat.
    edges = (shared.where("not plain").groupBy("doc", "first").agg(F.collect_list(F.struct("low", "high")).alias("edges"))
             .join(cut.select("doc", "first", "times", "tokens"), ["doc", "first"]))

    def windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, first, wanted, times, held in frame.itertuples(index=False):
                place = np.concatenate([np.arange(r["low"], r["high"]) for r in wanted])
                out.append((doc, times, first + place, _hashes(np.frombuffer(held, kind), place, place + depth)))
            if out:
                yield _frame(out, ["doc", "times", "first", "name"])

    single = stored(edges.mapInPandas(windows, "doc long, first long, times long, name long"))
    names = checkpointed(single.groupBy("name").agg(F.count(F.lit(1)).alias("rows"), F.sum("times").alias("n"))
                         .where("n > 1").drop("n"))
    return equal.unionByName(whole).unionByName(
        join_counted(single, names, "name").select("doc", "first", (F.col("first") + 1).alias("until")))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", depth: int = 400, unit: str = "bytes") -> DataFrame:
    """``docs`` with ``kept`` (the UTF-8 bytes that remain), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every token covered by a run of ``depth`` tokens that also starts anywhere
    else is removed, all occurrences alike; repeats may overlap, also with
    themselves, but never reach across texts. Null texts count as empty.
    """
    name = F.xxhash64(F.col(key), F.col(text))
    found = repeated_windows(docs.select(name.alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")), depth, unit)
    spans = found.groupBy("doc").agg(F.collect_set(F.struct("first", "until")).alias("spans"))
    rows = docs.withColumn("__doc", name).alias("d").join(spans.alias("s"), F.col("d.__doc") == F.col("s.doc"), "left")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for value, held in zip(texts, spans):
            data = (value or "").encode("utf-8", "surrogatepass")
            if held is None or not len(held):
                out.append((data, len(data), 0, 0))
                continue
            places = words_with_spans(data)[1:] if unit == "words" else None
            kept, at, count = [], 0, 0
            for first, end in _covered(held, depth):
                if places:
                    first, end = int(places[0][first]), int(places[1][end - 1])
                kept.append(data[at:first])
                at, count = end, count + 1
            left = b"".join(kept) + data[at:]
            out.append((left, len(data), len(data) - len(left), count))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return (rows.withColumn("__cut", cut(F.col(f"d.`{text}`"), F.col("s.spans")))
            .select(*[F.col(f"d.`{c}`") for c in docs.columns], "__cut.*"))


def _covered(windows: list, depth: int) -> list[tuple[int, int]]:
    """Maximal token ranges covered by the repeated windows."""
    out: list[tuple[int, int]] = []
    for first, until in sorted((w["first"], w["until"]) for w in windows):
        end = until - 1 + depth
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((first, end))
    return out
