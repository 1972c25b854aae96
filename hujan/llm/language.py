"""Language identification, word first: whole words, then ever shorter character n-grams.

For each language the model holds log frequencies of known words and of
character n-grams (five letters down to one, with the word's borders). A known
word is scored by its own frequency in each language. An unseen word falls back
to its longest n-grams that are known at all. The language with the highest
sum wins.

The model is fitted to a bounded sample of labelled texts (``MAX_LABELLED`` in
expectation) and keeps the ``MAX_ENTRIES`` most frequent words and n-grams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

MAX_LABELLED = 8_000
MAX_ENTRIES = 60_000
LONGEST_GRAM = 5
# Unseen words that a task remembers before it starts afresh.
REMEMBERED = 100_000
UNDETERMINED = "und"

_RUN = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """The runs of letters, in lower case. The pattern also takes numerals such as ½ and Ⅷ, which are no letters."""
    out = []
    for run in _RUN.findall(text.lower()):
        if run.isalpha():
            out.append(run)
        else:
            out += "".join(c if c.isalpha() else " " for c in run).split()
    return out


def _grams(word: str, n: int) -> list[str]:
    held = f" {word} " if n > 1 else word
    return [held[i:i + n] for i in range(len(held) - n + 1)]


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found: Counter = Counter()
        for lang, texts in frame.groupby("lang")["text"]:
            words = Counter(w for t in texts if t for w in _words(t))
            for word, times in words.items():
                found[lang, 0, word] += times
                for n in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, n):
                        found[lang, n, gram] += times
        yield pd.DataFrame([(*k, v) for k, v in found.items()], columns=["lang", "n", "entry", "times"])


class Model:
    """Log frequencies by language: ``entries[0]`` has the row of ``table`` of each word, ``entries[n]`` that of each n-gram.

    The last row, all zeros, stands for words of which no part is known.
    """

    def __init__(self, langs: list[str], entries: list[dict[str, int]], table: np.ndarray):
        self.langs, self.entries = langs, entries
        self.table = np.vstack([table, np.zeros((1, len(langs)))])

    def unseen(self, words: list[str]) -> np.ndarray:
        """For each word, the mean over its known n-grams of the greatest length that has any."""
        found: list[int] = []
        starts = []
        for word in words:
            starts.append(len(found))
            for n in range(LONGEST_GRAM, 0, -1):
                known = self.entries[n]
                rows = [known[g] for g in _grams(word, n) if g in known]
                if rows:
                    found += rows
                    break
            else:
                found.append(len(self.table) - 1)
        counts = np.diff(starts + [len(found)])
        return np.add.reduceat(self.table[found], starts, axis=0) / counts[:, None]


def fit(labelled: DataFrame, text: str, lang: str) -> Model:
    """Learn from the rows that have a language. Without any, every text is undetermined."""
    sample = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    counts = (sample.mapInPandas(_counts, "lang string, n int, entry string, times long")
              .groupBy("n", "entry", "lang").agg(F.sum("times").alias("times")))
    entries = (counts.groupBy("n", "entry").agg(F.sum("times").alias("all"),
                                                F.map_from_entries(F.collect_list(F.struct("lang", "times"))).alias("by"))
               .where("all > 1").orderBy(F.desc("all"), "n", "entry").limit(MAX_ENTRIES).collect())
    langs = sorted({k for r in entries for k in r["by"]})
    table = np.array([[r["by"].get(k, 0) for k in langs] for r in entries], float).reshape(len(entries), len(langs))
    kind = np.array([r["n"] for r in entries], int)
    for n in range(LONGEST_GRAM + 1):
        own = kind == n
        if own.any():
            table[own] = np.log((table[own] + 0.1) / (table[own].sum(axis=0) + 0.1 * own.sum()))
    return Model(langs, [{r["entry"]: i for i, r in enumerate(entries) if r["n"] == n} for n in range(LONGEST_GRAM + 1)], table)


def predict(docs: DataFrame, text: str, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the language's share of belief).

    Texts that are null or hold no letter get ``und`` and score 0.
    """
    words = model.entries[0]

    @F.pandas_udf("lang_pred string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = dict(words)
        table = np.vstack([model.table, np.zeros((REMEMBERED, len(model.langs)))])
        free = len(model.table)
        for texts in batches:
            out = []
            for value in texts:
                held = _words(value) if value else []
                if not held or not model.langs:
                    out.append((UNDETERMINED, 0.0))
                    continue
                sums = np.zeros(len(model.langs))
                for at in range(0, len(held), REMEMBERED // 2):
                    part = held[at:at + REMEMBERED // 2]
                    new = {w for w in part if w not in known}
                    if free + len(new) > len(table):
                        known, free = dict(words), len(model.table)
                        new = {w for w in part if w not in known}
                    if new:
                        table[free:free + len(new)] = model.unseen(list(new))
                        known.update(zip(new, range(free, free + len(new))))
                        free += len(new)
                    sums += table[[known[w] for w in part]].sum(axis=0)
                best = int(sums.argmax())
                out.append((model.langs[best], float(1 / np.exp(np.clip(sums - sums[best], -700, 0)).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.withColumn("__guess", guess(F.col(text))).select(
        *[docs[c] for c in docs.columns], F.col("__guess.lang_pred").alias("lang_pred"), F.col("__guess.score").alias("score"))
