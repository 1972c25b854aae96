"""Spelling variants: words one letter apart, each led to its commonest form.

1. Words are counted over all texts, first within each task, then across them.
2. A word is seen as a set of letters (the second "e" is another element than
   the first). One inserted, deleted or replaced letter changes at most two
   elements. The elements are partitioned into ``CUTS`` cuts, of which two
   changes spoil two at most, so near words agree in all the others. Every
   choice of that many cuts gives a signature.
3. A single edit also leaves the first three or the last three letters as they
   are. Signatures are joined together with these letters, which keeps groups
   small, and the edit distance decides each pair.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from hujan.llm.storage import stored

CUTS, CHANGES = 5, 2
# Distinct words that a task counts before it passes them on.
HELD = 200_000
_RUN = re.compile("[a-zÀ-ÿ]+")
_MASK = (1 << 64) - 1
_elements: dict[tuple[str, int], tuple[int, int]] = {}


def _number(*of: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(of).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


_CHOICES = [(kept, _number(kept)) for kept in combinations(range(CUTS), CUTS - CHANGES)]


def signatures(word: str) -> list[int]:
    """Signatures of which words whose letter sets differ in two elements at most share one or more."""
    sums, seen = [0] * CUTS, Counter()
    for letter in word:
        seen[letter] += 1
        element = (letter, seen[letter])
        if element not in _elements:
            value = _number("element", *element)
            _elements[element] = (value % CUTS, value)
        place, value = _elements[element]
        sums[place] += value
    out = []
    for kept, tag in _CHOICES:
        value = (tag + sum(sums[place] * (2 * n + 1) for n, place in enumerate(kept))) & _MASK
        out.append(value - (1 << 64) if value >> 63 else value)
    return out


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", misprint: int = 199, shortest: int = 6) -> DataFrame:
    """``word`` and ``n``, its occurrences over all texts, for words of at least ``shortest`` letters.

    Words are runs of a-z and the letters from U+00C0 to U+00FF, with A-Z as
    a-z. Where ``misprint`` divides the checksum of a document's key and a word,
    the word loses a letter throughout that document, which gives a corpus known
    misprints; 0 leaves all words as they are, and so does a null key.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[str] = Counter()
        for frame in frames:
            for name, value in zip(frame["key"], frame["text"]):
                words = Counter(_RUN.findall(value.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                start = zlib.crc32(f"{name}:".encode()) if misprint and name is not None else None
                for word, n in words.items():
                    if len(word) < shortest:
                        continue
                    if start is not None:
                        check = zlib.crc32(word.encode(), start)
                        if check % misprint == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1:]
                            if len(word) < shortest:
                                continue
                    total[word] += n
                if len(total) >= HELD:
                    yield pd.DataFrame({"word": list(total), "n": list(total.values())})
                    total.clear()
        yield pd.DataFrame({"word": list(total), "n": list(total.values())}).astype({"word": str, "n": "int64"})

    texts = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced letter apart, in both directions.

    ``words`` has ``word`` (each once, of six letters or more) and ``n``; the
    result has ``word``, ``n``, ``other`` and ``other_n``.
    """

    def signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(signatures=[signatures(word) for word in frame["word"]])

    dealt = words.mapInPandas(signed, "word string, n long, signatures array<long>").select(
        "word", "n", F.explode("signatures").alias("signature"))
    ends = F.array(F.xxhash64("signature", F.lit("first"), F.substring("word", 1, 3)),
                   F.xxhash64("signature", F.lit("last"), F.substring("word", -3, 3)))
    dealt = stored(dealt.select("word", "n", F.explode(ends).alias("place")))
    a, b = dealt.alias("a"), dealt.alias("b")
    pairs = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.word") < F.col("b.word"))
                   & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = stored(pairs.select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct())
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"),
                                          F.col("word").alias("other"), F.col("n").alias("other_n")))


def roots(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to; ``links`` has ``word`` and ``form``.

    Each round doubles the length of the way that is followed. Forms are
    several times as frequent as their words, so ways are short and have an end.
    """
    found = stored(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        found = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            return found


def spelling_forms(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 5, times: int = 5, misprint: int = 199) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each word found ``least`` times or more.

    A word's form is the commonest word one letter apart (ties: the smallest), if it
    is at least ``times`` as frequent; otherwise null. Null and empty texts have no words.
    """
    words = stored(word_counts(docs, key, text, misprint).where(F.col("n") >= least))
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("order"), "other")).alias("top"))
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("top.order") >= times * F.col("n"), F.col("top.other")).alias("form"),
        F.when(-F.col("top.order") >= times * F.col("n"), -F.col("top.order")).alias("form_n")))
    led = roots(formed.where("form is not null").select("word", "form"))
    return formed.join(led, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
