"""MinHash fingerprints of documents, and documents that resemble an earlier one.

A text's set of five-word shingles is hashed by 128 universal permutations, in
numpy; the low 16 bits of each least value make the fingerprint. The share of equal
positions in two fingerprints estimates the Jaccard similarity of the texts.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from hujan.llm.near_duplicates import _compare, components, set_pieces
from hujan.llm.shingles import MinHash, shingle_sets
from hujan.llm.storage import stored

PERMUTATIONS = 128
WORDS = 5
# Positions in a band; texts that agree on a whole band are compared.
BAND = 4


def fingerprints(*texts: Column) -> Column:
    """An array with the fingerprint of each text column; null counts as empty.

    Texts that occur several times in a batch, in whichever column, are hashed once.
    """

    @F.pandas_udf("array<string>")
    def hashed(*columns: pd.Series) -> pd.Series:
        hasher = MinHash(PERMUTATIONS)
        codes, different = pd.factorize(pd.concat(columns, ignore_index=True).fillna("").astype(object))
        names = [base64.b64encode(hasher.signature(s).astype("<u2").tobytes()).decode()
                 for s in shingle_sets(different, WORDS)]
        rows = codes.reshape(len(columns), -1).T
        return pd.Series([[names[i] for i in row] for row in rows])

    return hashed(*texts)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints; two empty texts are alike."""

    @F.pandas_udf("double")
    def share(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([float((np.frombuffer(base64.b64decode(x), "<u2") == np.frombuffer(base64.b64decode(y), "<u2")).mean())
                          for x, y in zip(left, right)], dtype=float)

    return share(a, b)


def resembling(docs: DataFrame, key: str, text: str, least: float = 0.8) -> DataFrame:
    """``key``, ``twin`` and ``jaccard`` of pairs that link all documents which resemble each other; ``twin`` is the lower key.

    Documents that share a band of their fingerprints are candidates. Each is
    first compared with the lowest key of its bands, which links most copies of
    a text. In every band whose documents are not all linked by then, those not
    yet linked are compared with each other, in blocks of bounded size.
    Documents that are linked through others need no pair of their own. Jaccard
    similarities are those of the full shingle sets. Rows with a null key or
    without words take no part.
    """
    rows = docs.where(F.col(key).isNotNull() & (F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]")) > 0)).select(
        F.col(key).alias("key"), F.col(text).alias("text")).dropDuplicates(["key"])
    prints = rows.select("key", F.unbase64(fingerprints(F.col("text"))[0]).alias("print"))
    width = 2 * BAND
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("print", i * width + 1, width)) for i in range(PERMUTATIONS // BAND)])
    banded = stored(prints.select("key", F.xxhash64("key").alias("node"), F.explode(bands).alias("group")))
    first = banded.groupBy("group").agg(F.min("key").alias("twin"), F.max("key").alias("last")).where("twin != last")

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(shingle_sets(left, WORDS), shingle_sets(right, WORDS)):
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(both / (len(a) + len(b) - both))
        return pd.Series(out, dtype=float)

    def alike(pairs: DataFrame) -> DataFrame:
        compared = (pairs.distinct().join(rows, "key").withColumnRenamed("text", "own")
                    .join(rows.select(F.col("key").alias("twin"), F.col("text").alias("other")), "twin")
                    .select("key", "twin", jaccard("own", "other").alias("jaccard")))
        return stored(compared.where(F.col("jaccard") >= least))

    led = alike(banded.join(first, "group").where("key != twin").select("key", "twin"))
    labels = components(led.select(F.xxhash64("key").alias("x"), F.xxhash64("twin").alias("y")))
    labelled = stored(banded.join(first.select("group"), "group").join(labels, "node", "left")
                      .select("group", "node", F.coalesce("label", "node").alias("label")))
    mixed = labelled.groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")

    sets = set_pieces(rows.select(F.xxhash64("key").alias("node"), "text"), WORDS)
    links = _compare(labelled.join(mixed.select("group"), "group"), sets, round(100 * least, 6)).distinct()
    names = rows.select("key", F.xxhash64("key").alias("node"))
    named = (links.join(names.select(F.col("node").alias("x"), F.col("key").alias("a")), "x")
             .join(names.select(F.col("node").alias("y"), F.col("key").alias("b")), "y"))
    rest = alike(named.select(F.greatest("a", "b").alias("key"), F.least("a", "b").alias("twin")))
    return led.unionByName(rest).distinct().withColumnRenamed("key", key)
