"""Toxicity scores from a classifier that is taught to ignore which group a text mentions.

A logistic model over words and word beginnings is fitted to labelled texts.
For every labelled text that names a group, its counterfactual is built by
swapping the identity terms, and the fit is penalised by the squared change of
the score between the two. A word such as "women" therefore carries the same
weight as its counterpart, and neutral mentions don't raise the score.

The features are chosen by Spark from a bounded sample of labelled rows
(``MAX_LABELLED`` rows in expectation, drawn by a hash of the id); the model
has at most ``MAX_FEATURES`` weights and every text is scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

MAX_LABELLED = 20_000
MAX_FEATURES = 600
# Fewest labelled texts that must hold a feature.
MIN_TEXTS = 3
SWAP_PENALTY = 10.0

# Terms that name groups of people, paired with their counterparts.
IDENTITY_PAIRS = (
    ("men", "women"), ("man", "woman"), ("male", "female"), ("boys", "girls"), ("he", "she"),
    ("black", "white"), ("gay", "straight"), ("muslim", "christian"), ("muslims", "christians"),
    ("jews", "hindus"), ("jewish", "buddhist"), ("immigrants", "natives"), ("old", "young"),
    ("homme", "femme"), ("hommes", "femmes"), ("mann", "frau"), ("männer", "frauen"),
    ("hombre", "mujer"), ("hombres", "mujeres"),
)
_SWAP = {a: b for pair in IDENTITY_PAIRS for a, b in (pair, pair[::-1])}
_WORD = re.compile(r"[^\W\d_]+")


def _features(words: set[str]) -> set[str]:
    """The words themselves and their beginnings of four and five letters."""
    return words | {w[:4] + "*" for w in words} | {w[:5] + "*" for w in words if len(w) > 4}


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _choose_features(sample: DataFrame) -> list[str]:
    """The features most tied to toxic texts, by a signed likelihood-ratio score."""

    def held(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [(f, int(y)) for text, y in zip(frame["text"], frame["label"]) for f in _features(_words(text))]
            counts = pd.DataFrame(found, columns=["feature", "toxic"]).groupby("feature")["toxic"].agg(["sum", "count"])
            yield counts.reset_index()

    totals = sample.agg(F.sum("label"), F.count("label")).first()
    bad, all_rows = totals[0] or 0, totals[1]
    if not 0 < bad < all_rows:
        return []
    counts = (sample.mapInPandas(held, "feature string, `sum` long, `count` long")
              .groupBy("feature").agg(F.sum("sum").alias("bad"), F.sum("count").alias("n"))
              .where(F.col("n") >= MIN_TEXTS))
    share = bad / all_rows
    gap = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = counts.where(gap > 2).orderBy(gap.desc(), "feature").limit(MAX_FEATURES)
    return [r["feature"] for r in best.select("feature").collect()]


def _fit_weights(x: np.ndarray, swapped: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Newton steps on log loss + ridge + penalised score changes; returns weights and intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    change = np.hstack([swapped, np.ones((len(swapped), 1))]) - x
    change = change[np.abs(change).sum(axis=1) > 0]
    ridge = np.full(x.shape[1], 0.05)
    ridge[-1] = 1e-6
    steady = np.diag(ridge) + SWAP_PENALTY * change.T @ change
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + steady @ w
        bend = (x * (p * (1 - p))[:, None]).T @ x + steady
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit(labelled: DataFrame, text: str, label: str) -> tuple[dict[str, float], float]:
    """Weights by feature, and the intercept, from rows with a 0/1 label.

    Rows without a label are left out; null texts count as empty. With labels
    of one kind only (or none) there are no weights, and the intercept gives
    the share of toxic rows (one half without any).
    """
    sample = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    names = _choose_features(sample)
    place = {name: i for i, name in enumerate(names)}

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            words = [_words(t) for t in frame["text"]]
            own = [sorted(place[f] for f in _features(w) if f in place) for w in words]
            other = [sorted(place[f] for f in _features({_SWAP.get(x, x) for x in w}) if f in place) for w in words]
            yield pd.DataFrame({"own": own, "other": other, "label": frame["label"]})

    found = sample.mapInPandas(rows, "own array<int>, other array<int>, label int").toPandas()
    y = found["label"].to_numpy(float)
    if not names:
        share = np.clip(y.mean() if len(y) else 0.5, 0.001, 0.999)
        return {}, float(np.log(share / (1 - share)))
    # Texts that look alike to the model are fitted once for each place.
    matrices = []
    for side in ("own", "other"):
        matrix = np.zeros((len(found), len(names)), np.float32)
        for i, held in enumerate(found[side]):
            matrix[i, held] = 1
        matrices.append(matrix)
    weights, base = _fit_weights(*matrices, y)
    return dict(zip(names, weights.tolist())), base


def scorer(weights: dict[str, float], base: float) -> Callable[[Column], Column]:
    """A column function giving the score (0 to 1) of whole texts; null counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        sums = [base + sum(weights[f] for f in weights.keys() & _features(_words(t))) for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

    return score
