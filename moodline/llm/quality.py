"""Text quality by naive Bayes support vectors.

A text is the set of its byte trigrams and of marks for repeated words. Every indicator is scaled by the log
ratio of its rates in good and poor texts, and a linear hinge-loss model is fitted to the
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import release_after
from moodline.llm.labelled import calibrate, labelled_sample, sigmoid

FEATURES = 1 << 18
PER_CLASS = 4_000
SHORT_TEXT = 25.0


def indicators(text: str) -> np.ndarray:
    """Hashed features of a whole text, each once.

    They are its byte trigrams, a space at either end, and in tenths the share of words
    that repeat the word before them and the share of distinct words.
    """
    data = np.frombuffer(f" {text} ".encode(), np.uint8).astype(np.uint32)
    grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    words = text.split()
    repeats = 10 * sum(map(eq, words, words[1:])) // max(len(words), 1)
    distinct = 10 * len(set(words)) // max(len(words), 1) if len(words) > 50 else 10
    grams = np.append(grams, np.array([1 << 24 | repeats, 1 << 25 | distinct], np.uint32))
    return np.unique((grams * np.uint32(2654435761)) >> np.uint32(14)).astype(np.int32)


def length(values: np.ndarray) -> float:
    """Length that a text's values are divided by; the constant keeps short texts from shouting."""
    return float(np.sqrt((values**2).sum() + SHORT_TEXT))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # of each feature, with its log-count ratio
    ratios: np.ndarray
    bias: float
    slope: float
    intercept: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum()) / length(self.ratios[features]) + self.bias


def fit_hinge(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float = 1.0, epochs: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear SVM on scaled indicators, by dual coordinate descent."""
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratios[r] / length(ratios[r]) for r in rows]
    squares = np.array([float(v @ v) + 1 for v in values])
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            dual = min(max(duals[i] - gradient / squares[i], 0.0), cost)
            if change := dual - duals[i]:
                weights[rows[i]] += change * signs[i] * values[i]
                bias += change * signs[i]
                duals[i] = dual
                largest = max(largest, abs(change))
        if largest < 1e-3:
            break
    return weights, bias


def fit(rows: list[np.ndarray], labels: np.ndarray, totals: tuple[int, int]) -> QualityModel:
    """Fit on three quarters of the sample and turn margins into probabilities on the rest (on all of a tiny sample)."""
    part = np.arange(len(rows)) % 4 == 3
    if min(np.bincount(labels[part], minlength=2)) < 5:
        part[:] = False
    counts = np.ones((2, FEATURES))
    for r, label in zip((r for r, p in zip(rows, part) if not p), labels[~part]):
        counts[label][r] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = fit_hinge([r for r, p in zip(rows, part) if not p], ratios, labels[~part])
    model = QualityModel((weights * ratios).astype(np.float32), ratios.astype(np.float32), bias, 1.0, 0.0)
    seen = part if part.any() else ~part
    margins = np.array([model.margin(r) for r, p in zip(rows, seen) if p])
    slope, intercept = calibrate(margins, labels[seen], totals)
    return QualityModel(model.weights, model.ratios, bias, slope, intercept)


def train(df: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> QualityModel:
    """Learn ``label`` (1 good, 0 poor) from at most ``per_class`` texts of each class, outside the held-out fold.

    Only their hashed features come to the driver, in the order of a hash. With no labelled
    text every text scores one half.
    """
    sample = labelled_sample(df, labels, label, per_class)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(indicators)

    found = sample.rows.select("label", features("text").alias("features"), F.xxhash64("text").alias("at")).toPandas()
    found = found.sort_values(["at", "label"], kind="stable")
    return fit([np.asarray(f, np.int32) for f in found["features"]], found["label"].to_numpy(np.int64), sample.totals)


def quality_score(df: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability that a whole text is good, between 0 and 1; NULL counts as an empty text."""
    shipped = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    @release_after
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shipped.value
        for texts in batches:
            margins = np.array([fitted.margin(indicators(t)) for t in texts], np.float64)
            yield pd.Series(sigmoid(fitted.slope * margins + fitted.intercept))

    return score(F.coalesce(df[text], F.lit("")))
