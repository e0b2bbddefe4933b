"""Labelled samples of bounded size, and probabilities from margins."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(key: Column) -> Column:
    """Whether a row never takes part in training: a quarter of all rows, by the checksum of their key."""
    return F.coalesce(F.crc32(key.cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


@dataclass(frozen=True)
class Sample:
    """Labelled texts (``text``, ``label``) and how many rows of labels 0 and 1 they stand for."""

    rows: DataFrame
    totals: tuple[int, int]


def labelled_sample(df: DataFrame, labels: DataFrame, label: str, per_class: int, key: str = "doc_id", text: str = "text") -> Sample:
    """At most ``per_class`` labelled texts of each class outside the held-out fold, drawn by a hash of their key.

    Labels other than 0 and 1, keys without a text row and NULL keys take no part; a NULL text is empty.
    """
    usable = labels.select(labels[key].alias("key"), labels[label].alias("label"))
    usable = usable.filter(F.col("label").isin(0, 1) & F.col("key").isNotNull() & ~held_out(F.col("key")))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    draws = [usable.filter(F.col("label") == c).orderBy(F.xxhash64("key"), "key").limit(per_class) for c in (0, 1)]
    texts = df.select(df[key].alias("key"), F.coalesce(df[text], F.lit("")).alias("text"))
    # At most 2 * per_class keys.
    rows = texts.join(F.broadcast(draws[0].union(draws[1])), "key").select("text", "label")
    return Sample(rows, (counts.get(0, 0), counts.get(1, 0)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def calibrate(margins: np.ndarray, labels: np.ndarray, totals: tuple[int, int]) -> tuple[float, float]:
    """Slope and intercept that turn margins into log-odds of label 1 at the class sizes ``totals``.

    A logistic fit by Newton steps on slightly softened labels; the slope is never
    negative. With one class only, the intercept alone speaks for it.
    """
    n1 = int(labels.sum())
    n0 = len(labels) - n1
    prior = np.log((totals[1] + 1) / (totals[0] + 1))
    if not n0 or not n1:
        return 0.0, float(prior)
    scale = float(np.abs(margins).max()) or 1.0
    x = np.column_stack([margins / scale, np.ones(len(margins))])
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    beta = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ beta)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-6])
        step = np.linalg.solve(hessian, x.T @ (target - p) - np.array([1e-3, 1e-6]) * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(beta[0]) / scale, 0.0), float(beta[1] + prior - np.log(n1 / n0))
