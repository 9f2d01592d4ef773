"""A linear softmax classifier trained with one pass over the data for each epoch.

The curvature of the softmax loss never exceeds half the inputs' second moments,
which one pass sums up beforehand. Every step divides the gradient by that bound,
so the loss never rises and no step size needs choosing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Epoch:
    """State after an epoch: weights has a row per class, the intercept last."""

    number: int
    classes: np.ndarray
    weights: np.ndarray
    loss: float
    accuracy: float


def _with_one(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy())
    return np.hstack([x, np.ones((len(x), 1))])


def _summed(data: DataFrame, partial) -> np.ndarray:
    """The sum over all tasks of the arrays that `partial` makes from frames of rows."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [partial(f) for f in frames if len(f)]
        if parts:
            total = np.sum(parts, axis=0)
            yield pd.DataFrame({"at": np.arange(len(total)), "value": total})

    sums = data.mapInPandas(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("at").collect()])


def fit(data: DataFrame, vec: str, label: str, epochs: int) -> list[Epoch]:
    """Trains on rows whose split is 'train' and measures accuracy on the others after every epoch. Labels are whole numbers."""
    data = data.select(F.col(vec).alias("x"), F.col(label).alias("y"), (F.col("split") == "train").alias("train"))
    classes = np.array([r[0] for r in data.select("y").distinct().orderBy("y").collect()])
    k = len(classes)

    def moments(frame: pd.DataFrame) -> np.ndarray:
        x = _with_one(frame["x"])
        return (x.T @ x).ravel()

    second = _summed(data.where("train"), moments)
    size = int(len(second) ** 0.5)
    inverse = np.linalg.pinv(second.reshape(size, size), hermitian=True)

    def measure(weights: np.ndarray) -> tuple[np.ndarray, float, float]:
        def partial(frame: pd.DataFrame) -> np.ndarray:
            x, train = _with_one(frame["x"]), frame["train"].to_numpy()
            truth = np.searchsorted(classes, frame["y"])
            scores = x @ weights.T
            scores -= scores.max(axis=1, keepdims=True)
            shares = np.exp(scores) / np.exp(scores).sum(axis=1, keepdims=True)
            off = np.eye(k)[truth] - shares
            loss = -np.log(np.maximum(shares[np.arange(len(x)), truth], 1e-300))
            right = shares.argmax(axis=1) == truth
            return np.append((off[train].T @ x[train]).ravel(), [loss[train].sum(), train.sum(), right[~train].sum(), (~train).sum()])

        *gradient, loss, n, right, n_other = _summed(data, partial)
        return np.reshape(gradient, (k, size)), loss / max(n, 1), right / max(n_other, 1)

    weights = np.zeros((k, size))
    gradient, _, _ = measure(weights)
    found = []
    for number in range(1, epochs + 1):
        weights = weights + 2 * gradient @ inverse
        gradient, loss, accuracy = measure(weights)
        found.append(Epoch(number, classes, weights, float(loss), float(accuracy)))
    return found


def predict(epoch: Epoch, vec: Column) -> Column:
    """The most probable label of each vector."""

    @F.pandas_udf(T.LongType())
    def label(vectors: pd.Series) -> pd.Series:
        return pd.Series(epoch.classes[(_with_one(vectors) @ epoch.weights.T).argmax(axis=1)] if len(vectors) else [], dtype="int64")

    return label(vec)
