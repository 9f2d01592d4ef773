"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its terms, hashed into buckets. The score adds a
weight for each bucket and, for each pair of buckets, the product of their
factor vectors, so that two words can say together what neither says alone
(an insult next to the mention of a group).

The model is fitted on a bounded sample: at most `per_class` labelled rows of
either label, picked by a hash of their ids. Buckets take part whose share of rows
differs between the labels by more than chance: of all buckets, fewer than one is
expected to pass without cause, so that long texts don't add up noise.

Defined cases: null and empty texts have no terms and get the score of the
intercept; labels that are null or given twice for a document count as rows of
their own or not at all; without labels every score is 0.25; repeated rows get
equal scores; an empty table gives an empty result; other columns stay as they are.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 18
#: Chi-square, with one degree of freedom, that one of BUCKETS terms reaches by chance.
CHANCE = 21.4
_TERM = re.compile(r"\w+")


def term_buckets(text: str | None) -> np.ndarray:
    """Distinct buckets of the terms of a text."""
    terms = set(_TERM.findall((text or "").lower()))
    return np.unique(np.fromiter((zlib.crc32(t.encode("utf-8", "replace")) % BUCKETS for t in terms), np.int32, len(terms)))


@dataclass
class FactorizationMachine:
    """column: for each bucket its column in the weights, or -1."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        at = self.column[buckets]
        at = at[at >= 0]
        v = self.factors[at]
        z = self.bias + self.weights[at].sum() + 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))


def _telling(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The buckets whose share of rows differs between the labels by more than chance."""
    count = [np.bincount(np.concatenate([r for r, t in zip(rows, toxic, strict=True) if t == y] or [np.empty(0, np.int32)]), minlength=BUCKETS) for y in (1, 0)]
    n, n1 = len(toxic), toxic.sum()
    both = count[0] + count[1]
    expected = both * n1 / n
    spread = expected * (1 - n1 / n) * np.maximum(1 - both / n, 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        chi2 = np.where(both > 2, (count[0] - expected) ** 2 / spread, 0)
    return np.flatnonzero(chi2 > CHANCE)


def fit_machine(rows: list[np.ndarray], toxic: np.ndarray, rate: float, rank: int = 4, steps: int = 500, seed: int = 7) -> FactorizationMachine:
    """Fit by gradient steps (Adam) on the logistic loss; rate: the share of toxic rows outside the sample."""
    column = np.full(BUCKETS, -1, np.int32)
    n, n1 = len(toxic), int(toxic.sum()) if len(toxic) else 0
    prior = float(np.log(rate / (1 - rate)))
    if not 0 < n1 < n:
        return FactorizationMachine(column, prior, np.zeros(0), np.zeros((0, rank)))
    chosen = _telling(rows, toxic)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), np.float32)
    for i, r in enumerate(rows):
        x[i, column[r][column[r] >= 0]] = 1
    rng = np.random.default_rng(seed)
    toxic = toxic.astype(np.float32)
    w = [np.array([np.log(n1 / (n - n1))]), np.zeros(len(chosen)), rng.normal(0, 0.05, (len(chosen), rank))]
    w = [p.astype(np.float32) for p in w]
    m, s = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w]
    for step in range(1, steps + 1):
        xv = x @ w[2]
        z = w[0] + x @ w[1] + 0.5 * (xv**2 - x @ w[2] ** 2).sum(1)
        e = (1 / (1 + np.exp(-np.clip(z, -60, 60))) - toxic) / n
        grads = [e.sum(keepdims=True), x.T @ e + 1e-5 * w[1], x.T @ (e[:, None] * xv) - (x.T @ e)[:, None] * w[2] + 1e-4 * w[2]]
        for i, g in enumerate(grads):
            m[i], s[i] = 0.9 * m[i] + 0.1 * g, 0.999 * s[i] + 0.001 * g**2
            w[i] = w[i] - np.float32(0.05) * (m[i] / (1 - 0.9**step)) / (np.sqrt(s[i] / (1 - 0.999**step)) + 1e-8)
    shift = prior - float(np.log(n1 / (n - n1)))
    return FactorizationMachine(column, float(w[0][0]) + shift, w[1], w[2])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 5_000) -> FactorizationMachine:
    """Fit on documents (doc_id, text) with labels (doc_id, toxic)."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    picked = [labels.where(F.col("toxic") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id")

    @F.pandas_udf("array<int>")
    def buckets(text: pd.Series) -> pd.Series:
        return text.map(term_buckets)

    rows = sample.select("doc_id", "toxic", buckets("text").alias("buckets")).toPandas().sort_values(["doc_id", "toxic"])
    toxic, total = labels.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    return fit_machine([np.asarray(b, dtype=np.int32) for b in rows["buckets"]], rows["toxic"].to_numpy(), (toxic + 0.5) / (total + 2))


def toxicity_score(model: FactorizationMachine, text: Column, spark: SparkSession) -> Column:
    """Score of a text from 0 to 1; higher is likelier toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        machine = shared.value
        return pd.Series([machine.score(term_buckets(t)) for t in texts], dtype="float64")

    return score(text)
