"""Skip-gram word vectors with negative sampling that a seed repeats exactly.

Texts are dealt out in parts by their keys. Each part is trained on in key order,
from the same start and with draws of its own, so the result depends neither on
the number of tasks nor on the order in which rows arrive. The vectors of all
parts are averaged, weighted by how often a part trained the word, in order of
the parts. The vocabulary and its vectors must fit in a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.text import token_counts

TEXTS_PER_PART = 50_000
NEGATIVES, DRAWN = 5, 16
#: Longer vectors are cut back to this length, so that they stay finite: on long texts of few words they would grow without end.
LONGEST = 1e6


def _add_rows(table: np.ndarray, rows: np.ndarray, changes: np.ndarray) -> None:
    """Adds each change to its row and keeps rows within LONGEST; rows may repeat."""
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order], prepend=-1))
    moved = table[rows[order[first]]] + np.add.reduceat(changes[order], first)
    length = np.sqrt(np.einsum("nd,nd->n", moved, moved))
    table[rows[order[first]]] = moved * (LONGEST / np.maximum(length, LONGEST))[:, None]


def _pull(scores: np.ndarray, wanted: int) -> np.ndarray:
    return wanted - 1 / (1 + np.exp(-np.clip(scores, -15, 15)))


def _train(texts: list[np.ndarray], start: np.ndarray, noise: np.ndarray, rng: np.random.Generator, window: int, epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors after training on texts of word numbers, and how often each word was trained.

    A step takes all pairs of one text that lie `gap` words apart. They share DRAWN
    random words, which count as much as NEGATIVES for each pair.
    """
    words, contexts = start.copy(), np.zeros_like(start)
    trained = np.zeros(len(start), np.int64)
    steps = epochs * window * len(texts)
    for step in range(steps):
        text, gap = texts[step // window % len(texts)], step % window + 1
        if len(text) <= gap:
            continue
        centre, near = np.append(text[gap:], text[:-gap]), np.append(text[:-gap], text[gap:])
        other = np.minimum(np.searchsorted(noise, rng.random(DRAWN)), len(start) - 1)
        rate = np.float32(0.05 * (1 - step / steps) + 0.0005)
        v, c, o = words[centre], contexts[near], contexts[other]
        pull = rate * _pull(np.einsum("nd,nd->n", v, c), 1)[:, None]
        push = rate * NEGATIVES / DRAWN * _pull(v @ o.T, 0)
        _add_rows(words, centre, pull * c + push @ o)
        _add_rows(contexts, np.append(near, other), np.concatenate([pull * v, push.T @ v]))
        trained += np.bincount(centre, minlength=len(start))
    return words, trained


def skip_gram_vectors(
    texts: DataFrame, key: str, tokens: str, size: int = 50, window: int = 5, min_count: int = 5, epochs: int = 2, seed: int = 42
) -> DataFrame:
    """(word, vector) of every token that occurs at least `min_count` times in the array column `tokens`."""
    spark = texts.sparkSession
    counts = token_counts(texts, tokens).where(F.col("count") >= min_count).orderBy(F.desc("count"), "token").toPandas()
    start = ((np.random.default_rng(seed).random((len(counts), size)) - 0.5) / size).astype(np.float32)
    share = np.cumsum(counts["count"].to_numpy(float) ** 0.75)
    shared = spark.sparkContext.broadcast((counts["token"].to_list(), start, share / share[-1] if len(share) else share))
    parts = max(8, -(-texts.count() // TEXTS_PER_PART))

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, start, noise = shared.value
        number = {w: i for i, w in enumerate(vocabulary)}
        rows = (row for f in frames for row in zip(f["part"], f["tokens"], strict=True))
        for part, group in groupby(rows, key=lambda row: row[0]):
            coded = [np.array([number[w] for w in text if w in number], np.int64) for _, text in group]
            words, trained = _train([t for t in coded if len(t) > 1] or [np.empty(0, np.int64)], start, noise, np.random.default_rng([seed, part]), window, epochs)
            seen = np.flatnonzero(trained)
            yield pd.DataFrame({"id": seen, "part": part, "n": trained[seen], "vector": list(words[seen].astype(float))})

    dealt = texts.select(F.pmod(F.xxhash64(key), F.lit(parts)).alias("part"), key, F.col(tokens).alias("tokens"))
    # by number, not by hash: each part gets a task of its own
    ordered = dealt.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part", key, "tokens").select("part", "tokens")
    found = ordered.mapInPandas(train, "id long, part long, n long, vector array<double>")
    each = found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "n", "vector"))).alias("each"))
    weighted = F.aggregate(
        "each", F.array_repeat(F.lit(0.0), size), lambda total, p: F.zip_with(total, p.vector, lambda a, b: a + b * p.n)
    )
    total = F.aggregate("each", F.lit(0).cast("long"), lambda n, p: n + p.n)
    averaged = each.select("id", F.transform(weighted, lambda x: x / total).alias("vector"))
    words = spark.createDataFrame([(i, w, start[i].tolist()) for i, w in enumerate(shared.value[0])], "id long, word string, start array<double>")
    return words.join(averaged, "id", "left").select("word", F.coalesce("vector", "start").cast("array<float>").alias("vector"))
