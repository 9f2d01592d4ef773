"""Approximate nearest neighbours by counting collisions of single projections.

Each block of vectors is projected on `projections` random lines, and each
line's values are kept as a sorted array. A query opens a window around its own
value on every line. A vector that lies in at least `share` of the windows is
verified with its true score. The windows then widen by `growth` (virtual
rehashing: the same arrays serve every radius) until the radius has passed the
distance of the k-th best vector found.

Inner products become distances between vectors of length one: queries are
scaled, and vectors get one more component that fills them up to the longest.

Defined cases: vectors that are null, zero or hold null or non-finite components
take no part; equal scores go to the smaller vec_id; of repeated rows each
counts; a query never finds its own vec_id; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.vector_cells import best_matches, finite

HALF_WIDTH = 1.36


def search_block(
    vectors: np.ndarray,
    queries: np.ndarray,
    vector_ids: np.ndarray,
    query_ids: np.ndarray,
    k: int,
    projections: int = 48,
    share: float = 0.76,
    growth: float = 1.2,
    margin: float = 1.06,
    seed: int = 5,
) -> list[tuple]:
    """Rows (query id, vector id, inner product) of the k nearest found in a block; vector ids are in ascending order."""
    norms = np.linalg.norm(vectors, axis=1)
    longest = norms.max()
    filled = np.column_stack([vectors / longest, np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))])
    scales = np.linalg.norm(queries, axis=1)
    asked = np.column_stack([queries / scales[:, None], np.zeros(len(queries))])
    lines = np.random.default_rng(seed).normal(size=(filled.shape[1], projections))
    values = (filled @ lines).T
    order = np.argsort(values, axis=1, kind="stable")
    values = np.take_along_axis(values, order, 1)
    centres = (asked @ lines).T
    radii = [0.5 * growth**i for i in range(int(np.ceil(np.log(2.2 / 0.5) / np.log(growth))) + 1)]
    edges = np.empty((len(radii), 2, projections, len(queries)), np.int32)
    for j in range(projections):
        for i, radius in enumerate(radii):
            edges[i, 0, j] = values[j].searchsorted(centres[j] - HALF_WIDTH * radius)
            edges[i, 1, j] = values[j].searchsorted(centres[j] + HALF_WIDTH * radius, "right")
    needed, rows = int(np.ceil(share * projections)), []
    lines_order, never = list(order), -(1 << 40)

    for q, query_id in enumerate(query_ids):
        hits = np.zeros(len(vectors), np.int64)
        hits[slice(*np.searchsorted(vector_ids, [query_id, query_id + 1]))] = never
        near, scores = np.empty(0, np.int64), np.empty(0)

        def verify(fresh: np.ndarray) -> None:
            nonlocal near, scores
            hits[fresh] = never
            near, scores = np.append(near, fresh), np.append(scores, vectors[fresh] @ queries[q])
            best = np.lexsort((near, -scores))[:k] if len(near) < 4 * k else _best(near, scores, k)
            near, scores = near[best], scores[best]

        windows = edges[:, :, :, q].tolist()
        low = high = windows[0][0]
        for radius, (new_low, new_high) in zip(radii, windows, strict=True):
            parts = [x[a:b] for x, a, b in zip(lines_order, new_low, low, strict=True) if a < b]
            parts += [x[a:b] for x, a, b in zip(lines_order, high, new_high, strict=True) if a < b]
            low, high = new_low, new_high
            if parts:
                hits += np.bincount(np.concatenate(parts), minlength=len(vectors))
                fresh = np.flatnonzero(hits >= needed)
                if len(fresh):
                    verify(fresh)
            if len(near) == k and radius > margin * np.sqrt(max(0.0, 2 - 2 * scores[-1] / (scales[q] * longest))):
                break
        else:
            # Too few were close enough: what the widest windows left over is verified as well.
            verify(np.flatnonzero(hits >= 0))
        rows.extend(zip([query_id] * len(near), vector_ids[near], scores, strict=True))
    return rows


def _best(near: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores in order, ties to the smaller row."""
    able = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return able[np.lexsort((near[able], -scores[able]))[:k]]


def nearest_by_inner_product(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): about the k nearest vectors of each row that the column `is_query` picks."""
    valid = finite(vectors).where(F.exists("embedding", lambda x: x != 0))
    search = lambda v, q, v_ids, q_ids: search_block(v, q, v_ids, q_ids, k)
    return best_matches(valid, valid.where(is_query), k, search, "double")
