"""Exact top-k search by inner product in M-trees, best node first.

Integer vectors of a block are placed in a metric space where a larger inner
product is a smaller distance: each gets one more component that fills it up to
the longest. The tree's nodes are pages of entries around a routing vector; an
entry stores its distance to that vector and, for a page below, the covering
radius. A query visits pages by their least possible distance, and the triangle
inequality on stored distances spares it most computations of distances that
can't matter. Bounds are used with a margin for rounding; scores are exact
integers.

Defined cases: vectors that are null or hold null or non-finite components take
no part, zero vectors do; equal scores go to the smaller vec_id; of repeated
rows each counts; a query never finds its own vec_id; an empty table gives an
empty result.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.vector_cells import best_matches, finite

PAGE = 256
MOST_PAGES = 64


@dataclass
class Page:
    """Entries below a routing vector: rows of the block in a leaf, else the routing rows of further pages."""

    rows: np.ndarray
    vectors: np.ndarray
    to_parent: np.ndarray
    radii: np.ndarray
    below: list[Page] | None


class MetricTree:
    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.vectors = vectors.astype(np.float64)
        squares = (self.vectors**2).sum(1)
        self.longest = float(squares.max())
        self.fill = np.sqrt(self.longest - squares)
        self.random = np.random.default_rng(seed)
        self.root_row = 0
        self.root, _ = self._build(np.arange(len(vectors)), self.root_row)

    def _distances(self, rows: np.ndarray, row: int) -> np.ndarray:
        apart = ((self.vectors[rows] - self.vectors[row]) ** 2).sum(1) + (self.fill[rows] - self.fill[row]) ** 2
        return np.sqrt(apart)

    def _build(self, rows: np.ndarray, parent: int) -> tuple[Page, float]:
        """A page for the rows around their routing row, and its covering radius."""
        far = self._distances(rows, parent)
        if len(rows) <= PAGE or far.max() == 0:
            return Page(rows, self.vectors[rows], far, np.zeros(len(rows)), None), float(far.max())
        routing = self.random.choice(rows, min(MOST_PAGES, 1 + 2 * len(rows) // PAGE), replace=False)
        nearest = np.argmin([self._distances(rows, r) for r in routing], axis=0)
        parts = [(r, rows[nearest == i]) for i, r in enumerate(routing) if (nearest == i).any()]
        if len(parts) == 1:
            return Page(rows, self.vectors[rows], far, np.zeros(len(rows)), None), float(far.max())
        pages = [self._build(part, r) for r, part in parts]
        routing = np.array([r for r, _ in parts])
        page = Page(routing, self.vectors[routing], self._distances(routing, parent), np.array([radius for _, radius in pages]), [p for p, _ in pages])
        return page, float(far.max())

    def top(self, query: np.ndarray, k: int, own: range) -> list[tuple[int, int]]:
        """The k highest (score, row), ties to the smaller row, without the rows in own."""
        square = float(query @ query) + self.longest
        apart = lambda score: math.sqrt(max(0.0, square - 2 * score))
        margin = 1e-6 * (1 + math.sqrt(square))
        best: list[tuple[float, int]] = []
        limit, least_score = math.inf, -math.inf
        waiting, made = [(0.0, 0, apart(self.vectors[self.root_row] @ query), self.root)], 1
        while waiting and waiting[0][0] <= limit + margin:
            _, _, to_parent, page = heapq.heappop(waiting)
            rows, vectors = page.rows, page.vectors
            near = np.abs(page.to_parent - to_parent) <= page.radii + (limit + margin)
            if not near.all():
                rows, vectors = rows[near], vectors[near]
            scores = vectors @ query
            if page.below is None:
                good = np.flatnonzero(scores >= least_score)
                if len(good):
                    found = zip((-scores[good]).tolist(), rows[good].tolist(), strict=True)
                    best = heapq.nsmallest(k, best + [x for x in found if x[1] not in own])
                    if len(best) == k:
                        least_score = -best[-1][0]
                        limit = apart(least_score)
            else:
                for i, score in zip(np.flatnonzero(near).tolist(), scores.tolist(), strict=True):
                    distance = apart(score)
                    least = max(0.0, distance - page.radii[i])
                    if least <= limit + margin:
                        heapq.heappush(waiting, (least, made, distance, page.below[i]))
                        made += 1
        return [(int(-score), row) for score, row in best]


def search_block(vectors: np.ndarray, queries: np.ndarray, vector_ids: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple]:
    """Rows (query id, vector id, score); vector ids are in ascending order."""
    tree = MetricTree(vectors)
    rows = []
    for query, query_id in zip(queries, query_ids, strict=True):
        own = range(*np.searchsorted(vector_ids, [query_id, query_id + 1]).tolist())
        rows.extend((query_id, vector_ids[row], score) for score, row in tree.top(query, k, own))
    return rows


def top_by_inner_product(vectors: DataFrame, is_query, k: int, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best of each row that `is_query` picks, over components floor(scale * x)."""
    whole = F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
    valid = finite(vectors).withColumn("embedding", whole)
    search = lambda v, q, v_ids, q_ids: search_block(v, q, v_ids, q_ids, k)
    return best_matches(valid, valid.where(is_query), k, search, "long")
