"""Running a set of queries against all vectors, in cells of bounded size.

Vectors and queries are each dealt into blocks by a hash of their ids. A task
holds one block of either side, indexes the vectors and answers the queries
from the index; the best of all blocks are then merged. Memory doesn't depend
on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16_384

# (vectors, queries, ids of vectors, ids of queries) to rows (query id, vector id, score).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple]]


def finite(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) with doubles, without vectors that are null or hold null or non-finite components."""
    numbers = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return numbers.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)


def best_matches(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest scores of each query, ties to the smaller vec_id.

    Vectors are compared with queries of their own length only.
    """
    n, m = vectors.count(), queries.count()
    blocks, chunks = -(-n // BLOCK) or 1, -(-m // BLOCK) or 1
    place = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = vectors.select("*", F.size("embedding").alias("length"), place(blocks).alias("block"), every(chunks).alias("chunk"))
    right = queries.select("*", F.size("embedding").alias("length"), place(chunks).alias("chunk"), every(blocks).alias("block"))

    def answer(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(own) and len(asked):
            own = own.sort_values("vec_id")
            stack = [np.stack(x["embedding"].to_numpy()).reshape(len(x), -1) for x in (own, asked)]
            rows = search(*stack, own["vec_id"].to_numpy(), asked["vec_id"].to_numpy())
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    cell = ["length", "block", "chunk"]
    found = left.groupBy(cell).cogroup(right.groupBy(cell)).applyInPandas(answer, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
