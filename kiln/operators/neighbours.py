"""Approximate nearest neighbours by sorted hash keys, at a cost that grows with the number of vectors.

In each of several tables a vector's key strings together its places along random
directions, in steps of about the mean distance between vectors. Near vectors
share long prefixes of their keys, so they lie close to each other in sorted order.
Tables are cut into blocks of equally many rows, in which all distances are
computed: no bucket can grow, however dense the vectors lie.

Equal vectors are searched once. Only their k + 1 smallest ids can be neighbours,
by the rule that ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.ranking import add_position_in_order
from kiln.operators.vectors import knn
from kiln.sources.workspace import materialize

KEY_LENGTH = 16
BLOCK_ROWS = 1_000


def mean_distance(rows: DataFrame, vec: str) -> float:
    """Root of the mean squared distance between two vectors: twice the sum of all variances."""
    each = rows.select(F.posexplode(vec).alias("at", "x")).groupBy("at").agg(F.var_pop("x").alias("v"))
    return float(2 * (each.agg(F.sum("v")).first()[0] or 0.0)) ** 0.5


def hash_tables(rows: DataFrame, tables: int, seed: int) -> DataFrame:
    """(table, key, id, vec): every vector's key in each table."""
    first = rows.select(F.size("vec")).first()
    directions = np.random.default_rng(seed).normal(size=(first[0] if first else 1, tables * KEY_LENGTH))
    step = mean_distance(rows, "vec") or 1.0
    shifts = np.random.default_rng(seed + 1).random(tables * KEY_LENGTH)

    @F.pandas_udf(T.ArrayType(T.BinaryType()))
    def keys(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        places = np.floor(np.stack(vectors.to_numpy()) @ directions / step + shifts)
        coded = np.clip(places + 128, 0, 255).astype(np.uint8).reshape(len(vectors), tables, KEY_LENGTH)
        return pd.Series([[key.tobytes() for key in row] for row in coded])

    return rows.select(F.posexplode(keys("vec")).alias("table", "key"), "id", "vec")


def _nearest_in_block(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    vectors, ids = np.stack(frame["vec"].to_numpy()), frame["id"].to_numpy()
    found = []
    for at in range(0, len(ids), 64):
        off = vectors[at : at + 64, None, :] - vectors[None, :, :]
        distances = np.sqrt((off * off).sum(axis=2))
        distances[np.arange(len(distances)), np.arange(at, at + len(distances))] = np.inf
        order = np.lexsort((np.broadcast_to(ids, distances.shape), distances), axis=1)[:, : min(k, len(ids) - 1)]
        row = np.repeat(np.arange(len(distances)), order.shape[1])
        found.append(pd.DataFrame({"id": ids[at + row], "near": ids[order.ravel()], "distance": distances[row, order.ravel()]}))
    return pd.concat(found)


def nearest_approximate(vectors: DataFrame, k: int, tables: int = 8, seed: int = 42) -> DataFrame:
    """(id, rank, neighbour_id, distance): about the k nearest other vectors of each, by L2 distance.

    vectors: id and vec, all of equal length; a NULL vector takes no part.
    """
    vectors = vectors.where(F.col("vec").isNotNull())
    by_id = Window.partitionBy("vec").orderBy("id")
    least = vectors.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    groups = least.groupBy("vec").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids"))
    groups = materialize(groups, "distinct-vectors")
    placed = add_position_in_order(hash_tables(groups, tables, seed), ["table"], ["key", "id"])
    blocks = placed.groupBy("table", F.floor(F.col("position") / BLOCK_ROWS).alias("block"))
    near = blocks.applyInPandas(lambda frame: _nearest_in_block(frame, k), "id long, near long, distance double").distinct()
    itself = groups.select("id", F.col("id").alias("near"), F.lit(0.0).alias("distance"))
    each = near.unionAll(itself).join(groups.select(F.col("id").alias("near"), "ids"), "near").select("id", "distance", F.explode("ids").alias("neighbour_id"))
    best = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour_id"))
    kept = each.withColumn("n", best).where(F.col("n") <= k + 1).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour_id"))).alias("near"))
    # adaptive execution splits the tasks that hold a vector with very many copies
    members = vectors.join(groups.join(kept, "id").select("vec", "near"), "vec")
    others = F.slice(F.filter("near", lambda x: x.neighbour_id != F.col("id")), 1, k)
    out = members.select("id", F.posexplode(others).alias("at", "x"))
    return out.select("id", (F.col("at") + 1).alias("rank"), "x.neighbour_id", "x.distance")


def measure_recall(found: DataFrame, vectors: DataFrame, k: int, queries: int = 1_000) -> DataFrame:
    """One row: the share of the true k nearest that were found, over about `queries` vectors, and their number."""
    vectors = vectors.where(F.col("vec").isNotNull())
    every = max(1, vectors.count() // queries)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    furthest = knn(sample, vectors, k).groupBy(F.col("query_id").alias("id")).agg(F.max("distance").alias("_far"), F.count("*").alias("_n"))
    furthest = materialize(furthest, "true-neighbours")
    near = found.join(furthest.select("id", "_far"), "id").where(F.col("distance") <= F.col("_far") * (1 + 1e-6))
    n_true, n_queries = furthest.agg(F.sum("_n"), F.count("*")).first()
    return near.agg((F.count("*") / F.lit(n_true)).alias("recall"), F.lit(n_queries).alias("n_queries"))
