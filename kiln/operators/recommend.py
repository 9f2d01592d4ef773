"""Collaborative rating model: global mean + shrunk user and item biases + ALS on the residuals.

Every piece is a grouped aggregate or MLlib ALS (block-partitioned factors), so
training scales with the number of ratings; scoring is two equi-joins and a
factor lookup. Pairs whose user or item has no training rating are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.encoders import dense_ids
from kiln.sources.workspace import materialize

USERS_PER_BLOCK, ITEMS_PER_BLOCK = 20_000, 50_000
ITEMS_AT_ONCE = 512
#: Bounds of scores are widened by this factor, since factors are multiplied in single precision.
ROUNDING = 1.00001
#: Personal terms count at least this much when items are ranked, so that a model without use for them still has an order.
LEAST_STRENGTH = 0.01


@dataclass
class RatingModel:
    """strength: how much the user, item and factor terms count, from 0 to 1."""

    mean: float
    users: DataFrame
    items: DataFrame
    factors: ALSModel
    low: float
    high: float
    strength: float = 1.0

    def release(self) -> None:
        """Frees the cached tables; predictions that were not stored are computed anew afterwards."""
        self.users.unpersist()
        self.items.unpersist()


def fit_rating_model(
    train: DataFrame,
    user: str = "user_id",
    item: str = "movie_id",
    rating: str = "rating",
    shrink: float = 25.0,
    rank: int = 8,
    reg: float = 1.0,
    seed: int = 42,
    strength: float | None = None,
) -> RatingModel:
    """Fit on all ratings. Unless `strength` says how much the personal terms count, a first fit without a fifth of the user-item pairs finds it."""
    r = train.select(F.col(user).alias("_u"), F.col(item).alias("_i"), F.col(rating).cast("double").alias("_r"))
    r = r.where(F.col("_r").isNotNull()).cache()
    held = F.pmod(F.xxhash64("_u", "_i"), F.lit(5)) == 0
    model = _fit_terms(r, shrink, rank, reg, seed)
    if strength is not None:
        model.strength = strength
    elif not r.where(~held).isEmpty():
        first = _fit_terms(r.where(~held), shrink, rank, reg, seed)
        model.strength = useful_strength(first, r.where(held), "_u", "_i", "_r")
        first.release()
    r.unpersist()
    return model


def _fit_terms(r: DataFrame, shrink: float, rank: int, reg: float, seed: int) -> RatingModel:
    stats = r.agg(F.avg("_r"), F.min("_r"), F.max("_r")).first()
    mean, low, high = float(stats[0]), float(stats[1]), float(stats[2])
    # ALS takes 32-bit ids only.
    numbered = lambda biases, key, name: biases.join(dense_ids(r, key, name).withColumnRenamed("raw_id", key), key)
    items = r.groupBy("_i").agg((F.sum(F.col("_r") - mean) / (F.count(F.lit(1)) + shrink)).alias("_bi"))
    items = numbered(items, "_i", "_item").cache()
    with_item = r.join(items, "_i")
    users = with_item.groupBy("_u").agg(
        (F.sum(F.col("_r") - mean - F.col("_bi")) / (F.count(F.lit(1)) + shrink)).alias("_bu")
    )
    users = numbered(users, "_u", "_user").cache()
    residual = with_item.join(users, "_u").select("_user", "_item", (F.col("_r") - mean - F.col("_bi") - F.col("_bu")).alias("_res"))
    als = ALS(userCol="_user", itemCol="_item", ratingCol="_res", rank=rank, maxIter=10, regParam=reg, seed=seed, coldStartStrategy="drop")
    return RatingModel(mean, users, items, als.fit(residual), low, high)


def useful_strength(model: RatingModel, unseen: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> float:
    """Least-squares factor for the personal terms on ratings that the model has not seen, kept within 0 and 1."""
    keyed = unseen.select(F.col(user).alias("_u"), F.col(item).alias("_i"), F.col(rating).alias("_r"))
    own, above = F.col("_own"), F.col("_r") - model.mean
    told, total = _with_personal_terms(model, keyed).agg(F.sum(own * above), F.sum(own * own)).first()
    return min(1.0, max(0.0, told / total)) if total else 1.0


def _with_personal_terms(model: RatingModel, keyed: DataFrame) -> DataFrame:
    """Add `_own`, what user, item and factors add to the mean; pairs the model cannot score are dropped."""
    known = keyed.join(model.users, "_u", "inner").join(model.items, "_i", "inner")
    scored = model.factors.transform(known)
    return scored.withColumn("_own", F.col("_bu") + F.col("_bi") + F.col("prediction")).drop("prediction", "_bu", "_bi", "_user", "_item")


def predict_ratings(model: RatingModel, pairs: DataFrame, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """Add `prediction` to (user, item) pairs; pairs the model cannot score are dropped."""
    scored = _with_personal_terms(model, pairs.withColumn("_u", F.col(user)).withColumn("_i", F.col(item)))
    raw = F.lit(model.mean) + F.lit(model.strength) * F.col("_own")
    clipped = F.least(F.greatest(raw, F.lit(model.low)), F.lit(model.high))
    return scored.withColumn("prediction", clipped.cast("double")).drop("_u", "_i", "_own")


def _best_of_block(users: pd.DataFrame, items: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k best items of one block for each user, without the user's own; ties go to the smaller item.

    Items come in order of the highest score that they can reach. Once all users of a
    batch have k items above that, the others aren't scored.
    """
    traits, bias = np.stack(items["_trait"]), items["_bi"].to_numpy()
    tastes = np.stack(users["_taste"])
    length, size = (np.linalg.norm(x.astype(float), axis=1) * ROUNDING for x in (tastes, traits))
    order = np.argsort(-(bias + length.max() * size), kind="stable")
    traits, bias, size, ids = traits[order], bias[order], size[order], items["_i"].to_numpy()[order]
    column = np.full(int(items["_item"].max()) + 1, -1)
    column[items["_item"].to_numpy()[order]] = np.arange(len(items))
    alike = np.argsort(length, kind="stable")
    for at in range(0, len(users), 256):
        some = alike[at : at + 256]
        own_bias = users["_bu"].to_numpy()[some][:, None]
        reach = np.maximum.accumulate((bias + length[some].max() * size)[::-1])[::-1]
        own_items = users["_own_items"].iloc[some]
        row, own = np.repeat(np.arange(len(some)), own_items.str.len()), np.concatenate(own_items.to_numpy())
        row, own = row[own < len(column)], column[own[own < len(column)]]
        best, found = np.full((len(some), k), -np.inf), []
        start, step = 0, ITEMS_AT_ONCE
        while start < len(items) and not (best.min(axis=1) > reach[start] + own_bias[:, 0]).all():
            scores = tastes[some] @ traits[start : start + step].T + bias[start : start + step] + own_bias
            inside = (own >= start) & (own < start + step)
            scores[row[inside], own[inside] - start] = -np.inf
            best = np.partition(np.hstack([best, scores]), -k, axis=1)[:, -k:]
            user, item = np.nonzero((scores >= best.min(axis=1)[:, None]) & np.isfinite(scores))
            found.append((user, item + start, scores[user, item]))
            start, step = start + step, min(2 * step, 16 * ITEMS_AT_ONCE)
        user, item, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((ids[item], -score, user))
        user, item, score = user[order], item[order], score[order]
        kept = np.arange(len(user)) - np.searchsorted(user, user) < k
        yield pd.DataFrame({"_u": users["_u"].to_numpy()[some[user[kept]]], "_i": ids[item[kept]], "_score": score[kept]})


def within_reach(items: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """The items that can be among the k best of any user; the others have too low a bias for their traits to make up for.

    However a user's taste lies, as many items as the longest list of own items and k
    more score at least `sure`. So an item that can't reach that is never needed.
    """
    length = lambda c: F.sqrt(F.aggregate(c, F.lit(0.0), lambda a, x: a + x.cast("double") * x)) * ROUNDING
    longest, most = users.agg(F.max(length("_taste")), F.max(F.size("_own_items"))).first()
    if longest is None:
        return items
    swing = F.lit(longest) * length("_trait")
    surest = items.select((F.col("_bi") - swing).alias("sure")).orderBy(F.desc("sure")).limit(k + most)
    n, sure = surest.agg(F.count("*"), F.min("sure")).first()
    return items.where(F.col("_bi") + swing >= sure) if n == k + most else items


def recommend_for_all(model: RatingModel, seen: DataFrame, k: int = 10, user: str = "user_id", item: str = "movie_id") -> DataFrame:
    """(user, rank, item, score): the k items with the highest predicted rating for each user of the model.

    seen: (user, item) pairs that are not recommended. Items that can't be among
    anyone's best are left out first. Users and the other items are cut into blocks; a
    task multiplies one block of each and keeps k items a user. Scores aren't clipped to
    the rating scale, so that the best items keep their order.
    """
    own = seen.select(F.col(user).alias("_u"), F.col(item).alias("_i")).join(model.items.select("_i", "_item"), "_i")
    own = own.groupBy("_u").agg(F.collect_set("_item").alias("_own_items"))
    tastes = model.factors.userFactors.select(F.col("id").alias("_user"), F.col("features").alias("_taste"))
    traits = model.factors.itemFactors.select(F.col("id").alias("_item"), F.col("features").alias("_trait"))
    users = model.users.join(tastes, "_user").join(own, "_u", "left")
    users = users.withColumn("_own_items", F.coalesce("_own_items", F.array().cast(own.schema["_own_items"].dataType)))
    users = materialize(users, "user-tastes")
    items = materialize(within_reach(model.items.join(traits, "_item"), users, k), "item-traits")
    user_blocks = max(1, -(-users.count() // USERS_PER_BLOCK))
    item_blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    users = users.withColumn("_ub", F.col("_user") % user_blocks).withColumn("_ib", each(item_blocks))
    items = items.withColumn("_ib", F.col("_item") % item_blocks).withColumn("_ub", each(user_blocks))

    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"_u": [], "_i": [], "_score": []})
        return pd.concat(_best_of_block(users, items, k))

    types = dict(model.users.dtypes) | dict(model.items.dtypes)
    found = users.groupBy("_ub", "_ib").cogroup(items.groupBy("_ub", "_ib")).applyInPandas(best, f"_u {types['_u']}, _i {types['_i']}, _score double")
    rank = F.row_number().over(Window.partitionBy("_u").orderBy(F.desc("_score"), "_i"))
    score = F.lit(model.mean) + F.lit(max(model.strength, LEAST_STRENGTH)) * F.col("_score")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("_u").alias(user), "rank", F.col("_i").alias(item), score.alias("score"))


def rating_errors(model: RatingModel, unseen: DataFrame, user: str = "user_id", item: str = "movie_id", rating: str = "rating") -> DataFrame:
    """One row: n, rmse of the model on ratings it has not seen, and rmse_mean, that of predicting the train mean.

    Where the model knows the user or the movie not, it predicts the mean too.
    """
    known = predict_ratings(model, unseen.select(user, item).distinct(), user, item).select(user, item, "prediction")
    told = unseen.join(known, [user, item], "left")
    off = F.coalesce("prediction", F.lit(model.mean)) - F.col(rating)
    return told.agg(F.count("*").alias("n"), F.sqrt(F.avg(off * off)).alias("rmse"), F.sqrt(F.avg((F.col(rating) - model.mean) ** 2)).alias("rmse_mean"))


def answer_requests(model: RatingModel, requests: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """Predict, for each request (request_id, user_id, items map movie -> rating), the user's rating of
    every requested movie. Movies or users the model has never seen are left out.
    """
    asked = requests.select("request_id", "user_id", F.explode("items").alias("movie_id", "posted_rating"))
    scored = predict_ratings(model, asked)
    if titles is not None:
        scored = scored.join(titles.select("movie_id", "title"), "movie_id", "left")
    cols = ["request_id", "user_id", "movie_id"] + (["title"] if titles is not None else []) + ["posted_rating", "prediction"]
    return scored.select(*cols)
