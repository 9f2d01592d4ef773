"""Recommendations for every user against all pairs, on made-up ratings."""

import numpy as np
import pandas as pd

from kiln.operators import recommend
from kiln.plans import ratings


def test_best_of_all_pairs_without_the_users_own(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS_PER_BLOCK", 30)
    monkeypatch.setattr(recommend, "ITEMS_PER_BLOCK", 8)
    rng = np.random.default_rng(5)
    taste, trait = rng.normal(size=(80, 2)), rng.normal(size=(25, 2))
    pairs = [(u * 10**10, i * 10**11, float(taste[u] @ trait[i] + 3)) for u in range(80) for i in range(25) if rng.random() < (0.95 if u == 0 else 0.5)]
    rated = spark.createDataFrame(pairs, "user_id long, movie_id long, rating double").repartition(3).cache()
    seen = rated.select("user_id", "movie_id").unionAll(spark.createDataFrame([(10**10, 0), (10**10, 5)], "user_id long, movie_id long"))
    model = recommend.fit_rating_model(rated, strength=0.5)
    found = recommend.recommend_for_all(model, seen, k=4).collect()
    every = rated.select("user_id").distinct().crossJoin(rated.select("movie_id").distinct())
    model.low, model.high = -100.0, 100.0
    wanted, own = {}, {tuple(r) for r in seen.collect()}
    for r in recommend.predict_ratings(model, every).collect():
        if (r.user_id, r.movie_id) not in own:
            wanted.setdefault(r.user_id, []).append((-r.prediction, r.movie_id))
    for u, best in wanted.items():
        rows = sorted((r.rank, r.movie_id, r.score) for r in found if r.user_id == u)
        assert [r[0] for r in rows] == list(range(1, min(4, len(best)) + 1))
        assert [r[1] for r in rows] == [i for _, i in sorted(best)[:4]]
        assert np.allclose([r[2] for r in rows], [-p for p, _ in sorted(best)[:4]], atol=1e-4)
    errors = recommend.rating_errors(model, rated).first()
    assert errors.n == len(pairs) and errors.rmse < errors.rmse_mean


def test_items_out_of_everyones_reach_are_not_scored(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ITEMS_AT_ONCE", 16)
    rng = np.random.default_rng(8)
    # biases far apart, traits small: only few items can be among anyone's best
    items = [(i, i, float(b), t.tolist()) for i, (b, t) in enumerate(zip(rng.integers(0, 300, 3000) / 100, rng.normal(size=(3000, 4)) / 50, strict=True))]
    users = [(u, float(rng.normal()), rng.normal(size=4).tolist(), rng.choice(3000, u % 7, replace=False).tolist()) for u in range(600)]
    items = spark.createDataFrame(items, "_i long, _item int, _bi double, _trait array<float>")
    users = spark.createDataFrame(users, "_u long, _bu double, _taste array<float>, _own_items array<int>")
    near = recommend.within_reach(items, users, k=5).toPandas()
    assert 5 <= len(near) < 600
    users, items = users.toPandas(), items.toPandas()
    users["_own_items"] = users["_own_items"].map(lambda own: np.array(own, int))
    few, every = (pd.concat(recommend._best_of_block(users, some, 5)).sort_values(["_u", "_score", "_i"], ascending=[True, False, True]) for some in (near, items))
    scores = np.stack(users["_taste"]) @ np.stack(items["_trait"]).T + items["_bi"].to_numpy() + users["_bu"].to_numpy()[:, None]
    for u, own in enumerate(users["_own_items"]):
        scores[u, own] = -np.inf
    wanted = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert (few["_i"].to_numpy().reshape(-1, 5) == wanted).all() and (every["_i"].to_numpy().reshape(-1, 5) == wanted).all()


def test_recommendations_of_all_users(spark, sf001):
    found = ratings.movie_recommendations(spark, sf001).toPandas()
    rows = spark.read.parquet(f"{sf001}/movie_ratings.parquet").toPandas()
    rated = rows.dropna(subset=["rating"])
    assert set(found.user_id) == set(rated.user_id)
    assert not found.duplicated(["user_id", "movie_id"]).any()
    assert found.merge(rows, on=["user_id", "movie_id"]).empty
    ordered = found.sort_values(["user_id", "rank"])
    assert np.isfinite(ordered.score).all() and (ordered.groupby("user_id").score.diff().dropna() <= 0).all()
    assert found.movie_id.map(rated.groupby("movie_id").rating.mean()).mean() > rated.rating.mean()
