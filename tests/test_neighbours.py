"""Approximate neighbours and the softmax head against exact results, on made-up vectors."""

import numpy as np
import pytest

from kiln.operators import neighbour_map, neighbours, softmax_head
from kiln.plans import embeddings


def clustered(n, copies):
    """Groups of six vectors that lie close together, and one vector with many copies."""
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(n // 6, 16)), 6, axis=0) + 0.05 * rng.normal(size=(n // 6 * 6, 16))
    rows = [(7 * i, v.tolist()) for i, v in enumerate(vectors)]
    return rows + [(10**6 - i, [9.0] * 16) for i in range(copies)] + [(5, None)]


def test_near_vectors_are_found_at_linear_cost(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 60)
    rows = clustered(1200, 100)
    table = spark.createDataFrame(rows, "id long, vec array<double>").repartition(3)
    found = neighbours.nearest_approximate(table, 5).toPandas()
    again = neighbours.nearest_approximate(table, 5).toPandas()
    order = ["id", "rank"]
    assert found.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    vectors = {i: np.array(v) for i, v in rows if v}
    ids, all_vectors = np.array(list(vectors)), np.stack(list(vectors.values()))
    hits = 0
    for i, near in found.sort_values(order).groupby("id"):
        true = np.sqrt(((all_vectors - vectors[i]) ** 2).sum(axis=1))
        assert i not in set(near.neighbour_id) and near.neighbour_id.is_unique
        assert np.allclose(near.distance, [np.linalg.norm(vectors[i] - vectors[j]) for j in near.neighbour_id])
        assert list(near["rank"]) == list(range(1, len(near) + 1))
        assert list(zip(near.distance, near.neighbour_id)) == sorted(zip(near.distance, near.neighbour_id))
        hits += (near.distance <= np.sort(true[ids != i])[4] * (1 + 1e-6)).sum()
    assert hits >= 0.9 * 5 * len(vectors)
    copies = found[found.id > 900_000]
    least = sorted(copies.id.unique())
    assert (copies.distance == 0).all() and all(list(g.neighbour_id) == [x for x in least if x != i][:5] for i, g in copies.sort_values(order).groupby("id"))
    recall = neighbours.measure_recall(spark.createDataFrame(found), table, 5).first()
    assert recall.recall == pytest.approx(hits / (5 * len(vectors)), abs=1e-9) and recall.n_queries == len(vectors)


def test_half_of_evenly_spread_vectors_are_found(spark, sf001):
    found = embeddings.knn_join_approximate(spark, sf001)
    v = spark.read.parquet(f"{sf001}/embeddings.parquet").selectExpr("vec_id AS id", "CAST(embedding AS array<double>) AS vec")
    assert neighbours.measure_recall(found.withColumnRenamed("vec_id", "id"), v, 5).first().recall >= 0.5


def test_softmax_head_learns_and_its_loss_never_rises(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(4, 5))
    rows = [((centres[i % 4] + 0.3 * rng.normal(size=5)).tolist(), 10 * (i % 4), "train" if i % 3 else "valid") for i in range(600)]
    data = spark.createDataFrame(rows, "vec array<double>, label long, split string").repartition(4).cache()
    epochs = softmax_head.fit(data, "vec", "label", 15)
    losses = [np.log(4), *(e.loss for e in epochs)]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:])) and epochs[-1].accuracy > 0.9
    valid = data.where("split = 'valid'").select("label", softmax_head.predict(epochs[-1], data.vec).alias("p")).collect()
    assert sum(r.label == r.p for r in valid) / len(valid) == pytest.approx(epochs[-1].accuracy)


def test_map_keeps_neighbours_near_and_repeats(spark, sf001):
    """The divergence between affinities and map falls well below that of a map with all points in one place."""
    first = embeddings.embedding_tsne_map(spark, sf001).toPandas().set_index("vec_id").sort_index()
    edges = embeddings.neighbour_affinities(spark, sf001).toPandas()
    place, n = first[["x", "y"]].to_numpy(), len(first)
    assert np.isfinite(place).all()
    close = 1 / (1 + ((place[:, None] - place[None]) ** 2).sum(axis=2))
    np.fill_diagonal(close, 0)
    at = {v: i for i, v in enumerate(first.index)}
    q = close[edges.src.map(at), edges.dst.map(at)] / close.sum()
    divergence = (edges.p * np.log(edges.p / q)).sum()
    assert divergence <= (edges.p * np.log(edges.p * n * (n - 1))).sum() - 0.4
    start = spark.createDataFrame(first.reset_index().rename(columns={"vec_id": "id"}))
    some = spark.createDataFrame(edges)
    one, two = (neighbour_map.map_neighbours(some.repartition(k), start, steps=3).toPandas().sort_values("id", ignore_index=True) for k in (2, 5))
    assert one.equals(two)


def test_a_step_of_the_map_is_the_same_however_edges_are_dealt(spark, monkeypatch):
    """One step over many cells against the formula, on made-up points with a repeated id and one without edges."""
    rng = np.random.default_rng(3)
    ids = np.append(np.arange(60) * 11, 0)
    at = rng.normal(size=(61, 2))
    at = (at - at.mean(axis=0)) / at.std(axis=0)
    pairs = {(int(a), int(b)) for a, b in rng.choice(ids[:59], (300, 2)) if a != b}
    pairs = sorted(pairs | {(b, a) for a, b in pairs})
    start = spark.createDataFrame([(int(i), *map(float, p)) for i, p in zip(ids, at, strict=True)], "id long, x double, y double")
    edges = spark.createDataFrame([(a, b, 1 / len(pairs)) for a, b in pairs], "src long, dst long, p double")
    maps = []
    for most, blocks in ((10**6, 1), (len(pairs) / 16, 4)):
        monkeypatch.setattr(neighbour_map, "EDGES_PER_CELL", most)
        assert neighbour_map.block_count(len(pairs), 8) == blocks
        maps.append(neighbour_map.map_neighbours(edges, start, steps=1).toPandas().sort_values(["id", "x"], ignore_index=True))
    assert maps[0].equals(maps[1])
    off = at[:, None] - at[None]
    close = 1 / (1 + (off**2).sum(axis=2))
    strength = close * np.array([[(int(a), int(b)) in set(pairs) for b in ids] for a in ids]) / len(pairs)
    strength = np.stack([strength[ids == i].sum(axis=0) for i in ids]), np.stack([(strength[:, :, None] * off)[ids == i].sum(axis=(0, 1)) for i in ids])
    push = ((close**2)[:, :, None] * off).sum(axis=1) / (close.sum() - len(at))
    pull = strength[0].sum(axis=1, keepdims=True)
    moved = at - np.divide(strength[1] - push, pull, out=np.zeros_like(at), where=pull > 0)
    order = np.lexsort((moved[:, 0], ids))
    # points push each other by the middles of their squares, so that part is near the formula only
    assert np.abs(maps[0][["x", "y"]].to_numpy() - moved[order]).max() < 0.05
    assert (maps[0]["id"] == ids[order]).all()
