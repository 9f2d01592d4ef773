import numpy as np
from kiln.plans import embeddings
from tests.oracle import assert_matches

CASES = [
    ("embedding_images", embeddings.EMBEDDING_IMAGES_SQL),
    ("images_to_gray", embeddings.GRAY_IMAGES_SQL),
    ("images_normalize", embeddings.NORMALIZED_TENSORS_SQL),
    ("images_center_crop", embeddings.CENTER_CROP_SQL),
    ("k_max_pool", embeddings.K_MAX_POOL_SQL),
    ("top_k_labels", embeddings.TOP_CLASS_PROBABILITIES_SQL),
    ("multiclass_log_loss", embeddings.MULTICLASS_LOG_LOSS_SQL),
    ("knn_join", embeddings.KNN_SQL),
    ("vector_distance", embeddings.CENTROID_DISTANCES_SQL),
    ("center_and_scale", embeddings.CENTER_AND_SCALE_SQL),
    ("landmark_embed", embeddings.LANDMARK_POSITIONS_SQL),
    ("precision_recall_at_k", embeddings.NEAREST_LABEL_ACCURACY_SQL),
    ("dense_forward", embeddings.TIED_DENSE_FORWARD_SQL),
]


def test_against_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        for name, sql in CASES:
            assert_matches(getattr(embeddings, name)(spark, data_dir), data_dir, sql)


def test_projection_matches_numpy(spark, sf001):
    got = {r.vec_id: (r.x, r.y) for r in embeddings.project_2d(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    x = np.array([r.embedding for r in rows], dtype=np.float64)
    x = x - x.mean(axis=0)
    _, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    ref = x @ vecs[:, ::-1][:, :2]
    mine = np.array([got[r.vec_id] for r in rows])
    for c in range(2):
        assert min(np.abs(mine[:, c] - ref[:, c]).max(), np.abs(mine[:, c] + ref[:, c]).max()) < 1e-6


def test_mmr_and_probe(spark, sf001):
    m = embeddings.mmr_retrieve(spark, sf001)
    assert m.groupBy("query_id").count().where("count != 10").count() == 0
    assert m.where("query_id = vec_id").count() == 0
    probe = embeddings.linear_probe(spark, sf001).collect()
    assert len(probe) == 15 and sum(r.best for r in probe) == 1
    best = [r for r in probe if r.best][0]
    assert all(r.val_accuracy <= best.val_accuracy for r in probe)


def test_activations_against_numpy(spark, odd):
    """Every activation of the same sums, by its formula."""
    exp = np.exp
    formulas = {
        "selu": lambda z: 1.0507009873554805 * np.where(z > 0, z, 1.6732632423543772 * (exp(z) - 1)),
        "relu": lambda z: np.maximum(z, 0), "relu6": lambda z: np.clip(z, 0, 6), "sigmoid": lambda z: 1 / (1 + exp(-z)), "tanh": np.tanh,
        "elu": lambda z: np.where(z > 0, z, exp(z) - 1), "lrelu": lambda z: np.where(z > 0, z, 0.01 * z), "swish": lambda z: z / (1 + exp(-z)), "none": lambda z: z,
    }
    rows = embeddings.dense_activations(spark, odd).collect()
    given = {r.vec_id: r.embedding for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()}
    assert len(rows) == 9 * len(given)
    for r in rows:
        x = given[r.vec_id]
        if x is None:
            assert r.hidden is None
            continue
        weights = (3 * np.arange(8)[:, None] + 7 * np.arange(len(x))) % 11 / 10 - 0.5
        assert np.allclose(r.hidden, formulas[r.activation](weights @ np.array(x, float)))
