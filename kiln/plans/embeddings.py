"""Embedding vectors: retrieval, distances, maps, pooling, scoring with small dense models, and
the 8 x 8 RGB image table derived from them for the image jobs.

Input: the `embeddings` table (vec_id, embedding array<float>, label int).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators import images, metrics, neighbour_map, neighbours, softmax_head, vectors
from kiln.operators.splits import weighted_split
from kiln.sources.tables import read_table
from kiln.sources.workspace import materialize, run_dir

SEED = 42
SIDE = 8
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _embeddings(spark, data_dir).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"), "label")


def image_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """8 x 8 RGB images: gray g_i = floor(128 + 255 x_i) clamped to 0..255; G and B are g shifted by 1 and 2."""
    e = _embeddings(spark, data_dir).where(F.size("embedding") == SIDE * SIDE)
    n = SIDE * SIDE

    def gray(x: Column) -> Column:
        return F.least(F.greatest(F.floor(F.lit(128.0) + F.lit(255.0) * x.cast("double")), F.lit(0)), F.lit(255)).cast("int")

    # each pixel reads the stored vector directly, so no derived array is re-evaluated per element
    pixels = F.transform(
        F.sequence(F.lit(0), F.lit(3 * n - 1)), lambda i: gray(F.col("embedding")[((i / 3).cast("int") + i % 3) % n])
    )
    rows = e
    return rows.select(
        "vec_id",
        F.concat(F.lit("class_"), F.col("label").cast("string")).alias("label"),
        F.lit(SIDE).alias("height"),
        F.lit(SIDE).alias("width"),
        F.lit(3).alias("channels"),
        pixels.alias("pixels"),
    )


def embedding_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return image_table(spark, data_dir)


def stored_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image table written once and read back, as decoded image files would be stored.

    Image jobs index into the pixel array many times per pixel; reading a stored
    column keeps each access a plain lookup.
    """
    folder = run_dir(spark, "embedding_images")
    image_table(spark, data_dir).write.parquet(folder)
    return spark.read.parquet(folder)


def images_to_gray(spark: SparkSession, data_dir: str) -> DataFrame:
    img = stored_images(spark, data_dir)
    return img.select("vec_id", images.to_gray(F.col("pixels"), SIDE, SIDE).alias("gray"))


def images_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    img = stored_images(spark, data_dir)
    return img.select("vec_id", images.normalize_chw(F.col("pixels"), SIDE, SIDE, IMAGENET_MEAN, IMAGENET_STD).alias("tensor"))


def images_center_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    img = stored_images(spark, data_dir)
    size = 6
    return img.select(
        "vec_id", F.lit(size).alias("height"), F.lit(size).alias("width"), images.center_crop(F.col("pixels"), SIDE, SIDE, size).alias("pixels")
    )


def images_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharpen, Laplacian, Sobel x/y (reflected border, saturated) and 2 x 2 max pooling of the gray images."""
    return images.filter_images(images_to_gray(spark, data_dir), "vec_id", "gray", SIDE, SIDE)


def images_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """224 x 224 bilinear resize for a pretrained network; pixels as HWC uint8 bytes."""
    return images.resize_images(stored_images(spark, data_dir), "vec_id", "pixels", SIDE, SIDE, 224)


def images_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two random training copies of every image (flip, crop, shift, noise, brightness, in random order)."""
    return images.augment_images(stored_images(spark, data_dir), "vec_id", "pixels", SIDE, SIDE, copies=2, seed=SEED)


def k_max_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    e = _embeddings(spark, data_dir)
    return e.select("vec_id", vectors.k_max_pool(F.col("embedding"), 3).alias("pooled"))


def top_k_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax over each vector as class scores; the 5 most probable classes 'class_<i>'."""
    e = _embeddings(spark, data_dir)

    @F.pandas_udf("array<struct<i:int,p:double>>")
    def softmax_top(scores: pd.Series) -> pd.Series:
        out = []
        for s in scores:
            if s is None or len(s) == 0:
                out.append(None)
                continue
            x = np.asarray(s, dtype=np.float64)
            ex = np.exp(x - x.max())
            p = ex / ex.sum()
            order = np.lexsort((np.arange(len(p)), -p))[:5]
            out.append([{"i": int(i), "p": float(p[i])} for i in order])
        return pd.Series(out)

    rows = e.select("vec_id", F.posexplode(softmax_top(F.col("embedding"))).alias("_r", "_s"))
    return rows.select(
        "vec_id",
        (F.col("_r") + 1).cast("int").alias("rank"),
        F.concat(F.lit("class_"), F.col("_s.i").cast("string")).alias("class_name"),
        F.col("_s.p").alias("probability"),
    )


def multiclass_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.multiclass_log_loss(_embeddings(spark, data_dir), "label", "embedding", n_classes=10)


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every vector by L2, L1 and cosine distance."""
    v = _vectors(spark, data_dir)
    out = vectors.knn(v, v, k=5, metrics=("l2", "l1", "cosine"))
    return out.select(F.col("query_id").alias("vec_id"), "metric", "rank", "neighbour_id", "distance")


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.centroid_distances(_embeddings(spark, data_dir), "vec_id", "label", "embedding")


def center_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.center_and_scale(_embeddings(spark, data_dir), "vec_id", "embedding")


def project_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.project_2d(_embeddings(spark, data_dir), "vec_id", "embedding")


def neighbour_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric perplexity-30 affinities over each vector's 90 nearest others (squared L2)."""
    v = _vectors(spark, data_dir)
    near = vectors.knn(v, v, k=90, metrics=("l2_squared",))
    n = v.agg(F.count(F.lit(1))).scalar()
    return vectors.neighbour_affinities(near, n, perplexity=30.0)


def embedding_tsne_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on a map that keeps near neighbours near; it starts from the two leading principal components."""
    start = vectors.project_2d(_embeddings(spark, data_dir).where(F.col("embedding").isNotNull()), "vec_id", "embedding")
    placed = neighbour_map.map_neighbours(neighbour_affinities(spark, data_dir), start.withColumnRenamed("vec_id", "id"))
    return placed.withColumnRenamed("id", "vec_id")


def landmark_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector at the plain mean position of its 5 nearest landmarks (vec_id divisible by 10)."""
    v = _vectors(spark, data_dir)
    landmarks = v.where(F.col("id") % 10 == 0)
    near = vectors.knn(v, landmarks, k=5, metrics=("l2",), exclude_self=False)
    pos = landmarks.select(F.col("id").alias("neighbour_id"), F.col("vec")[0].alias("_x"), F.col("vec")[1].alias("_y"))
    placed = near.join(pos, "neighbour_id", "inner")
    return placed.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.avg(F.col("_x").cast("double")).alias("x"), F.avg(F.col("_y").cast("double")).alias("y")
    )


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 1: does the label of the nearest other labelled vector (L2) match?"""
    v = _vectors(spark, data_dir).where(F.col("label").isNotNull())
    near = vectors.knn(v, v, k=5, metrics=("l2",))
    labels = v.select(F.col("id").alias("neighbour_id"), F.col("label").alias("_pred"))
    lists = near.join(labels, "neighbour_id").groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "_pred"))).alias("_l")
    )
    preds = lists.select(F.col("query_id").alias("id"), F.array_distinct(F.transform("_l", lambda s: s["_pred"])).alias("predicted"))
    k = 1
    scored = v.join(preds, "id", "left").select(
        "label", F.slice(F.coalesce("predicted", F.array().cast("array<int>")), 1, k).alias("top")
    )
    out = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.size(F.array_intersect("top", F.array(F.col("label"))))).alias("hits"),
        F.sum(F.size("top")).alias("_made"),
    )
    return out.select(
        F.lit(k).alias("k"), "n", F.col("hits").cast("long"),
        metrics.ratio(F.col("hits"), F.col("_made")).alias("precision"), metrics.ratio(F.col("hits"), F.col("n")).alias("recall"),
    )


def mmr_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector as a query: 10 of its 20 most cosine-similar others, re-ranked by MMR (lambda 0.5)."""
    v = _vectors(spark, data_dir)
    near = vectors.knn(v, v, k=20, metrics=("cosine",))
    cand = near.join(v.select(F.col("id").alias("neighbour_id"), F.col("vec").alias("_v")), "neighbour_id")
    lists = cand.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour_id", "distance", "_v"))).alias("_l"))

    @F.pandas_udf("array<long>")
    def rerank(items: pd.Series) -> pd.Series:
        out = []
        for lst in items:
            ids = np.array([it["neighbour_id"] for it in lst])
            sims = np.array([np.nan if it["distance"] is None else 1.0 - it["distance"] for it in lst])
            vecs = np.stack([np.asarray(it["_v"], dtype=np.float64) for it in lst]) if len(lst) else np.zeros((0, 0))
            norms = np.linalg.norm(vecs, axis=1) if len(lst) else np.zeros(0)
            with np.errstate(divide="ignore", invalid="ignore"):
                cs = (vecs @ vecs.T) / np.outer(norms, norms) if len(lst) else np.zeros((0, 0))
            cs = np.nan_to_num(cs, nan=0.0)
            out.append(vectors.mmr_select(np.nan_to_num(sims, nan=-np.inf), ids, cs, 10, 0.5))
        return pd.Series(out)

    picked = lists.select("query_id", F.posexplode(rerank(F.col("_l"))).alias("_r", "vec_id"))
    return picked.select("query_id", (F.col("_r") + 1).cast("int").alias("rank"), "vec_id")


def dense_weight(i: Column, j: Column) -> Column:
    """The fixed encoder weight W[i][j] = ((3i + 7j) mod 11 - 5) / 10."""
    return ((F.lit(3) * i + F.lit(7) * j) % 11 - 5).cast("double") / 10.0


def dense_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed 8-unit selu encoder with tied (transposed) linear decoder, in double precision."""
    return vectors.tied_dense_forward(_embeddings(spark, data_dir), "vec_id", "embedding", 8, dense_weight)


def dense_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 8-unit encoder's output for every vector under each activation function."""
    rows = _embeddings(spark, data_dir).select("vec_id", vectors.dense_layer(F.col("embedding"), 8, dense_weight, "none").alias("sums"))
    rows = materialize(rows, "dense-sums")
    each = [F.struct(F.lit(name).alias("activation"), F.transform("sums", f).alias("hidden")) for name, f in vectors.ACTIVATIONS.items()]
    return rows.select("vec_id", F.explode(F.array(*each)).alias("_a")).select("vec_id", "_a.*")


def _make_dense_model():
    """Load the model once per Python worker: here the fixed tied encoder as NumPy matrices."""
    cache: dict[int, np.ndarray] = {}

    def predict(x: np.ndarray) -> dict:
        d = x.shape[1]
        if d not in cache:
            i = np.arange(8)[:, None]
            j = np.arange(d)[None, :]
            cache[d] = (((3 * i + 7 * j) % 11) - 5) / 10.0
        w = cache[d]
        z = x.astype(np.float64) @ w.T
        h = np.where(z > 0, 1.0507009873554805 * z, 1.0507009873554805 * 1.6732632423543772 * np.expm1(z))
        return {"hidden": h, "output": h @ w}

    return predict


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vector with a caller-supplied model, loaded once per worker, in batches of 64."""
    e = _embeddings(spark, data_dir)
    dim = e.select(F.size("embedding")).first()[0] if not e.isEmpty() else 64
    score = predict_batch_udf(
        _make_dense_model,
        return_type=T.StructType(
            [T.StructField("hidden", T.ArrayType(T.DoubleType())), T.StructField("output", T.ArrayType(T.DoubleType()))]
        ),
        batch_size=64,
        input_tensor_shapes=[[dim]],
    )
    out = e.select("vec_id", score(F.col("embedding").cast("array<double>")).alias("_s"))
    return out.select("vec_id", "_s.hidden", "_s.output")


def linear_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic head on frozen vectors, trained for 15 epochs of one pass each; the best epoch is kept.

    The best epoch's validation confusion matrix and weights are written out.
    """
    e = _embeddings(spark, data_dir).where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    parts = weighted_split(e, "label", "vec_id", [0.7, 0.3], ["train", "valid"])
    data = materialize(parts.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vec"), "split"), "probe-vectors")
    epochs = softmax_head.fit(data, "vec", "label", epochs=15)
    best_accuracy = max(e.accuracy for e in epochs)
    best = next(e for e in epochs if e.accuracy == best_accuracy)
    folder = run_dir(spark, "linear_probe")
    weights = [(int(c), w.tolist()) for c, w in zip(best.classes, best.weights, strict=True)]
    spark.createDataFrame(weights, "label long, weights array<double>").write.parquet(f"{folder}/model")
    predicted = softmax_head.predict(best, F.col("vec"))
    scored = data.where("split = 'valid'").select(F.col("label").cast("int").alias("truth"), predicted.cast("int").alias("predicted"))
    metrics.confusion_matrix(scored, "truth", "predicted", [int(c) for c in best.classes]).write.parquet(f"{folder}/confusion")
    out = [(e.number, e.loss, e.accuracy, e is best) for e in epochs]
    return spark.createDataFrame(out, "epoch int, train_loss double, val_accuracy double, best boolean")


def knn_join_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 5 nearest other vectors of every vector by L2 distance; recall on a sample is stored beside them."""
    v = _vectors(spark, data_dir).select("id", F.col("vec").cast("array<double>").alias("vec"))
    folder = run_dir(spark, "knn_join_approximate")
    neighbours.nearest_approximate(v, k=5, seed=SEED).write.parquet(f"{folder}/neighbours")
    found = spark.read.parquet(f"{folder}/neighbours")
    neighbours.measure_recall(found, v, k=5).write.parquet(f"{folder}/recall")
    return found.select(F.col("id").alias("vec_id"), "rank", "neighbour_id", "distance")


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.

_IMAGES = """
img AS (SELECT vec_id, 'class_' || label AS label, 8 AS height, 8 AS width, 3 AS channels,
               list_transform(range(0, 192), lambda i: g[((i // 3) + i % 3) % 64 + 1])::INT[] AS pixels
        FROM (SELECT vec_id, label, list_transform(embedding, lambda x: least(greatest(floor(128 + 255 * x::DOUBLE), 0), 255)::INT) AS g
              FROM embeddings WHERE len(embedding) = 64))"""

EMBEDDING_IMAGES_SQL = f"WITH {_IMAGES} SELECT * FROM img"

GRAY_IMAGES_SQL = f"""
WITH {_IMAGES}
SELECT vec_id, list_transform(range(0, 64), lambda p: 0.299::DOUBLE * pixels[p * 3 + 1] + 0.587::DOUBLE * pixels[p * 3 + 2] + 0.114::DOUBLE * pixels[p * 3 + 3]) AS gray
FROM img
"""

NORMALIZED_TENSORS_SQL = f"""
WITH {_IMAGES}
SELECT vec_id, list_transform(range(0, 192), lambda i:
         (pixels[(i % 64) * 3 + (i // 64) + 1] / 255.0 - [0.485, 0.456, 0.406][(i // 64) + 1]) / [0.229, 0.224, 0.225][(i // 64) + 1]) AS tensor
FROM img
"""

CENTER_CROP_SQL = f"""
WITH {_IMAGES}
SELECT vec_id, 6 AS height, 6 AS width,
       list_transform(range(0, 108), lambda i: pixels[(((i // 18) + 1) * 8 + ((i // 3) % 6) + 1) * 3 + (i % 3) + 1]) AS pixels
FROM img
"""

K_MAX_POOL_SQL = """
SELECT vec_id, list_transform(list_sort(list_transform(list_slice(list_sort(
           list_transform(embedding, lambda x, i: {'nx': -x, 'i': i, 'x': x})), 1, 3), lambda s: {'i': s.i, 'x': s.x})),
         lambda s: s.x) AS pooled
FROM embeddings
"""

_SOFTMAX = """
sm AS (SELECT vec_id, label, list_transform(e, lambda s: exp(s - list_max(e)) / list_sum(list_transform(e, lambda t: exp(t - list_max(e))))) AS p
       FROM (SELECT vec_id, label, embedding::DOUBLE[] AS e FROM embeddings))"""

TOP_CLASS_PROBABILITIES_SQL = f"""
WITH {_SOFTMAX},
c AS (SELECT vec_id, unnest(p) AS probability, unnest(range(0, len(p))) AS i FROM sm),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY probability DESC, i) AS rank FROM c)
SELECT vec_id, rank::INT AS rank, 'class_' || i AS class_name, probability FROM r WHERE rank <= 5
"""

MULTICLASS_LOG_LOSS_SQL = """
WITH s AS (SELECT label, embedding[1:10]::DOUBLE[] AS e FROM embeddings WHERE label BETWEEN 0 AND 9 AND embedding IS NOT NULL),
p AS (SELECT exp(e[label + 1] - list_max(e)) / list_sum(list_transform(e, lambda t: exp(t - list_max(e)))) AS p FROM s)
SELECT count(*) AS n, avg(-ln(greatest(p, 1e-15))) AS log_loss FROM p
"""

_PAIRS = """
v AS (SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings WHERE embedding IS NOT NULL),
d AS (SELECT a.vec_id, b.vec_id AS neighbour_id,
             sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS l2,
             list_sum(list_transform(list_zip(a.e, b.e), lambda z: abs(z[1] - z[2]))) AS l1,
             CASE WHEN list_sum(list_transform(a.e, lambda x: x * x)) = 0 OR list_sum(list_transform(b.e, lambda x: x * x)) = 0 THEN NULL
                  ELSE 1 - list_sum(list_transform(list_zip(a.e, b.e), lambda z: z[1] * z[2]))
                       / (sqrt(list_sum(list_transform(a.e, lambda x: x * x))) * sqrt(list_sum(list_transform(b.e, lambda x: x * x)))) END AS cosine
      FROM v a JOIN v b ON a.vec_id <> b.vec_id)"""

KNN_SQL = f"""
WITH {_PAIRS},
m AS (SELECT vec_id, 'l2' AS metric, neighbour_id, l2 AS distance FROM d
      UNION ALL SELECT vec_id, 'l1', neighbour_id, l1 FROM d
      UNION ALL SELECT vec_id, 'cosine', neighbour_id, cosine FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id, metric ORDER BY distance ASC NULLS LAST, neighbour_id) AS rank FROM m)
SELECT vec_id, metric, rank::INT AS rank, neighbour_id, distance FROM r WHERE rank <= 5
"""

CENTROID_DISTANCES_SQL = """
WITH c AS (SELECT label, unnest(embedding)::DOUBLE AS x, unnest(range(0, len(embedding))) AS pos FROM embeddings),
m AS (SELECT label, pos, avg(x) AS m FROM c GROUP BY ALL),
cen AS (SELECT label, list(m ORDER BY pos) AS centroid FROM m GROUP BY label),
z AS (SELECT e.vec_id, e.label, CASE WHEN e.embedding IS NOT NULL THEN list_transform(list_zip(e.embedding::DOUBLE[], cen.centroid), lambda p: p[1] - p[2]) END AS d
      FROM embeddings e JOIN cen ON e.label IS NOT DISTINCT FROM cen.label)
SELECT vec_id, label, list_sum(list_transform(d, lambda x: abs(x))) AS l1, sqrt(list_sum(list_transform(d, lambda x: x * x))) AS l2,
       list_sum(list_transform(d, lambda x: x * x)) AS l2_squared
FROM z
"""

CENTER_AND_SCALE_SQL = """
WITH c AS (SELECT unnest(embedding)::DOUBLE AS x, unnest(range(0, len(embedding))) AS pos FROM embeddings),
m AS (SELECT list(m ORDER BY pos) AS means FROM (SELECT pos, avg(x) AS m FROM c GROUP BY pos)),
z AS (SELECT vec_id, CASE WHEN embedding IS NOT NULL THEN list_transform(list_zip(embedding::DOUBLE[], means), lambda p: p[1] - p[2]) END AS centred
      FROM embeddings, m),
peak AS (SELECT max(list_max(centred)) AS peak FROM z)
SELECT vec_id, CASE WHEN peak = 0 THEN centred ELSE list_transform(centred, lambda x: x / peak) END AS scaled FROM z, peak
"""

LANDMARK_POSITIONS_SQL = """
WITH v AS (SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings WHERE embedding IS NOT NULL),
l AS (SELECT vec_id, e FROM v WHERE vec_id % 10 = 0),
d AS (SELECT a.vec_id, b.vec_id AS lid, b.e[1] AS x, b.e[2] AS y,
             sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS dist FROM v a, l b),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY dist, lid) AS rank FROM d)
SELECT vec_id, avg(x) AS x, avg(y) AS y FROM r WHERE rank <= 5 GROUP BY vec_id
"""

NEAREST_LABEL_ACCURACY_SQL = """
WITH v AS (SELECT vec_id, label, embedding::DOUBLE[] AS e FROM embeddings WHERE label IS NOT NULL),
d AS (SELECT a.vec_id, a.label, b.label AS pred, b.vec_id AS nid,
             sqrt(list_sum(list_transform(list_zip(a.e, b.e), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS dist
      FROM v a JOIN v b ON a.vec_id <> b.vec_id WHERE a.e IS NOT NULL AND b.e IS NOT NULL),
f AS (SELECT vec_id, label, pred FROM d QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY dist, nid) = 1),
agg AS (SELECT (SELECT count(*) FROM v) AS n, count(*) FILTER (label = pred) AS hits, count(*) AS made FROM f)
SELECT 1 AS k, n, hits, CASE WHEN made = 0 THEN 0 ELSE hits / made END AS precision,
       CASE WHEN n = 0 THEN 0 ELSE hits / n END AS recall FROM agg
"""

TIED_DENSE_FORWARD_SQL = """
WITH v AS (SELECT vec_id, embedding::DOUBLE[] AS x FROM embeddings),
z AS (SELECT vec_id, x, list_transform(range(0, 8), lambda i:
         list_sum(list_transform(x, lambda xv, j: xv * ((((3 * i + 7 * (j - 1)) % 11) - 5) / 10.0)))) AS zs FROM v),
h AS (SELECT vec_id, x, list_transform(zs, lambda z: CASE WHEN z > 0 THEN 1.0507009873554805 * z
         ELSE 1.0507009873554805 * 1.6732632423543772 * (exp(z) - 1) END) AS hidden FROM z)
SELECT vec_id, hidden, list_transform(range(0, len(x)), lambda j:
         list_sum(list_transform(hidden, lambda hv, i: hv * ((((3 * (i - 1) + 7 * j) % 11) - 5) / 10.0)))) AS output
FROM h
"""
