"""Airline delays: the training table, its splits and bags, and tree models of the delay label.

Input: the `flights` table (one row per scheduled flight; exact repeats occur
and count as separate rows; cancelled and diverted flights have no delay).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import metrics, models
from kiln.operators.encoders import encode, first_appearance_dictionary, narrow_ints
from kiln.operators.ranking import add_position
from kiln.operators.splits import bootstrap_bags, random_split
from kiln.sources.tables import read_table
from kiln.sources.workspace import materialize, run_dir

SEED = 42
NARROW = ["year", "month", "day_of_month", "day_of_week", "crs_dep_time", "crs_arr_time", "flight_num", "distance"]
FEATURES = NARROW + ["carrier_id", "origin_id", "dest_id"]
ROW_ORDER = ["year", "month", "day_of_month", "crs_dep_time", "unique_carrier", "flight_num", "origin", "dest"]
ALL_COLUMNS = ROW_ORDER + ["day_of_week", "crs_arr_time", "actual_elapsed_time", "distance", "diverted", "arr_delay"]


def _row_order_key() -> Column:
    """A number that never decreases along ROW_ORDER (date, then departure time)."""
    return (
        F.col("year").cast("double") * 1e8
        + F.col("month").cast("double") * 1e6
        + F.col("day_of_month").cast("double") * 1e4
        + F.col("crs_dep_time").cast("double")
    )


def delay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with a known arrival delay, each with its row number r in first-appearance order."""
    flights = read_table(spark, data_dir, "flights").where(F.col("arr_delay").isNotNull())
    keyed = flights.withColumn("_order_key", _row_order_key())
    numbered = add_position(keyed, [F.col(c) for c in ALL_COLUMNS], "_order_key", name="r")
    return materialize(numbered.drop("_order_key"), "flights_numbered")


def build_delay_dataset(spark: SparkSession, data_dir: str, keep_row_number: bool = False) -> DataFrame:
    rows = delay_rows(spark, data_dir)
    order = [F.col("r")]
    key = F.col("r")
    n = rows.agg(F.count(F.lit(1)) + 1).scalar()  # r lies in [0, n)
    carriers = first_appearance_dictionary(rows, ["unique_carrier"], key, order, key_bound=n)
    airports = first_appearance_dictionary(rows, ["origin", "dest"], key, order, key_bound=n)
    folder = run_dir(spark, "flights_dictionaries")
    carriers.write.parquet(f"{folder}/carrier")
    airports.write.parquet(f"{folder}/airport")
    carriers = spark.read.parquet(f"{folder}/carrier")
    airports = spark.read.parquet(f"{folder}/airport")
    coded = encode(rows, "unique_carrier", carriers, "carrier_id")
    coded = encode(coded, "origin", airports, "origin_id")
    coded = encode(coded, "dest", airports, "dest_id")
    coded = narrow_ints(coded, NARROW).withColumn("label", F.when(F.col("arr_delay") > 0, 1).otherwise(0))
    cols = NARROW + ["carrier_id", "origin_id", "dest_id", "label"]
    return coded.select(*(cols + (["r", "arr_delay"] if keep_row_number else [])))


def flights_delay_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay label, integer-coded carrier and airports (dictionaries saved for reuse), smallint features."""
    return build_delay_dataset(spark, data_dir)


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    data = build_delay_dataset(spark, data_dir, keep_row_number=True)
    return random_split(data, ["r"], [0.6, 0.8], ["train", "valid", "test"], seed=SEED)


def flights_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded shuffle cut 60/20/20 into train, valid and test."""
    cols = NARROW + ["carrier_id", "origin_id", "dest_id", "label", "split"]
    return split_dataset(spark, data_dir).select(*cols)


def flights_bootstrap_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bags of Poisson(0.6) copies per row, keyed by the row number r."""
    data = build_delay_dataset(spark, data_dir, keep_row_number=True)
    return bootstrap_bags(data, "r", n_bags=10, frac=0.6, seed=SEED).select("bag", "r", "copies")


def flights_split_impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini impurity and entropy of the delay label per origin airport."""
    return metrics.split_impurity(build_delay_dataset(spark, data_dir), "origin_id", "label")


def prediction_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip a stand-in delay probability to [0.0001, 0.9999] and compute each row's log loss term."""
    data = build_delay_dataset(spark, data_dir)
    s = F.col("crs_dep_time") / F.lit(2400.0)
    clipped = metrics.clip(s, 0.0001, 0.9999)
    y = F.col("label").cast("double")
    loss = -(y * F.log(clipped) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - clipped))
    return data.select("label", s.alias("s"), clipped.alias("clipped"), loss.alias("loss"))


def _model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.with_missing_as(split_dataset(spark, data_dir), FEATURES).cache()


def _test_quality(scored: DataFrame, label: str = "label", prob: str = "probability_1") -> DataFrame:
    pred = scored.withColumn("_pred", F.when(F.col(prob) > 0.5, 1).otherwise(0))
    rates = metrics.binary_metrics(pred, label, "_pred")
    auc = metrics.roc_auc(pred, label, prob).select("auc")
    return rates.select("*", auc.scalar().alias("auc"))


def flights_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 Gini tree: its depth, leaf count and test accuracy."""
    data = _model_frame(spark, data_dir)
    model = models.fit_pipeline(data.where("split = 'train'"), FEATURES, models.classifier("tree", "label", max_depth=5))
    depth, leaves = models.tree_shape(model)
    scored = models.positive_probability(model, data.where("split = 'test'"))
    q = _test_quality(scored)
    return q.select(F.lit(depth).alias("depth"), F.lit(leaves).alias("leaves"), F.col("accuracy").alias("test_accuracy"))


def flights_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest with 60% bootstrap bags per tree: test AUC and accuracy."""
    n_trees = 20
    data = _model_frame(spark, data_dir)
    model = models.fit_pipeline(
        data.where("split = 'train'"), FEATURES, models.classifier("forest", "label", max_depth=8, rounds=n_trees)
    )
    q = _test_quality(models.positive_probability(model, data.where("split = 'test'")))
    return q.select(F.lit(n_trees).alias("n_trees"), "auc", "accuracy")


def flights_delay_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (200 rounds) on train; AUC, rates and training time on test."""
    data = _model_frame(spark, data_dir)
    train = data.where("split = 'train'")
    started = time.time()
    model = models.fit_pipeline(train, FEATURES, models.classifier("boosted", "label", max_depth=5, rounds=200))
    seconds = time.time() - started
    test = data.where("split = 'test'")
    q = _test_quality(models.positive_probability(model, test))
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return q.select(
        n_train.alias("n_train"), F.col("n").alias("n_test"), "auc", "accuracy", "precision", "recall", "f1",
        F.lit(seconds).alias("train_seconds"),
    )


def flights_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree regressor of delay minutes, clipped to the train range, against the train mean."""
    data = _model_frame(spark, data_dir).withColumn("delay", F.col("arr_delay").cast("double"))
    train = data.where("split = 'train'")
    model = models.fit_boosted_regressor(train, FEATURES, "delay", rounds=50)
    lo = train.agg(F.min("delay")).scalar()
    hi = train.agg(F.max("delay")).scalar()
    mean = train.agg(F.avg("delay")).scalar()
    scored = model.transform(data.where("split = 'test'")).drop(models.FEATURES)
    clipped = F.least(F.greatest(F.col("prediction"), lo), hi)
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(clipped - F.col("delay"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(mean - F.col("delay"), 2))).alias("baseline_rmse"),
    )


def flights_decision_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-5 tree on (crs_dep_time, distance) evaluated over a 200 x 200 grid spanning the train range."""
    feats = ["crs_dep_time", "distance"]
    train = _model_frame(spark, data_dir).where("split = 'train'")
    model = models.fit_pipeline(train, feats, models.classifier("tree", "label", max_depth=5))
    known = [F.when(F.col(c) >= 0, F.col(c)) for c in feats]  # missing values were filled with -1
    b = train.agg(*[F.min(k).alias(f"{c}_lo") for c, k in zip(feats, known, strict=True)], *[F.max(c).alias(f"{c}_hi") for c in feats]).first()
    n = 200
    grid = spark.range(n * n).select((F.col("id") / n).cast("int").alias("i"), (F.col("id") % n).cast("int").alias("j"))

    def axis(c: str, idx: str) -> Column:
        lo, hi = float(b[f"{c}_lo"]) - 1, float(b[f"{c}_hi"]) + 1
        return (F.lit(lo) + F.lit(hi - lo) * F.col(idx) / F.lit(n - 1)).cast("double")

    points = grid.select("i", "j", axis("crs_dep_time", "i").alias("crs_dep_time"), axis("distance", "j").alias("distance"))
    scored = model.transform(points)
    return scored.select("i", "j", "crs_dep_time", "distance", F.col("prediction").cast("int").alias("predicted"))


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.

_DATASET = """
f AS (SELECT * FROM flights WHERE arr_delay IS NOT NULL),
rn AS (SELECT f.*, row_number() OVER (ORDER BY year NULLS FIRST, month NULLS FIRST, day_of_month NULLS FIRST,
          crs_dep_time NULLS FIRST, unique_carrier NULLS FIRST, flight_num NULLS FIRST, origin NULLS FIRST,
          dest NULLS FIRST, day_of_week NULLS FIRST, crs_arr_time NULLS FIRST, actual_elapsed_time NULLS FIRST,
          distance NULLS FIRST, diverted NULLS FIRST, arr_delay NULLS FIRST) - 1 AS r FROM f),
car AS (SELECT unique_carrier AS value, row_number() OVER (ORDER BY min(r)) - 1 AS id
        FROM rn WHERE unique_carrier IS NOT NULL GROUP BY unique_carrier),
ap0 AS (SELECT origin AS value, 0 AS pos, r FROM rn UNION ALL SELECT dest, 1, r FROM rn),
ap AS (SELECT value, row_number() OVER (ORDER BY min(pos * 1e12 + r)) - 1 AS id
       FROM ap0 WHERE value IS NOT NULL GROUP BY value),
d AS (SELECT TRY_CAST(year AS SMALLINT) AS year, TRY_CAST(month AS SMALLINT) AS month,
             TRY_CAST(day_of_month AS SMALLINT) AS day_of_month, TRY_CAST(day_of_week AS SMALLINT) AS day_of_week,
             TRY_CAST(crs_dep_time AS SMALLINT) AS crs_dep_time, TRY_CAST(crs_arr_time AS SMALLINT) AS crs_arr_time,
             TRY_CAST(flight_num AS SMALLINT) AS flight_num, TRY_CAST(distance AS SMALLINT) AS distance,
             car.id::INT AS carrier_id, o.id::INT AS origin_id, de.id::INT AS dest_id,
             CASE WHEN arr_delay > 0 THEN 1 ELSE 0 END AS label, r
      FROM rn LEFT JOIN car ON rn.unique_carrier = car.value LEFT JOIN ap o ON rn.origin = o.value
      LEFT JOIN ap de ON rn.dest = de.value)"""

_COLUMNS = "year, month, day_of_month, day_of_week, crs_dep_time, crs_arr_time, flight_num, distance, carrier_id, origin_id, dest_id, label"

DELAY_DATASET_SQL = f"WITH {_DATASET} SELECT {_COLUMNS} FROM d"

DELAY_RANDOM_SPLIT_SQL = f"""
WITH {_DATASET},
u AS (SELECT d.*, row_number() OVER (ORDER BY ('0x' || substr(md5('42:random_split:' || r), 1, 8))::BIGINT, r) - 1 AS pos,
             count(*) OVER () AS n FROM d)
SELECT {_COLUMNS}, CASE WHEN pos < floor(0.6::DOUBLE * n) THEN 'train' WHEN pos < floor(0.8::DOUBLE * n) THEN 'valid'
                        ELSE 'test' END AS split
FROM u
"""

BOOTSTRAP_BAGS_SQL = f"""
WITH {_DATASET},
cdf AS (SELECT sum(exp(-0.6) * pow(0.6, k) / gamma(k + 1)) OVER (ORDER BY k) AS c FROM range(0, 40) t(k)),
b AS (SELECT bag::INT AS bag, r, ('0x' || substr(md5('42:bootstrap:' || bag || ':' || r), 1, 8))::BIGINT / 4294967296.0 AS u
      FROM d, range(0, 10) t(bag)),
c AS (SELECT bag, r, (SELECT count(*) FROM cdf WHERE cdf.c <= b.u)::INT AS copies FROM b)
SELECT bag, r, copies FROM c WHERE copies > 0
"""

DELAY_SPLIT_IMPURITY_SQL = f"""
WITH {_DATASET},
g AS (SELECT origin_id, count(*) AS n, count(*) FILTER (label = 1) AS n_delayed FROM d GROUP BY origin_id)
SELECT origin_id, n, n_delayed, 1 - pow(1 - n_delayed / n, 2) - pow(n_delayed / n, 2) AS gini,
       CASE WHEN n_delayed = n THEN 0 ELSE -(1 - n_delayed / n) * log2(1 - n_delayed / n) END
       + CASE WHEN n_delayed = 0 THEN 0 ELSE -(n_delayed / n) * log2(n_delayed / n) END AS entropy
FROM g
"""

PREDICTION_CLIP_SQL = f"""
WITH {_DATASET},
s AS (SELECT label, crs_dep_time / 2400.0 AS s FROM d),
c AS (SELECT label, s, CASE WHEN s IS NULL THEN NULL WHEN s < 0.0001 THEN 0.0001 WHEN s > 0.9999 THEN 0.9999 ELSE s END AS clipped FROM s)
SELECT label, s, clipped, -(label * ln(clipped) + (1 - label) * ln(1 - clipped)) AS loss FROM c
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best test AUC per data set (fraud, delay) and model family (boosted, forest, tree) over depths 4 and 6."""
    from kiln.plans import fraud

    tasks = {
        "fraud": (fraud._model_frame(fraud.split_transactions(spark, data_dir)), fraud.FEATURES, "label"),
        "delay": (models.with_missing_as(split_dataset(spark, data_dir), FEATURES), FEATURES, "label"),
    }
    rows = []
    for dataset, (frame, feats, label) in tasks.items():
        frame = frame.cache()
        train = frame.where("split = 'train'")
        test = frame.where("split = 'test'")
        for family in ("boosted", "forest", "tree"):
            best = None
            for depth in (4, 6):
                model = models.fit_pipeline(train, feats, models.classifier(family, label, max_depth=depth, rounds=10))
                auc = metrics.roc_auc(models.positive_probability(model, test), label, "probability_1").first()["auc"]
                if auc is not None and (best is None or auc > best):
                    best = auc
            rows.append((dataset, family, best))
        frame.unpersist()
    scores = spark.createDataFrame(rows, "dataset string, family string, auc double")
    wide = scores.groupBy("dataset").pivot("family", ["boosted", "forest", "tree"]).agg(F.max("auc"))
    best_model = F.sort_array(
        F.array(*[F.struct((-F.coalesce(F.col(f), F.lit(-1.0))).alias("s"), F.lit(f).alias("f")) for f in ("boosted", "forest", "tree")])
    )[0]["f"]
    return wide.select("dataset", "boosted", "forest", "tree", best_model.alias("best_model"))
