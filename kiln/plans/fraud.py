"""Card fraud: evaluation of a fixed risk rule, stratified hold-out, and the trained model.

Input: the `card_txns` table (one row per exported transaction; a txn_id may be
exported more than once, as exact copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import metrics
from kiln.operators.splits import stratified_split
from kiln.sources.tables import read_table

SEED = 42
TEST_SHARE = 0.2
V_COLUMNS = [f"v{i}" for i in range(1, 29)]


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per txn_id (repeated exports are exact copies)."""
    return read_table(spark, data_dir, "card_txns").dropDuplicates(["txn_id"])


def rule_probability(v14: Column) -> Column:
    """The fixed risk rule: a logistic curve of component v14."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(v14 + F.lit(4.0)))


def rule_prediction(v14: Column, threshold: float = 0.5) -> Column:
    return F.when(rule_probability(v14) > threshold, 1).otherwise(0)


def split_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions with their stratified train/test assignment."""
    return stratified_split(distinct_transactions(spark, data_dir), "txn_id", "class", test=TEST_SHARE, seed=SEED)


def fraud_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct txn_id with its class and 'train'/'test' split."""
    return split_transactions(spark, data_dir).select("txn_id", F.col("class").cast("int"), "split")


def heldout_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the fixed rule is on the held-out transactions, in one row."""
    test = split_transactions(spark, data_dir).where(F.col("split") == "test")
    scored = test.select(
        F.col("class").alias("y"),
        rule_probability(F.col("v14")).alias("p"),
        rule_prediction(F.col("v14")).alias("pred"),
    )
    rates = metrics.binary_metrics(scored, "y", "pred").select(
        F.col("n").alias("n_test"),
        (F.col("tp") + F.col("fn")).alias("n_test_fraud"),
        "accuracy",
        "precision",
        "recall",
        "f1",
    )
    auc = metrics.roc_auc(scored, "y", "p").select("auc")
    return rates.select("*", auc.scalar().alias("auc"))


def _rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = distinct_transactions(spark, data_dir)
    return txns.select(
        "txn_id",
        "time_s",
        F.col("class").cast("int").alias("y"),
        rule_probability(F.col("v14")).alias("p"),
        rule_prediction(F.col("v14")).alias("pred"),
        "v14",
    )


def fraud_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule quality overall (day NULL) and per day of the two-day window."""
    scored = _rule_scored(spark, data_dir).withColumn("day", F.floor(F.col("time_s") / 86400).cast("int"))
    out = metrics.binary_metrics(scored, "y", "pred", by=["day"], with_total=True)
    return out.select("day", "n", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def fraud_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_rule_scored(spark, data_dir), "y", "pred", classes=[0, 1])


def fraud_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.log_loss(_rule_scored(spark, data_dir), "y", "p")


def fraud_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the score -v14 rounded to 2 decimals, so that tied scores occur."""
    scored = _rule_scored(spark, data_dir).withColumn("s", F.round(-F.col("v14"), 2))
    return metrics.roc_auc(scored, "y", "s")


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    thresholds = [round(0.1 * i, 1) for i in range(1, 10)]
    out = metrics.threshold_sweep(_rule_scored(spark, data_dir), "y", "p", thresholds)
    return out.select("threshold", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def elementwise_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise products and transcendental expressions of v1..v5, one row per exported row."""
    t = read_table(spark, data_dir, "card_txns")
    a, b, c, d, e = (F.col(f"v{i}") for i in range(1, 6))
    return t.select(
        "txn_id",
        (a * b).alias("ab"),
        (a * b * c).alias("abc"),
        (a * b * c * d * e).alias("abcde"),
        (a * F.exp(b)).alias("a_exp_b"),
        (a * F.sin(b)).alias("a_sin_b"),
        (a * F.exp(b) * F.sin(c)).alias("a_exp_b_sin_c"),
    )


# Reference SQL (DuckDB dialect) stating the same results over the raw tables.

_DISTINCT_TXNS = "t AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id) = 1)"

_STRATIFIED = (
    _DISTINCT_TXNS
    + """,
c AS (SELECT class, count(*) AS n_c FROM t GROUP BY class),
q0 AS (SELECT class, n_c, floor(0.2 * n_c)::BIGINT AS base, 0.2 * n_c - floor(0.2 * n_c) AS rem FROM c),
q AS (SELECT class, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, class)
        <= ceil(0.2 * sum(n_c) OVER ()) - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT t.*, row_number() OVER (PARTITION BY class
        ORDER BY ('0x' || substr(md5('42:stratified:' || txn_id), 1, 8))::BIGINT, txn_id) - 1 AS pos FROM t),
s AS (SELECT r.*, CASE WHEN pos < quota THEN 'test' ELSE 'train' END AS split FROM r JOIN q USING (class))"""
)

STRATIFIED_SPLIT_SQL = f"WITH {_STRATIFIED} SELECT txn_id, class, split FROM s"

HELDOUT_RULE_QUALITY_SQL = f"""
WITH {_STRATIFIED},
x AS (SELECT class AS y, 1 / (1 + exp(v14 + 4)) AS p,
             CASE WHEN 1 / (1 + exp(v14 + 4)) > 0.5 THEN 1 ELSE 0 END AS pred FROM s WHERE split = 'test'),
m AS (SELECT count(*) AS n, count(*) FILTER (y = 1 AND pred = 1) AS tp, count(*) FILTER (y = 0 AND pred = 1) AS fp,
             count(*) FILTER (y = 1 AND pred = 0) AS fn, count(*) FILTER (y = 0 AND pred = 0) AS tn FROM x),
pairs AS (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins,
                 count(*) AS n_pairs FROM x a JOIN x b ON a.y = 1 AND b.y = 0)
SELECT n AS n_test, tp + fn AS n_test_fraud,
       CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN n_pairs = 0 THEN NULL ELSE wins / n_pairs END AS auc
FROM m, pairs
"""

RULE_METRICS_BY_DAY_SQL = f"""
WITH {_DISTINCT_TXNS},
x AS (SELECT floor(time_s / 86400)::INT AS day, class AS y,
             CASE WHEN 1 / (1 + exp(v14 + 4)) > 0.5 THEN 1 ELSE 0 END AS pred FROM t),
g AS (SELECT day, count(*) AS n, count(*) FILTER (y = 1 AND pred = 1) AS tp, count(*) FILTER (y = 0 AND pred = 1) AS fp,
             count(*) FILTER (y = 1 AND pred = 0) AS fn, count(*) FILTER (y = 0 AND pred = 0) AS tn
      FROM x GROUP BY GROUPING SETS ((day), ()))
SELECT day, n, tp, fp, fn, tn,
       CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM g
"""

RULE_CONFUSION_MATRIX_SQL = f"""
WITH {_DISTINCT_TXNS},
x AS (SELECT class AS truth, CASE WHEN 1 / (1 + exp(v14 + 4)) > 0.5 THEN 1 ELSE 0 END AS predicted FROM t),
grid AS (SELECT a.v AS truth, b.v AS predicted FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) b(v)),
c AS (SELECT g.truth, g.predicted, count(x.truth) AS count FROM grid g
      LEFT JOIN x ON x.truth = g.truth AND x.predicted = g.predicted GROUP BY ALL)
SELECT truth, predicted, count,
       CASE WHEN sum(count) OVER (PARTITION BY truth) = 0 THEN 0
            ELSE count / sum(count) OVER (PARTITION BY truth) END AS share
FROM c
"""

RULE_LOG_LOSS_SQL = f"""
WITH {_DISTINCT_TXNS},
x AS (SELECT class AS y, least(greatest(1 / (1 + exp(v14 + 4)), 1e-15), 1 - 1e-15) AS p FROM t)
SELECT count(*) AS n, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM x
"""

RULE_ROC_AUC_SQL = f"""
WITH {_DISTINCT_TXNS},
x AS (SELECT class AS y, round(-v14, 2) AS s FROM t),
pairs AS (SELECT sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END) AS wins
          FROM x a JOIN x b ON a.y = 1 AND b.y = 0),
c AS (SELECT count(*) FILTER (y = 1) AS n_pos, count(*) FILTER (y = 0) AS n_neg FROM x)
SELECT n_pos, n_neg, CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL ELSE wins / (n_pos * n_neg) END AS auc
FROM c, pairs
"""

RULE_THRESHOLD_SWEEP_SQL = f"""
WITH {_DISTINCT_TXNS},
th AS (SELECT (i / 10.0)::DOUBLE AS threshold FROM range(1, 10) r(i)),
x AS (SELECT class AS y, 1 / (1 + exp(v14 + 4)) AS p FROM t),
g AS (SELECT threshold,
             count(*) FILTER (y = 1 AND p > threshold) AS tp, count(*) FILTER (y = 0 AND p > threshold) AS fp,
             count(*) FILTER (y = 1 AND p <= threshold) AS fn, count(*) FILTER (y = 0 AND p <= threshold) AS tn
      FROM th, x GROUP BY threshold)
SELECT threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM g
"""

ELEMENTWISE_EXPRESSIONS_SQL = """
SELECT txn_id, v1 * v2 AS ab, v1 * v2 * v3 AS abc, v1 * v2 * v3 * v4 * v5 AS abcde, v1 * exp(v2) AS a_exp_b,
       v1 * sin(v2) AS a_sin_b, v1 * exp(v2) * sin(v3) AS a_exp_b_sin_c
FROM card_txns
"""


# Ingest, trained model, publishing and the alert map's city lookup.

FEATURES = ["time_s"] + V_COLUMNS + ["amount"]
MODEL_NAME = "fraud"


def card_schema() -> str:
    return "txn_id bigint, time_s double, " + ", ".join(f"v{i} double" for i in range(1, 29)) + ", amount double, class int"


def fraud_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exports read under a fixed schema; invalid rows quarantined with a reason; the rest written
    to the transactions table (replace mode) and read back through SQL.
    """
    from kiln.sources.workspace import run_dir

    raw = spark.read.schema(card_schema()).parquet(f"{data_dir.rstrip('/')}/card_txns.parquet")
    reason = (
        F.when(F.col("amount").isNull(), F.lit("amount is missing"))
        .when(F.col("amount") < 0, F.lit("amount is negative"))
        .when(F.col("class").isNull() | ~F.col("class").isin(0, 1), F.lit("class is not 0 or 1"))
    )
    checked = raw.withColumn("_reason", reason)
    folder = run_dir(spark, "fraud_ingest")
    checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason").write.parquet(f"{folder}/quarantine")
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    table = "kiln_transactions"
    valid.write.mode("overwrite").option("path", f"{folder}/transactions").saveAsTable(table)
    return spark.sql(f"SELECT * FROM {table}")


def append_transactions(spark: SparkSession, rows: DataFrame, table: str = "kiln_transactions") -> None:
    """Append more valid rows to the transactions table."""
    rows.write.mode("append").saveAsTable(table)


def _model_frame(df: DataFrame) -> DataFrame:
    return df.withColumn("amount", F.coalesce(F.col("amount"), F.lit(-1.0))).withColumn("label", F.col("class").cast("double"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Weight n / (2 n_c) per row, so both classes weigh the same in training."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = df.agg(F.count(F.lit(1))).scalar()
    return df.join(F.broadcast(counts), label).withColumn("weight", total / (F.lit(2.0) * F.col("_nc"))).drop("_nc")


def train_fraud_model(spark: SparkSession, data_dir: str, rounds: int = 20, max_depth: int = 5):
    """(model, split frame): boosted trees on the weighted train split of the distinct transactions."""
    from kiln.operators import models

    data = _model_frame(split_transactions(spark, data_dir)).cache()
    train = class_weights(data.where(F.col("split") == "train"))
    est = models.classifier("boosted", "label", max_depth=max_depth, rounds=rounds, weight="weight")
    return models.fit_pipeline(train, FEATURES, est), data


def heldout_quality(scored: DataFrame, label: str = "label", prob: str = "probability_1") -> DataFrame:
    pred = scored.withColumn("_pred", F.when(F.col(prob) > 0.5, 1).otherwise(0))
    rates = metrics.binary_metrics(pred, label, "_pred")
    auc = metrics.roc_auc(pred, label, prob).select("auc").scalar()
    loss = metrics.log_loss(pred, label, prob).select("log_loss").scalar()
    return rates.select("*", auc.alias("auc"), loss.alias("log_loss"))


def fraud_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees on the stratified train split; held-out quality at threshold 0.5.

    The trained model is saved as a new version for scoring.
    """
    from kiln.operators import models
    from kiln.sources import registry

    model, data = train_fraud_model(spark, data_dir)
    registry.save_version(spark, MODEL_NAME, model)
    scored = models.positive_probability(model, data.where(F.col("split") == "test"))
    q = heldout_quality(scored)
    n_train = data.where(F.col("split") == "train").agg(F.count(F.lit(1))).scalar()
    return q.select(
        n_train.alias("n_train"), F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1", "auc", "log_loss"
    )


def fraud_model_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained model as a new version, load the latest version and score every distinct transaction."""
    from kiln.operators import models
    from kiln.sources import registry

    model, data = train_fraud_model(spark, data_dir)
    registry.save_version(spark, MODEL_NAME, model)
    version, latest = registry.load_latest(spark, MODEL_NAME)
    scored = models.positive_probability(latest, data)
    return scored.select("txn_id", F.col("probability_1").alias("fraud"), F.lit(version).alias("model_version"))


def latest_or_trained_model(spark: SparkSession, data_dir: str):
    """(version, model): the latest published fraud model, training and publishing one when none exists."""
    from kiln.sources import registry

    if registry.latest_version(spark, MODEL_NAME) == 0:
        model, _ = train_fraud_model(spark, data_dir)
        registry.save_version(spark, MODEL_NAME, model)
    return registry.load_latest(spark, MODEL_NAME)


def load_cities(spark: SparkSession, data_dir: str, view: str = "kiln_cities") -> DataFrame:
    """Cities stored once as a table (a new copy replaces the view's earlier one), with a dense row index."""
    from pyspark.sql import Window

    from kiln.sources.workspace import run_dir

    folder = run_dir(spark, "cities")
    cities = read_table(spark, data_dir, "cities")
    # the city list is fixed (500 rows), so numbering it in one window is bounded
    cities.withColumn("city_index", F.row_number().over(Window.orderBy("location_id")) - 1).write.parquet(folder)
    spark.read.parquet(folder).createOrReplaceTempView(view)
    return spark.table(view)


def draw_city(df: DataFrame, cities: DataFrame, seed: int, salt: str, *keys: Column) -> DataFrame:
    """Attach one uniformly drawn city per row, keyed by the given columns."""
    from kiln.functions.random import uniform

    n = cities.agg(F.count(F.lit(1))).scalar()
    idx = F.floor(uniform(seed, salt, *keys) * n).cast("long")
    keyed = df.withColumn("city_index", idx)
    return keyed.join(F.broadcast(cities), "city_index", "left").drop("city_index")  # fixed-size city list


def fraud_location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One uniformly drawn city per scoring-request delivery, seeded by (seed, request_id, received_at)."""
    cities = load_cities(spark, data_dir)
    req = read_table(spark, data_dir, "fraud_requests").select("request_id", "received_at")
    out = draw_city(req, cities, SEED, "city", F.col("request_id"), F.unix_micros("received_at"))
    return out.select("request_id", "received_at", "location_id", "city", "latitude", "longitude")
