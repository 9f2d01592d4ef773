from pyspark.sql import functions as F

from kiln.operators import metrics
from kiln.operators.splits import stratified_split
from kiln.plans import fraud
from tests.oracle import assert_matches

CASES = [
    ("fraud_stratified_split", fraud.STRATIFIED_SPLIT_SQL),
    ("heldout_score_quality", fraud.HELDOUT_RULE_QUALITY_SQL),
    ("fraud_binary_metrics", fraud.RULE_METRICS_BY_DAY_SQL),
    ("fraud_confusion_matrix", fraud.RULE_CONFUSION_MATRIX_SQL),
    ("fraud_log_loss", fraud.RULE_LOG_LOSS_SQL),
    ("fraud_roc_auc", fraud.RULE_ROC_AUC_SQL),
    ("fraud_threshold_sweep", fraud.RULE_THRESHOLD_SWEEP_SQL),
    ("elementwise_expressions", fraud.ELEMENTWISE_EXPRESSIONS_SQL),
]


def test_against_reference_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        for name, sql in CASES:
            assert_matches(getattr(fraud, name)(spark, data_dir), data_dir, sql)


def _known(spark, scores):
    rows = list(zip([0, 1, 0, 0, 1], [0, 1, 0, 1, 1], scores))
    return spark.createDataFrame(rows, "y int, pred int, p double")


def test_known_answers(spark):
    df = _known(spark, [0.2, 0.7, 0.4, 0.3, 0.2])
    m = metrics.binary_metrics(df, "y", "pred").first()
    assert abs(m.accuracy - 0.8) < 1e-12 and abs(m.precision - 2 / 3) < 1e-12
    assert m.recall == 1.0 and abs(m.f1 - 0.8) < 1e-12
    cm = {(r.truth, r.predicted): r["count"] for r in metrics.confusion_matrix(df, "y", "pred", [0, 1]).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    assert abs(metrics.roc_auc(df, "y", "p").first().auc - 0.5833333) < 1e-6
    assert abs(metrics.log_loss(df, "y", "p").first().log_loss - 0.6113514) < 1e-6
    df2 = _known(spark, [0.2, 0.7, 0.4, 0.3, 0.3])
    assert abs(metrics.roc_auc(df2, "y", "p").first().auc - 0.75) < 1e-9
    assert abs(metrics.log_loss(df2, "y", "p").first().log_loss - 0.5302584) < 1e-6
    negated = df.withColumn("p", -F.col("p"))
    assert abs(metrics.roc_auc(negated, "y", "p").first().auc - (1 - 0.5833333)) < 1e-6


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5)], "y int, p double")
    r = metrics.roc_auc(df, "y", "p").first()
    assert r.auc is None and r.n_pos == 0 and r.n_neg == 2


def test_stratified_counts_and_partitioning(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, label int")
    out = stratified_split(df, "id", "label", test=0.2)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 80, "test": 20}
    per_class = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert per_class[(1, "test")] == 2 and per_class[(0, "test")] == 18
    again = stratified_split(df.repartition(7), "id", "label", test=0.2)
    assert sorted(out.collect()) == sorted(again.collect())
