from pyspark.ml import Estimator
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from kiln.operators import models
from kiln.plans import fraud
from kiln.sources import registry


def test_ingest_counts_and_append(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/card_txns.parquet")
    table = fraud.fraud_ingest(spark, sf001)
    bad = raw.where(F.col("amount").isNull() | (F.col("amount") < 0) | ~F.col("class").isin(0, 1)).count()
    n = table.count()
    assert n + bad == raw.count()
    valid = raw.where(F.col("amount").isNotNull() & (F.col("amount") >= 0) & F.col("class").isin(0, 1))
    fraud.append_transactions(spark, valid.select(*table.columns))
    assert spark.table("kiln_transactions").count() == 2 * n


def test_train_evaluate_and_publish(spark, sf001):
    q = fraud.fraud_train_evaluate(spark, sf001).first()
    assert q.auc >= 0.9 and 0 <= q.accuracy <= 1 and q.log_loss >= 0
    before = registry.latest_version(spark, fraud.MODEL_NAME)
    out = fraud.fraud_model_publish(spark, sf001)
    versions = {r.model_version for r in out.select("model_version").distinct().collect()}
    assert versions == {before + 1}
    assert out.where((F.col("fraud") < 0) | (F.col("fraud") > 1)).count() == 0
    assert out.count() == spark.read.parquet(f"{sf001}/card_txns.parquet").select("txn_id").distinct().count()


def test_location_lookup_laws(spark, sf001):
    a = fraud.fraud_location_lookup(spark, sf001)
    b = fraud.fraud_location_lookup(spark, sf001)
    assert sorted(a.collect()) == sorted(b.collect())
    cities = spark.read.parquet(f"{sf001}/cities.parquet")
    assert a.join(cities, ["location_id", "city", "latitude", "longitude"], "left_anti").count() == 0


class PartCounter(Estimator):
    """Learns only in how many parts its rows lie."""

    def _fit(self, dataset):
        self.parts, self.rows = dataset.rdd.getNumPartitions(), dataset.count()
        return SQLTransformer(statement="SELECT * FROM __THIS__")


def test_models_are_trained_on_few_parts(spark):
    counter = PartCounter()
    models.fit_pipeline(spark.range(0, 1000, 1, 300), ["id"], counter)
    assert counter.rows == 1000
    assert counter.parts <= spark.sparkContext.defaultParallelism
