"""Training and scoring with MLlib: trees, forests, boosted trees, linear models.

Training data stays distributed; fitted models are scored with `transform`, a
projection that runs in every task without moving data. Probabilities leave
the vector type as plain doubles so that metrics use built-in aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "features"
ROWS_PER_PART = 250_000


def with_missing_as(df: DataFrame, columns: Sequence[str], fill: float = -1.0) -> DataFrame:
    """Trees cannot take NULL; a value outside the column's range keeps 'missing' separable."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(fill)) for c in columns})


def classifier(kind: str, label: str, max_depth: int = 5, rounds: int = 20, seed: int = 42, weight: str | None = None):
    if kind == "tree":
        est = DecisionTreeClassifier(labelCol=label, featuresCol=FEATURES, maxDepth=max_depth, impurity="gini", seed=seed)
    elif kind == "forest":
        est = RandomForestClassifier(
            labelCol=label, featuresCol=FEATURES, maxDepth=max_depth, numTrees=rounds,
            subsamplingRate=0.6, bootstrap=True, seed=seed,
        )
    elif kind == "boosted":
        est = GBTClassifier(labelCol=label, featuresCol=FEATURES, maxDepth=max_depth, maxIter=rounds, seed=seed, stepSize=0.1)
    elif kind == "logistic":
        est = LogisticRegression(labelCol=label, featuresCol=FEATURES, maxIter=rounds)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    if weight is not None:
        est = est.setWeightCol(weight)
    return est


def in_few_parts(train: DataFrame) -> DataFrame:
    """The same rows in no more parts than keep every slot busy, or one for ROWS_PER_PART rows.

    Each level of each tree runs a task for every part and reports on it to the
    driver, so many small parts cost far more than the rows in them.
    """
    return train.coalesce(max(train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // ROWS_PER_PART)))


def fit_pipeline(train: DataFrame, features: Sequence[str], estimator) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator]).fit(in_few_parts(train))


def fit_boosted_regressor(train: DataFrame, features: Sequence[str], label: str, rounds: int, max_depth: int = 5, seed: int = 42) -> PipelineModel:
    est = GBTRegressor(labelCol=label, featuresCol=FEATURES, maxIter=rounds, maxDepth=max_depth, seed=seed, stepSize=0.1)
    return fit_pipeline(train, features, est)


def positive_probability(model: PipelineModel, df: DataFrame, name: str = "probability_1") -> DataFrame:
    """Score rows and keep P(class 1) as a double column, dropping the vector columns."""
    scored = model.transform(df)
    out = scored.withColumn(name, vector_to_array(F.col("probability")).getItem(1))
    return out.drop(FEATURES, "rawPrediction", "probability", "prediction")


def tree_shape(model: PipelineModel) -> tuple[int, int]:
    """(depth, number of leaves) of a fitted decision tree stage."""
    tree = model.stages[-1]
    return int(tree.depth), (int(tree.numNodes) + 1) // 2  # every inner node has two children
