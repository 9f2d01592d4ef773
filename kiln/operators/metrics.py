"""Evaluation metrics as single aggregations (partial + final, no row reaches the driver)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.ranking import add_prefix_sum
from kiln.sources.workspace import materialize


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(label: Column, pred: Column) -> list[Column]:
    return [
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from tp/fp/fn/tn columns; 0 on empty denominators."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def binary_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = (), with_total: bool = False) -> DataFrame:
    """Counts and rates of a 0/1 prediction, per group; with_total adds the overall row (group NULL)."""
    aggs = [F.count(F.lit(1)).alias("n")] + confusion_counts(F.col(label), F.col(pred))
    if by and with_total:
        counts = df.rollup(*by).agg(*aggs, F.grouping_id().alias("_gid"))
        counts = counts.where((F.col("_gid") == 0) | (F.col("_gid") == (1 << len(by)) - 1)).drop("_gid")
    elif by:
        counts = df.groupBy(*by).agg(*aggs)
    else:
        counts = df.agg(*aggs)
    return with_rates(counts)


def confusion_matrix(df: DataFrame, truth: str, pred: str, classes: Sequence[int]) -> DataFrame:
    """One row per (truth, predicted) pair of the given classes, zero-filled, with row shares."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(t, p) for t in classes for p in classes], "truth int, predicted int")
    counts = df.groupBy(F.col(truth).cast("int").alias("truth"), F.col(pred).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    full = grid.join(F.broadcast(counts), ["truth", "predicted"], "left").fillna(0, ["count"])
    row_total = F.sum("count").over(Window.partitionBy("truth"))
    return full.select("truth", "predicted", F.col("count").cast("long").alias("count"), ratio(F.col("count"), row_total).alias("share"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (), n_buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC: share of (positive, negative) pairs ranked correctly, ties one half.

    Rows are first reduced to one stored row per distinct score (a partial aggregate);
    negatives below each score come from a bucketed prefix sum, so no pair is
    ever formed and no single task sees all scores.
    """
    by = list(by)
    per_score = (
        df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(*by, F.col(score).cast("double").alias("_s"))
        .agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg"))
    )
    per_score = materialize(per_score, "score-counts")
    ranked = add_prefix_sum(per_score, ["_s"], "_s", "_neg", by=by, n_buckets=n_buckets, name="_neg_below")
    wins = F.col("_pos") * (F.col("_neg_below") + F.lit(0.5) * F.col("_neg"))
    agg = [F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(wins).alias("_wins")]
    out = ranked.groupBy(*by).agg(*agg) if by else ranked.agg(*agg)
    n_pos, n_neg = F.coalesce(F.col("n_pos"), F.lit(0)), F.coalesce(F.col("n_neg"), F.lit(0))
    auc = F.when((n_pos > 0) & (n_neg > 0), F.col("_wins") / (n_pos.cast("double") * n_neg.cast("double")))
    return out.select(*by, n_pos.cast("long").alias("n_pos"), n_neg.cast("long").alias("n_neg"), auc.alias("auc"))


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    return F.when(col.isNull(), F.lit(None)).when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)


def log_loss_term(label: Column, prob: Column, eps: float = 1e-15) -> Column:
    p = clip(prob.cast("double"), eps, 1.0 - eps)
    y = label.cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def log_loss(df: DataFrame, label: str, prob: str, eps: float = 1e-15) -> DataFrame:
    """Mean binary cross-entropy; NULL for empty input."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(log_loss_term(F.col(label), F.col(prob), eps)).alias("log_loss"))


def softmax_at(scores: Column, index: Column) -> Column:
    """Softmax probability of the score at 0-based `index`, shifted by the maximum before exp."""
    m = F.array_max(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return F.exp(F.element_at(scores, index + 1) - m) / total


def multiclass_log_loss(df: DataFrame, label: str, scores: str, n_classes: int, eps: float = 1e-15) -> DataFrame:
    """Cross-entropy of softmax scores against integer labels; labels outside the classes are padding."""
    kept = df.where(F.col(label).isNotNull() & F.col(label).between(0, n_classes - 1) & F.col(scores).isNotNull())
    p = softmax_at(F.slice(F.col(scores).cast("array<double>"), 1, n_classes), F.col(label).cast("int"))
    return kept.agg(F.count(F.lit(1)).alias("n"), F.avg(-F.log(F.greatest(p, F.lit(eps)))).alias("log_loss"))


def threshold_sweep(df: DataFrame, label: str, prob: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and rates of `prob > t` for every threshold t, in one pass over the data."""
    ts = F.array(*[F.lit(float(t)) for t in thresholds])
    exploded = df.select(F.col(label).alias("_y"), F.col(prob).alias("_p"), F.explode(ts).alias("threshold"))
    pred = F.when(F.col("_p") > F.col("threshold"), 1).otherwise(0)
    counts = exploded.groupBy("threshold").agg(*confusion_counts(F.col("_y"), pred))
    return with_rates(counts)


def split_impurity(df: DataFrame, node: str, label: str) -> DataFrame:
    """Gini impurity and entropy (base 2) of a binary label per node."""
    agg = df.groupBy(node).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_delayed"))
    p1 = F.col("n_delayed") / F.col("n")
    p0 = F.lit(1.0) - p1

    def h(p: Column) -> Column:
        return F.when(p > 0, -p * F.log2(p)).otherwise(F.lit(0.0))

    return agg.select(
        node, "n", "n_delayed", (F.lit(1.0) - p0 * p0 - p1 * p1).alias("gini"), (h(p0) + h(p1)).alias("entropy")
    )
