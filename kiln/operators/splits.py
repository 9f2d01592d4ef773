"""Reproducible train/validation/test splits and samples.

Every random choice is a keyed draw (kiln.functions.random), so a split is the
same on reruns, after lost tasks and under any partitioning. Exact counts come
from bucketed positions (kiln.operators.ranking), never from a global window.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.random import poisson_from_uniform, uniform
from kiln.operators.ranking import add_position


def dec(x: float) -> Column:
    """An exact decimal literal, so that ceil/floor/bround of x*n is not disturbed by binary rounding."""
    return F.lit(Decimal(str(x)))


def stratified_quotas(df: DataFrame, label: str, test: float) -> DataFrame:
    """Test quota per class: ceil(test*n) shared by largest remainder of test*n_c (ties: smaller class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()  # one row per class
    exact = dec(test) * F.col("n_c")
    base = F.floor(exact).cast("long")
    with_base = counts.select(label, "n_c", base.alias("base"), (exact - F.floor(exact)).alias("rem"))
    total = F.ceil(dec(test) * F.sum("n_c").over(everything)).cast("long")
    leftover = total - F.sum("base").over(everything)
    order = F.row_number().over(Window.orderBy(F.col("rem").desc(), F.col(label).asc()))
    return with_base.select(
        label, "n_c", (F.col("base") + F.when(order <= leftover, 1).otherwise(0)).cast("long").alias("quota")
    )


def stratified_split(
    df: DataFrame, key: str, label: str, test: float = 0.2, seed: int = 42, n_buckets: int | None = None
) -> DataFrame:
    """Add `split` ('train'/'test'); each class sends exactly its quota, drawn at random, to test.

    `df` must hold one row per key. Within a class, rows are ordered by a keyed
    uniform draw; the first `quota` are test.
    """
    quotas = stratified_quotas(df, label, test).select(label, "quota")
    drawn = df.withColumn("_u", uniform(seed, "stratified", F.col(key)))
    ranked = add_position(drawn, ["_u", key], "_u", by=[label], n_buckets=n_buckets, uniform_key=True, name="_pos")
    out = ranked.join(F.broadcast(quotas), on=label, how="left")  # one row per class
    split = F.when(F.col("_pos") < F.col("quota"), "test").otherwise("train")
    return out.withColumn("split", split).drop("_u", "_pos", "quota")


def random_split(
    df: DataFrame, key: Sequence[str], cuts: Sequence[float], names: Sequence[str], seed: int = 42, n_buckets: int | None = None
) -> DataFrame:
    """Shuffle rows by a keyed draw and cut at int(c*n) for each c in cuts (double precision, as in Python).

    `key` must identify a row. names has one more entry than cuts.
    """
    drawn = df.withColumn("_u", uniform(seed, "random_split", *[F.col(k) for k in key]))
    ranked = add_position(drawn, ["_u", *key], "_u", n_buckets=n_buckets, uniform_key=True, name="_pos")
    n = df.agg(F.count(F.lit(1))).scalar()  # uncorrelated scalar subquery, computed once
    out = ranked
    split = None
    for c, name in zip(cuts, names):
        cond = F.col("_pos") < F.floor(F.lit(float(c)) * n)
        split = F.when(cond, name) if split is None else split.when(cond, name)
    split = split.otherwise(names[-1]) if split is not None else F.lit(names[-1])
    return out.withColumn("split", split).drop("_u", "_pos")


def weighted_split(
    df: DataFrame, by: str, order: str, weights: Sequence[float], names: Sequence[str], n_buckets: int | None = None
) -> DataFrame:
    """Per class, in `order`, position i goes to the first part with i < bround(cumsum(w) * n)."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    ranked = add_position(df, [order], order, by=[by], n_buckets=n_buckets, name="_pos")
    out = ranked.join(counts, on=by, how="inner")
    split = None
    acc = Decimal(0)
    for w, name in zip(weights[:-1], names[:-1]):
        acc += Decimal(str(w))
        cond = F.col("_pos") < F.bround(F.lit(acc) * F.col("_n"), 0)
        split = F.when(cond, name) if split is None else split.when(cond, name)
    split = split.otherwise(names[-1]) if split is not None else F.lit(names[-1])
    return out.withColumn("split", split).drop("_pos", "_n")


def bootstrap_bags(df: DataFrame, key: str, n_bags: int, frac: float, seed: int = 42) -> DataFrame:
    """Poisson(frac) copies of every row in each of n_bags bags; rows drawn 0 times are absent."""
    bags = df.select(key, F.explode(F.sequence(F.lit(0), F.lit(n_bags - 1))).alias("bag"))
    drawn = bags.withColumn("_u", uniform(seed, "bootstrap", F.col("bag"), F.col(key)))
    copies = poisson_from_uniform(F.col("_u"), mean=frac)
    return drawn.select(F.col("bag").cast("int"), key, copies.alias("copies")).where(F.col("copies") > 0)
