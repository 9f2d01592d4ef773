"""Exact global positions and prefix sums without a single-partition window.

A window with no partition key (or with a key that holds a third of the rows)
runs in one task. Instead rows are cut into ranges of a numeric sort key, each
range is counted, the running offsets of the (small) count table are joined
back, and the final numbering happens inside each range in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.workspace import materialize

BUCKET = "_kiln_bucket"
FEWEST_BUCKETS, ROWS_PER_BUCKET = 64, 1_000_000


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def bucket_count(df: DataFrame) -> int:
    """As many ranges as keep each of them near ROWS_PER_BUCKET rows, however large the table."""
    return max(FEWEST_BUCKETS, -(-df.count() // ROWS_PER_BUCKET))


def quantile_bounds(df: DataFrame, key: str, n_buckets: int) -> list[float]:
    """Approximate quantiles of a numeric column: the cut points of n_buckets ranges."""
    rel_error = min(0.001, 0.25 / n_buckets)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.approxQuantile(key, probs, rel_error) if n_buckets > 1 else []
    return sorted(set(b for b in bounds if b is not None))


def with_bucket(df: DataFrame, key: str, n_buckets: int, uniform_key: bool = False) -> DataFrame:
    """Add a range bucket of a numeric key. Equal keys share a bucket."""
    if uniform_key:
        return df.withColumn(BUCKET, F.least(F.floor(F.col(key) * n_buckets), F.lit(n_buckets - 1)).cast("int"))
    bounds = quantile_bounds(df.where(F.col(key).isNotNull()), key, n_buckets)
    if not bounds:
        return df.withColumn(BUCKET, F.lit(0))
    splits = [float("-inf")] + bounds + [float("inf")]
    tmp = "_kiln_bucket_key"
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET, handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(key).cast("double"))
    )
    return out.withColumn(BUCKET, F.coalesce(F.col(BUCKET), F.lit(float(len(splits)))).cast("int")).drop(tmp)


def _bucket_offsets(bucketed: DataFrame, by: Sequence[str], value: Column | None) -> DataFrame:
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    counts = bucketed.groupBy(*by, BUCKET).agg(agg.alias("_kiln_total"))
    w = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_kiln_offset", F.coalesce(F.sum("_kiln_total").over(w), F.lit(0))).drop("_kiln_total")


def add_position(
    df: DataFrame,
    order: Sequence,
    key: str,
    by: Sequence[str] = (),
    n_buckets: int | None = None,
    uniform_key: bool = False,
    name: str = "position",
) -> DataFrame:
    """0-based position of each row within its `by` group, ordered by `order`.

    `key` is a numeric column that never decreases along `order`; it only decides
    how rows are spread over tasks. `order` should end in a unique tie-break.
    With `uniform_key`, key lies in [0, 1) and the ranges are fixed cuts.
    The number of buckets never changes the result; by default it follows the row count.
    """
    by = list(by)
    b = with_bucket(df, key, n_buckets or bucket_count(df), uniform_key)
    offsets = _bucket_offsets(b, by, None)
    if not by:
        offsets = F.broadcast(offsets)  # one row per bucket
    joined = b.join(offsets, on=by + [BUCKET], how="inner")
    w = Window.partitionBy(*by, BUCKET).orderBy(*_as_cols(order))
    pos = F.col("_kiln_offset") + F.row_number().over(w) - F.lit(1)
    return joined.withColumn(name, pos.cast("long")).drop("_kiln_offset", BUCKET)


def add_prefix_sum(
    df: DataFrame,
    order: Sequence,
    key: str,
    value: str,
    by: Sequence[str] = (),
    n_buckets: int | None = None,
    name: str = "prefix",
    inclusive: bool = False,
) -> DataFrame:
    """Running total of `value` within each `by` group along `order` (exclusive by default)."""
    by = list(by)
    b = with_bucket(df, key, n_buckets or bucket_count(df))
    offsets = _bucket_offsets(b, by, F.col(value))
    if not by:
        offsets = F.broadcast(offsets)
    joined = b.join(offsets, on=by + [BUCKET], how="inner")
    end = 0 if inclusive else -1
    w = Window.partitionBy(*by, BUCKET).orderBy(*_as_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    run = F.coalesce(F.sum(value).over(w), F.lit(0))
    return joined.withColumn(name, F.col("_kiln_offset") + run).drop("_kiln_offset", BUCKET)


def add_position_in_order(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "position") -> DataFrame:
    """0-based position of each row within its `by` group, for order columns of any type.

    Rows are range-partitioned by group and order, so that a large group is shared
    among tasks, and stored with the number of their part, so that parts stay as
    they are. `order` should end in a unique tie-break.
    """
    part, before = "_kiln_part", "_kiln_before"
    ranged = df.repartitionByRange(*by, *order).withColumn(part, F.spark_partition_id())
    stored = materialize(ranged, "ranged-positions")
    counts = stored.groupBy(*by, part).agg(F.count("*").alias("_kiln_n"))
    earlier = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn(before, F.coalesce(F.sum("_kiln_n").over(earlier), F.lit(0))).drop("_kiln_n")
    within = F.row_number().over(Window.partitionBy(*by, part).orderBy(*order))
    return stored.join(counts, [*by, part]).withColumn(name, F.col(before) + within - 1).drop(part, before)
