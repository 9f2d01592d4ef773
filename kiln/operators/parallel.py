"""Spreading CPU-heavy Python work over all task slots.

Adaptive execution merges small shuffle partitions, which is right for cheap
rows but leaves a vectorised Python helper running in one task when the rows
are few and each is expensive (fuzzy scoring, text folds, image kernels). An
explicit repartition keeps such stages parallel: at least one task for each
slot of the cluster, and more of them as the rows grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 20_000


def spread(df: DataFrame, *keys: str, as_many_as: DataFrame | None = None) -> DataFrame:
    """Repartition by key. `as_many_as` is a table of as many rows that is cheaper to count."""
    rows = (df if as_many_as is None else as_many_as).count()
    n = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(n, *keys) if keys else df.repartition(n)
