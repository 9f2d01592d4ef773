"""Category dictionaries: ids by first appearance, shared dictionaries, dense id maps.

A dictionary is a DataFrame (value, id). It is built with one aggregation per
distinct value (partial aggregates, so a hot value costs nothing extra), then
numbered with bucketed positions, and joined back; Spark's adaptive execution
broadcasts it when its measured size is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.ranking import add_position
from kiln.sources.workspace import materialize


def first_appearance_dictionary(
    df: DataFrame,
    columns: Sequence[str],
    order_key: Column,
    order: Sequence[Column],
    id_name: str = "id",
    key_bound: Column | None = None,
) -> DataFrame:
    """One dictionary over the values of `columns`, numbered from 0 in order of first appearance.

    Rows are read in `order` (a list of sortable columns); all values of the
    first column come before any of the second, and so on. `order_key` is a
    numeric column that never decreases along `order` (used to spread work).
    With `key_bound`, the key is known to lie in [0, key_bound) and roughly
    uniformly, so the work is spread by fixed cuts instead of measured quantiles.
    """
    stacked = None
    for pos, c in enumerate(columns):
        part = df.select(
            F.col(c).alias("value"),
            F.struct(F.lit(pos).alias("_pos"), *[o.alias(f"_o{i}") for i, o in enumerate(order)]).alias("_first"),
            (
                (F.lit(float(pos)) + order_key.cast("double") / key_bound) / F.lit(float(len(columns)))
                if key_bound is not None
                else F.lit(pos) * F.lit(1e15) + order_key.cast("double")
            ).alias("_key"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    firsts = stacked.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.min("_first").alias("_first"), F.min("_key").alias("_key")
    )
    numbered = add_position(firsts, ["_first", "value"], "_key", name=id_name, uniform_key=key_bound is not None)
    return numbered.select("value", F.col(id_name).cast("int").alias(id_name))


def encode(df: DataFrame, column: str, dictionary: DataFrame, out: str, id_name: str = "id") -> DataFrame:
    """Replace-by-lookup: add `out` = the dictionary id of `column` (NULL when unknown)."""
    d = dictionary.select(F.col("value").alias("_kiln_value"), F.col(id_name).alias(out))
    return df.join(d, df[column] == d["_kiln_value"], "left").drop("_kiln_value")


def dense_ids(df: DataFrame, column: str, id_name: str = "dense_id") -> DataFrame:
    """Dictionary mapping each distinct value of a numeric column one-to-one onto 0..n-1 (in value order)."""
    values = materialize(df.select(F.col(column).alias("raw_id")).where(F.col("raw_id").isNotNull()).distinct(), "distinct-ids")
    numbered = add_position(values, ["raw_id"], "raw_id", name=id_name)
    return numbered.select("raw_id", F.col(id_name).cast("int").alias(id_name))


def narrow_ints(df: DataFrame, columns: Sequence[str], type_name: str = "smallint") -> DataFrame:
    """Cast numeric columns to a narrow integer type; values that overflow become NULL."""
    return df.withColumns({c: F.expr(f"try_cast(`{c}` AS {type_name})") for c in columns})
