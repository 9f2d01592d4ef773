"""Mixing sources to target shares of words by entropy balancing.

Each document gets a rate, the expected number of its copies. Among all rates
that give every source its target of words, entropy balancing takes those
nearest to one copy each (least relative entropy). They have the form
exp(tilt * size), at most `most_copies`, with one tilt for each source: the
solution of a convex dual problem, found by Newton steps in which Spark sums
over all documents. Rates are then rounded to whole copies by a keyed draw, and
what the rounding leaves of a source's target is made up by single copies.

Everything is a DataFrame expression. The steps run over counts of documents
by source and size, never over texts.

Defined cases: a null text has no words; a null source is a source of its own
and the last; documents without words keep their copy; repeated rows get equal
copies; an empty table gives an empty result; other columns stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions import random
from kiln.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Adds weight: 1, 2, ... cycle and again from 1, for sources in code-point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def share_targets(sources: DataFrame, most_copies: int = 3) -> DataFrame:
    """Adds target to (source, source_size, weight), one row per source.

    All words are shared by weight; a target stops at most_copies times the
    source's size, and the excess goes to the others by weight.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    others = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sources.withColumn("limit", limit).withColumn("level", rest / others)
    # The first source, from the tightest limit on, that can take its share sets the level for all that follow.
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    found = F.min_by(free, F.when(free.isNotNull(), F.col("limit") / F.col("weight"))).over(everything)
    return level.withColumn("target", F.least("limit", F.coalesce(found, F.lit(float("inf"))) * F.col("weight"))).drop("limit", "level")


@dataclass
class Mix:
    """sources: source, source_size, target, scale, tilt. changes: doc_id, source, change (single copies more or fewer)."""

    sources: DataFrame
    changes: DataFrame
    most_copies: int
    seed: int


def _rate(most_copies: int) -> Column:
    power = F.col("tilt") * F.col("size") / F.col("scale")
    return F.when(power >= F.log(F.lit(float(most_copies))), F.lit(float(most_copies))).otherwise(F.exp(power))


def _rounded(sized: DataFrame, sources: DataFrame, most_copies: int, seed: int) -> DataFrame:
    own = sources.select(F.col("source").alias("_source"), "source_size", "target", "scale", "tilt")
    joined = sized.join(own, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    draw = random.uniform(seed, "copies", F.col("doc_id"))
    copies = F.when(F.col("size") > 0, F.floor(_rate(most_copies) + draw)).otherwise(1)
    return joined.withColumn("copies", F.least(copies, F.lit(most_copies)).cast("int"))


def balance_sources(targets: DataFrame, sized: DataFrame, most_copies: int = 3, tolerance: float = 1e-4, most_steps: int = 40) -> DataFrame:
    """Adds scale and tilt to the sources, so that the rates of their documents (source, size) give the targets."""
    cells = materialize(sized.where("size > 0").groupBy("source", "size").count(), "mixing-cells")
    scale = cells.groupBy("source").agg((F.sum(F.col("size") * F.col("size") * F.col("count")) / F.sum(F.col("size") * F.col("count"))).alias("scale"))
    scale = scale.withColumnRenamed("source", "_source")
    state = targets.join(scale, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").withColumns(
        {"scale": F.coalesce("scale", F.lit(1.0)), "tilt": F.lit(0.0), "low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"), "off": F.lit(1.0)}
    )
    # Where all documents are taken as often as allowed, no finite tilt is the solution.
    full = F.col("target") >= F.col("source_size") * most_copies * (1 - 1e-9)
    state = materialize(state.withColumn("tilt", F.when(full, F.lit(1e12)).otherwise(F.col("tilt"))).withColumn("full", full), "mixing-tilts")
    words = F.col("size") * F.col("count") * _rate(most_copies)
    slope = F.when(_rate(most_copies) < most_copies, words * F.col("size") / F.col("scale")).otherwise(0.0)
    for _ in range(most_steps):
        keyed = state.select(F.col("source").alias("_source"), "scale", "tilt")
        sums = (
            cells.join(keyed, F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("_source")
            .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        )
        ratio = F.log(F.try_divide(F.col("target"), F.greatest(F.col("words"), F.lit(1e-300))))
        low = F.when(ratio > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(ratio <= 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.try_divide(ratio * F.col("words"), F.col("slope"))
        inside = (newton > F.coalesce("low", F.lit(-1e9))) & (newton < F.coalesce("high", F.lit(1e9)))
        halved = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("tilt") * 2 + F.signum(ratio))
        done = F.col("full") | F.col("words").isNull() | (F.abs(ratio) < tolerance)
        state = (
            state.join(sums, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumns({"low": low, "high": high, "off": F.when(done, 0.0).otherwise(F.abs(ratio))})
            .withColumn("tilt", F.when(done, F.col("tilt")).when(inside, newton).otherwise(halved))
            .drop("_source", "words", "slope")
        )
        state = materialize(state, "mixing-tilts")
        if not state.where("off > 0").limit(1).count():
            break
    return state.select("source", "source_size", "target", "scale", "tilt")


def _changes(copied: DataFrame, most_copies: int, seed: int) -> DataFrame:
    """Single copies, largest first, that bring each source nearer to its target without passing it.

    The pool has up to 8 documents for each source and quarter of a power of
    two in size: all that matter where documents are few; where they are many,
    rounding errors cancel out by themselves.
    """
    missing = copied.groupBy("source").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    missing = missing.withColumnRenamed("source", "_source")
    draw = random.hash32(seed, "changes", F.col("doc_id"))
    pool = copied.where("size > 0").groupBy("source", F.floor(4 * F.log2("size")).alias("kind"), (draw % 8).alias("part"))
    able = lambda ok: F.min(F.when(ok, F.struct(draw.alias("draw"), "size", "doc_id")))
    pool = pool.agg(able(F.col("copies") < most_copies).alias("more"), able(F.col("copies") > 0).alias("fewer"))
    pool = pool.join(missing, F.col("source").eqNullSafe(F.col("_source")))
    pool = pool.withColumn("one", F.when(F.col("missing") > 0, F.col("more")).otherwise(F.col("fewer"))).where("one is not null")
    picked = F.expr(
        "aggregate(sort_array(collect_list(struct(one.size, one.doc_id)), false),"
        " struct(abs(max(missing)) AS rest, cast(array() AS array<bigint>) AS ids),"
        " (a, x) -> if(x.size <= a.rest, struct(a.rest - x.size AS rest, array_append(a.ids, x.doc_id) AS ids), a),"
        " a -> a.ids)"
    )
    chosen = pool.groupBy("source").agg(picked.alias("ids"), F.signum(F.max("missing")).cast("int").alias("change"))
    return chosen.select("source", F.explode("ids").alias("doc_id"), "change")


def fit_mix(sized: DataFrame, targets: DataFrame, most_copies: int = 3, seed: int = 11) -> Mix:
    """Find the copies of documents (doc_id, source, size) that give the sources (source, source_size, target) their words."""
    sources = balance_sources(targets, sized, most_copies)
    changes = materialize(_changes(_rounded(sized, sources, most_copies, seed), most_copies, seed), "mixing-changes")
    return Mix(sources, changes, most_copies, seed)


def with_copies(sized: DataFrame, mix: Mix) -> DataFrame:
    """Adds source_size, target and copies to documents with doc_id, source and size."""
    copied = _rounded(sized, mix.sources, mix.most_copies, mix.seed).drop("scale", "tilt")
    changes = mix.changes.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "change")
    same = (F.col("doc_id") == F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    changed = F.col("copies") + F.coalesce("change", F.lit(0))
    return copied.join(changes, same, "left").withColumn("copies", changed).drop("_id", "_source", "change")


def source_sizes(sized: DataFrame) -> DataFrame:
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))
