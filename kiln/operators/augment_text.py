"""Seeded text augmentation over whole corpora: synonym replacement and insertion, swaps, deletion.

Rows carry a token array. Random choices are keyed draws on (seed, salt, row
key, step), so every variant is reproducible. Sequential edits (insertions and
swaps that depend on the previous step) run as a fold inside each row, in an
Arrow-batched helper, in parallel across rows; synonym lookups come from a join with the
synonym table, reduced to a small per-row map first.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.random import py_uniform, uniform
from kiln.functions.text import STOP_WORDS
from kiln.operators.parallel import spread
from kiln.sources.workspace import materialize
from kiln.operators.text import rank_tokens_by_count, token_counts


def synonym_pairs(df: DataFrame, tokens: str) -> DataFrame:
    """(token, synonym): distinct tokens ranked by count (descending, then token); ranks 2k and 2k+1 pair up."""
    counts = materialize(token_counts(df, tokens), "token_counts")
    ranked = rank_tokens_by_count(counts).select("token", "rank")
    partner = ranked.select(F.col("token").alias("synonym"), F.col("rank").bitwiseXOR(F.lit(1)).alias("rank"))
    return ranked.join(partner, "rank", "inner").select("token", "synonym")


def change_count(toks: Column, alpha: float) -> Column:
    """n = max(1, int(alpha * words))."""
    return F.greatest(F.lit(1), F.floor(F.lit(alpha) * F.size(toks)).cast("int"))


def synonym_maps(df: DataFrame, keys: Sequence[str], tokens: str, synonyms: DataFrame, stop_words=STOP_WORDS) -> DataFrame:
    """(keys..., token, synonym) for each distinct non-stop token of a row that has a synonym."""
    distinct = df.select(*keys, F.explode(F.array_distinct(tokens)).alias("token"))
    distinct = distinct.where(~F.col("token").isin(list(stop_words)))
    return distinct.join(synonyms, "token", "inner")


def synonym_replace(
    df: DataFrame, keys: Sequence[str], tokens: str, synonyms: DataFrame, seed: int, alpha: float = 0.1, salt: str = "sr"
) -> DataFrame:
    """Replace every occurrence of up to n randomly chosen distinct non-stop tokens by their synonym."""
    keys = list(keys)
    n = df.select(*keys, change_count(F.col(tokens), alpha).alias("_n"))
    cand = synonym_maps(df, keys, tokens, synonyms).join(n, keys, "inner")
    order = uniform(seed, salt, *[F.col(k) for k in keys], F.col("token"))
    w = Window.partitionBy(*keys).orderBy(order, F.col("token"))
    chosen = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_n"))
    maps = chosen.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("token", "synonym"))).alias("_m"))
    out = df.join(maps, keys, "left")
    replaced = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(F.col("_m"), t), t))
    return out.withColumn(tokens, F.when(F.col("_m").isNull(), F.col(tokens)).otherwise(replaced)).drop("_m")


def _insert_tokens(key: str, toks, words, synonyms, seed: int, alpha: float, salt: str, max_draws: int) -> list:
    lookup = dict(zip(words, synonyms)) if words is not None else {}
    out = list(toks)
    n = max(1, int(alpha * len(out)))
    if not out or not lookup:
        return out
    for i in range(1, n + 1):
        found = None
        for j in range(1, max_draws + 1):
            w = out[int(py_uniform(seed, salt + "/word", key, i, j) * len(out))]
            if w in lookup:
                found = lookup[w]
                break
        if found is not None:
            out.insert(int(py_uniform(seed, salt + "/pos", key, i) * len(out)), found)
    return out


def random_insert(
    df: DataFrame, key: str, tokens: str, synonyms: DataFrame, seed: int, alpha: float = 0.1,
    salt: str = "ri", max_draws: int = 10, draw_key: Column | None = None,
) -> DataFrame:
    """n times, insert the synonym of a random current token (up to max_draws tries) before a random position.

    Each insertion depends on the list left by the previous one, so the fold
    runs per row in an Arrow-batched helper; the row's synonyms come from a join.
    """
    maps = synonym_maps(df, [key], tokens, synonyms, stop_words=()).groupBy(key).agg(
        F.collect_list("token").alias("_w"), F.collect_list("synonym").alias("_s")
    )
    out = spread(df.join(maps, key, "left"), key, as_many_as=df)

    @F.pandas_udf("array<string>")
    def fold(keys: pd.Series, toks: pd.Series, words: pd.Series, syns: pd.Series) -> pd.Series:
        return pd.Series(
            [_insert_tokens(k, t, w, s, seed, alpha, salt, max_draws) for k, t, w, s in zip(keys, toks, words, syns)]
        )

    dk = (draw_key if draw_key is not None else F.col(key)).cast("string")
    return out.withColumn(tokens, fold(dk, F.col(tokens), F.col("_w"), F.col("_s"))).drop("_w", "_s")


def _swap_tokens(key: str, toks, seed: int, alpha: float, salt: str, tries: int) -> list:
    out = list(toks)
    size = len(out)
    n = max(1, int(alpha * size))
    if size < 2:
        return out
    for i in range(1, n + 1):
        a = int(py_uniform(seed, salt + "/a", key, i) * size)
        for j in range(1, tries + 1):
            b = int(py_uniform(seed, salt + "/b", key, i, j) * size)
            if b != a:
                out[a], out[b] = out[b], out[a]
                break
    return out


def random_swap(
    df: DataFrame, key: str, tokens: str, seed: int, alpha: float = 0.1, salt: str = "rs", tries: int = 3,
    draw_key: Column | None = None,
) -> DataFrame:
    """n times, swap the tokens at two different random positions (up to `tries` draws for the second)."""

    @F.pandas_udf("array<string>")
    def fold(keys: pd.Series, toks: pd.Series) -> pd.Series:
        return pd.Series([_swap_tokens(k, t, seed, alpha, salt, tries) for k, t in zip(keys, toks)])

    dk = (draw_key if draw_key is not None else F.col(key)).cast("string")
    return spread(df, key).withColumn(tokens, fold(dk, F.col(tokens)))


def random_delete(df: DataFrame, keys: Sequence[str], tokens: str, seed: int, p: float = 0.1, salt: str = "rd") -> DataFrame:
    """Keep each token when its draw is above p; one-token rows stay whole; never empty a non-empty row."""
    key_cols = [F.col(k) for k in keys]
    toks = F.col(tokens)
    kept = F.col("_kept")
    fallback = F.array(F.element_at(toks, (F.floor(uniform(seed, salt + "/keep", *key_cols) * F.size(toks)) + 1).cast("int")))
    out = F.when(F.size(toks) <= 1, toks).when(F.size(kept) == 0, fallback).otherwise(kept)
    # a draw for every token: few bytes, but much work
    drawn = spread(df, *keys).withColumn("_kept", F.filter(toks, lambda t, i: uniform(seed, salt, *key_cols, i) > p))
    return drawn.withColumn(tokens, out).drop("_kept")


TECHNIQUES = ["synonym_replace", "random_insert", "random_swap", "random_delete"]


def augment(
    df: DataFrame, key: str, tokens: str, synonyms: DataFrame, seed: int, alpha: float = 0.1, num_aug: int = 9
) -> DataFrame:
    """int(num_aug/4)+1 variants from each technique, shuffled, first num_aug kept as variant 0..num_aug-1."""
    per = num_aug // 4 + 1
    reps = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("replica"))
    keys = [key, "replica"]
    parts = [
        synonym_replace(reps, keys, tokens, synonyms, seed, alpha).withColumn("technique", F.lit(TECHNIQUES[0])),
        random_insert(reps.withColumn("_rk", F.concat_ws(":", key, "replica")), "_rk", tokens, synonyms, seed, alpha)
        .drop("_rk")
        .withColumn("technique", F.lit(TECHNIQUES[1])),
        random_swap(reps, key, tokens, seed, alpha, draw_key=F.concat_ws(":", key, "replica")).withColumn(
            "technique", F.lit(TECHNIQUES[2])
        ),
        random_delete(reps, keys, tokens, seed, alpha).withColumn("technique", F.lit(TECHNIQUES[3])),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    order = uniform(seed, "augment_order", F.col(key), F.col("technique"), F.col("replica"))
    w = Window.partitionBy(key).orderBy(order, F.col("technique"), F.col("replica"))
    ranked = stacked.withColumn("variant", (F.row_number().over(w) - 1).cast("int"))
    return ranked.where(F.col("variant") < num_aug).drop("replica")
