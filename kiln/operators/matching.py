"""Fuzzy name matching: Ratcliff/Obershelp similarity, best match and every match within a block.

The similarity is 2M / (len a + len b), M being the characters matched by the
longest common substring (leftmost in a, then in b), recursively on both sides;
it is case-sensitive and untrimmed. Candidate pairs are never materialised as
rows: the reference side is grouped into one array per length (or per block),
each name meets only the arrays whose lengths can still pass the threshold
(2 min(la, lb) / (la + lb) must exceed it), and a vectorised helper scores the
array and returns only the winners.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.parallel import spread


def similarity(a: str, b: str) -> float:
    """2M/T with M from recursive longest common substrings (no junk heuristics)."""
    if not a and not b:
        return 1.0
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


def length_band(length: Column, threshold: float) -> Column:
    """Lengths lb that can still give 2 min(la, lb) / (la + lb) > threshold for la = length."""
    lo = F.floor(length * threshold / (2.0 - threshold)) + 1
    hi = F.ceil(length * (2.0 - threshold) / threshold) - 1
    return F.sequence(F.greatest(lo, F.lit(0)).cast("int"), F.greatest(hi, F.lit(0)).cast("int"))


CANDIDATE = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("stadium", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
SCORED = T.StructType(CANDIDATE.fields + [T.StructField("similarity", T.DoubleType())])


def _score_all(name: str, candidates, threshold: float, best_only: bool = False) -> list[dict]:
    """Candidates above threshold with their similarity; with best_only, cheap upper bounds skip hopeless ones."""
    out = []
    if name is None or candidates is None:
        return out
    best = threshold
    for c in candidates:
        team = c["team"]
        if team is None:
            continue
        la, lb = len(name), len(team)
        if la + lb == 0 or 2.0 * min(la, lb) / (la + lb) <= threshold:
            continue
        sm = difflib.SequenceMatcher(None, name, team, autojunk=False)
        if best_only and sm.quick_ratio() < best:
            continue
        s = sm.ratio()
        if s > threshold:
            out.append({**c, "similarity": s})
            if best_only and s > best:
                best = s
    return out


def _best(scored: list[dict]) -> list[dict]:
    if not scored:
        return []
    best = min(scored, key=lambda r: (-r["similarity"], r["team"], r["stadium"] or ""))
    return [best]


#: A reference side of more rows isn't broadcast.
BROADCAST_ROWS = 100_000


def score_udf(threshold: float, best_only: bool):
    @F.pandas_udf(T.ArrayType(SCORED))
    def run(names: pd.Series, cands: pd.Series) -> pd.Series:
        res = []
        for n, cs in zip(names, cands):
            scored = _score_all(n, cs, threshold, best_only)
            res.append(_best(scored) if best_only else scored)
        return pd.Series(res)

    return run


def _candidate_struct(ref: DataFrame, team: str, stadium: str, lat: str, lon: str) -> Column:
    return F.struct(
        F.col(team).alias("team"), F.col(stadium).alias("stadium"),
        F.col(lat).cast("double").alias("latitude"), F.col(lon).cast("double").alias("longitude"),
    )


def best_match(
    names: DataFrame, name: str, ref: DataFrame, team: str, stadium: str, lat: str, lon: str, threshold: float = 0.6
) -> DataFrame:
    """(name, team, similarity, latitude, longitude): the most similar reference row above threshold, or NULLs.

    Ties go to the smaller team, then stadium, in binary order.
    """
    by_len = ref.where(F.col(team).isNotNull()).groupBy(F.length(team).alias("_len")).agg(
        F.collect_list(_candidate_struct(ref, team, stadium, lat, lon)).alias("_cands")
    )
    distinct = names.select(F.col(name).alias("name")).where(F.col("name").isNotNull()).distinct()
    probes = spread(distinct, "name").select("name", F.explode(length_band(F.length("name"), threshold)).alias("_len"))
    # broadcast while small, so that scoring stays spread over all tasks
    small = ref.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    joined = probes.join(F.broadcast(by_len) if small else by_len, "_len", "inner")
    scored = joined.select("name", F.explode(score_udf(threshold, True)(F.col("name"), F.col("_cands"))).alias("m"))
    key = F.struct((-F.col("m.similarity")).alias("s"), F.col("m.team").alias("t"), F.col("m.stadium").alias("st"))
    best = scored.groupBy("name").agg(F.min_by("m", key).alias("m"))
    out = distinct.join(best, "name", "left")
    return out.select("name", F.col("m.team").alias("team"), F.col("m.similarity").alias("similarity"),
                      F.col("m.latitude").alias("latitude"), F.col("m.longitude").alias("longitude"))


def blocked_matches(
    pairs: DataFrame, name: str, code: str, ref: DataFrame, block: Column, team: str, stadium: str, threshold: float = 0.5
) -> DataFrame:
    """Every reference row of the same block with similarity above threshold; one NULL row when none."""
    cand = F.struct(
        F.col(team).alias("team"), F.col(stadium).alias("stadium"),
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
    )
    blocks = ref.select(block.alias("_code"), cand.alias("_c")).groupBy("_code").agg(
        F.collect_list("_c").alias("_cands")
    )
    keyed = spread(pairs.select(F.col(name).alias("name"), F.col(code).alias("code")).distinct(), "name")
    joined = keyed.join(blocks, keyed["code"] == blocks["_code"], "left")
    scored = joined.select("name", "code", F.explode_outer(score_udf(threshold, False)(F.col("name"), F.col("_cands"))).alias("m"))
    return scored.select("name", "code", F.col("m.team").alias("team"), F.col("m.stadium").alias("stadium"),
                         F.col("m.similarity").alias("similarity"))
