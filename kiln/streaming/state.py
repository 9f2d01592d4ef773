"""Keyed streaming state with applyInPandasWithState: rolling means and conversation histories.

Rolling mean: per key, the state keeps the rows that may still receive a late
neighbour (those within `lateness` of the newest time seen) plus the n-1 rows
before them. A batch merges its rows, recomputes the means from the first
changed position on, and emits those rows with a per-key version number. These
are the live means. Rows later than that are in the output too, so the settled
means are computed from the stored output and don't depend on lateness. Exact
repeats are told apart by a sequence number. Where a few keys hold all rows,
the rows are stored without state and only settled means are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kiln.operators.ranking import add_position

NO_TIME = -(1 << 62)

ROLLING_STATE = (
    "t array<long>, ids array<long>, seq array<long>, v array<double>, version long, newest long"
)


def _rolling(values: np.ndarray, n: int, start: int = 0) -> np.ndarray:
    """Mean of the non-missing values in each window of the last n rows, summed left to right as SQL does."""
    out = np.full(len(values), np.nan)
    for i in range(start, len(values)):
        total, count = 0.0, 0
        for x in values[max(0, i - n + 1) : i + 1]:
            if not np.isnan(x):
                total += x
                count += 1
        out[i] = total / count if count else np.nan
    return out


def rolling_state_fn(n: int, lateness_micros: int, key_name: str):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            t, ids, seq, v, version, newest = state.get
            old = pd.DataFrame({"t": list(t), "id": list(ids), "seq": list(seq), "v": list(v), "new": False})
        else:
            old = pd.DataFrame({"t": [], "id": [], "seq": [], "v": [], "new": []})
            version, newest = 0, None
        new = pd.concat(list(batches), ignore_index=True)
        new = pd.DataFrame({"t": new["t"].astype("int64"), "id": new["id"].astype("int64"), "v": new["v"].astype("float64")})
        new = new.sort_values(["t", "id"], kind="mergesort").reset_index(drop=True)
        # Numbered by batch, so that a repeat never takes the number of a row that the state has let go.
        new["seq"] = (int(version) << 32) + new.groupby(["t", "id"]).cumcount()
        new["new"] = True
        rows = pd.concat([old, new], ignore_index=True).sort_values(["t", "id", "seq"], kind="mergesort").reset_index(drop=True)
        rows["t"] = rows["t"].astype("int64")
        first_new = int(np.argmax(rows["new"].to_numpy(dtype=bool)))
        means = _rolling(rows["v"].to_numpy(dtype="float64"), n, first_new)
        version = int(version) + 1
        out = rows.iloc[first_new:].copy()
        out_means = means[first_new:]
        newest_t = int(rows["t"].max()) if newest is None else max(int(newest), int(rows["t"].max()))
        horizon = newest_t - lateness_micros
        settled = rows["t"].to_numpy() < horizon
        n_settled = int(settled.sum())
        keep_from = max(0, n_settled - (n - 1))
        kept = rows.iloc[keep_from:]
        state.update(
            (
                kept["t"].astype("int64").tolist(), kept["id"].astype("int64").tolist(), kept["seq"].astype("int64").tolist(),
                [None if pd.isna(x) else float(x) for x in kept["v"]], version, newest_t,
            )
        )
        yield pd.DataFrame(
            {
                key_name: [key[0]] * len(out),
                "t": out["t"].astype("int64").to_numpy(),
                "id": out["id"].astype("int64").to_numpy(),
                "seq": out["seq"].astype("int64").to_numpy(),
                "v": [None if pd.isna(x) else float(x) for x in out["v"]],
                "mean": [None if pd.isna(x) else float(x) for x in out_means],
                "version": np.full(len(out), version, dtype="int64"),
            }
        )

    return fn


def rolling_mean_updates(stream: DataFrame, key: str, key_type: str, t: str, row_id: str, value: str, n: int, lateness_micros: int) -> DataFrame:
    """Stream of (key, t, id, seq, v, mean, version) rows: live means, which `settled_means` puts right for late rows.

    A row without a time comes before all others of its key.
    """
    rows = stream.select(F.col(key), F.coalesce(F.col(t), F.lit(NO_TIME)).alias("t"), F.col(row_id).alias("id"), F.col(value).cast("double").alias("v"))
    out_schema = f"{key} {key_type}, t long, id long, seq long, v double, mean double, version long"
    return rows.groupBy(key).applyInPandasWithState(
        rolling_state_fn(n, lateness_micros, key), out_schema, ROLLING_STATE, "append", GroupStateTimeout.NoTimeout
    )


def settled_means(updates: DataFrame, key: str, n: int) -> DataFrame:
    """(key, t, id, mean): the mean of the last n values of every row, however late it or its neighbours came."""
    rows = updates.groupBy(key, "t", "id", "seq").agg(F.first("v").alias("v"))
    return means_in_ranges(rows, key, ["t", "id", "seq"], n)


def means_in_ranges(rows: DataFrame, key: str, order: list[str], n: int, size: int = 100_000) -> DataFrame:
    """(key, t, id, mean) of rows with key, t, id and v: the mean of the last n values along `order`, which begins with t.

    The rows of a key are cut into ranges of `size`, each with the n - 1 rows
    before it, so that many tasks share a key.
    """
    size = max(size, n)
    placed = add_position(rows.withColumn("_key", F.struct(key)), order, "t", by=["_key"], name="_at")
    own = F.floor(F.col("_at") / size)
    ranges = F.when(F.col("_at") % size > size - n, F.array(own, own + 1)).otherwise(F.array(own))
    last = Window.partitionBy("_key", "_range").orderBy("_at").rowsBetween(1 - n, 0)
    means = placed.withColumn("_range", F.explode(ranges)).withColumn("mean", F.avg("v").over(last)).where(F.col("_range") == own)
    return means.select(key, F.when(F.col("t") > NO_TIME, F.col("t")).alias("t"), "id", "mean")


def final_versions(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The highest-version row of each key (the last correction wins)."""
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in updates.columns if c not in keys]), "version").alias("_r")).select(
        *keys, "_r.*"
    )


CHAT_STATE = "turns array<struct<role:string,text:string>>, closed boolean, n long, version long"


def chat_state_fn(exit_pattern: str):
    import re

    rx = re.compile(exit_pattern, re.IGNORECASE)

    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            turns, closed, n, version = state.get
            turns = [dict(role=r["role"], text=r["text"]) if isinstance(r, dict) else dict(role=r[0], text=r[1]) for r in (turns or [])]
        else:
            turns, closed, n, version = [], False, 0, 0
        new = pd.concat(list(batches), ignore_index=True)
        new = new.sort_values(["turn", "role", "text"], na_position="last", kind="mergesort")
        changed = False
        for role, text in zip(new["role"], new["text"]):
            if closed:
                break
            role = None if pd.isna(role) else role
            text = None if pd.isna(text) else text
            turns.append({"role": role, "text": text})
            n += 1
            changed = True
            if role == "user" and text is not None and rx.search(text):
                closed = True
        if not changed:
            return
        version = int(version) + 1
        history = list(turns)
        # a closed conversation keeps only its flag and count; its turns are released
        state.update(([] if closed else history, closed, n, version))
        yield pd.DataFrame({"conv_id": [key[0]], "n_turns": [n], "closed": [closed], "history": [history], "version": [version]})

    return fn


def chat_updates(stream: DataFrame, exit_pattern: str) -> DataFrame:
    schema = "conv_id long, n_turns long, closed boolean, history array<struct<role:string,text:string>>, version long"
    return stream.groupBy("conv_id").applyInPandasWithState(
        chat_state_fn(exit_pattern), schema, CHAT_STATE, "append", GroupStateTimeout.NoTimeout
    )
