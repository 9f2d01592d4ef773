"""Time series jobs on long tables (series key, order, values): row means, rolling windows,
splits, scaling, lag windows, per-series regression, and seeded augmentation of motion data.

Windows are partitioned by the series key: a series is one ticker's trading
days or one recording's steps, bounded by the calendar or the recording length.
Smooth random curves are cubic splines through keyed random knots; because the
knots are evenly spaced, the spline is a fixed linear combination of the knot
values, so it is evaluated as a plain column expression at every step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.random import normal, py_uniform, uniform
from kiln.operators.parallel import spread


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean of the non-NULL values among `cols`; NULL when all are NULL."""
    vals = F.filter(F.array(*[c.cast("double") for c in cols]), lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def rolling_mean(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str, n: int, digits: int = 1) -> Column:
    """Mean of the non-NULL values over this row and the n-1 before it, rounded half up."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-(n - 1), 0)
    return F.round(F.avg(value).over(w), digits)


# Not-a-knot cubic spline through evenly spaced knots 0..k-1, as cardinal basis polynomials.


@lru_cache(maxsize=None)
def not_a_knot_basis(n_knots: int) -> np.ndarray:
    """coef[k, j, p]: the spline through unit value at knot k, on interval j, coefficient of u**p (u in [0, 1])."""
    m = n_knots
    coef = np.zeros((m, m - 1, 4))
    for k in range(m):
        y = np.zeros(m)
        y[k] = 1.0
        # unknowns: second derivatives M_0..M_{m-1}, unit spacing
        a = np.zeros((m, m))
        b = np.zeros(m)
        for i in range(1, m - 1):
            a[i, i - 1], a[i, i], a[i, i + 1] = 1.0, 4.0, 1.0
            b[i] = 6.0 * (y[i + 1] - 2.0 * y[i] + y[i - 1])
        # not-a-knot: third derivative continuous at knots 1 and m-2
        a[0, 0], a[0, 1], a[0, 2] = 1.0, -2.0, 1.0
        a[m - 1, m - 3], a[m - 1, m - 2], a[m - 1, m - 1] = 1.0, -2.0, 1.0
        mm = np.linalg.solve(a, b)
        for j in range(m - 1):
            y0, y1, m0, m1 = y[j], y[j + 1], mm[j], mm[j + 1]
            coef[k, j] = [y0, (y1 - y0) - (2.0 * m0 + m1) / 6.0, m0 / 2.0, (m1 - m0) / 6.0]
    return coef


def spline_curve(knots: Sequence[Column], s: Column) -> Column:
    """Value at s in [0, k-1] of the not-a-knot spline through values `knots` at 0..k-1."""
    m = len(knots)
    coef = not_a_knot_basis(m)
    j = F.least(F.greatest(F.floor(s), F.lit(0)), F.lit(m - 2)).cast("int")
    u = s - j
    expr = None
    for jj in range(m - 1):
        terms = []
        for p in range(4):
            c = None
            for k in range(m):
                if abs(coef[k, jj, p]) > 1e-15:
                    t = F.lit(float(coef[k, jj, p])) * knots[k]
                    c = t if c is None else c + t
            if c is not None:
                terms.append(c * F.pow(u, p) if p else c)
        piece = terms[0]
        for t in terms[1:]:
            piece = piece + t
        expr = F.when(j == jj, piece) if expr is None else expr.when(j == jj, piece)
    return expr


def magnitude_warp(
    df: DataFrame, key: str, step: str, channels: Sequence[str], seed: int, sigma: float = 0.2, knot: int = 4
) -> DataFrame:
    """Multiply each channel by a smooth random curve through knot+2 N(1, sigma) points evenly spread over the series."""
    n_points = knot + 2
    knots = {
        f"_k_{c}_{k}": normal(seed, f"magnitude_warp/{c}/{k}", F.col(key), mean=1.0, sd=sigma)
        for c in channels
        for k in range(n_points)
    }
    params = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumns(knots)
    rows = df.join(params, key, "inner")
    s = F.col(step).cast("double") * F.lit(float(n_points - 1)) / (F.col("_n") - 1).cast("double")
    out = {}
    for c in channels:
        curve = spline_curve([F.col(f"_k_{c}_{k}") for k in range(n_points)], s)
        out[c] = F.when(F.col("_n") < n_points, F.col(c)).otherwise(F.col(c) * curve)
    return rows.withColumns(out).drop("_n", *knots)


def _warp_series(pdf: pd.DataFrame, key: str, step: str, channels: Sequence[str], seed: int, sigma: float, knot: int) -> pd.DataFrame:
    pdf = pdf.sort_values(step).reset_index(drop=True)
    n = len(pdf)
    n_points = knot + 2
    if n < 2:
        return pdf
    sid = pdf[key].iloc[0]
    s = np.arange(n, dtype=np.float64) * (n_points - 1) / (n - 1)
    coef = not_a_knot_basis(n_points)
    j = np.clip(np.floor(s), 0, n_points - 2).astype(int)
    u = s - j
    powers = np.stack([u**p for p in range(4)], axis=1)
    x_range = np.arange(n, dtype=np.float64)
    for c in channels:
        ys = np.array([_py_normal(seed, f"time_warp/{c}/{k}", sid, 1.0, sigma) for k in range(n_points)])
        curve = np.einsum("kjp,k->jp", coef, ys)[j]
        values = (curve * powers).sum(axis=1)
        warped = np.cumsum(values)
        warped = warped * (n - 1) / warped[-1]
        col = pdf[c].to_numpy(dtype=np.float64, na_value=np.nan)
        out = np.interp(x_range, warped, col)
        pdf[c] = np.where(np.isnan(out), None, out)
    return pdf


def _py_normal(seed: int, salt: str, key, mean: float, sd: float) -> float:
    h1 = py_uniform(seed, salt + "/r", key)
    u1 = (h1 * 4294967296.0 + 0.5) / 4294967296.0
    u2 = py_uniform(seed, salt + "/t", key)
    return mean + sd * math.sqrt(-2.0 * math.log(u1)) * math.cos(2.0 * math.pi * u2)


def time_warp(
    df: DataFrame, key: str, step: str, channels: Sequence[str], seed: int, sigma: float = 0.2, knot: int = 4
) -> DataFrame:
    """Resample each channel at warped times: the cumulative sum of a smooth random curve, scaled to end at n-1.

    Interpolation needs the whole recording, so each series is one group of
    at most its recording length.
    """
    schema = df.schema
    return spread(df, key).groupBy(key).applyInPandas(lambda pdf: _warp_series(pdf, key, step, channels, seed, sigma, knot), schema=schema)


def rotate(df: DataFrame, key: str, channels: Sequence[str], seed: int) -> DataFrame:
    """Row vector times one random rotation per series (axis uniform in [-1, 1]^3, angle uniform in [-pi, pi])."""
    k = F.col(key)
    ax = [F.lit(2.0) * uniform(seed, f"rotate/axis{i}", k) - F.lit(1.0) for i in range(3)]
    norm = F.sqrt(ax[0] * ax[0] + ax[1] * ax[1] + ax[2] * ax[2])
    a = [v / norm for v in ax]
    theta = (F.lit(2.0) * uniform(seed, "rotate/angle", k) - F.lit(1.0)) * F.lit(math.pi)
    c, s = F.cos(theta), F.sin(theta)
    t = F.lit(1.0) - c
    r = [
        [t * a[0] * a[0] + c, t * a[0] * a[1] - s * a[2], t * a[0] * a[2] + s * a[1]],
        [t * a[0] * a[1] + s * a[2], t * a[1] * a[1] + c, t * a[1] * a[2] - s * a[0]],
        [t * a[0] * a[2] - s * a[1], t * a[1] * a[2] + s * a[0], t * a[2] * a[2] + c],
    ]
    params = df.select(key).distinct().select(key, *[r[i][j].alias(f"_r{i}{j}") for i in range(3) for j in range(3)])
    rows = df.join(params, key, "inner")
    x, y, z = (F.col(ch) for ch in channels)
    complete = x.isNotNull() & y.isNotNull() & z.isNotNull()
    out = {}
    for j, ch in enumerate(channels):
        val = x * F.col(f"_r0{j}") + y * F.col(f"_r1{j}") + z * F.col(f"_r2{j}")
        out[ch] = F.when(complete, val).otherwise(F.col(ch))
    return rows.withColumns(out).drop(*[f"_r{i}{j}" for i in range(3) for j in range(3)])


def permute_segments(df: DataFrame, key: str, step: str, seed: int, n_seg: int = 4, min_len: int = 10) -> DataFrame:
    """Cut each series into n_seg random segments longer than min_len and reorder them at random.

    Cuts are drawn directly from the feasible lengths; a series too short for
    such cuts is left unchanged. Output step k holds the k-th reading of the
    reordered sequence.
    """
    k = F.col(key)
    base = min_len + 1
    n = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    extra = F.col("_n") - F.lit(n_seg * base)
    cuts = F.array_sort(F.array(*[F.floor(uniform(seed, f"permute/cut{i}", k) * (extra + 1)).cast("long") for i in range(n_seg - 1)]))
    bounds = F.concat(F.array(F.lit(0).cast("long")), cuts, F.array(extra.cast("long")))
    lengths = F.transform(F.sequence(F.lit(0), F.lit(n_seg - 1)), lambda i: F.lit(base) + bounds[i + 1] - bounds[i])
    keys = F.array(*[F.struct(uniform(seed, f"permute/order{i}", k).alias("u"), F.lit(i).alias("seg")) for i in range(n_seg)])
    order = F.transform(F.array_sort(keys), lambda s: s["seg"])
    params = n.select(key, "_n", lengths.alias("_len"), order.alias("_order"))
    rows = df.join(params, key, "inner")
    starts = F.transform(
        F.sequence(F.lit(0), F.lit(n_seg - 1)),
        lambda i: F.aggregate(F.filter("_len", lambda _, j: j < i), F.lit(0).cast("long"), lambda a, b: a + b),
    )
    rows = rows.withColumn("_start", starts)
    pos = F.col(step).cast("long")
    seg = F.aggregate(F.col("_start"), F.lit(-1), lambda acc, s0: acc + F.when(pos >= s0, 1).otherwise(0))
    offset = pos - F.element_at("_start", seg + 1)
    rank_in_order = F.array_position("_order", seg) - 1
    new_start = F.aggregate(
        F.filter(F.col("_order"), lambda _, j: j < rank_in_order), F.lit(0).cast("long"), lambda a, s: a + F.element_at("_len", s + 1)
    )
    moved = F.when(F.col("_n") < n_seg * base, pos).otherwise(new_start + offset)
    return rows.withColumn(step, moved.cast("int")).drop("_n", "_len", "_order", "_start")


def random_sample_interpolate(
    df: DataFrame, key: str, step: str, channels: Sequence[str], seed: int, m: int = 1000
) -> DataFrame:
    """Per channel keep the first, the last and m-2 random other steps; linearly interpolate the rest."""
    n = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(step).alias("_first"), F.max(step).alias("_last"))
    rows = df.join(n, key, "inner")
    out = rows
    for c in channels:
        inner = (F.col(step) != F.col("_first")) & (F.col(step) != F.col("_last"))
        u = uniform(seed, f"random_sample/{c}", F.col(key), F.col(step))
        w = Window.partitionBy(key, inner).orderBy(u, F.col(step))
        picked = F.row_number().over(w) <= (m - 2)
        kept = F.when(F.col("_n") <= m, F.lit(True)).when(~inner, F.lit(True)).otherwise(picked)
        out = out.withColumn(f"_k_{c}", kept)
        # both neighbours come from running frames (one per direction), so each row costs O(1)
        prev_w = Window.partitionBy(key).orderBy(F.col(step).asc()).rowsBetween(Window.unboundedPreceding, 0)
        next_w = Window.partitionBy(key).orderBy(F.col(step).desc()).rowsBetween(Window.unboundedPreceding, 0)
        kv = F.when(F.col(f"_k_{c}"), F.struct(F.col(step).alias("s"), F.col(c).alias("v")))
        prev = F.last(kv, ignorenulls=True).over(prev_w)
        nxt = F.last(kv, ignorenulls=True).over(next_w)
        out = out.withColumn(f"_p_{c}", prev).withColumn(f"_q_{c}", nxt)
        p, q = F.col(f"_p_{c}"), F.col(f"_q_{c}")
        frac = (F.col(step) - p["s"]).cast("double") / (q["s"] - p["s"]).cast("double")
        interp = F.when(q["s"] == p["s"], p["v"]).otherwise(p["v"] + (q["v"] - p["v"]) * frac)
        out = out.withColumn(c, F.when(F.col(f"_k_{c}"), F.col(c)).otherwise(interp)).drop(f"_k_{c}", f"_p_{c}", f"_q_{c}")
    return out.drop("_n", "_first", "_last")


def least_squares(rows: DataFrame, by: str, inputs: str, target: str, n_inputs: int) -> DataFrame:
    """(by, weights, intercept) of the linear model of `target` on the array `inputs`, for each group.

    Groups send only sums of products, so they may be of any size. Rows that lack a
    value don't count. Of several best models, such as for constant inputs, it is
    the one with the least weights.
    """
    values = [F.col(inputs)[i] for i in range(n_inputs)] + [F.lit(1.0), F.col(target)]
    whole = F.forall(inputs, lambda x: x.isNotNull()) & F.col(target).isNotNull()
    size = len(values)
    products = F.array(*(F.sum(values[i] * values[j]) for i in range(size) for j in range(size)))
    sums = rows.where(whole).groupBy(by).agg(products.alias("_sums"))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def solve(sums: pd.Series) -> pd.Series:
        tables = np.stack(sums.to_numpy()).reshape(-1, size, size) if len(sums) else np.empty((0, size, size))
        solved = np.linalg.pinv(tables[:, :-1, :-1], rcond=1e-12, hermitian=True) @ tables[:, :-1, -1:]
        return pd.Series(list(solved[:, :, 0]), dtype=object)

    found = sums.select(by, solve("_sums").alias("_w"))
    return found.select(by, F.slice("_w", 1, n_inputs).alias("weights"), F.col("_w")[n_inputs].alias("intercept"))
