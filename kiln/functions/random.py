"""Keyed pseudo-random draws as plain column expressions.

A draw depends only on (seed, salt, key), never on partitioning, task retries or
row order, so a rerun after a lost executor gives the same rows. The value is
the first 8 hex digits of md5("seed:salt:key") read as an unsigned integer h,
so the same numbers can be reproduced in any SQL engine that has md5.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _key_text(seed: int, salt: str, keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(salt)] + [F.coalesce(k.cast("string"), F.lit("")) for k in keys]
    return F.concat_ws(":", *parts)


def hash32(seed: int, salt: str, *keys: Column) -> Column:
    """The integer h in [0, 2^32)."""
    return F.conv(F.substring(F.md5(_key_text(seed, salt, keys)), 1, 8), 16, 10).cast("bigint")


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """Uniform draw in [0, 1): h / 2^32."""
    return hash32(seed, salt, *keys).cast("double") / F.lit(TWO_POW_32)


def uniform_open(seed: int, salt: str, *keys: Column) -> Column:
    """Uniform draw in (0, 1): (h + 0.5) / 2^32, safe under a logarithm."""
    return (hash32(seed, salt, *keys).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def normal(seed: int, salt: str, *keys: Column, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Normal draw by Box-Muller from two independent keyed uniforms."""
    u1 = uniform_open(seed, salt + "/r", *keys)
    u2 = uniform(seed, salt + "/t", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def poisson_from_uniform(u: Column, mean: float) -> Column:
    """The Poisson(mean) value whose CDF interval holds the uniform u (give u as a column of its own)."""
    p = math.exp(-mean)
    cdf = p
    k = 0
    expr = None
    while 1.0 - cdf > 1e-16 and k < 200:
        expr = F.when(u < F.lit(cdf), F.lit(k)) if expr is None else expr.when(u < F.lit(cdf), F.lit(k))
        k += 1
        p = p * mean / k
        cdf += p
    return expr.otherwise(F.lit(k)).cast("int")


def py_uniform(seed: int, salt: str, *keys) -> float:
    """The same draw as `uniform`, for Python helpers that run inside tasks."""
    text = ":".join([str(seed), salt] + ["" if k is None else str(k) for k in keys])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16) / TWO_POW_32
