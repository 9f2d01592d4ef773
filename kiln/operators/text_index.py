"""A stored index of text chunks with their embeddings, for retrieval."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.udfs import chunk_text
from kiln.operators.parallel import spread
from kiln.sources.registry import add_entry, latest_entry


@F.pandas_udf(T.ArrayType(T.FloatType()))
def word_sign_embedding(texts: pd.Series) -> pd.Series:
    """64 numbers: each word adds 1 or -1 to each by the bits of its hash; the sum is scaled to length 1."""
    number: dict[str, int] = {}
    coded = [None if t is None else np.array([number.setdefault(word, len(number)) for word in t.lower().split()], int) for t in texts]
    hashes = b"".join(blake2b(word.encode(), digest_size=8).digest() for word in number)
    signs = 2 * np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).astype(np.float32) - 1

    def embed(words: np.ndarray) -> np.ndarray:
        total = signs[words].sum(axis=0)
        return total / max(np.linalg.norm(total), 1e-9)

    return pd.Series([None if words is None else embed(words) for words in coded], dtype=object)


def build_text_index(texts: DataFrame, folder: str, embed: Callable[[Column], Column] = word_sign_embedding, size: int = 500) -> DataFrame:
    """Brings the index in `folder` up to date with `texts` (path, text) and returns it.

    One row per chunk: path, text_hash, chunk_index, start, chunk, embedding. Each build
    stores a new version: chunks of texts that didn't change are taken over from the
    latest one, only the others are cut and embedded, and texts that are gone are left
    out. So building again doubles nothing, and a build that breaks off leaves the
    latest version as it was.
    """
    spark = texts.sparkSession
    known = texts.select("path", "text", F.sha2("text", 256).alias("text_hash"))
    before = latest_entry(spark, f"{folder}/versions")
    new, kept = known, None
    if before:
        stored = spark.read.parquet(before[1])
        kept = stored.join(known.select("path", "text_hash"), ["path", "text_hash"], "left_semi")
        new = known.join(stored.select("path", "text_hash").distinct(), ["path", "text_hash"], "left_anti")
    chunks = spread(new).select("path", "text_hash", F.explode(chunk_text(F.col("text"), size)).alias("c")).select("path", "text_hash", "c.*")
    made = chunks.withColumn("embedding", embed(F.col("chunk")))
    _, path = add_entry(spark, f"{folder}/versions", lambda path: (made.unionByName(kept) if kept else made).write.parquet(path))
    return spark.read.parquet(path)
