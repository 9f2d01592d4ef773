"""Range shards of byte strings, cut at splitters that are known beforehand.

Strings with a common prefix lie side by side in sorted order, so only the
proper prefixes of splitters can have strings in more than one shard.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_SHARD = 20
ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def choose_splitters(table: DataFrame, key: str, shard_size: int) -> list[bytes]:
    """Sorted keys that cut the table into shards of about `shard_size` rows, at least one for each shuffle partition.

    They come from a sample of about SAMPLES_PER_SHARD keys a shard. It is drawn
    by the keys' hashes, so that reruns agree.
    """
    n = table.count()
    shards = max(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // shard_size))
    every = max(1, n // (SAMPLES_PER_SHARD * shards))
    drawn = table.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).select(key).distinct()
    sample = sorted(bytes(row[0]) for row in drawn.toLocalIterator())
    return sorted({sample[len(sample) * i // shards] for i in range(1, shards)}) if sample else []


def sorted_shards(table: DataFrame, splitters: list[bytes], key: str, *then: str) -> DataFrame:
    """The rows dealt out by shard, and sorted by `key` and `then` within each task."""
    shared = table.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(shared.value, bytes(k))).astype("int32")

    dealt = table.withColumn("_shard", shard(key)).repartition(max(1, len(splitters)), "_shard")
    return dealt.sortWithinPartitions(key, *then).drop("_shard")


def is_split(prefix: bytes, splitters: list[bytes], shard: int) -> bool:
    """Whether strings with this prefix, found in `shard`, may also lie in other shards."""
    beside = splitters[max(0, shard - 1) : shard + 1]
    return any(len(s) > len(prefix) and s.startswith(prefix) for s in beside)


def map_task_rows(table: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], columns: dict[str, str]) -> DataFrame:
    """Passes each task's rows, in order, through `function` in one stream. columns: names and types of its results."""
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in columns.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = function(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        while held := list(islice(made, 10_000)):
            arrays = [pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return table.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
