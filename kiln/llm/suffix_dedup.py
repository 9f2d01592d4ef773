"""Removing passages that occur more than once, by a distributed suffix sort.

Every start of a `length`-byte string has an anchor: the place in that string
where the hash of `GRAM` bytes is least. Equal strings have equal anchors, so
only suffixes that begin at anchors need to be sorted, about one in 90 bytes,
and only those whose first `GRAM` bytes occur elsewhere too.

Each task sorts the anchored suffixes of its texts and sends them as runs, in
which a suffix leaves out the bytes that it shares with the one before. The
receiver merges the runs with a loser tree that keeps common-prefix lengths, so
known prefixes are never compared again. In the merged order, suffixes that
share enough bytes lie together; comparing the bytes before their anchors shows
which starts have an equal string elsewhere.

An anchor that alone would fill a task, such as one in a passage that many
documents hold, isn't sorted. The strings around it are counted by their 128-bit
digests instead, and the repeated ones joined back, so that many tasks share it.

Texts are UTF-8 bytes; strings don't cross documents. Sorted strings are told
apart by their bytes, counted ones by their digests; other hashes only leave out
what can't repeat.

Defined cases: a null text counts as empty; rows that share a doc_id are taken
to share their text, and each row counts as an occurrence; texts shorter than
`length` stay whole; an empty table gives an empty result; other columns are
kept by `remove_repeats` and ignored elsewhere.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.sources.workspace import materialize

GRAM = 24
FILTER_BITS = 27
_PIECE = 1 << 22
_POSITION = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_powers: list[np.ndarray] = []


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(16, (n - 1).bit_length())
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[:] = [np.cumprod(np.append(np.ones(1, np.uint64), np.full(size - 1, b, np.uint64))) for b in (_BASE, inverse)]
    return _powers[0][:n], _powers[1][:n]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each place on, from running sums."""
    up, down = _power_table(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
    h = (sums[GRAM:] - sums[:-GRAM]) * down[: len(data) - GRAM + 1]
    h ^= h >> np.uint64(32)
    h *= _MIX
    h ^= h >> np.uint64(29)
    return h


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of string starts with a common anchor: first start, last start, anchor, hash at the anchor."""
    parts = []
    for at in range(0, len(data) - length + 1, _PIECE):
        h = _gram_hashes(data[at : at + _PIECE + length - 1])
        least = (h & ~_POSITION) | np.arange(len(h), dtype=np.uint64)
        width, have = length - GRAM + 1, 1
        while 2 * have <= width:
            least, have = np.minimum(least[:-have], least[have:]), 2 * have
        if have < width:
            least = np.minimum(least[: have - width], least[width - have :])
        place = (least & _POSITION).astype(np.int64)
        cut = np.flatnonzero(np.diff(place)) + 1
        first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(place)]]) - 1
        parts.append((first + at, last + at, place[first] + at, h[place[first]]))
    if not parts:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which `known` bytes need no look."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs of (bytes shared with the one before, suffix, item) into one such run."""
    size = 1 << max(0, (len(runs) - 1).bit_length())
    done = (0, None, None)
    now = [next(r, done) for r in runs] + [done] * (size - len(runs))
    shared = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; shared[loser] becomes the prefix that both share."""
        x, y = now[a][1], now[b][1]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        k = common_prefix(x, y, shared[a])
        won = (a, b) if x[k:] <= y[k:] else (b, a)
        shared[won[1]] = k
        return won

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while now[best][1] is not None:
        yield shared[best], now[best][1], now[best][2]
        now[best] = next(runs[best], done)
        shared[best] = now[best][0]
        node, winner = (best + size) // 2, best
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
        best = winner


def _pack_run(entries: dict[tuple[bytes, bytes], list[tuple[int, int]]]) -> bytes:
    """entries: (suffix, bytes before it) to (doc_id, anchor) of each occurrence."""
    rows, last = [], b""
    for (suffix, before), where in sorted(entries.items()):
        shared = common_prefix(last, suffix)
        rows.append((shared, suffix[shared:], before, where))
        last = suffix
    return zstandard.compress(pickle.dumps(rows), 1)


def _unpack_run(packed: bytes) -> Iterator[tuple[int, bytes, object]]:
    last = b""
    for shared, rest, before, where in pickle.loads(zstandard.decompress(packed)):
        last = last[:shared] + rest
        yield shared, last, (before, where)


def repeated_starts(group: list[tuple[int, bytes, tuple]], length: int) -> Iterator[tuple[list, int, int]]:
    """Of sorted suffixes with a common anchor string: occurrences, and least and greatest distance of repeated starts before the anchor.

    A start `d` bytes before the anchor repeats if another suffix shares
    length - d bytes from the anchor on and the d bytes before it.
    """
    merged: list[list] = []
    for shared, suffix, (before, where) in group:
        if merged and merged[-1][1] == suffix and (same := [m for m in merged[-8:] if m[1:3] == [suffix, before]]):
            same[0][3].extend(where)
        else:
            merged.append([shared, suffix, before, list(where)])
    single = [m for m in merged if len(m[3]) == 1]
    for _, suffix, before, where in merged:
        if len(where) > 1:
            yield where, length - len(suffix), len(before)
    if len(merged) < 2 or not single:
        return
    found = defaultdict(list)
    for d in range(min(length - len(m[1]) for m in single), max(len(m[2]) for m in single) + 1):
        seen: dict[tuple[int, bytes], list[int]] = defaultdict(list)
        block = 0
        for i, (shared, suffix, before, _) in enumerate(merged):
            block += shared < length - d
            if length - len(suffix) <= d <= len(before):
                seen[block, before[len(before) - d :]].append(i)
        for same in seen.values():
            if len(same) > 1:
                for i in same:
                    found[i].append(d)
    for i, distances in found.items():
        if len(merged[i][3]) == 1:
            cuts = [0, *(k for k in range(1, len(distances)) if distances[k] != distances[k - 1] + 1), len(distances)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                yield merged[i][3], distances[a], distances[b - 1]


def _text_bytes(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    texts = batch.column(1).cast(pa.binary())
    for i, doc_id in enumerate(batch.column(0).to_pylist()):
        yield doc_id, texts[i].as_py() or b""


def _repeated_filter(docs: DataFrame, length: int, many: int) -> tuple[np.ndarray, int, np.ndarray]:
    """A bitmap of the anchor hashes that occur more than once, of fixed size, how many anchors have them, and the hashes of more than `many` anchors."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(np.frombuffer(b, np.uint8), length)[3] for _, b in _text_bytes(batch)]
            values, counts = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["key", "n"])

    counts = docs.mapInArrow(keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1")
    # Bitmap positions start at 1.
    bit = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    parts = counts.groupBy(F.bitmap_bucket_number(bit).alias("part"))
    rows = parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"), F.sum("n").alias("n"), F.collect_list(F.when(F.col("n") > many, F.col("key")))).collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part, some, *_ in rows:
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return bits, sum(r[2] for r in rows), np.array([key for r in rows for key in r[3]], np.int64).view(np.uint64)


def _counted_spans(docs: DataFrame, keys: np.ndarray, length: int) -> DataFrame:
    """(doc_id, start, end): repeated strings whose anchors have one of the hashes, found by counting digests."""
    shared_keys = docs.sparkSession.sparkContext.broadcast(keys)
    digest = lambda b: blake2b(b, digest_size=16).digest()

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data in _text_bytes(batch):
                first, last, _, key = anchors(np.frombuffer(data, np.uint8), length)
                kept = np.isin(key, shared_keys.value)
                for lo, hi in zip(first[kept].tolist(), last[kept].tolist(), strict=True):
                    rows.append((digest(data[lo : hi + length]), doc_id, lo, data[lo : hi + length]))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.binary(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["stretch", "doc_id", "at", "bytes"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column(2).to_pylist()
                sizes = [len(t) - length + 1 for t in texts]
                row = pa.array(np.repeat(np.arange(len(texts)), sizes))
                places = pa.array(np.concatenate([np.arange(n) for n in sizes]))
                found = pa.array([digest(t[i : i + length]) for t, n in zip(texts, sizes, strict=True) for i in range(n)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), places, found], ["stretch", "n", "place", "string"])

    held = materialize(docs.mapInArrow(stretches, "stretch binary, doc_id long, at long, bytes binary"), "common-stretches")
    distinct = held.groupBy("stretch").agg(F.count("*").alias("n"), F.first("bytes").alias("bytes"))
    each = materialize(distinct.mapInArrow(strings, "stretch binary, n long, place long, string binary"), "common-strings")
    repeated = each.groupBy("string").agg(F.sum("n").alias("n")).where("n > 1").select("string")
    place_in_run = F.row_number().over(Window.partitionBy("stretch").orderBy("place"))
    runs = each.join(repeated, "string").select("stretch", "place", (F.col("place") - place_in_run).alias("run"))
    ranges = runs.groupBy("stretch", "run").agg(F.min("place").alias("low"), F.max("place").alias("high"))
    return held.select("stretch", "doc_id", "at").join(ranges, "stretch").select("doc_id", (F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = 200, bucket_size: int = 20_000) -> DataFrame:
    """(doc_id, start, end): bytes in strings of `length` that occur more than once; spans may overlap."""
    docs = docs.select("doc_id", "text")
    bits, n, common = _repeated_filter(docs, length, bucket_size)
    shared_bits = docs.sparkSession.sparkContext.broadcast((bits, common))
    buckets = -(-n // bucket_size) or 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted = shared_bits.value
        entries: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        held = 0

        def flush() -> pa.RecordBatch:
            packed = [_pack_run(e) for e in entries.values()]
            out = pa.RecordBatch.from_arrays([pa.array(list(entries), pa.int64()), pa.array(packed, pa.binary())], ["bucket", "run"])
            entries.clear()
            return out

        for batch in batches:
            for doc_id, data in _text_bytes(batch):
                first, last, anchor, key = anchors(np.frombuffer(data, np.uint8), length)
                at = (key & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                kept = np.flatnonzero(known[at >> 3] >> (at & 7).astype(np.uint8) & 1 & ~np.isin(key, counted))
                places = zip(first[kept].tolist(), last[kept].tolist(), anchor[kept].tolist(), (key[kept] % np.uint64(buckets)).tolist(), strict=True)
                for lo, hi, a, bucket in places:
                    entries[bucket][data[a : hi + length], data[lo:a]].append((doc_id, a))
                held += len(kept)
                if held >= 200_000:
                    yield flush()
                    held = 0
        yield flush()

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        spans, group = [], []

        def close() -> None:
            for where, near, far in repeated_starts(group, length):
                spans.extend((doc_id, a - far, a - near + length) for doc_id, a in where)

        for row in merge_runs([_unpack_run(r) for r in frame["run"]]):
            if row[0] < GRAM and group:
                close()
                group = []
            group.append(row)
        if group:
            close()
        return pd.DataFrame(spans, columns=["doc_id", "start", "end"])

    exchanged = docs.mapInArrow(runs, "bucket long, run binary")
    spans = exchanged.groupBy("bucket").applyInPandas(merge, "doc_id long, start long, end long")
    return spans.unionAll(_counted_spans(docs, common, length)) if len(common) else spans


def _union(spans: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by the spans (start, end)."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def remove_repeats(docs: DataFrame, length: int = 200, as_text: bool = False) -> DataFrame:
    """Adds kept (the bytes of `text` outside repeated strings), n_bytes, n_removed and n_spans.

    As text, kept leaves out characters of which only some bytes are kept.
    """
    spans = materialize(repeated_spans(docs, length), "repeated-spans")
    by_doc = spans.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s in zip(text, spans, strict=True):
            data = (t or "").encode()
            gone = _union([(x["start"], x["end"]) for x in s]) if s is not None else []
            edges = [0, *(e for span in gone for e in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            n_removed = len(data) - len(kept)
            rows.append((kept.decode(errors="ignore") if as_text else kept, len(data), n_removed, len(gone)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    joined = docs.join(by_doc, F.col("doc_id") == F.col("_id"), "left")
    names = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    return joined.withColumn("_cut", cut("text", "_spans")).select(*names, "_cut.*")
