"""Removing words in long phrases that occur more than once, by suffix trees over parts of the corpus.

A phrase is `length` consecutive words. Only suffixes that begin at anchors are
dealt out: the anchor of a phrase is the place in it where the hash of the next
SHORT words is least, so equal phrases have equal anchors. These words are the
prefix that decides which group a suffix goes to. Where they are common, the
prefix has LONG words instead, and serves only phrases that hold no rarer one;
so the many ways in which a common passage is surrounded go to many groups. Most
prefixes occur once; a bitmap leaves their suffixes out.

A suffix brings along the words before it that phrases with its anchor need.
Each group is a memory-sized set of such stretches of text. A stretch that a task
finds more than once is known to repeat; it enters its group once, without the
places where it stands, which are passed on beside the groups. The tree over all suffixes of a group is built level by level,
down to depth `length`, and only below nodes that several places share. The
nodes left at that depth are repeats.

Words are runs of characters other than ASCII white space, told apart by 64-bit
hashes. Common prefixes are found in a part of the documents; this only decides
how work is dealt out, never the result.

Defined cases: a null text has no words; texts of fewer than `length` words stay
whole; every row counts, so equal rows repeat each other; a null or repeated
doc_id does no harm; an empty table gives an empty result; other columns are
kept. One text must fit in a task's memory, about 40 times its size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.workspace import materialize

SHORT, LONG = 8, 24
#: A prefix is common if it has at least this many of all, and this share of all, in one document of SAMPLED.
COMMON, COMMON_SHARE, SAMPLED = 20, 1e-6, 16
STRETCHES_PER_GROUP = 10_000
FILTER_BITS = 27

_PIECE = 1 << 21
_PLACE = np.uint64((1 << 24) - 1)
_LAST = np.uint64(1 << 63)
_NONE = np.uint64((1 << 64) - 1)
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_powers: list[np.ndarray] = []


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Start, end and hash of each word in the texts joined by line breaks, the first word of each text (and the end), and the joined text."""
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, np.uint8)
    if not _powers or len(_powers[0]) <= len(data):
        size = max(_PIECE, 2 * len(data))
        _powers[:] = [np.cumprod(np.append(np.ones(1, np.uint64), np.full(size, b % (1 << 64), np.uint64))) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _powers[0][: len(data)])])
    hashes = _mix((sums[ends] - sums[starts]) * _powers[1][starts])
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return starts, ends, hashes, np.searchsorted(starts, begins), joined


def _sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each place on; n is SHORT or LONG."""
    known, have = hashes, 1
    while have < SHORT:
        known, have = _mix(known[:-have] * np.uint64(_BASE) + known[have:]), 2 * have
    while have < n:
        short = known if have == SHORT else short
        known, have = _mix(known[:-SHORT] * np.uint64(_BASE) + short[have:]), have + SHORT
    return known


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of `width` values from each place on."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[: have - width], values[width - have :]) if have < width else values


def find_stretches(hashes: np.ndarray, bounds: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First phrase, last phrase and prefix hash of each run of phrases with a common anchor; phrases are named by their first word."""
    n = len(hashes) - length + 1
    ends = np.repeat(bounds[1:], np.diff(bounds))
    inside = np.arange(max(n, 0)) + length <= ends[: max(n, 0)]
    if not inside.any():
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    short, long = _sequences(hashes, SHORT), _sequences(hashes, LONG) | _LAST
    is_common = np.isin(short, common)
    short &= ~_LAST
    place = np.arange(len(short), dtype=np.uint64)
    ranked = np.where(is_common, _NONE, (short & ~_PLACE) | place)
    best = _least(ranked, length - SHORT + 1)
    if is_common.any():
        best = np.minimum(best, _least((long & ~_PLACE) | place[: len(long)], length - LONG + 1))
    anchor = (best & _PLACE).astype(np.int64)
    phrases = np.flatnonzero(inside)
    anchor, last_resort = anchor[phrases], best[phrases] >= _LAST
    cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(phrases) != 1)) + 1
    first, last = np.append(0, cut), np.append(cut, len(phrases)) - 1
    keys = short[anchor[first]]
    keys[last_resort[first]] = long[anchor[first[last_resort[first]]]]
    return phrases[first], phrases[last], keys


def repeated_phrases(hashes: np.ndarray, bounds: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Whether the phrase at each word occurs more than once in texts that stand in `copies` places each.

    Level by level, `node` names the node of the suffix tree that the words from
    each place on lead to, and is -1 where only one place leads.
    """
    copies_at = np.repeat(copies, np.diff(bounds))
    ends = np.repeat(bounds[1:], np.diff(bounds))

    def name(places: np.ndarray, labels: np.ndarray) -> np.ndarray:
        _, names = np.unique(labels, return_inverse=True)
        shared = np.bincount(names, copies_at[places]) > 1 if len(names) else np.empty(0, bool)
        node = np.full(len(hashes), -1)
        node[places] = np.where(shared[names], names, -1)
        return node

    node, depth = name(np.arange(len(hashes)), hashes), 1
    while depth < length:
        step = min(depth, length - depth)
        places = np.flatnonzero((node >= 0) & (np.arange(len(hashes)) + depth + step <= ends))
        places = places[node[places + step] >= 0]
        node, depth = name(places, node[places] * len(hashes) + node[places + step]), depth + step
    return node >= 0


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """(doc_id, text hash) and texts of about _PIECE bytes of documents at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        column = batch.column(2).cast(pa.binary())
        for i, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
            ids.append(key)
            texts.append(column[i].as_py() or b"")
            held += len(texts[-1])
            if held >= _PIECE:
                yield ids, texts
                ids, texts, held = [], [], 0
    if texts:
        yield ids, texts


def _count_keys(docs: DataFrame, keys_of) -> DataFrame:
    """(key, n) over all documents, where keys_of returns keys from word hashes and text bounds."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _pieces(batches):
            _, _, hashes, bounds, _ = hash_words(texts)
            values, counts = np.unique(keys_of(hashes, bounds), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["key", "n"])

    return docs.mapInArrow(keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def common_prefixes(docs: DataFrame, sampled: int = SAMPLED, least: int = COMMON) -> np.ndarray:
    """Hashes of common sequences of SHORT words, at most 1 / COMMON_SHARE."""
    part = docs.where(F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(sampled)) == 0)

    def each(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return _sequences(hashes, SHORT) if len(hashes) >= SHORT else np.empty(0, np.uint64)

    counts = materialize(_count_keys(part, each).where(F.col("n") >= least), "common-prefixes")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frame = counts.where(F.col("n") >= total * COMMON_SHARE).select("key").toPandas()
    return np.sort(frame["key"].to_numpy(np.int64).view(np.uint64))


def _repeated_filter(docs: DataFrame, length: int, common: np.ndarray) -> tuple[np.ndarray, int]:
    """A bitmap, of fixed size, of the prefixes that occur more than once, and the number of their suffixes."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    counts = _count_keys(docs, lambda hashes, bounds: find_stretches(hashes, bounds, length, shared.value)[2]).where("n > 1")
    bit = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1  # bitmap positions start at 1
    parts = counts.groupBy(F.bitmap_bucket_number(bit).alias("part"))
    rows = parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"), F.sum("n").alias("n")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part, some, _ in rows:
        bits[(part - 1) * len(some) : part * len(some)] = np.frombuffer(some, np.uint8)
    return bits, sum(r["n"] for r in rows)


def repeated_spans(docs: DataFrame, length: int, common: np.ndarray) -> DataFrame:
    """(doc_id, text_hash, start, end): words in repeated phrases; spans may overlap."""
    bits, n = _repeated_filter(docs, length, common)
    shared = docs.sparkSession.sparkContext.broadcast((bits, common))
    groups = max(1, -(-n // STRETCHES_PER_GROUP))
    places = pa.list_(pa.struct([(name, pa.int64()) for name in ("doc_id", "text_hash", "first", "phrases")]))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, common = shared.value
        for ids, texts in _pieces(batches):
            starts, ends, hashes, bounds, data = hash_words(texts)
            first, last, keys = find_stretches(hashes, bounds, length, common)
            bit = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
            kept = np.flatnonzero(bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            first, last, keys = first[kept], last[kept], keys[kept]
            text = np.searchsorted(bounds, first, side="right") - 1
            found = defaultdict(list)
            rows = zip((keys % np.uint64(groups)).tolist(), starts[first].tolist(), ends[last + length - 1].tolist(), text.tolist(), (first - bounds[text]).tolist(), (last + 1 - first).tolist(), strict=True)
            for group, a, b, t, at, n in rows:
                found[group, data[a:b]].append({"doc_id": ids[t][0], "text_hash": ids[t][1], "first": at, "phrases": n})
            alone = [(group, stretch, 1, where) for (group, stretch), where in found.items() if len(where) == 1]
            known = [(group, stretch, 2, []) for (group, stretch), where in found.items() if len(where) > 1]
            passed = defaultdict(list)
            for where in found.values():
                for place in where if len(where) > 1 else ():
                    passed[place["text_hash"] % groups].append(place)
            rows = alone + known + [(group, b"", 0, where) for group, where in passed.items()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, [pa.int64(), pa.binary(), pa.int64(), places], strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["group", "stretch", "copies", "places"])

    def subtree(table: pa.Table) -> pa.Table:
        _, _, hashes, bounds, _ = hash_words(table.column("stretch").to_pylist())
        repeated = repeated_phrases(hashes, bounds, table.column("copies").to_numpy(), length)
        # runs of repeated phrases; a stretch ends with words at which no phrase begins, so runs don't cross stretches
        edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
        low, high = edges[::2], edges[1::2]
        stretch = np.searchsorted(bounds, low, side="right") - 1
        places = table.column("places").combine_chunks()
        offsets = places.offsets.to_numpy()
        # a stretch found alone has one place; those passed on beside the group are repeated as a whole
        own = np.diff(offsets)[stretch] == 1
        low, high, stretch = low[own] - bounds[stretch[own]], high[own] - bounds[stretch[own]], stretch[own]
        passed = np.flatnonzero(np.repeat(table.column("copies").to_numpy() == 0, np.diff(offsets)))
        doc_id, text_hash, first, phrases = places.flatten().take(pa.array(np.append(offsets[stretch] - offsets[0], passed))).flatten()
        start = first.to_numpy() + np.append(low, np.zeros(len(passed), np.int64))
        end = first.to_numpy() + np.append(high, phrases.to_numpy()[len(low) :]) + length - 1
        return pa.table([doc_id, text_hash, pa.array(start), pa.array(end)], ["doc_id", "text_hash", "start", "end"])

    kind = "array<struct<doc_id: long, text_hash: long, first: long, phrases: long>>"
    dealt = docs.mapInArrow(stretches, f"group long, stretch binary, copies long, places {kind}")
    return dealt.groupBy("group").applyInArrow(subtree, "doc_id long, text_hash long, start long, end long")


def remove_phrases(docs: DataFrame, length: int = 35, sampled: int = SAMPLED, least: int = COMMON) -> DataFrame:
    """Adds kept (the words of `text` outside repeated phrases, joined by spaces), n_words and n_removed.

    docs: doc_id and text, and other columns.
    """
    if length < LONG:
        raise ValueError(f"phrases have at least {LONG} words")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    spans = materialize(repeated_spans(texts, length, common_prefixes(texts, sampled, least)), "repeated-phrases")
    gathered = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(text, spans, strict=True):
            words = (t or "").encode().split()
            kept, at = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in found) if found is not None else ():
                kept += words[at:start]
                at = max(at, end)
            kept += words[at:]
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    names = [c for c in docs.columns if c not in ("kept", "n_words", "n_removed")]
    return docs.join(gathered, same, "left").withColumn("_cut", cut("text", "_spans")).select(*names, "_cut.*")
