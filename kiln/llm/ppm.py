"""Scoring texts by prediction by partial matching (PPM).

The model is a trie of byte contexts with counts of the bytes that follow. A
byte is predicted from the longest context that is known; if it never followed
there, the model pays for an escape and goes on with a shorter context, leaving
out all bytes that the longer one had already ruled out (symbol exclusion). The
escape probability of a context is that of method C: distinct followers count
as often as they are many. What no context knows is uniform over the rest of
the 256 bytes. So the probabilities of all texts add up to one.

Texts are read as their words with A-Z in lower case, one space between words
and a line feed as end. Counts come from all training texts, and every string
counts, however rare. The probability of a byte depends on the bytes before it
only, so it is worked out once for each distinct string of `ORDER` + 1 bytes.
Contexts that end in the same `SHARED` bytes are known to one task; the trie of
shorter strings is known to all.

Strings that make up at least one in `capacity` of all bytes are looked up in a
table that is sent to the tasks, so it never has more than `capacity` rows; all
others are joined with their probabilities.

The word model beside it gives each word its smoothed share of the training
words. Frequent words are looked up in a table bounded in the same way; all
others are joined with their counts.

Defined cases: null and blank texts are their end only; repeated rows get equal
scores; without training texts all bytes are equally likely; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.sources.workspace import materialize

ORDER = 5
SHARED = 3
CAPACITY = 1 << 22
END = b"\n"
_CHUNK = 1 << 20
_ROWS = 1 << 18
_EMPTY = np.int64(-1)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def strings_at(texts: list[bytes], order: int) -> np.ndarray:
    """For each byte of the texts, itself (lowest) and the `order` bytes before it as one number; texts hold their end."""
    data = np.frombuffer(END * order + (END * order).join(texts), np.uint8)
    codes = data[order:].astype(np.int64)
    for back in range(1, order + 1):
        codes |= data[order - back : len(data) - back].astype(np.int64) << (8 * back)
    keep = np.ones(len(codes), bool)
    starts = np.cumsum([len(t) + order for t in texts])[:-1] - order
    for i in range(order):
        keep[starts + i] = False
    return codes[keep]


def _low_bytes(n: int) -> np.int64:
    return np.int64(-1 if n == 8 else (1 << (8 * n)) - 1)


def _before(codes: np.ndarray) -> np.ndarray:
    """The contexts of strings: all bytes but the lowest."""
    return (codes >> 8) & _low_bytes(7)


class Table:
    """A hash table from whole numbers to rows, for whole arrays at a time."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(2 * len(keys)).bit_length()))
        size = 1 << int(64 - self.shift)
        self.keys, self.rows = np.full(size, _EMPTY), np.zeros(size, np.int32)
        left, slots = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.keys[slots] == _EMPTY
            self.keys[slots[free]] = keys[left[free]]
            mine = self.keys[slots] == keys[left]
            self.rows[slots[mine]] = left[mine]
            left, slots = left[~mine], (slots[~mine] + 1) % size

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        slots = self._slots(keys)
        there = self.keys[slots]
        out = np.where(there == keys, self.rows[slots], -1)
        open_ = np.flatnonzero((there != keys) & (there != _EMPTY))
        slots = slots[open_]
        while len(open_):
            slots = (slots + 1) % len(self.keys)
            there = self.keys[slots]
            same = there == keys[open_]
            out[open_[same]] = self.rows[slots[same]]
            on = ~same & (there != _EMPTY)
            open_, slots = open_[on], slots[on]
        return out


@dataclass
class Level:
    """Contexts of one length; all values are log10.

    By string (a context and its follower): its probability where no longer
    context is known, and its count. By context: the escape from it. By context
    again, for the context one byte shorter once this one's followers are ruled
    out: the escape, and the sum that counts are divided by.
    """

    strings: Table
    plain: np.ndarray
    count: np.ndarray
    contexts: Table
    escape: np.ndarray
    outer_escape: np.ndarray
    outer_total: np.ndarray


class PartialMatching:
    """The trie, from the strings of 1, 2, ... bytes that are kept, with their counts; total: the number of all bytes.

    What followed a context but was not kept counts towards its escape.
    """

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]], total: float):
        self.levels: list[Level] = []
        self.total = total
        self.below = None
        self._add(counts)
        self.unknown = -math.log10(max(1, 256 - (len(counts[0][0]) if counts else 0)))

    def extended(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> PartialMatching:
        """This trie with the next longer strings added."""
        more = copy(self)
        more.levels = list(self.levels)
        more._add(counts)
        return more

    def _add(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        below = self.below
        for keys, n in counts:
            contexts, at = np.unique(_before(keys), return_inverse=True)
            kept, distinct = np.bincount(at, n, len(contexts)), np.bincount(at, minlength=len(contexts))
            if below is None:
                seen = np.full(len(contexts), float(self.total))
                outer_escape = outer_total = np.zeros(len(contexts))
            else:
                low_keys, low_n, low_contexts, low_kept, low_leaving = below
                place = np.minimum(np.searchsorted(low_keys, contexts), len(low_keys) - 1)
                seen = np.where(low_keys[place] == contexts, low_n[place], 0.0)
                ruled_out = np.bincount(at, low_n[np.searchsorted(low_keys, keys & _low_bytes(len(self.levels)))], len(contexts))
                suffix = np.searchsorted(low_contexts, contexts & _low_bytes(len(self.levels) - 1))
                leaving = low_leaving[suffix] - distinct
                sums = np.maximum(low_kept[suffix] - ruled_out + leaving, 1)
                # Where nothing else followed the suffix, going on from it costs nothing.
                outer_escape = np.where(leaving > 0, np.log10(np.maximum(leaving, 1) / sums), 0.0)
                outer_total = np.log10(sums)
            leaving = distinct + np.maximum(seen - kept, 0)
            plain = np.log10(n) - np.log10(kept + leaving)[at]
            escape = np.log10(leaving / (kept + leaving))
            self.levels.append(Level(Table(keys), plain, np.log10(n), Table(contexts), escape, outer_escape, outer_total))
            below = keys, n, contexts, kept, leaving
        self.below = below

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each byte after the bytes before it (see strings_at)."""
        out = np.zeros(len(codes))
        left, longer = np.arange(len(codes)), np.full(len(codes), -1)
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            above = self.levels[k + 1] if k + 1 < len(self.levels) else level
            own = codes[left] & _low_bytes(k + 1)
            string = level.strings.find(own)
            known = string >= 0
            found, after = string[known], longer[known]
            out[left[known]] += np.where(after >= 0, level.count[found] - above.outer_total[after], level.plain[found])
            left, after = left[~known], longer[~known]
            context = level.contexts.find(_before(own[~known]))
            out[left] += np.where(after >= 0, above.outer_escape[after], np.where(context >= 0, level.escape[context], 0.0))
            longer = context
        out[left] += self.unknown
        return out


def _string_counts(docs: DataFrame) -> DataFrame:
    """(string, n, times) of all texts in docs (_training, text): how often in training texts, and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            for learnt in (True, False):
                texts = [b" ".join(words) + END for training, words in chunk if bool(training) == learnt]
                if texts:
                    codes = np.sort(strings_at(texts, ORDER))
                    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
                    times = np.diff(np.append(first, len(codes)))
                    yield pa.RecordBatch.from_arrays([pa.array(codes[first]), pa.array(times * learnt), pa.array(times)], ["string", "n", "times"])

    counted = docs.select("_training", "text").mapInArrow(count, "string long, n long, times long")
    return counted.groupBy("string").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Rows (first column, words of the text in the last) in lists of some megabytes."""
    held, size = [], 0
    for batch in batches:
        for row, text in enumerate(batch.column(batch.num_columns - 1)):
            words = words_of(text.as_py())
            held.append((batch.column(0)[row].as_py(), words))
            size += sum(map(len, words)) + len(words)
            if size > _CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def level_counts(strings: np.ndarray, n: np.ndarray, lengths: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the last bytes of strings, for each number of bytes."""
    levels = []
    for length in lengths if len(strings) else ():
        keys, at = np.unique(strings & _low_bytes(length), return_inverse=True)
        levels.append((keys, np.bincount(at, n, len(keys))))
    return levels


def string_logs(counts: DataFrame) -> DataFrame:
    """(string, times, log) from (string, n, times): log10 of the probability of its last byte after the others."""
    end = F.col("string").bitwiseAND(F.lit(int(_low_bytes(SHARED))))
    ends = counts.where("n > 0").groupBy(end.alias("string")).agg(F.sum("n").alias("n")).toArrow()
    keys, n = (ends.column(c).to_numpy() for c in ("string", "n"))
    short = PartialMatching(level_counts(keys, n, range(1, SHARED + 1)), n.sum())
    shared = counts.sparkSession.sparkContext.broadcast(short)

    def mark(parts: list[np.ndarray]) -> pa.RecordBatch:
        strings, n, times = np.concatenate(parts, axis=1)
        known = n > 0
        model = shared.value.extended(level_counts(strings[known], n[known], range(SHARED + 1, ORDER + 2)))
        return pa.RecordBatch.from_arrays([pa.array(strings), pa.array(times), pa.array(model.log_probabilities(strings))], ["string", "times", "log"])

    def mark_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy() for c in range(3)])
            contexts = _before(rows[0]) & _low_bytes(SHARED)
            other = np.flatnonzero(contexts != last) if size >= _ROWS else ()
            if len(other):
                yield mark([*held, rows[:, : other[0]]])
                held, size, rows = [], 0, rows[:, other[0] :]
            held.append(rows)
            size, last = size + rows.shape[1], contexts[-1]
        if held:
            yield mark(held)

    context = F.shiftrightunsigned("string", 8).bitwiseAND(F.lit(int(_low_bytes(SHARED))))
    together = counts.select("string", "n", "times").repartition(context).sortWithinPartitions(context)
    return together.mapInArrow(mark_all, "string long, times long, log double")


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, without their ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            seen: Counter[bytes] = Counter()
            for _, words in chunk:
                seen.update(words)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _listed(texts: np.ndarray, codes: np.ndarray, n_texts: int) -> pa.ListArray:
    """For each text, its distinct strings and how often it has them."""
    order = np.lexsort((codes, texts))
    texts, codes = texts[order], codes[order]
    first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (texts[1:] != texts[:-1]))[: len(codes)])
    times = np.diff(np.append(first, len(codes)))
    offsets = np.searchsorted(texts[first], np.arange(n_texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(codes[first]), pa.array(times)], ["string", "times"]))


def score_texts(docs: DataFrame, training: Column, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score (word model) and score (PPM), both log10 probabilities.

    `training` picks the rows to learn from. A token is a word or the end of a text.
    """
    docs = docs.select("doc_id", "text", training.alias("_training"))
    train = docs.where("_training").select("text")
    strings = materialize(string_logs(materialize(_string_counts(docs), "byte-strings")), "byte-string-logs")
    n_bytes = strings.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
    common = strings.where(F.col("times") * capacity >= n_bytes).toArrow()
    table, logs = Table(common.column("string").to_numpy()), common.column("log").to_numpy()
    words = materialize(word_counts(train), "word-counts")
    ends = train.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, types = n_words + ends, distinct + (ends > 0)
    base = lambda c: math.log10((c + 0.1) / (tokens + 0.1 * (types + 1)))
    often = words.where(F.col("n") * capacity >= tokens).toArrow()
    frequent = dict(zip(often.column("word").to_pylist(), map(base, often.column("n").to_pylist()), strict=True))
    sent = docs.sparkSession.sparkContext.broadcast((table, logs, frequent))
    end_score = base(ends)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, logs, known = sent.value
        for chunk in _chunks(batches):
            texts = [b" ".join(words) + END for _, words in chunk]
            sizes = np.array([len(t) for t in texts])
            codes = strings_at(texts, ORDER)
            at = table.find(codes)
            found_logs = np.zeros(len(codes))
            found_logs[at >= 0] = logs[at[at >= 0]]
            scores = np.add.reduceat(found_logs, np.cumsum(sizes) - sizes)
            rare_strings = _listed(np.repeat(np.arange(len(texts)), sizes)[at < 0], codes[at < 0], len(texts))
            columns: list[list] = [[], [], [], [], []]
            for doc_id, words in chunk:
                found = [known.get(w) for w in words]
                rare = Counter(w for w, x in zip(words, found, strict=True) if x is None)
                hits = [x for x in found if x is not None]
                row = doc_id, len(words) + 1, len(hits) + (ends > 0), math.fsum(hits) + end_score, [{"word": w, "times": n} for w, n in rare.items()]
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))]
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*arrays, rare_strings, pa.array(scores)], ["doc_id", "n_tokens", "n_known", "base", "rare", "rare_strings", "score"])

    schema = "doc_id long, n_tokens long, n_known long, base double, rare array<struct<word: binary, times: long>>, rare_strings array<struct<string: long, times: long>>, score double"
    scored = materialize(docs.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    seldom = words.where(F.col("n") * capacity < tokens)
    count = F.coalesce("n", F.lit(0))
    rare_score = F.log10((count + F.lit(0.1).cast("double")) / F.lit(float(tokens + 0.1 * (types + 1)))) * F.col("times")
    rare_words = (
        scored.select("row", F.explode("rare").alias("rare"))
        .select("row", "rare.*")
        .join(seldom, "word", "left")
        .select("row", rare_score.alias("base"), F.when(count > 0, F.col("times")).otherwise(0).alias("known"), F.lit(0.0).cast("double").alias("score"))
    )
    rare_strings = (
        scored.select("row", F.explode("rare_strings").alias("rare"))
        .select("row", "rare.*")
        .join(strings.where(F.col("times") * capacity < n_bytes).select("string", "log"), "string")
        .select("row", F.lit(0.0).cast("double").alias("base"), F.lit(0).cast("long").alias("known"), (F.col("log") * F.col("times")).alias("score"))
    )
    sums = [F.sum(c).alias(f"rare_{c}") for c in ("base", "known", "score")]
    rest = rare_words.unionAll(rare_strings).groupBy("row").agg(*sums)
    return scored.drop("rare", "rare_strings").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
