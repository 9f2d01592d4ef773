"""Packing documents into training sequences by power-of-two decomposition.

Every document is tokenised, closed with an end id and cut into pieces whose
lengths are powers of two: as many pieces of `max_length` as fit, then one
piece for each binary digit of the rest. Each piece is a sequence of its own,
so no sequence crosses documents and none needs padding; a trainer reads the
sequences of one length together (`write_buckets`).

Defined cases: a null text counts as empty and gives one piece that holds the
end id; repeated rows are packed separately; an empty table gives no pieces;
other columns of the input are ignored.
"""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# A space next to other white space belongs to a longer token; any other space opens a new one.
_WIDE_SPACE = re.compile(r"\s | \s")
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
_LONGEST_KEPT = 48
_MOST_KEPT = 1_000_000

_encoders: dict[str, tuple[_Ids, _Ids]] = {}


class _Ids(dict):
    """Ids (little-endian 32-bit) of words, each tokenised when first met; bounded, since workers live on.

    `starts` has the ids of words with nothing before them. No token spans the
    end of a word's letters and a closing full stop or comma, nor a single line
    feed, so such words are put together from parts that are mostly known.
    """

    def __init__(self, tokenizer: Tokenizer, before: str, starts: _Ids | None = None):
        super().__init__()
        self.tokenizer, self.before, self.starts = tokenizer, before, self if starts is None else starts

    def __missing__(self, word: str) -> bytes:
        if len(word) > _LONGEST_KEPT:
            return self._encode(word)
        head, line, tail = word.partition("\n")
        if head and tail and not head[-1].isspace() and not tail[0].isspace():
            value = self[head] + self.starts[line] + self.starts[tail]
        elif word[-1:] in (".", ",") and word[-2:-1].isalpha():
            value = self[word[:-1]] + self.starts[word[-1]]
        else:
            value = self._encode(word)
        if len(self) >= _MOST_KEPT:
            self.clear()
        self[word] = value
        return value

    def _encode(self, word: str) -> bytes:
        ids = array("I", self.tokenizer.encode(self.before + word, add_special_tokens=False).ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()


def encode(text: str, first: _Ids, later: _Ids) -> bytes:
    """The ids of a text; equal to tokenising it whole, because no token spans a single space between two words."""
    words = _WORD_BREAK.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
    return first[words[0]] + b"".join(map(later.__getitem__, words[1:]))


def piece_lengths(n: int, max_length: int) -> list[int]:
    """Lengths of the pieces of n ids, longest first."""
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, ids (packed 32-bit), sequence_id and offset.

    `max_length` is a power of two. The tokenizer file is read on the driver
    and sent along, so executors need no copy of it.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _encoders:
            tokenizer = Tokenizer.from_str(definition.value)
            starts = _Ids(tokenizer, "")
            _encoders[tokenizer_file] = starts, _Ids(tokenizer, " ", starts)
        first, later = _encoders[tokenizer_file]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                part = batch.slice(at, 1000)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = encode(text.as_py() or "", first, later) + end
                    n, start = len(ids) // 4, 0
                    for length in piece_lengths(n, max_length):
                        rows.append((doc_id, start, length, n, ids[4 * start : 4 * (start + length)]))
                        start += length
                columns = zip(*rows, strict=True)
                types = [pa.int64()] * 4 + [pa.binary()]
                names = ["doc_id", "start", "length", "doc_tokens", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    pieces = docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, folder: str) -> None:
    """Store the sequences in one sub-folder per length, so that a batch can be read from equal lengths."""
    pieces.write.partitionBy("length").parquet(folder)
