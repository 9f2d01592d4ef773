"""Near-duplicates by SimHash fingerprints and covering locality-sensitive hashing.

Each bit of a fingerprint is the majority vote of the shingle hashes of a text.
To find all fingerprints within `radius` bits, every bit position gets a vector
of radius + 1 binary digits, none of them zero. Each of the 2^(radius + 1) - 1
masks keeps the positions whose vector has an odd product with the mask's own.
Up to `radius` positions can't span all vectors, so for any pair within the
radius some mask keeps none of the bits that differ: no pair is missed.

Only distinct fingerprints are compared. Within a group of equal masked bits,
links that join the group's members suffice; they are found by search from one
member to the next, not by listing all pairs.

Defined cases: a null or blank text has fingerprint zero, linked like any
other; repeated rows share a fingerprint; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.workspace import materialize

BITS = 64


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the shingles of words, repeats included; A-Z count as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(min(shingle, len(words)))), strict=True))
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    hashes = np.array([digest(s, seed) for s in shingles], dtype="<u8")
    for at in range(0, n, 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint), the fingerprint as a signed long."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(mark, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks such that any `radius` positions are all left out by one of them."""
    vectors = (1 << (radius + 1)) - 1
    odd = lambda mask, place: (mask & (place % vectors + 1)).bit_count() % 2
    return [sum(odd(mask, place) << place for place in range(BITS)) for mask in range(1, vectors + 1)]


def spanning_links(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links within the radius that join all members which any such links join."""
    rest = members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= radius
            if near.any():
                found, rest = rest[near], rest[~near]
                yield from ((one, other) for other in found)
                reached.extend(found)


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that join all within the radius of each other."""
    signed = lambda mask: mask - (1 << BITS) if mask >> (BITS - 1) else mask
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits")) for i, m in enumerate(covering_masks(radius))))
    keyed = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.int64)
        last = pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int64())], ["fingerprint", "mask", "bits"])
        batches = iter(batches)
        while batches is not None:
            batch = next(batches, None)
            if batch is None:
                batches, batch = None, last
            rows = np.concatenate([held, np.stack([np.asarray(c).astype(np.int64) for c in batch.columns], 1)])
            cut = np.flatnonzero((np.diff(rows[:, 1:], axis=0) != 0).any(1)) + 1
            ends = [0, *cut.tolist()] + ([len(rows)] if batches is None else [])
            held = rows[ends[-1] :]
            ends = np.array(ends)
            links = []
            for i in np.flatnonzero(np.diff(ends) > 1):
                links.extend(spanning_links(rows[ends[i] : ends[i + 1], 0].view(np.uint64), radius))
            pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["a", "b"])

    grouped = keyed.repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint")
    return grouped.mapInArrow(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of all linked nodes: the least node that links lead to.

    Large-star and small-star steps in turn: neighbours are tied to the least
    node known nearby until nothing changes.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(tied.unionAll(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id): the least doc_id that links within `radius` bits lead to."""
    marked = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
