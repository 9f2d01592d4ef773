"""The trie of conversation prefixes, with what each node would save if its turns were computed once.

A conversation becomes a path: for each turn a digest of role and text, and the
length of the text. Paths are dealt out in sorted shards. Nodes that can have
members in more than one shard are known beforehand, since they are the proper
prefixes of the splitter paths between the shards; this skeleton is broadcast
with the splitters. Each shard finishes all other nodes in one pass over its
sorted paths. For skeleton nodes it returns partial sums, which are then added up.

Defined cases: a null role or text counts as empty, a null list of turns as no
turns; conversations without turns are members of the root; equal conversations
share one path; rows without a conv_id are left out; an empty table gives no
nodes; other columns are ignored. Turns are told apart by 128-bit digests.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.path_shards import choose_splitters, is_split, map_task_rows, sorted_shards
from kiln.sources.workspace import materialize

TURN_BYTES = 20
IDS_PER_ROW = 10_000
#: The children of one skeleton node are joined with it in so many parts.
JOIN_PARTS = 64

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = {"node": "binary", "parent": "binary"} | dict.fromkeys(["conv_id", "depth", "parent_conv_id", *SUMS], "long") | {"ends_sha256": "string"}


def conversation_path(turns: Column) -> Column:
    """TURN_BYTES for each turn: a digest of role and text, then the number of characters in the text."""

    def told(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), told), ""))


@dataclass
class _Node:
    """A node on the path from the root to the current conversation."""

    path: bytes
    split: bool
    least: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    counted_here: bool = True
    ends: object = field(default_factory=sha256)
    ended: bool = False
    children: list = field(default_factory=list)

    def key(self) -> bytes | None:
        return md5(self.path).digest() if self.split else None


def _trie_rows(rows: Iterator[tuple], splitters: list[bytes]) -> Iterator[tuple]:
    """Nodes of one task's sorted paths, in the order of NODE; those with a key are partial."""
    open_nodes: list[_Node] = []

    def close() -> Iterator[tuple]:
        node = open_nodes.pop()
        parent = open_nodes[-1] if open_nodes else None
        node.n_leaves += not node.n_children and not node.split
        node.saved += (node.n_convs - node.counted_here) * int.from_bytes(node.path[-4:])
        if parent:
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
            parent.n_convs += node.n_convs
            parent.n_children += node.counted_here
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
        if not node.split:
            for child in node.children:
                yield (*child[:4], node.least, *child[5:])
        sums = (node.n_convs, node.n_children, node.n_leaves, node.saved)
        ends = node.ends.hexdigest() if node.ended or not node.split else None
        row = (node.key(), parent and parent.key(), node.least, len(node.path) // TURN_BYTES, None, *sums, ends)
        if parent and not parent.split:
            parent.children.append(row)
        else:
            yield row

    for path, ids, n, least in rows:
        while open_nodes and not path.startswith(open_nodes[-1].path):
            yield from close()
        shard = bisect_right(splitters, path)
        first_seen = not open_nodes or len(open_nodes[-1].path) < len(path)
        for end in range(len(open_nodes) * TURN_BYTES, len(path) + 1, TURN_BYTES):
            split = is_split(path[:end], splitters, shard)
            open_nodes.append(_Node(path[:end], split, counted_here=not split))
        if first_seen and shard and splitters[shard - 1] == path:
            # of all shards, the one that starts with the first splitter below a skeleton node counts the node itself
            before = splitters[shard - 2] if shard > 1 else b""
            for node in open_nodes:
                if node.split and len(node.path) < len(path) and not (len(node.path) < len(before) and before.startswith(node.path)):
                    node.counted_here = True
        top = open_nodes[-1]
        top.ends.update(b"," * top.ended + ids.encode())
        top.ended = True
        top.n_convs += n
        top.least = least if top.least is None else min(top.least, least)
    while open_nodes:
        yield from close()


def trie_nodes(conversations: DataFrame, shard_size: int = 100_000) -> DataFrame:
    """One row per distinct sequence of first turns, the root included.

    conversations: conv_id and turns, a list of (role, text). Returns conv_id (the
    smallest member), depth, parent_conv_id (the parent's conv_id), n_convs,
    n_children, n_leaves, saved_tokens (characters of all turns in the subtree
    that repeat an earlier member's) and ends_sha256 (of the ascending ids of the
    conversations that end here, joined by commas).
    """
    paths = conversations.where("conv_id is not null").select("conv_id", conversation_path(F.col("turns")).alias("path"))
    # ids of equal conversations are gathered in parts of bounded size, which follow each other in the sorted shard
    part = F.floor(F.col("conv_id") / IDS_PER_ROW).alias("part")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    members = paths.groupBy("path", part).agg(ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("least"))
    members = materialize(members, "conversation-paths")
    splitters = choose_splitters(members, "path", shard_size)
    shared = conversations.sparkSession.sparkContext.broadcast(splitters)

    shards = sorted_shards(members, splitters, "path", "part").select("path", "ids", "n", "least")
    found = materialize(map_task_rows(shards, lambda rows: _trie_rows(rows, shared.value), NODE), "conversation-nodes")

    totals = [F.sum(name).alias(name) for name in SUMS]
    same = [F.max(name).alias(name) for name in ("parent", "depth", "parent_conv_id", "ends_sha256")]
    none = F.lit(sha256().hexdigest())
    skeleton = found.where("node is not null").groupBy("node").agg(F.min("conv_id").alias("conv_id"), *totals, *same)
    nodes = found.where("node is null").unionByName(skeleton.withColumn("ends_sha256", F.coalesce("ends_sha256", none)))
    parts = F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))).alias("part")
    parents = skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("_least"), parts)
    children = nodes.where("parent is not null").withColumn("part", F.pmod(F.xxhash64("conv_id", "depth"), F.lit(JOIN_PARTS)).cast("int"))
    below = children.join(parents, ["parent", "part"]).withColumn("parent_conv_id", F.col("_least"))
    names = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    return nodes.where("parent is null").select(*names).unionAll(below.select(*names))
