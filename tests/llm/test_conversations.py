"""The prefix trie and the repair of conversations against brute force, on small made-up chats."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from kiln.llm.conversation_repair import cheapest_audits, repair_conversations
from kiln.llm.conversation_trie import trie_nodes

CHATS = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def made_up_chats(seed, n):
    """Chats of few distinct turns, so that prefixes of all lengths are shared."""
    rng = np.random.default_rng(seed)
    turns = [("user", "hi"), ("user", "é😀"), ("assistant", ""), (None, None), ("user", "h")]
    return [(int(i) * 7001 - 9000, [turns[k] for k in rng.integers(0, len(turns), rng.integers(0, 6))], "x") for i in range(n)]


def nodes_by_brute_force(chats):
    members, ends = defaultdict(set), defaultdict(set)
    for conv_id, turns, _ in chats:
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends[path].add(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].add(conv_id)
    for path, who in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[path[:-1]]) if path else None
        yield min(who), len(path), parent, len(who), len(children), len(leaves), saved, digest(",".join(map(str, sorted(ends[path]))))


@pytest.mark.parametrize("n, shard_size", [(300, 10), (300, 10**6), (1, 10)])
def test_trie_equals_brute_force(spark, n, shard_size):
    chats = made_up_chats(n, n) + [(10**6, None, None), (10**6 + 1, [("user", "long " * 5000)] * 50, None)]
    chats += [(2 * 10**6 + i, [("user", "hi"), ("assistant", "copy")], "x") for i in range(200)]
    found = trie_nodes(spark.createDataFrame(chats, CHATS).repartition(3), shard_size)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(nodes_by_brute_force(chats), key=str)


def test_trie_of_no_conversations(spark):
    assert trie_nodes(spark.createDataFrame([], CHATS)).collect() == []
    assert trie_nodes(spark.createDataFrame([(None, [("user", "hi")], "x")], CHATS)).collect() == []


ROLES = {"s": "system", "u": "user", "a": "assistant"}


def repair_by_brute_force(turns):
    """Least (cost, audit) over all ways to edit the turns, with at most three insertions before each."""
    found = []

    def go(left, roles, cost, audit, out):
        if found and cost > min(found)[0]:
            return
        if re.fullmatch("(s?(ua)+)?", roles) and not left:
            found.append((cost, audit, out))
        if not re.fullmatch("s?(ua)*u?", roles):
            return
        if not audit.endswith("III"):
            for r in "ua":
                go(left, roles + r, cost + 2, audit + "I", [*out, (ROLES[r], "")])
        if left:
            (role, text, fault), rest = left[0], left[1:]
            go(rest, roles, cost + 3, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                go(rest, roles + (role[:1] or "-"), cost + more, audit + "K", [*out, (role, text)])
                for r in "ua":
                    go(rest, roles + r, cost + more + 2, audit + "R", [*out, (ROLES[r], text)])

    go(turns, "", 0, "", [])
    return min(found)


def test_repair_equals_brute_force(spark):
    """Made-up chats with blank, repeated, cut and misplaced turns, and ids without turns."""
    rng = np.random.default_rng(3)
    texts = ["ok.", "ok. \n", "cut", "", " \t", None, "why?", "é"]
    rows = [(c, [None, t, t + t % 2][c % 3], [*ROLES.values(), "tool", None][rng.integers(0, 5)], texts[rng.integers(0, 8)], "x") for c in range(120) for t in range(c % 6)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3)
    found = {r.conv_id: r for r in repair_conversations(table, spark.range(-1, 120).toDF("conv_id")).collect()}
    assert len(found) == 121
    for c, r in found.items():
        told = sorted((row[1] is not None, row[1] or 0, row[2] or "", row[3] or "") for row in rows if row[0] == c)
        turns, seen = [], set()
        for _, _, role, text in told:
            bare = text.strip()
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
            seen.add((role, text))
            turns.append((role, text, fault))
        cost, audit, out = repair_by_brute_force(turns)
        assert (r.cost, r.audit, [tuple(t) for t in r.repaired]) == (cost, audit, out), turns
        assert [r.blank, r.duplicate, r.truncated] == [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        numbers = {t[1] for t in told if t[0]}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_audits_are_the_same_in_shards_of_any_size(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "".join(rng.choice(list("suaoSUAx"), rng.integers(0, 9))).encode()) for i in range(2000)] + [(5000, b"ua" * 3000)]
    signatures = spark.createDataFrame(rows, "conv_id long, signature binary").repartition(3)
    few, many = ({tuple(r) for r in cheapest_audits(signatures, size).collect()} for size in (10**6, 20))
    assert few == many and len(few) == 2001


def test_repair_of_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(empty).collect() == repair_conversations(empty, empty).collect() == []
