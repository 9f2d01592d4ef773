"""Cheapest repair of conversations that lost, doubled, cut or relabelled turns.

A conversation is repaired when its roles read system?, then user and assistant
in turn, or when it is empty. Edits go through its turns in order: Keep (0),
Rerole to user or assistant (2), Delete (3), and Insert of an empty user or
assistant turn (2). Blank and repeated turns must be deleted; a truncated turn
that stays adds 1. The audit names the edits by their initials; of several
cheapest ones the least in ASCII order counts.

What a repair costs from some turn on depends only on the signature of the turns
that follow, one letter each. Equal signatures of whole conversations are brought
together, and signatures are sorted from their ends, so that equal endings lie
side by side and form one automaton node. Each node keeps, for every state of the
grammar, the least cost to go and the first edit of the best audit suffix; the
node after it knows the rest. Shards begin at known splitters, whose nodes are
solved once and broadcast, so that no node is solved in two shards.

Defined cases: a null role or text counts as empty; turns are ordered by turn,
role and text, null first; equal rows are repeated turns; rows without a conv_id
are left out; an id without rows gives zeros and an empty repair; an empty table
an empty result; other columns are ignored. One conversation must fit in a row.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.path_shards import choose_splitters, map_task_rows, sorted_shards
from kiln.sources.workspace import materialize

SPACE = " \t\n\v\f\r"
IDS_PER_ROW = 10_000

#: Grammar states: before the first turn, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a user or assistant turn leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM} | {(state, "a" if after == ASSISTANT else "u"): after for state, after in NEXT.items()}

Costs = list[tuple[int, str, int]]  # for each state: least cost to go, first edit, state after it


def _solve(consume: list[tuple[int, str, int]]) -> Costs:
    """Adds insertions to the best ways to deal with the next turn."""
    costs = [c[0] for c in consume]
    for _ in NEXT:
        costs = [min(costs[state], 2 + costs[NEXT[state]]) for state in NEXT]
    return [min(consume[state], (2 + costs[NEXT[state]], "I", NEXT[state])) for state in NEXT]


#: The node after the last turn.
END = _solve([(0 if state in (START, ASSISTANT) else 1 << 40, "", state) for state in NEXT])


def add_turn(turn: str, rest: Costs) -> Costs:
    """The node for a turn followed by the turns of `rest`.

    turn: x if it must go, else the initial of its role, o if that is none of
    sua; in upper case if truncated.
    """
    consume = []
    for state, after in NEXT.items():
        ways = [(3 + rest[state][0], "D", state)]
        if turn != "x":
            cut = turn.isupper()
            ways.append((2 + cut + rest[after][0], "R", after))
            if (kept := KEPT.get((state, turn.lower()))) is not None:
                ways.append((cut + rest[kept][0], "K", kept))
        consume.append(min(ways))
    return _solve(consume)


def read_audit(nodes: list[Costs]) -> str:
    """Follows the best edits; nodes[k] is the node before the last k turns."""
    left, state, edits = len(nodes) - 1, START, []
    while True:
        _, edit, after = nodes[left][state]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        state, left = after, left - (edit != "I")


def _shared(a: str, b: str) -> int:
    n = min(len(a), len(b))
    return n if a[:n] == b[:n] else next(i for i in range(n) if a[i] != b[i])


def splitter_nodes(splitters: list[str]) -> list[list[Costs]]:
    """The nodes on the way to each sorted splitter; those of common endings are the same objects."""
    ways, last, way = [], "", [END]
    for splitter in splitters:
        way = way[: _shared(last, splitter) + 1]
        for turn in splitter[len(way) - 1 :]:
            way.append(add_turn(turn, way[-1]))
        ways.append(way)
        last = splitter
    return ways


def audits(rows: Iterator[tuple[bytes, list]], splitters: list[str], known: list[list[Costs]]) -> Iterator[tuple[list, int, str]]:
    """Item, cost and audit of each (signature from its end, item) in sorted order; each node is solved once."""
    last, way, keys = "", [END], [s.encode() for s in splitters]
    for key, item in rows:
        ending = key.decode()
        way = way[: _shared(last, ending) + 1]
        at = bisect_right(keys, key)
        for i in range(max(0, at - 1), min(at + 1, len(keys))):
            if (n := _shared(splitters[i], ending) + 1) > len(way):
                way = known[i][:n]
        for turn in ending[len(way) - 1 :]:
            way.append(add_turn(turn, way[-1]))
        yield item, way[-1][START][0], read_audit(way)
        last = ending


def find_faults(turns: list[dict]) -> tuple[int, int, int, int, str]:
    """Blank, duplicate and truncated turns, adjacent roles that don't fit, and the signature from its end."""
    counts, seen, letters = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for turn in turns:
        role, text = turn["role"], turn["text"].rstrip(SPACE)
        fault = "blank" if not text else "duplicate" if (role, turn["text"]) in seen else "truncated" if text[-1] not in ".!?" else None
        seen.add((role, turn["text"]))
        if fault:
            counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    initials = [t["role"][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return *counts.values(), illegal, "".join(reversed(letters))


def apply_audit(turns: list[dict], audit: str) -> list[dict]:
    """The repaired turns."""
    left, state, repaired = iter(turns), START, []
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(left)
        if edit == "K":
            state = KEPT[state, turn["role"][0]]
        elif edit != "D":
            state = NEXT[state]
            turn = {"role": ROLES[state], "text": turn["text"]}
        if edit != "D":
            repaired.append({"role": turn["role"], "text": turn["text"]})
    return repaired


def _find_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["blank", "duplicate", "truncated", "illegal", "signature"]
    for batch in batches:
        found = [find_faults(turns) for turns in batch.column("turns").to_pylist()]
        columns = zip(*found, strict=True) if found else [[]] * 5
        arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *arrays], ["conv_id", *names])


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        pairs = zip(batch.column("turns").to_pylist(), batch.column("audit").to_pylist(), strict=True)
        repaired = pa.array([apply_audit(turns, audit) for turns, audit in pairs], kind)
        names = [n for n in batch.schema.names if n != "turns"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), repaired], [*names, "repaired"])


def cheapest_audits(signatures: DataFrame, shard_size: int = 100_000) -> DataFrame:
    """(conv_id, cost, audit) from (conv_id, signature), where a signature is given from its end."""
    # ids with equal signatures are gathered in parts of about bounded size
    parts = max(1, signatures.count() // IDS_PER_ROW)
    part = F.pmod(F.xxhash64("conv_id"), F.lit(parts)).alias("part")
    distinct = materialize(signatures.groupBy("signature", part).agg(F.collect_list("conv_id").alias("ids")), "turn-signatures")
    splitters = choose_splitters(distinct, "signature", shard_size)
    endings = [s.decode() for s in splitters]
    shared = signatures.sparkSession.sparkContext.broadcast((endings, splitter_nodes(endings)))

    rows = sorted_shards(distinct, splitters, "signature").select("signature", "ids")
    solved = map_task_rows(rows, lambda r: audits(r, *shared.value), {"ids": "array<long>", "cost": "long", "audit": "string"})
    return solved.select(F.explode("ids").alias("conv_id"), "cost", "audit")


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and repaired turns of each conversation.

    turns: conv_id, turn, role, text. conv_ids: a table with a conv_id column that
    names conversations which may have no turns left. Returns conv_id, gaps
    (missing turn numbers), blank, duplicate, truncated, illegal (adjacent roles
    that don't fit), cost, audit and repaired, a list of (role, text).
    """
    told = F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    named = turns.where("conv_id is not null")
    kept = materialize(named.groupBy("conv_id").agg(F.sort_array(F.collect_list(told)).alias("turns")), "damaged-conversations")
    counted = "conv_id long, blank long, duplicate long, truncated long, illegal long, signature binary"
    faults = materialize(kept.mapInArrow(_find_all, counted), "conversation-faults")
    solved = faults.drop("signature").join(cheapest_audits(faults.select("conv_id", "signature")), "conv_id")
    numbers = F.array_distinct(F.filter(F.transform("turns", lambda t: t.turn), lambda n: n.isNotNull()))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long").alias("gaps")
    joined = kept.select("conv_id", gaps, "turns").join(solved, "conv_id")
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id long, {', '.join(f'{n} long' for n in names)}, audit string, repaired array<struct<role: string, text: string>>"
    repaired = joined.select("conv_id", *names, "audit", "turns").mapInArrow(_repair_all, schema)
    if conv_ids is None:
        return repaired
    every = conv_ids.where("conv_id is not null").select("conv_id").distinct().join(repaired, "conv_id", "left")
    filled = every.fillna(0, names).fillna("", ["audit"])
    return filled.withColumn("repaired", F.coalesce("repaired", F.array().cast(repaired.schema["repaired"].dataType)))
