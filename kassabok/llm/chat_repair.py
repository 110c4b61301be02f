"""Repair of chats: the cheapest edits that turn every conversation into a well-formed one.

A well-formed conversation is empty, or one optional system turn followed by pairs of a user and
an assistant turn. Each turn becomes one letter for its role and its fault. Equal neighbours
collapse into runs, and a run of n turns is passed in about log2(n) steps: the costs of one turn,
from each state of the conversation to each other, form a small matrix, whose powers of two under
(min, +) are kept. That gives the cheapest cost from every run's border on. The edits are then
chosen from the front, always the first letter of the alphabet that keeps the total cheapest.

Only letters are gathered per conversation, one a turn, as in the list of edits that is returned.
Texts stay spread over the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassabok.llm.staging import map_batches, staged

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# Faults of a turn, in the order of checking; the first that applies counts.
FAULTS = ["none", "blank", "duplicate", "truncated"]
# A turn's letter is number 4 * role + fault of the alphabet; x stands for any other initial.
INITIALS = "suax"
# log2 of the turns whose letters are gathered at once.
BLOCK_BITS = 16

# States: nothing yet, after a system, a user or an assistant turn.
_STATES = range(4)
_LEGAL = {(0, 1), (0, 2), (1, 2), (2, 3), (3, 2)}
_INSERTS = [[t for t in (2, 3) if (s, t) in _LEGAL] for s in _STATES]
# Cost of the turns that must be inserted to end well.
_END = (0, 2 * INSERT, INSERT, 0)
_NEVER = float("inf")
_UNROLLED = 4096


def _turn(letter: str) -> tuple[int, int, bool]:
    """State after keeping the turn, what leaving it in costs, whether it must go."""
    role, fault = divmod(ord(letter) - ord("a"), len(FAULTS))
    return (role + 1) % 4, TRUNCATED * (fault == 3), fault in (1, 2)


@lru_cache(None)
def _moves(letter: str) -> list[tuple[str, int, list[tuple[int, int]]]]:
    """Edits of a turn by initial: cost, and the pairs of states that each may connect."""
    kept, damage, must_go = _turn(letter)
    moves = [("D", DELETE, [(s, s) for s in _STATES])]
    if not must_go:
        moves.append(("K", damage, [(s, t) for s, t in sorted(_LEGAL) if t == kept]))
        moves.append(("R", damage + REROLE, [(s, t) for s, t in sorted(_LEGAL) if t > 1]))
    return moves


def _product(one, two):
    return [[min(one[s][m] + two[m][t] for m in _STATES) for t in _STATES] for s in _STATES]


@lru_cache(None)
def _power(letter: str, bit: int):
    """Cheapest costs of 2**bit equal turns from state to state, insertions before them included."""
    if bit:
        return _product(_power(letter, bit - 1), _power(letter, bit - 1))
    turn = [[_NEVER] * 4 for _ in _STATES]
    for _, cost, pairs in _moves(letter):
        for s, t in pairs:
            turn[s][t] = min(turn[s][t], cost)
    before = [[0 if s == t else INSERT if t in _INSERTS[s] else _NEVER for t in _STATES] for s in _STATES]
    return _product(_product(before, before), turn)


def _before(letter: str, count: int, after: tuple) -> tuple:
    """Cheapest cost from each state before `count` equal turns, given the costs after them."""
    for bit in range(count.bit_length()):
        if count >> bit & 1:
            power = _power(letter, bit)
            after = tuple(min(power[s][t] + after[t] for t in _STATES) for s in _STATES)
    return after


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole) of a conversation
    given as letters; of equally cheap ones, the first in alphabetical order."""
    return _short(letters) if len(letters) <= 32 else _edits(letters)


def _edits(letters: str) -> tuple[int, str]:
    runs = [(letter, sum(1 for _ in same)) for letter, same in groupby(letters)]
    ends = [_END]
    for letter, count in reversed(runs):
        ends.append(_before(letter, count, ends[-1]))
    cost = left = ends.pop()[0]
    states, edits = {0}, []
    for letter, count in runs:
        after_run = ends.pop()
        for start in range(0, count, _UNROLLED):
            size = min(_UNROLLED, count - start)
            costs = [_before(letter, count - start - size, after_run)]
            for _ in range(size):
                costs.append(_before(letter, 1, costs[-1]))
            for at in range(size, 0, -1):
                moved = None
                while moved is None or moved == "I":
                    moved, states, left = _first_move(letter, states, left, costs[at], costs[at - 1])
                    edits.append(moved)
    while left:
        states, left = {t for s in states for t in _INSERTS[s] if _END[t] + INSERT == left}, left - INSERT
        edits.append("I")
    return cost, "".join(edits)


_short = lru_cache(1 << 16)(_edits)


def _first_move(letter: str, states: set[int], left: int, now: tuple, after: tuple) -> tuple[str, set[int], int]:
    """The first edit in alphabetical order that keeps to the cheapest total. States reached by
    the same initials are carried along together."""
    (_, cost, pairs), *others = _moves(letter)
    found = {t for s, t in pairs if s in states and after[t] + cost == left}
    if found:
        return "D", found, left - cost
    found = {t for s in states for t in _INSERTS[s] if now[t] + INSERT == left}
    if found:
        return "I", found, left - INSERT
    for initial, cost, pairs in others:
        found = {t for s, t in pairs if s in states and after[t] + cost == left}
        if found:
            return initial, found, left - cost
    raise AssertionError("no edit keeps the cheapest cost")


def _letter(role: Column, fault: Column) -> Column:
    place = F.array_position(F.array(*map(F.lit, INITIALS)), F.left(role, F.lit(1)))
    number = F.when(place == 0, len(INITIALS)).otherwise(place) - 1
    return F.char(F.lit(ord("a")) + number * len(FAULTS) + fault)


def _ordered(conversations: DataFrame) -> DataFrame:
    """All turns in order, numbered by `at`: turns of a conversation in one block follow each
    other without gaps. The sort deals a very long conversation to many tasks."""
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    ordered = turns.orderBy("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id())
    return staged(ordered, "ordered-turns")


def _plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: counts of faults, cost, audit, and per block of turns its edits."""
    bare = F.rtrim("text", F.lit(SPACES))
    light = turns.select(
        "conv_id", "at", "role", (bare == "").alias("blank"), F.right(bare, F.lit(1)).isin(".", "!", "?").alias("ended"),
        F.xxhash64("role", "text").alias("one"), F.xxhash64("text", "role").alias("two"),
    )
    firsts = light.groupBy("conv_id", "one", "two").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(~F.col("ended"), 3).otherwise(0)
    block = F.shiftright("at", BLOCK_BITS)
    blocks = (
        light.join(firsts, "at", "left").groupBy("conv_id", block.alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("at", _letter(F.col("role"), fault).alias("letter")))).alias("found"))
        .select("conv_id", F.struct(F.col("found")[0]["at"].alias("at"), F.array_join("found.letter", "").alias("letters")).alias("part"))
    )
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_plan(parts) for parts in batch.column("parts").to_pylist()]
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **row} for conv_id, row in zip(batch.column("conv_id").to_pylist(), rows, strict=True)], schema
            )

    part = pa.struct([("at", pa.int64()), ("position", pa.int64()), ("edits", pa.string())])
    counts = ["blank", "duplicate", "truncated", "illegal", "cost", "length"]
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("parts", pa.list_(part))])
    declared = "conv_id long, " + "".join(f"{c} long, " for c in counts)
    return staged(
        map_batches(whole.withColumn("conv_id", F.col("conv_id").cast("long")), run, declared + "audit string, parts array<struct<at: long, position: long, edits: string>>"),
        "conversation-edits",
    )


def _plan(parts: list[dict]) -> dict:
    letters = "".join(p["letters"] for p in parts)
    cost, audit = cheapest_edits(letters)
    codes = np.frombuffer(letters.encode(), np.uint8) - ord("a")
    faults = np.bincount(codes % len(FAULTS), minlength=len(FAULTS))
    roles = codes // len(FAULTS) + 1
    fine = sum(((roles[:-1] == a) & (roles[1:] == b)).sum() for a, b in _LEGAL if a)
    edits = np.frombuffer(audit.encode(), np.uint8)
    # Each block takes the edits up to its last turn; what is inserted at the end is the last one's.
    turns = np.flatnonzero(edits != ord("I")) + 1
    borders = [0, *(int(turns[n - 1]) for n in np.cumsum([len(p["letters"]) for p in parts])[:-1]), len(edits)]
    stays = np.concatenate(([0], np.cumsum(edits != ord("D"))))
    return {
        "blank": int(faults[1]), "duplicate": int(faults[2]), "truncated": int(faults[3]), "illegal": len(roles) - 1 - int(fine),
        "cost": int(cost), "length": int(stays[-1]), "audit": audit,
        "parts": [
            {"at": p["at"], "position": int(stays[low]), "edits": audit[low:high]}
            for p, low, high in zip(parts, borders[:-1], borders[1:], strict=True)
        ],
    }


def _repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, position, role, text and edit of every turn of the repaired conversations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                edits = np.frombuffer(row["edits"].encode(), np.uint8)
                stays = edits != ord("D")
                position = row["position"] + np.cumsum(stays) - 1
                at = row["at"] + np.cumsum(edits != ord("I")) - 1
                # With an odd length the first turn is the system's.
                role = np.where((position - row["length"] % 2) % 2 == 0, "user", "assistant")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["conv_id"]] * int(stays.sum()), pa.int64()), pa.array(position[stays]), pa.array(at[stays]),
                        pa.array(role[stays].tolist(), pa.string()), pa.array([chr(e) for e in edits[stays]], pa.string()),
                    ],
                    ["conv_id", "position", "at", "new_role", "edit"],
                )

    parts = plans.select("conv_id", "length", F.inline("parts")).where("edits != ''")
    edits = map_batches(parts, run, "conv_id long, position long, at long, new_role string, edit string")
    edits = staged(edits, "turn-edits")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(F.col("new_role"))
    old = edits.where("edit != 'I'").join(turns.select("at", "role", "text"), "at")
    new = edits.where("edit = 'I'").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit")
    return old.select("conv_id", "position", role.alias("role"), "text", "edit").unionByName(new)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation at the least cost: (plans, repaired turns).

    Takes conv_id and turn (BIGINT), role and text; other columns are ignored. Turns count in
    order of turn (nulls first), then role and text; a null role or text counts as one space, and
    turns without conv_id are one conversation. Plans hold conv_id, how many turns are blank,
    duplicate or truncated (only a turn's first fault counts), illegal (neighbours whose roles may
    not follow each other), cost, length after the repair, and audit: the edits' initials. The
    repaired turns hold conv_id, position from 0, role, text and edit (Keep, Rerole or Insert).
    """
    turns = _ordered(conversations)
    plans = _plans(turns)
    return plans.drop("parts"), _repaired(turns, plans)


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: its lines `role:text`, joined by newlines.

    Turns stream through the hash in order, so a task holds one batch and never a whole
    conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, position, line in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if position == 0:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.string()))], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()], pa.string())], names)

    names = ["conv_id", "repaired_sha256"]
    lines = turns.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    dealt = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return map_batches(dealt, run, "conv_id long, repaired_sha256 string")


def turn_gaps(conversations: DataFrame) -> DataFrame:
    """Numbers missing between the first and the last turn of each conversation: conv_id, gaps."""
    distinct = conversations.groupBy("conv_id", "turn").agg(F.lit(1).alias("one"))
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return distinct.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    and the digest of what the repair leaves (that of an empty text if nothing stays)."""
    plans, turns = repair(conversations)
    # Null conversation ids are equal here.
    found, gaps = digests(turns), turn_gaps(conversations)
    joined = plans.join(gaps, plans["conv_id"].eqNullSafe(gaps["conv_id"])).join(found, plans["conv_id"].eqNullSafe(found["conv_id"]), "left")
    return joined.select(
        plans["conv_id"], "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
