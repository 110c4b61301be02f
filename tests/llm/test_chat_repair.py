"""The conversations are made up for this test."""

import hashlib
import random
import re
from collections import Counter
from functools import cache

import pytest

from kassabok.llm import chat_repair
from kassabok.llm.chat_repair import FAULTS, INITIALS, cheapest_edits, repair, repair_report

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
TEXTS = ["Fine.", "Why?", "cut off", "", " \n", "Fine. ", "no end", "Go!", None]
ROLES = ["user", "assistant", "system", "tool", "", None, "user", "assistant"]


def least(turns):
    """(cost, audit, kept roles and texts) by trying every edit at every turn; turns hold
    (initial of the role, fault, role, text)."""

    @cache
    def best(i, last, inserted):
        found = []
        if i == len(turns) and last in ("", "a"):
            found.append((0, "", ()))

        def add(cost, letter, rest, line=None):
            found.append((cost + rest[0], letter + rest[1], ((line,) if line else ()) + rest[2]))

        if inserted < 2:
            for role in ("user", "assistant"):
                if role[0] in NEXT[last]:
                    add(3, "I", best(i, role[0], inserted + 1), (role, ""))
        if i < len(turns):
            initial, fault, role, text = turns[i]
            add(4, "D", best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if initial and initial in NEXT[last]:
                    add(extra, "K", best(i + 1, initial, 0), (role, text))
                for new in ("user", "assistant"):
                    if new[0] in NEXT[last]:
                        add(extra + 3, "R", best(i + 1, new[0], 0), (new, text))
        return min(found, default=(10**9, "", ()))

    return best(0, "", 0)


def marked(rows):
    """Turns with their first fault, from (turn, role, text)."""
    seen, out = set(), []
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])):
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "none"
        seen.add((role, text))
        out.append((role[:1], fault, role, text))
    return out


def test_cheapest_edits_match_all_tries():
    rnd = random.Random(3)
    for _ in range(1500):
        kinds = [(rnd.choice("suax"), rnd.choice(FAULTS)) for _ in range(rnd.randrange(3))] or [("u", "none")]
        turns = [(*rnd.choice(kinds), "r", "t") for _ in range(rnd.randrange(9))]
        letters = "".join(chr(97 + 4 * INITIALS.index(i) + FAULTS.index(f)) for i, f, *_ in turns)
        assert cheapest_edits(letters) == least(turns)[:2]


def test_long_runs():
    # Users only: an answer is missing after each, or every second one is given to the assistant.
    cost, audit = cheapest_edits("e" * 10_000)
    assert cost == 15_000 and Counter(audit) == {"K": 5000, "R": 5000}
    assert cheapest_edits("f" * 9_001) == (36_004, "D" * 9_001)


@pytest.mark.parametrize("block_bits", [16, 1])
def test_repair_matches_all_tries(spark, monkeypatch, block_bits):
    monkeypatch.setattr(chat_repair, "BLOCK_BITS", block_bits)
    rnd = random.Random(5)
    rows = [
        (conv or None, rnd.choice([None, *range(12)]), rnd.choice(ROLES), rnd.choice(TEXTS), "x", 1)
        for conv in range(60) for _ in range(rnd.randrange(1, 9))
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string, audit int").repartition(5)
    expected = {}
    for conv in {r[0] for r in rows}:
        mine = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, *_ in rows if c == conv]
        turns = marked(mine)
        cost, audit, lines = least(turns)
        faults = Counter(t[1] for t in turns)
        numbers = {t for t, *_ in mine if t is not None}
        expected[conv] = (
            conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults["blank"], faults["duplicate"], faults["truncated"],
            sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest(),
        )
    assert {r.conv_id: tuple(r) for r in repair_report(table).collect()} == expected


def test_no_conversations(spark):
    plans, turns = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert plans.count() == 0 and turns.count() == 0
